"""Tests that aggregation task count, not task size, scales with input without changing results."""

import re

import pytest

from slicemeter.config import ProcessorGroup, ProcessorConfig
from slicemeter.operators import windows as operators
from slicemeter.operators.shared_panes import aggregate_fleet
from slicemeter.operators.ticks import aggregate_at_ticks
from slicemeter.queries import windows, windows_sql
from slicemeter.queries.inputs import read_records
from slicemeter.sources import folders
from tests.builders import record, write_table
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def pooling_tasks(spark, odd_dir, monkeypatch, capsys):
    original_nest = operators.nest_windows

    def explain_and_nest(flat_df, *args, **kwargs):
        flat_df.explain()
        return original_nest(flat_df, *args, **kwargs)

    def run_and_count_tasks(job, reference_sql, size_mb):
        def fake_total_bytes(_spark, path):
            return size_mb << 20 if "measurements" in path else 0

        monkeypatch.setattr(operators, "nest_windows", explain_and_nest)
        monkeypatch.setattr(folders, "total_bytes", fake_total_bytes)
        assert_same_rows(job(spark, odd_dir).toArrow(), run_sql(odd_dir, reference_sql))
        plan = capsys.readouterr().out
        return int(re.search(r"hashpartitioning\(block_hash#\d+L, (\d+)\)", plan)[1])

    return run_and_count_tasks


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("factor", [3, 6])
def test_sliding_window_task_count_scales_with_input_size(pooling_tasks, cores, factor):
    job = windows.sliding_metric_stats
    reference_sql = windows_sql.MOVING_WINDOWS
    assert pooling_tasks(job, reference_sql, 4 * factor * cores) == factor * cores


def test_table_size_lookup_handles_paths_that_need_escaping(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "50%25 of a+b"
    data_dir.symlink_to(odd_dir)
    result = windows.sliding_metric_stats(spark, str(data_dir)).toArrow()
    assert_same_rows(result, run_sql(odd_dir, windows_sql.MOVING_WINDOWS))


def test_multi_resolution_task_count_scales_with_input_size(pooling_tasks, cores):
    job = windows.multi_resolution_windows
    reference_sql = windows_sql.THREE_RESOLUTIONS
    assert pooling_tasks(job, reference_sql, 12 * cores) == 3 * cores


def test_tick_window_task_count_scales_with_input_size(pooling_tasks, cores):
    job = windows.windows_at_ticks
    reference_sql = windows_sql.TICK_WINDOWS
    assert pooling_tasks(job, reference_sql, 12 * cores) == 3 * cores


@pytest.fixture
def tasks_at_four_megabytes_per_core(spark, odd_dir, monkeypatch, capsys, cores):
    def fake_total_bytes(_spark, path):
        return 4 * cores << 20 if "measurements" in path else 0

    def count_planned_tasks(aggregate_fn):
        monkeypatch.setattr(folders, "total_bytes", fake_total_bytes)
        aggregate_fn(read_records(spark, odd_dir)).explain()
        match = re.search(
            r"hashpartitioning\(block_hash#\d+L, (\d+)\)", capsys.readouterr().out
        )
        return int(match[1])

    return count_planned_tasks


@pytest.mark.parametrize("factor", [2, 4])
def test_tick_task_count_scales_with_window_overlap(
    spark, tasks_at_four_megabytes_per_core, cores, factor
):
    tick_rows = [(processor_id, 120, 60) for processor_id in range(8 * factor)]
    ticks_df = spark.createDataFrame(
        tick_rows, "processor_id bigint, tick_ts bigint, size bigint"
    )
    num_tasks = tasks_at_four_megabytes_per_core(
        lambda df: aggregate_at_ticks(df, ticks_df)
    )
    assert num_tasks == factor * cores


def test_processor_task_count_scales_with_window_overlap(
    tasks_at_four_megabytes_per_core, cores
):
    group = ProcessorGroup(
        [ProcessorConfig(size=60, slide=5), ProcessorConfig(size=300, slide=15)]
    )
    num_tasks = tasks_at_four_megabytes_per_core(
        lambda df: aggregate_fleet(df, group, 900, count_late=True)
    )
    assert num_tasks == 4 * cores


@pytest.mark.parametrize("count", [2, 5])
def test_tumbling_window_task_count_scales_with_processor_count(
    tasks_at_four_megabytes_per_core, cores, count
):
    group = ProcessorGroup([ProcessorConfig(size=60 + i) for i in range(count)])
    num_tasks = tasks_at_four_megabytes_per_core(
        lambda df: aggregate_fleet(df, group, 900, count_late=True)
    )
    assert num_tasks == count * cores


def test_configured_processors_scale_shuffle_partitions_and_preserve_edge_case_records(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [
        *[record(5, {"x": 1.0})] * 2,
        record(6, None, snssai_sd=None, event=None),
        record(70, {}),
        record(7, {"x": None}, arrived=90),
        record(8, {"x": 2.0}, dnn=None),
        record(None, arrived=400),
    ]
    settings = [
        {"processor_id": 1},
        {"processor_id": 2, "slide_interval": 30, "empty_window_strategy": "ZERO_FILL"},
        {"processor_id": 3, "slide_interval": 0},
    ]
    write_table(tmp_path, "measurements", rows)
    write_table(tmp_path, "processor_settings", settings)
    original_nest = operators.nest_windows
    original_conf = spark.conf.getAll

    def explain_and_nest(flat_df, *args, **kwargs):
        flat_df.explain()
        return original_nest(flat_df, *args, **kwargs)

    monkeypatch.setattr(operators, "nest_windows", explain_and_nest)
    monkeypatch.setattr(folders, "total_bytes", lambda _spark, _path: 48 << 20)
    report = windows.run_configured_processors(spark, str(tmp_path)).toArrow()
    assert_same_rows(report, run_sql(tmp_path, windows_sql.PROCESSOR_REPORT))
    assert re.search(r"hashpartitioning\(.*pane_start.*, 12\)", capsys.readouterr().out)
    assert spark.conf.getAll == original_conf
