"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from slicemeter import ProcessorConfig, WindowGrid, aggregate_windows, session
from slicemeter.config import ProcessorGroup
from slicemeter.plans.publish import closed_windows
from slicemeter.queries import analysis, ingest, silence, windows
from slicemeter.queries.inputs import read_records


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (windows.sliding_metric_stats, 2),
        (windows.origin_aligned_windows, 2),
        (windows.event_log_daily_stats, 2),
        (silence.zero_fill_windows, 4),
        (silence.zero_fill_with_ttl, 3),
        (silence.ttl_what_if, 4),
        (silence.tracked_series_per_tick, 3),
        (silence.silent_gaps, 4),
        (analysis.lateness_what_if, 2),
        (analysis.slice_level_rollup, 2),
        (analysis.smoothed_window_means, 2),
    ],
)
def test_job_scans_once_and_aggregates_before_shuffle_without_python_udfs(
    spark, odd_dir, plan_of, job, shuffles
):
    operators = extract_operators(plan_of(job(spark, odd_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_single_sliding_processor_merges_and_nests_stats_in_same_shuffle(
    spark, odd_dir, plan_of
):
    processors = ProcessorGroup([ProcessorConfig(size=60, slide=30)])
    plan = plan_of(
        closed_windows(read_records(spark, odd_dir), processors, 900, count_late=True)
    )
    assert extract_operators(plan).count("Exchange") == 2


def test_pushes_down_time_range_and_required_tag_filters(spark, odd_dir, plan_of):
    plan = plan_of(
        aggregate_windows(
            read_records(spark, odd_dir), WindowGrid(origin=600), until=900
        )
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert all(
        f in pushed_filters
        for f in ("GreaterThanOrEqual(ts,600)", "LessThan(ts,900)", "IsNotNull(dnn)")
    )
    assert "arrived_at" not in plan


def test_sample_count_prunes_metrics_column(spark, odd_dir, plan_of):
    assert "metrics" not in plan_of(windows.warmup_clamped_windows(spark, odd_dir))


def test_each_payload_is_parsed_once(spark, odd_dir, plan_of):
    assert (
        plan_of(ingest.extract_numeric_metrics(spark, odd_dir)).count("parseJson") == 1
    )


def test_windows_at_ticks_pushes_down_time_range_and_uses_equi_joins(
    spark, odd_dir, plan_of
):
    plan = plan_of(windows.windows_at_ticks(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)


@pytest.mark.parametrize(
    "job",
    [
        silence.series_lifetimes,
        silence.ttl_what_if,
        silence.zero_fill_windows,
        analysis.metric_correlations,
        analysis.series_arrival_profile,
    ],
)
def test_job_preaggregates_and_partitions_window_functions_by_block(
    spark, odd_dir, plan_of, monkeypatch, job
):
    plans = []
    write_and_read = session._write_and_read

    def capture_plan_and_write(df, path):
        plans.append(plan_of(df))
        return write_and_read(df, path)

    monkeypatch.setattr(session, "_write_and_read", capture_plan_and_write)
    plans.append(plan_of(job(spark, odd_dir)))
    operators = extract_operators(plans[0])
    assert (
        operators.count("Scan") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", "".join(plans)
    )
    assert all("block" in spec for spec in window_specs)


def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    operators = " ".join(
        extract_operators(plan_of(analysis.top_series_per_window(spark, odd_dir)))
    )
    assert "WindowGroupLimit Exchange" in operators


def test_outlier_clipping_uses_shuffled_hash_joins_without_sort_when_broadcast_is_disabled(
    spark, odd_dir, plan_of, monkeypatch
):
    plans = []
    write_and_read = session._write_and_read

    def capture_final_plan_and_write(df, path):
        df.collect()
        plans.append(plan_of(df).partition("== Initial Plan ==")[0])
        return write_and_read(df, path)

    monkeypatch.setattr(session, "_write_and_read", capture_final_plan_and_write)
    with session.defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        analysis.outlier_clipped_stats(spark, odd_dir)
    join_plans = [plan for plan in plans if "Join" in plan]
    assert len(join_plans) >= 2
    assert all("ShuffledHashJoin" in plan and "Sort" not in plan for plan in join_plans)
