"""Tests for filling empty windows in batch mode."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from slicemeter import WindowGrid, aggregate_windows, fill_empty_windows
from slicemeter.operators.fill import WINDOWS_PER_CHUNK
from slicemeter.operators.strategies import from_python, skip
from tests.builders import (
    TAGS,
    collect_dicts,
    make_df,
    record,
    make_stats,
    collect_tuples,
)

GRID = WindowGrid(10)
EMPTY_STATS = make_stats(None, None, None, None, 0)


def build_filled_windows(spark, rows, until, grid=GRID, **options):
    windows_df = aggregate_windows(
        make_df(spark, "measurements", rows), grid, until=until
    )
    return fill_empty_windows(windows_df, grid, until, **options)


def test_empty_window_has_latest_metric_names_and_null_stats(spark):
    rows = [record(15, {"x": 1.0}), record(25, {"y": 1.0}), record(45)]
    metrics_by_window = {
        row["window_end"]: row["metrics"]
        for row in collect_dicts(build_filled_windows(spark, rows, 60))
    }
    assert sorted(metrics_by_window) == [20, 30, 40, 50, 60]
    assert (metrics_by_window[40], metrics_by_window[60]) == ({"y": EMPTY_STATS}, {})


def test_skip_strategy_adds_no_windows(spark):
    assert collect_tuples(
        build_filled_windows(spark, [record(5)], 50, strategy=skip), "window_end"
    ) == [(10,)]


def test_fills_through_ttl_expiry_and_resumes_after_new_record(spark):
    windows_df = build_filled_windows(spark, [record(5), record(60)], 200, ttl=20)
    assert collect_tuples(windows_df, "window_end", "sample_count") == [
        (10, 1),
        (20, 0),
        (30, 0),
        (70, 1),
        (80, 0),
    ]


def test_short_ttl_preserves_non_empty_windows(spark):
    windows_df = build_filled_windows(spark, [record(5)], 90, WindowGrid(30, 10), ttl=0)
    assert collect_tuples(windows_df, "window_end", "sample_count") == [
        (10, 1),
        (20, 1),
        (30, 1),
    ]


def test_gap_spanning_multiple_chunks_emits_each_window_once(spark):
    window_count = 3 * WINDOWS_PER_CHUNK + 1
    totals_df = build_filled_windows(
        spark, [record(5, {"x": 1.0})], window_count * 10
    ).agg(
        count("*"),
        count_distinct("window_end"),
        F.max("window_end"),
        F.sum("sample_count"),
    )
    assert tuple(totals_df.first()) == (
        window_count,
        window_count,
        window_count * 10,
        1,
    )


def test_active_series_count_is_not_capped(spark):
    rows = [record(5, dnn=str(index)) for index in range(12_000)]
    assert build_filled_windows(spark, rows, 100, ttl=10).count() == 24_000


def test_python_strategy_is_called_once_per_empty_window(spark):
    call_count = spark.sparkContext.accumulator(0)
    expected_window = {
        "tags": TAGS,
        "window_start": 20,
        "window_end": 30,
        "window_duration_seconds": 10,
        "metric_names": ["x"],
    }
    fill_values = {
        "sample_count": 0,
        "metrics": {"guess": make_stats(-1.0, None, None, None, 0)},
    }

    def fill_window(empty_window):
        call_count.add(1)
        return fill_values if empty_window == expected_window else None

    rows = [record(5, {"x": 1.0}), record(45, {"x": 2.0})]
    windows = collect_dicts(
        build_filled_windows(spark, rows, 50, strategy=from_python(fill_window)),
        "window_end",
    )
    assert [(row["window_end"], row["metrics"]) for row in windows] == [
        (10, {"x": make_stats(1, 1, 1, 0, 1)}),
        (30, fill_values["metrics"]),
        (50, {"x": make_stats(2, 2, 2, 0, 1)}),
    ]
    assert call_count.value == 3
