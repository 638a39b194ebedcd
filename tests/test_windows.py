"""Tests for window assignment and aggregation."""

import json
import statistics
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import format_string, lit

from slicemeter import (
    ProcessorConfig,
    WindowGrid,
    aggregate_windows,
    as_records,
    valid_records,
)
from slicemeter.config import ProcessorGroup
from slicemeter.operators.documents import encode_documents
from slicemeter.operators.records import retain_since
from slicemeter.operators.ticks import aggregate_at_ticks, validate_ticks
from slicemeter.operators.windows import aggregate_resolutions, flatten_windows
from slicemeter.plans.batch import store_record_windows
from slicemeter.plans.publish import closed_windows, with_filled_windows
from tests.brute_force import index_by_series_and_end, expected_windows
from tests.builders import (
    TAGS,
    collect_dicts,
    make_df,
    record,
    make_stats,
    collect_tuples,
)

WINDOW_COLUMNS = ("window_start", "window_end", "sample_count")


def make_valid_records(spark, *rows):
    return valid_records(make_df(spark, "measurements", rows))


def test_window_includes_tags_bounds_and_statistics(spark):
    rows = [
        record(61, {"x": 2.0, "y": 7.0}),
        record(90, {"x": 4.0}),
        record(119, {"x": 9.0}),
    ]
    assert collect_dicts(
        aggregate_windows(make_valid_records(spark, *rows), WindowGrid(60))
    ) == [
        TAGS
        | {
            "window_start": 60,
            "window_end": 120,
            "window_duration_seconds": 60,
            "sample_count": 3,
            "metrics": {
                "x": make_stats(5, 2, 9, pytest.approx(13**0.5), 3),
                "y": make_stats(7, 7, 7, 0, 1),
            },
            "last_ts": 119,
        }
    ]


def test_sample_count_includes_records_without_valid_metrics(spark):
    metric_maps = [None, {}, {"x": None}, {"x": float("nan"), "y": float("-inf")}]
    windows = aggregate_windows(
        make_valid_records(spark, *(record(1, m) for m in metric_maps)), WindowGrid(60)
    )
    assert [
        (row["sample_count"], row["metrics"]) for row in collect_dicts(windows)
    ] == [(4, {})]
    assert collect_tuples(
        flatten_windows(windows), "sample_count", "metric", "metric_count"
    ) == [(4, None, None)]


def test_valid_records_have_required_tags_and_non_negative_timestamp(spark):
    rows = [
        record(1, snssai_sst=None),
        record(1, dnn=None),
        record(-1),
        record(None, arrived=1),
        record(2**63 - 1, arrived=1),
        record(0, snssai_sst="", snssai_sd=None, event=None),
    ]
    assert collect_tuples(make_valid_records(spark, *rows), "ts", *TAGS) == [
        (0, "", "", "broadband", ""),
        (2**63 - 1, *TAGS.values()),
    ]


def test_window_start_is_clamped_to_zero_without_changing_duration(spark):
    windows = aggregate_windows(
        make_valid_records(spark, record(0), record(20)), WindowGrid(50, 20)
    )
    assert collect_tuples(windows, *WINDOW_COLUMNS) == [
        (0, 20, 1),
        (0, 40, 2),
        (10, 60, 1),
    ]
    assert set(collect_tuples(windows, "window_duration_seconds")) == {(50,)}


def test_window_ends_align_to_grid_and_starts_can_precede_origin(spark):
    records = make_valid_records(spark, record(80), record(95), record(103))
    windows = aggregate_windows(records, WindowGrid(size=25, slide=10, origin=103))
    assert collect_tuples(windows, *WINDOW_COLUMNS) == [(88, 113, 2), (98, 123, 1)]


@pytest.mark.parametrize("level", [0.0, 1e12])
def test_merged_stddev_is_numerically_stable_for_large_means(spark, level):
    values = [level + (n * n) % 977 * 10 for n in range(200)]
    rows = [
        record(int(n**0.5) * 8, {"x": value, "flat": level + 0.1})
        for n, value in enumerate(values)
    ]
    windows = aggregate_resolutions(make_valid_records(spark, *rows), [20, 120])
    (full_window,) = collect_dicts(windows.filter("window_duration_seconds = 120"))
    assert full_window["metrics"]["x"]["std"] == pytest.approx(
        statistics.stdev(values), rel=1e-7
    )
    assert full_window["metrics"]["flat"] == make_stats(
        level + 0.1, level + 0.1, level + 0.1, 0, 200
    )


def test_max_double_values_produce_correct_mean_and_valid_json(spark):
    values = [sys.float_info.max] * 3 + [0.0]
    records = make_valid_records(
        spark, *(record(5 * n, {"x": x}) for n, x in enumerate(values))
    )
    full_window = aggregate_windows(records, WindowGrid(20, 10)).filter(
        "window_end = 20"
    )
    document = json.loads(
        encode_documents(full_window).first().value, parse_constant=pytest.fail
    )
    assert document["metrics"]["x"]["mean"] == pytest.approx(statistics.mean(values))


@pytest.mark.parametrize(
    "values", [[1.0, 1e200], [3.0, -1e300, 1e308, 5.0], [1e-100, 3e-100]]
)
@pytest.mark.parametrize("slide", [20, 10])
def test_stddev_is_accurate_at_extreme_magnitudes(spark, values, slide):
    records = make_valid_records(
        spark, *(record(11 * n % 20, {"x": x}) for n, x in enumerate(values))
    )
    full_window = (
        aggregate_windows(records, WindowGrid(20, slide))
        .filter("window_end = 20")
        .first()
    )
    assert full_window.metrics["x"].std == pytest.approx(
        statistics.stdev(values), rel=1e-12, abs=0
    )


def test_record_is_unplaced_only_when_its_window_end_overflows(spark, tmp_path):
    rows = [record(ts, arrived=1) for ts in (-1, 9223372036854775000, 2**63 - 1)]
    result = store_record_windows(
        make_df(spark, "measurements", rows), WindowGrid(), str(tmp_path)
    )
    assert collect_tuples(result.windows, "window_end") == [(9223372036854775020,)]
    assert (result.dropped_records, result.unplaced_records) == (1, 1)


def test_json_column_with_trailing_text_yields_no_metrics(spark):
    json_strings = [
        '{"k":1}',
        '{"k":1},"x":2',
        '{"k":1},"end":true}',
        '{"k":1},2',
        '{"k":1}]',
    ]
    rows = [("a", ts, text) for ts, text in enumerate(json_strings)]
    df = spark.createDataFrame(rows, "key string, t int, p string")
    records = as_records(df, ["key"], "t", json_columns=["p"])
    assert [row["metrics"] for row in collect_dicts(records, "ts")] == [
        {"p.k": 1},
        {},
        {},
        {},
        {},
    ]


def test_resolutions_need_not_be_multiples_of_each_other(spark):
    records = make_valid_records(
        spark, *(record(ts, {"x": 1.0}) for ts in range(0, 1000, 7))
    )
    windows = aggregate_resolutions(records, [4, 6, 9])
    expected = [
        row
        for size in (4, 6, 9)
        for row in collect_tuples(
            aggregate_windows(records, WindowGrid(size)), *WINDOW_COLUMNS
        )
    ]
    assert collect_tuples(windows, *WINDOW_COLUMNS) == sorted(expected)


def test_accepted_ticks_advance_watermark_and_emit_one_trailing_window_each(spark):
    indexed_tick_times = enumerate([90, 110, 110, None, 107, 135])
    ticks = validate_ticks(
        make_df(
            spark,
            "watermark_ticks",
            (
                {"tick_id": n, "processor_id": 1, "tick_ts": t}
                for n, t in indexed_tick_times
            ),
        ),
        make_df(
            spark,
            "processor_settings",
            [{"processor_id": 1, "window_duration": 10, "start_time": 100}],
        ),
    ).filter("accepted")
    assert collect_tuples(ticks, "watermark_before", "tick_ts") == [
        (100, 110),
        (110, 135),
    ]
    records = make_valid_records(
        spark, *map(record, [99, 100, 109, 110, 124, 125, 135])
    )
    assert collect_tuples(aggregate_at_ticks(records, ticks), *WINDOW_COLUMNS) == [
        (100, 110, 2),
        (125, 135, 1),
    ]


@pytest.mark.parametrize(
    ("cutoff", "kept"), [(31, []), (30, [30]), (1, [8, 30]), (0, [8, 30, None])]
)
def test_retention_includes_cutoff_and_treats_null_timestamp_as_zero(
    spark, cutoff, kept
):
    df = spark.sql("SELECT explode(array(30, NULL, -4, 8)) AS seen")
    assert collect_tuples(retain_since(df, cutoff, "seen"), "seen") == [
        (ts,) for ts in kept
    ]


@pytest.mark.parametrize(
    ("time", "seconds"),
    [
        ("86405", 86405),
        ("86405.9", 86405),
        ("'1970-01-02T00:00:05'", 86405),
        ("TIMESTAMP '1970-01-02 00:00:05.9Z'", 86405),
        ("TIMESTAMP_NTZ '1970-01-02 00:00:05.9'", 86405),
        ("DATE '1970-01-02'", 86400),
    ],
)
def test_as_records_normalizes_time_and_metric_columns(spark, time, seconds):
    df = spark.sql(f"SELECT 'a' AS site, {time} AS at, 3 AS load").withColumn(
        "extra", lit('{"k": true}')
    )
    records = as_records(
        df, ["site"], "at", metric_columns=["load"], json_columns=["extra"]
    )
    assert collect_dicts(records) == [
        {"site": "a", "ts": seconds, "metrics": {"load": 3, "extra.k": 1}}
    ]


@st.composite
def configs(draw):
    size = draw(st.integers(1, 30))
    return ProcessorConfig(
        size=size,
        slide=draw(st.integers(1, size)),
        lateness=draw(st.integers(0, 15)),
        strategy=draw(st.sampled_from(["SKIP", "ZERO_FILL"])),
        ttl=draw(st.none() | st.integers(0, 60)),
        start_time=draw(st.none() | st.integers(1, 50)),
    )


@st.composite
def measurements(draw):
    ts = draw(st.integers(0, 200))
    metrics = draw(
        st.none()
        | st.dictionaries(st.sampled_from("xyz"), st.integers(-50, 50).map(float))
    )
    return record(
        ts, metrics, ts + draw(st.integers(-5, 40)), dnn=draw(st.sampled_from("ab"))
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(configs(), min_size=1, max_size=6),
    st.lists(measurements(), min_size=8, max_size=30),
)
def test_processors_match_brute_force_reference(spark, configs, rows):
    processor_group = ProcessorGroup(configs)
    now = 230
    windows = closed_windows(
        make_valid_records(spark, *rows), processor_group, now, count_late=False
    )
    published = collect_dicts(with_filled_windows(windows, processor_group, now))
    for processor_index, config in enumerate(configs):
        processor_windows = (
            window for window in published if window["processor"] == processor_index
        )
        assert index_by_series_and_end(processor_windows) == expected_windows(
            rows, config, now
        )


@pytest.mark.parametrize("time_column", ["ts", "arrived_at", "text"])
def test_retention_supports_numeric_timestamp_and_string_columns(spark, time_column):
    df = make_df(spark, "measurements", [record(19), record(20), record(21)])
    df = df.withColumn("text", format_string("1970-01-01T00:00:%d", "ts"))
    assert collect_tuples(retain_since(df, 20, time_column), "ts") == [(20,), (21,)]
