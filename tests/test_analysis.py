"""Tests for analysis code paths that only run on long or high-volume series."""

import random
import statistics
import sys

import pytest
from pyspark.sql.functions import lag, lead

from slicemeter import WindowGrid
from slicemeter.analysis.lifetimes import count_tracked_series, split_lives
from slicemeter.analysis.outliers import SigmaClippingConfig, clip_outliers
from slicemeter.analysis.trends import smooth_means
from slicemeter.operators.ordering import (
    WINDOWS_PER_BLOCK,
    with_adjacent,
    with_earlier_max,
)
from slicemeter.operators.windows import metric_stats
from tests.builders import make_df, record, collect_tuples


def reference_sigma_clip(values, num_sigmas, iterations):
    for _ in range(iterations):
        if len(values) > 1:
            mean, threshold = statistics.mean(values), num_sigmas * statistics.stdev(
                values
            )
            values = [value for value in values if abs(value - mean) <= threshold]
    return values


def test_sigma_clipping_matches_exact_reference(spark):
    rng = random.Random(2)
    groups = {
        "endless tail": [rng.gauss(0, 1) for _ in range(300)]
        + [100.0**n for n in range(1, 9)],
        "one spike": [0.1] * 200 + [50.0],
        "steady": [float(n % 3) for n in range(150)],
        "small": [1.0] * 30 + [9.0],
        "single": [4.0],
        "vast spike": [float(n % 5) for n in range(200)] + [1e200],
        "widest": [float(n % 5) for n in range(200)] + [sys.float_info.max] * 2,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values_df = spark.createDataFrame(rows, "name string, value double")
    clipped_df = clip_outliers(values_df, ["name"], SigmaClippingConfig(3, 4))
    for row in clipped_df.collect():
        inliers = reference_sigma_clip(groups[row.name], 3, 4)
        std = statistics.stdev(inliers) if len(inliers) > 1 else 0
        expected = (
            statistics.mean(inliers),
            min(inliers),
            max(inliers),
            std,
            len(inliers),
        )
        assert row[-5:] == pytest.approx(expected)
    assert collect_tuples(clipped_df, "name", "rounds", "clipped_count") == [
        ("endless tail", 4, 4),
        ("one spike", 1, 1),
        ("single", 0, 0),
        ("small", 1, 1),
        ("steady", 0, 0),
        ("vast spike", 1, 1),
        ("widest", 1, 2),
    ]


@pytest.mark.parametrize("retention", [0.8, 0.01])
def test_exponential_smoothing_matches_recurrence_across_blocks_spikes_and_gaps(
    spark, retention
):
    rng, minute, means = random.Random(4), 0, {}
    for _ in range(1500):
        minute += rng.choice([*[1] * 60, 5, 40, 900, 2500, 10**7])
        means[minute] = rng.choice([*[rng.uniform(1, 9)] * 200, 1e150])
    records_df = make_df(
        spark, "measurements", (record(m * 60, {"x": x}, 0) for m, x in means.items())
    )
    smoothed_df = smooth_means(metric_stats(records_df, WindowGrid(60)), 60, retention)

    expected, previous_minute = [], None
    for minute, mean in means.items():
        weight = (
            0 if previous_minute is None else retention ** (minute - previous_minute)
        )
        expected.append(
            weight * (expected[-1] if expected else 0) + (1 - weight) * mean
        )
        previous_minute = minute
    actual = [
        value for _, value in collect_tuples(smoothed_df, "window_end", "smoothed_mean")
    ]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_running_max_spans_blocks_and_excludes_ties(spark):
    rng = random.Random(6)
    rows = [
        (
            row_id,
            rng.choice("ab"),
            rng.randrange(-40, 40),
            rng.choice([None, rng.randrange(99)]),
        )
        for row_id in range(150)
    ]
    df = spark.createDataFrame(rows, "id int, key string, position bigint, value int")
    result_df = with_earlier_max(df, ["key"], "position", "value", block_bits=3)

    def reference_running_max(key, position):
        return max(
            (v for _, k, p, v in rows if k == key and p < position and v is not None),
            default=None,
        )

    assert collect_tuples(result_df, "id", "earlier_max") == [
        (row[0], reference_running_max(*row[1:3])) for row in rows
    ]


@pytest.mark.parametrize(("direction", "step"), [(lead, 1), (lag, -1)])
def test_finds_adjacent_windows_across_dense_sparse_and_empty_blocks(
    spark, direction, step
):
    rng = random.Random(5)
    block_size = WINDOWS_PER_BLOCK
    ends_by_series = {
        "dense": list(range(block_size - 40, block_size + 40)),
        "sparse": sorted(rng.sample(range(60 * block_size), 120)) + [10**15],
        "single": [7],
    }
    rows = [
        (name, end)
        for name, window_ends in ends_by_series.items()
        for end in window_ends
    ]
    windows_df = spark.createDataFrame(rows, "name string, window_end bigint")
    result_df = with_adjacent(windows_df, ["name"], 1, direction, ["window_end"])
    assert collect_tuples(
        result_df, "name", "window_end", "adjacent.window_end"
    ) == sorted(
        (name, end, dict(enumerate(window_ends)).get(index + step))
        for name, window_ends in ends_by_series.items()
        for index, end in enumerate(window_ends)
    )


@pytest.mark.parametrize("ttl", [1, 45, 60, 170])
def test_lifetimes_and_tracked_counts_match_sequential_reference(spark, ttl):
    timestamps = sorted(random.Random(ttl).choices(range(40_000), k=300))
    grid = WindowGrid(60)

    def get_expiry_tick(ts):
        return -(-(ts + ttl) // 60) * 60

    lifetimes = []
    for ts in timestamps:
        if not lifetimes or ts >= get_expiry_tick(lifetimes[-1][-1]):
            lifetimes.append([])
        lifetimes[-1].append(ts)

    records_df = make_df(spark, "measurements", [record(ts) for ts in timestamps])
    actual = collect_tuples(
        split_lives(records_df, grid, ttl), "life_number", "first_ts", "record_count"
    )
    assert actual == [
        (number, lifetime[0], len(lifetime))
        for number, lifetime in enumerate(lifetimes, 1)
    ]
    tracked_df = count_tracked_series(records_df, grid, ttl)
    assert collect_tuples(tracked_df, "tick", "tracked", "started", "expiring") == [
        (tick, 1, tick - 60 <= lifetime[0], tick == get_expiry_tick(lifetime[-1]))
        for lifetime in lifetimes
        for tick in range(
            lifetime[0] // 60 * 60 + 60, get_expiry_tick(lifetime[-1]) + 1, 60
        )
    ]


@pytest.mark.parametrize("operator", [split_lives, count_tracked_series])
def test_lifetime_operators_require_positive_ttl(spark, operator):
    with pytest.raises(ValueError, match="positive"):
        operator(make_df(spark, "measurements", []), WindowGrid(60), 0)
