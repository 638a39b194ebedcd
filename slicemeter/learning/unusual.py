"""Unsupervised anomaly detection: fit a baseline per series and flag windows that deviate from it.

For each metric, a series' profile stores the mean and standard deviation of its window means and
its most strongly correlated metric (``partner``). A window mean is scored both by its z-score and
by its residual against the value predicted from that metric, which detects values that are normal
individually but anomalous together. Metrics are scored separately, so a window can be scored with
any subset of them. For a metric with a linear trend, such as a counter, the trend is extrapolated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    size,
    sqrt,
    stack,
    stddev_samp,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from slicemeter.analysis.trends import correlate_metrics
from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.windows import nest_windows
from slicemeter.schemas import SERIES, SERIES_FIELDS
from slicemeter.sources.store import append_delivery
from slicemeter.streaming.runner import StreamRunner
from slicemeter.streaming.windows import aggregate_with_arrival_watermark

SCORES_SCHEMA = (
    f"{SERIES_FIELDS}, window_end bigint, sample_count bigint, known_metrics int, "
    "new_metrics int, score double, top_metric string, unusual boolean"
)

# Minimum number of windows required to profile a metric or a metric pair.
MIN_WINDOWS = 20

# Flag a window if a metric is more than this many standard deviations from its expected value.
THRESHOLD = 5.0

# R-squared against time above which a metric is treated as having a linear trend.
_STEADY_DRIFT = 0.9

# Standard deviation floor, both absolute and relative to the mean, so constants can be scored.
_MIN_SPREAD = 1e-9


def fit_profiles(stats: DataFrame) -> DataFrame:
    """Return one row per series with a baseline ``profile`` fitted on ``metric_stats`` output."""
    group_keys = [*SERIES, "metric"]
    mean = col("metric_mean")
    end = col("window_end")
    std = greatest(stddev_samp(mean), (1 + F.abs(avg(mean))) * _MIN_SPREAD)
    slope = try_divide(covar_pop(mean, end), var_pop(end))
    has_trend = slope * covar_pop(mean, end) > _STEADY_DRIFT * var_pop(mean)
    baselines = (
        stats.groupBy(*group_keys)
        .agg(
            count("*").alias("windows"),
            avg(mean).alias("centre"),
            avg(end).alias("centre_time"),
            when(has_trend, slope).otherwise(0.0).alias("drift"),
            std.alias("spread"),
        )
        .filter(col("windows") >= MIN_WINDOWS)
    )

    # Taking the strongest correlation introduces selection bias, so shrink more for small samples.
    window_count = col("window_count")
    shrunk_corr = col("correlation") * window_count / (window_count + 2)
    directed_pairs = stack(lit(2), "metric_a", "metric_b", "metric_b", "metric_a")
    top_correlations = (
        correlate_metrics(stats, MIN_WINDOWS)
        .filter(shrunk_corr.isNotNull())
        .select(
            *SERIES,
            shrunk_corr.alias("link"),
            directed_pairs.alias("metric", "partner"),
        )
        .groupBy(*group_keys)
        .agg(F.max(struct(F.abs("link"), "partner", "link")).alias("best"))
    )
    baseline = struct(
        "centre", "centre_time", "drift", "spread", "best.partner", "best.link"
    )
    return (
        baselines.join(top_correlations, group_keys, "left")
        .groupBy(*SERIES)
        .agg(
            map_from_entries(collect_list(struct("metric", baseline))).alias("profile")
        )
    )


def score_windows(windows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each nested window by its most anomalous metric; null if no metric has a baseline."""
    profile = col("profile")
    metrics = col("metrics")

    def z_score(name: Column) -> Column:
        baseline = profile[name]
        trend = baseline["drift"] * (col("window_end") - baseline["centre_time"])
        return (metrics[name]["mean"] - baseline["centre"] - trend) / baseline["spread"]

    def score_metric(name: Column) -> Column:
        corr = profile[name]["link"]
        residual = z_score(name) - corr * z_score(profile[name]["partner"])
        score = greatest(F.abs(z_score(name)), F.abs(residual) / sqrt(1 - corr * corr))
        return struct(score.alias("score"), name.alias("top_metric"))

    known_metrics = F.filter(
        map_keys(metrics), lambda name: map_contains_key(profile, name)
    )
    return (
        windows.join(profiles, list(SERIES), "left")
        .withColumn("known", known_metrics)
        .withColumn("worst", array_max(transform("known", score_metric)))
        .select(
            *SERIES,
            "window_end",
            "sample_count",
            size("known").alias("known_metrics"),
            (size(metrics) - size("known")).alias("new_metrics"),
            "worst.*",
            coalesce(col("worst.score") > THRESHOLD, lit(False)).alias("unusual"),
        )
    )


def start_window_scoring(
    records: DataFrame,
    grid: WindowGrid,
    lateness: int,
    profiles: DataFrame,
    path: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Start a query that appends window scores to a table as the arrival watermark closes them."""

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_delivery(
            score_windows(nest_windows(batch_df, grid.size), profiles), path, batch_id
        )

    return runner.for_each_batch(
        aggregate_with_arrival_watermark(records, grid, lateness), score_batch
    )
