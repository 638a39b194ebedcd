"""Reports for tuning settings and monitoring the network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slicemeter.analysis import drift, lateness, reports, sketches, trends
from slicemeter.analysis.outliers import SigmaClippingConfig, clip_outliers
from slicemeter.config import ProcessorConfig
from slicemeter.operators.decode import parse_envelopes
from slicemeter.operators.records import explode_readings
from slicemeter.operators.windows import (
    assign_windows,
    metric_stats,
    aggregate_metric_names,
)
from slicemeter.queries.inputs import (
    FIVE_MINUTES,
    HOURS,
    MINUTE_PROCESSOR,
    MINUTES,
    read_records,
    read_table,
)
from slicemeter.schemas import SERIES, SLICE
from slicemeter.session import work_folder
from slicemeter.sources.store import save_table

ROLLUP_LEVELS = {
    "slice": SLICE,
    "slice_type": ("snssai_sst",),
    "data_network": ("dnn",),
    "network": (),
}
EXPORTED_METRICS = ("down_mbps", "up_mbps", "delay_ms", "loss_pct")

# Slightly above 3 so floating-point error cannot clip a reading at exactly three sigma.
THREE_SIGMA = 3.000001


def drop_late_records(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 120,
    slide: int = 60,
    grace_period: int = 10,
) -> DataFrame:
    """Return live-run sliding window counts and save the records dropped from every window."""
    records = read_records(spark, data_dir)
    config = ProcessorConfig(size, slide, grace_period)
    dropped_df = lateness.find_dropped_records(records, config.grid, config.lateness)
    save_table(dropped_df, work_folder(spark, "lost-records"))
    return lateness.count_late_records(records, config.grid, config.lateness)


def lateness_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (60, 300),
    grace_periods: Sequence[int] = (0, 10, 20, 30, 60, 300),
) -> DataFrame:
    """Compare data loss across grace periods, by default for both deployed window sizes."""
    return lateness.compare_lateness(
        read_records(spark, data_dir), sizes, grace_periods
    )


def live_replay_differences(
    spark: SparkSession, data_dir: str, *, grace_period: int = MINUTE_PROCESSOR.lateness
) -> DataFrame:
    """Return the one-minute statistics that change when late records are included."""
    records = read_records(spark, data_dir)
    return lateness.compare_live_with_replay(records, MINUTES, grace_period)


def series_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays and out-of-order records for each series."""
    return lateness.profile_arrivals(read_records(spark, data_dir))


def window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per one-minute window for operators."""
    return reports.summarize_windows(
        aggregate_metric_names(read_records(spark, data_dir), MINUTES)
    )


def slice_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up five-minute statistics by slice, slice type, data network and whole network."""
    return reports.roll_up(
        metric_stats(read_records(spark, data_dir), FIVE_MINUTES), ROLLUP_LEVELS
    )


def top_series_per_window(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = ("delay_ms", "loss_pct"),
    places: int = 10,
) -> DataFrame:
    """Return the top N series per metric and five-minute window (default: worst delay and loss)."""
    stats = metric_stats(read_records(spark, data_dir), FIVE_MINUTES)
    return reports.rank_series(stats, metrics, places).select(
        "window_end",
        "metric",
        "place",
        *SERIES,
        "metric_mean",
        "metric_max",
        "metric_count",
    )


def wide_window_export(
    spark: SparkSession,
    data_dir: str,
    *,
    event: str = "LINK_QUALITY",
    metrics: Sequence[str] = EXPORTED_METRICS,
) -> DataFrame:
    """Export the one-minute link windows as a wide table for downstream models."""
    wide_df = reports.pivot_metrics(
        read_records(spark, data_dir), MINUTES, event, metrics
    )
    return save_table(wide_df, work_folder(spark, "link-export"))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that differ only in how their producers spell the tags."""
    return drift.find_spelling_variants(read_records(spark, data_dir))


def metric_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics added or removed between successive hourly windows of a series."""
    return drift.find_metric_changes(read_records(spark, data_dir), HOURS)


def window_deviation_scores(
    spark: SparkSession, data_dir: str, *, lookback: int = 1800, min_windows: int = 5
) -> DataFrame:
    """Score each one-minute mean against the preceding ``lookback`` seconds of its series."""
    stats = metric_stats(read_records(spark, data_dir), MINUTES)
    return trends.score_deviations(stats, lookback, min_windows)


def metric_correlations(
    spark: SparkSession, data_dir: str, *, min_windows: int = 10
) -> DataFrame:
    """Compute correlations between the metrics of each series across five-minute windows."""
    stats = metric_stats(read_records(spark, data_dir), FIVE_MINUTES)
    return trends.correlate_metrics(stats, min_windows)


def smoothed_window_means(
    spark: SparkSession, data_dir: str, *, retention: float = 0.8
) -> DataFrame:
    """Exponentially smooth one-minute metric means, with per-minute decay factor ``retention``."""
    stats = metric_stats(read_records(spark, data_dir), MINUTES)
    means = stats.select(*SERIES, "window_end", "metric", "metric_mean")
    return trends.smooth_means(means, MINUTES.slide, retention)


def outlier_clipped_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = THREE_SIGMA,
    passes: int = 10,
) -> DataFrame:
    """Compute hourly statistics after removing outliers by sigma clipping."""
    readings = explode_readings(assign_windows(read_records(spark, data_dir), HOURS))
    return clip_outliers(
        readings,
        [*SERIES, "window_end", "metric"],
        SigmaClippingConfig(deviations, passes),
    )


def approx_window_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 of each metric per series and hour."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    records = read_records(spark, data_dir)
    return sketches.estimate_window_percentiles(
        records, HOURS, quantiles, rank_error=0.001
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of arrival delay at the input topic, per event and hour."""
    records = parse_envelopes(read_table(spark, data_dir, "ingest_messages"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_arrival_delays(records, quantiles, rank_error=0.0002)


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count for each slice, per hour and overall."""
    return sketches.estimate_distinct_devices(read_records(spark, data_dir), HOURS)


def approx_heavy_series(
    spark: SparkSession, data_dir: str, *, percent: int = 1
) -> DataFrame:
    """Find heavy hitters: series with at least the given percentage of an hour's records."""
    return sketches.find_heavy_hitters(read_records(spark, data_dir), percent)
