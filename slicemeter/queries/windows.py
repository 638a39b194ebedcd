"""Batch jobs that aggregate stored records into windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.records import as_records
from slicemeter.operators.ticks import aggregate_at_ticks, validate_ticks
from slicemeter.operators.windows import (
    aggregate_resolutions,
    aggregate_windows,
    count_samples,
    flatten_windows,
)
from slicemeter.plans.batch import store_record_windows
from slicemeter.plans.processors import run_processors
from slicemeter.queries.inputs import (
    DAYS,
    read_records,
    read_table,
    stored_table,
    table_path,
)
from slicemeter.session import materialize, work_folder
from slicemeter.sources.store import save_table


def record_table_to_windows(
    spark: SparkSession, data_dir: str, *, size: int = 60
) -> DataFrame:
    """Aggregate measurements into windows (one minute by default) and store a nested table."""
    measurements = read_table(spark, data_dir, "measurements")
    result = store_record_windows(
        measurements, WindowGrid(size), work_folder(spark, "windows")
    )
    return flatten_windows(result.windows)


def sliding_metric_stats(
    spark: SparkSession, data_dir: str, *, size: int = 300, slide: int = 60
) -> DataFrame:
    """Compute per-metric statistics over sliding windows (default: five minutes, every minute)."""
    grid = WindowGrid(size, slide)
    return flatten_windows(aggregate_windows(read_records(spark, data_dir), grid))


def origin_aligned_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 150,
    slide: int = 60,
    origin: int = 1741559417,
) -> DataFrame:
    """Compute sliding statistics aligned to ``origin``; ``slide`` need not divide ``size``."""
    grid = WindowGrid(size, slide, origin)
    return flatten_windows(aggregate_windows(read_records(spark, data_dir), grid))


def warmup_clamped_windows(
    spark: SparkSession, data_dir: str, *, size: int = 180, slide: int = 60
) -> DataFrame:
    """Count samples per sliding window, flagging partial warm-up windows from zero-based clocks."""
    windows = count_samples(read_records(spark, data_dir), WindowGrid(size, slide))
    return windows.withColumn("warming_up", col("window_end") < size)


def multi_resolution_windows(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = (60, 300, 3600)
) -> DataFrame:
    """Store one-minute, five-minute and hourly windows in one table using a single scan."""
    windows = aggregate_resolutions(read_records(spark, data_dir), sizes).drop(
        "last_ts"
    )
    path = work_folder(spark, "resolutions")
    return flatten_windows(
        save_table(windows, path, split_by=["window_duration_seconds"])
    )


def event_log_daily_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    keys: Sequence[str] = ("event_type",),
    time_column: str = "ts",
    metric_columns: Sequence[str] = ("value",),
    json_columns: Sequence[str] = ("props",),
) -> DataFrame:
    """Compute daily statistics for an event log using the given key, time and metric columns."""
    events = spark.read.parquet(table_path(data_dir, table))
    records = as_records(
        events,
        keys,
        time_column,
        metric_columns=metric_columns,
        json_columns=json_columns,
    )
    windows = aggregate_windows(records, DAYS, keys=keys)
    return flatten_windows(windows.drop("window_duration_seconds"))


def _read_validated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = read_table(spark, data_dir, "watermark_ticks")
    return validate_ticks(ticks, read_table(spark, data_dir, "processor_settings"))


def monotonic_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watermark updates are accepted; each processor's watermark is monotonic."""
    return _read_validated_ticks(spark, data_dir).drop("size")


def windows_at_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one trailing window per series at each processor's accepted watermark ticks."""
    accepted_ticks = materialize(
        _read_validated_ticks(spark, data_dir).filter("accepted"), "ticks"
    )
    return flatten_windows(
        aggregate_at_ticks(read_records(spark, data_dir), accepted_ticks)
    )


def run_configured_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a processor for each valid settings row, reject invalid rows and report all outcomes."""
    return run_processors(
        stored_table(spark, data_dir, "measurements", costly_rows=True).read(),
        read_table(spark, data_dir, "processor_settings"),
        work_folder(spark, "processors"),
    )
