"""Jobs that audit, merge and update previously published windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from slicemeter.operators.archive import downsample, merge_replicas
from slicemeter.operators.windows import aggregate_windows, flatten_windows
from slicemeter.plans.batch import audit_archive
from slicemeter.plans.window_table import WindowTable, change_type
from slicemeter.queries.inputs import HOURS, MINUTES, read_records, read_table
from slicemeter.schemas import SERIES
from slicemeter.session import work_folder
from slicemeter.sources.store import save_table


def merge_replica_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the documents published by replicas and write one row per window."""
    merged = merge_replicas(read_table(spark, data_dir, "window_archive"))
    stored = save_table(merged, work_folder(spark, "merged"))
    window_cols = ("window_duration_seconds", "window_end", "documents", "sample_count")
    return flatten_windows(stored.select(*SERIES, *window_cols, "metrics"))


def rollup_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up published one-minute windows and write the pooled hourly statistics."""
    archive = read_table(spark, data_dir, "window_archive")
    hourly = save_table(
        downsample(archive, MINUTES.size, HOURS.size), work_folder(spark, "hourly")
    )
    return flatten_windows(hourly.withColumnRenamed("period_end", "hour_end"))


def audit_window_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and invalid documents and return their validation errors."""
    archive = read_table(spark, data_dir, "window_archive")
    audited = audit_archive(archive, work_folder(spark, "audit"))
    return audited.select("publish_id", explode("problems").alias("problem"))


def upsert_windows_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert measurements into archived one-minute windows whose source records are unavailable."""
    archive = read_table(spark, data_dir, "window_archive")
    minute_windows = archive.filter(col("window_duration_seconds") == MINUTES.size)
    table = WindowTable(spark, work_folder(spark, "archive"))
    table.replace(merge_replicas(minute_windows), delivery="archive")
    table.add(
        aggregate_windows(read_records(spark, data_dir), MINUTES),
        delivery="measurements",
    )

    outcome = change_type(
        "measurements", inserted="inserted", changed="updated", untouched="unchanged"
    )
    window_cols = ("window_end", outcome.alias("outcome"), "sample_count")
    return flatten_windows(table.read().select(*SERIES, *window_cols, "metrics"))
