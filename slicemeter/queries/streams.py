"""Streaming jobs over the measurements table, replayed in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slicemeter.config import DEFAULT_LATENESS
from slicemeter.operators.records import valid_records
from slicemeter.operators.windows import flatten_windows
from slicemeter.queries.inputs import (
    FIVE_MINUTE_PROCESSOR,
    FIVE_MINUTES,
    MINUTE_PROCESSOR,
    MINUTES,
    TTL,
    stored_table,
)
from slicemeter.schemas import SERIES_FIELDS, WINDOWS
from slicemeter.session import work_folder
from slicemeter.sources.store import read_deliveries
from slicemeter.streaming import windows
from slicemeter.streaming.alerts import AlertRules, read_alerts, monitor_thresholds
from slicemeter.streaming.callbacks import CallbackSink, Ledger, deliver_windows
from slicemeter.streaming.clock import get_watermarked_valid_records
from slicemeter.streaming.expiries import build_series_expiry_notices
from slicemeter.streaming.live_table import live_window_table, upsert_windows
from slicemeter.streaming.runner import StreamRunner

PAIRED_EVENTS = {
    "LINK_QUALITY": ("link", ("delay_ms", "down_mbps")),
    "RADIO_SIGNAL": ("radio", ("rsrp_dbm", "sinr_db")),
}
RECEIPTS = (
    f"{SERIES_FIELDS}, window_start bigint, window_end bigint, sample_count bigint, "
    "metric_total bigint, reading_total bigint"
)


def stream_measurements(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str, StreamRunner], StreamingQuery],
) -> str:
    """Run a job over all measurements, passing ``start`` the stream, an output path and a runner.

    Returns the output path.
    """
    work_dir = work_folder(spark, "stream")
    path = f"{work_dir}/output"
    runner = StreamRunner(f"{work_dir}/checkpoint")
    for stream_df in stored_table(spark, data_dir, "measurements").deliveries():
        start(stream_df, path, runner).awaitTermination()
    return path


def _read_stored_windows(spark: SparkSession, path: str) -> DataFrame:
    stored_df = read_deliveries(spark, path, WINDOWS)
    return flatten_windows(stored_df.drop("window_duration_seconds", "delivery"))


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute event-time windows; future timestamps cannot advance the watermark."""

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        flat_df = windows.aggregate_with_event_time_watermark(
            valid_records(stream_df), MINUTES, DEFAULT_LATENESS
        )
        return windows.write_windows(flat_df, MINUTES.size, path, runner)

    return _read_stored_windows(
        spark, stream_measurements(spark, data_dir, start_query)
    )


def stream_deduplicated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute windows, deduplicating redelivered records."""

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        return windows.write_deduplicated_windows(
            get_watermarked_valid_records(stream_df),
            MINUTES,
            MINUTE_PROCESSOR.lateness,
            path,
            runner,
        )

    return _read_stored_windows(
        spark, stream_measurements(spark, data_dir, start_query)
    )


def stream_window_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert five-minute windows into a table, updating them while they are still open."""

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        return upsert_windows(
            stream_df, FIVE_MINUTES, FIVE_MINUTE_PROCESSOR.lateness, path, runner
        )

    table = live_window_table(stream_measurements(spark, data_dir, start_query))
    return flatten_windows(table.read(spark))


def stream_cross_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine link and radio metrics into one row per slice and minute."""

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        combined_df = windows.cross_event_windows(
            get_watermarked_valid_records(stream_df),
            MINUTES,
            MINUTE_PROCESSOR.lateness,
            PAIRED_EVENTS,
        )
        return runner.append_to(combined_df, path)

    return spark.read.parquet(stream_measurements(spark, data_dir, start_query))


def stream_series_expiries(
    spark: SparkSession, data_dir: str, *, ttl: int = TTL
) -> DataFrame:
    """Emit an expiry notice when a series is idle for ``ttl`` seconds, based on arrival time."""

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        return runner.append_to(
            build_series_expiry_notices(
                get_watermarked_valid_records(stream_df), MINUTES, ttl
            ),
            path,
        )

    return spark.read.parquet(stream_measurements(spark, data_dir, start_query))


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_limit: float = 30.0,
    loss_limit: float = 1.0,
    min_windows: int = 3,
) -> DataFrame:
    """Alert on sustained delay or loss threshold breaches until the series recovers or goes idle."""
    rules = AlertRules({"delay_ms": delay_limit, "loss_pct": loss_limit}, min_windows)

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        lateness = MINUTE_PROCESSOR.lateness
        return monitor_thresholds(
            get_watermarked_valid_records(stream_df),
            MINUTES,
            lateness,
            rules,
            path,
            runner,
        )

    return read_alerts(spark, stream_measurements(spark, data_dir, start_query))


def _build_receipt(window: dict) -> dict:
    metrics = window["metrics"].values()
    return window["tags"] | {
        "window_start": window["window_start"],
        "window_end": window["window_end"],
        "sample_count": window["sample_count"],
        "metric_total": len(metrics),
        "reading_total": sum(stats["count"] for stats in metrics),
    }


def deliver_windows_to_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoke a callback for each closed five-minute window and return the delivery log."""

    def start_query(
        stream_df: DataFrame, path: str, runner: StreamRunner
    ) -> StreamingQuery:
        sink = CallbackSink(_build_receipt, Ledger(path, RECEIPTS))
        lateness = FIVE_MINUTE_PROCESSOR.lateness
        return deliver_windows(
            get_watermarked_valid_records(stream_df),
            FIVE_MINUTES,
            lateness,
            runner,
            sink,
        )

    ledger_path = stream_measurements(spark, data_dir, start_query)
    return read_deliveries(spark, ledger_path, RECEIPTS).drop("delivery")
