"""Windowed aggregations over a stream of records.

Each window is emitted once, when it closes. All of its flat rows land in the same micro-batch, so
they are nested there without a second state store. Unless records are deduplicated, state is a few
numbers per open window and metric, regardless of the window's record count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, min_by, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from slicemeter.functions.grid import Seconds, WindowGrid
from slicemeter.functions.statistics import mean_of
from slicemeter.functions.times import arrival_second, seconds_to_timestamp
from slicemeter.operators.records import metric_value
from slicemeter.operators.windows import (
    assign_panes,
    nest_windows,
    explode_panes,
    summarize,
)
from slicemeter.schemas import SERIES, SLICE
from slicemeter.sources.store import append_delivery
from slicemeter.streaming.clock import assign_open_windows, with_event_time_column
from slicemeter.streaming.runner import StreamRunner


def aggregate_with_arrival_watermark(
    records: DataFrame,
    grid: WindowGrid,
    lateness: Seconds,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Aggregate windows, closing each when the arrival clock reaches its end plus ``lateness``."""
    return summarize(
        assign_open_windows(records, grid, lateness), [*keys, "window_end", "closes_at"]
    )


def aggregate_with_event_time_watermark(
    records: DataFrame, grid: WindowGrid, lateness: int
) -> DataFrame:
    """Aggregate windows, closing each when the max accepted ``ts`` reaches its end + ``lateness``.

    Records timestamped after their own arrival are dropped before they can advance the watermark.
    """
    valid_records = records.filter(col("ts") <= arrival_second())
    watermarked = (
        assign_panes(valid_records, grid, lateness=lateness)
        .withColumn("measured_at", seconds_to_timestamp(col("ts")))
        .withWatermark("measured_at", f"{lateness} seconds")
    )
    windowed = with_event_time_column(
        explode_panes(watermarked, grid), "closes_at", col("window_end")
    )
    return summarize(windowed, [*SERIES, "window_end", "closes_at"])


def write_windows(
    flat_stats: DataFrame, size: int, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Nest a stream of flat statistics and append each closed window to a table exactly once."""

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        append_delivery(nest_windows(batch_df, size).drop("last_ts"), path, delivery_id)

    return runner.for_each_batch(flat_stats, write_batch)


def write_deduplicated_windows(
    records: DataFrame, grid: WindowGrid, lateness: int, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append windows deduplicated by ``record_id``, keeping the earliest arrival.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, so an aggregation
    selects the earliest instead. This distributes a hot series across all partitions, and an id
    is evicted from state when its window closes.
    """
    deduplicated = (
        assign_open_windows(records, grid, lateness)
        # The id is the first grouping key because it sorts fastest, and because Spark 4.1 cannot
        # cache a micro-batch that is still sorted by one of its own columns.
        .groupBy("record_id", *SERIES, "window_end", "closes_at")
        .agg(min_by(struct("ts", "metrics"), unix_micros("arrived_at")).alias("record"))
        .select(*SERIES, "window_end", "record.*")
    )

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        windows = nest_windows(summarize(batch_df, [*SERIES, "window_end"]), grid.size)
        append_delivery(windows.drop("last_ts"), path, delivery_id)

    return runner.for_each_batch(deduplicated, write_batch)


def cross_event_windows(
    records: DataFrame,
    grid: WindowGrid,
    lateness: int,
    events: dict[str, tuple[str, Sequence[str]]],
) -> DataFrame:
    """Pivot several events into one row per slice and closed window.

    ``events`` maps each event to a label and metric names, which produce the columns
    ``<label>_samples`` and ``<metric>_mean``. A single conditional aggregation replaces an outer
    join of per-event streams and keeps one state row per window.
    """
    event = col("event")
    sample_counts = [
        count_if(event == name).alias(f"{label}_samples")
        for name, (label, _) in events.items()
    ]
    means = [
        mean_of(when(event == name, metric_value(metric))).alias(f"{metric}_mean")
        for name, (_, metrics) in events.items()
        for metric in metrics
    ]
    return (
        assign_open_windows(records.filter(event.isin(*events)), grid, lateness)
        .groupBy(*SLICE, "window_end", "closes_at")
        .agg(*sample_counts, *means)
        .drop("closes_at")
    )
