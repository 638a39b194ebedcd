"""Aggregate windows that end at caller-supplied ticks, which need not align with a grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    stack,
    when,
)

from slicemeter.config import DEFAULT_SIZE
from slicemeter.functions.grid import WindowGrid, saturating_add, seconds
from slicemeter.functions.hints import evaluate_once
from slicemeter.operators.ordering import with_earlier_max
from slicemeter.operators.windows import merge_panes, summarize
from slicemeter.schemas import SERIES
from slicemeter.session import materialize

_CALL_BLOCK_BITS = 16

# Records are joined to windows on time buckets; a window spans at most about this many buckets.
_BUCKETS_PER_WINDOW = 256


def validate_ticks(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Flag each tick as ``accepted`` if it advances the watermark.

    A processor's watermark begins at its start time, or 0, and its ticks are applied in ``tick_id``
    order. Also adds ``watermark_before`` and the processor's window ``size``.
    """
    ticks_with_max = with_earlier_max(
        ticks, ["processor_id"], "tick_id", "tick_ts", _CALL_BLOCK_BITS
    )
    watermark = greatest("earlier_max", coalesce("start_time", seconds(0)))
    return ticks_with_max.join(settings, "processor_id", "left").select(
        *ticks.columns,
        watermark.alias("watermark_before"),
        coalesce(col("tick_ts") > watermark, lit(False)).alias("accepted"),
        coalesce("window_duration", seconds(DEFAULT_SIZE)).alias("size"),
    )


def aggregate_at_ticks(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return nested, non-empty windows ``[tick_ts - size, tick_ts)`` per processor, tick and series.

    The range join runs as equi-joins on time buckets at least as wide as the smallest window.
    Window boundaries split each bucket into panes, and records are pre-aggregated per pane before
    joining to windows, so each reading is processed once regardless of overlap. The scan is limited
    to the windows' time range, and records in buckets that no window overlaps are not aggregated.
    """
    ts = col("ts")
    end = col("window_end")
    pane_start = col("pane_start")
    start = greatest(end - col("size"), seconds(0))
    windows = ticks.filter((col("size") > 0) & (col("tick_ts") > 0)).select(
        "processor_id", "size", col("tick_ts").alias("window_end")
    )
    windows = materialize(windows, "ticks")
    limits = windows.agg(F.min("size"), F.max("size"), F.min(start), F.max(end)).first()
    min_size, max_size, min_start, max_end = (
        1 if limit is None else limit for limit in limits
    )
    buckets = WindowGrid(max(min_size, max_size // _BUCKETS_PER_WINDOW))

    bucket_starts = sequence(
        buckets.floor(start), buckets.floor(end - 1), seconds(buckets.size)
    )
    bucketed_windows = windows.withColumn("bucket", explode(bucket_starts))
    pane_boundaries = (
        bucketed_windows.withColumn("cut", explode(array(start, end)))
        .withColumn("cut", when(buckets.floor(col("cut")) == col("bucket"), col("cut")))
        .groupBy("bucket")
        .agg(collect_set("cut").alias("cuts"))
    )
    latest_boundary = array_max(F.filter("cuts", lambda boundary: boundary <= ts))
    pane_records = (
        records.filter((ts >= min_start) & (ts < max_end))
        .withColumn("bucket", buckets.floor(ts))
        .join(pane_boundaries, "bucket")
        .withColumn("pane_start", evaluate_once(greatest("bucket", latest_boundary)))
    )
    panes = summarize(pane_records, [*SERIES, "pane_start"]).withColumns(
        {"first_end": pane_start + 1, "last_end": saturating_add(pane_start, max_size)}
    )

    def to_windows(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("bucket", buckets.floor(pane_start))
            .join(bucketed_windows, "bucket")
            .filter((pane_start >= start) & (pane_start < end))
        )

    overlap = _max_overlap(bucketed_windows, start, end)
    return merge_panes(
        panes, to_windows, max_size, labels=["processor_id"], overlap=overlap
    )


def _max_overlap(bucketed_windows: DataFrame, start: Column, end: Column) -> int:
    """Return the maximum number of concurrent windows, given one row per window and ``bucket``."""
    bounds = stack(lit(2), start, lit(1), end, lit(-1)).alias("time", "step")
    depth = (
        F.sum("step").over(Window.partitionBy("bucket").orderBy("time")).alias("depth")
    )
    return (
        bucketed_windows.select("bucket", bounds)
        .select(depth)
        .agg(F.max("depth"))
        .first()[0]
        or 0
    )
