"""Aggregate metric statistics per series and window.

Records are pre-aggregated to one row per series, window and metric before the first shuffle, so
high-volume series do not cause skew. These rows are the *flat* form of a window. They contain
``metric``, the five statistics, ``last_ts`` and ``records``. Each record is counted under its first
map entry, so summing ``records`` gives a window's sample count without a second pass. Null or
non-finite entries, and records without entries, are grouped in a row whose ``metric`` is null.

The *nested* form has one row per window, with a map from metric name to statistics.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from slicemeter.functions.grid import (
    Seconds,
    WindowGrid,
    saturating_multiply,
    saturating_add,
    seconds,
    window_bounds,
)
from slicemeter.functions.hints import hash_prefixed_keys
from slicemeter.functions.statistics import (
    is_finite,
    mean_of,
    pack_stats,
    pooled_stats,
    stats_aggregates,
    unpack_stats,
)
from slicemeter.functions.times import arrival_second
from slicemeter.operators.records import metric_value, explode_readings
from slicemeter.schemas import SERIES
from slicemeter.sources.sizes import repartition_by_size

# A pane groups records in the same range of windows, keyed by the first and last window end.
PANE = ("first_end", "last_end")

# Panes are merged in time blocks that are this many window sizes long.
_SIZES_PER_BLOCK = 32

# Stored input bytes per pane-merge task. The resulting windows need up to 100x that in memory.
_STORED_BYTES_PER_MERGE_TASK = 4 << 20

# The task size above assumes about this many windows per pane. Task count scales per full multiple.
_WINDOWS_PER_PANE = 8


def closed_until(lateness: Seconds, arrival: Column | None = None) -> Column:
    """Return the time through which windows had closed when a record arrived, or at ``arrival``."""
    return saturating_add(arrival_second() if arrival is None else arrival, -lateness)


def first_open_end(grid: WindowGrid, lateness: Seconds) -> Column:
    """Return the end of the earliest window that was still open when a record arrived."""
    return grid.end_after(closed_until(lateness))


def assign_panes(
    records: DataFrame,
    grid: WindowGrid,
    *,
    lateness: Seconds | None = None,
    until: Seconds | None = None,
    arrival: Column | None = None,
) -> DataFrame:
    """Add each record's first and last window end, dropping records that belong to no window.

    With ``lateness``, a record belongs only to windows whose end plus that grace period is after
    its arrival. With ``until``, it belongs only to windows that end at or before that time. Window
    ends never exceed the maximum BIGINT. ``arrival``, in epoch seconds, overrides ``arrived_at``;
    a null arrival means the record was on time.
    """
    ts = col("ts")
    lateness_bounds = [] if lateness is None else [closed_until(lateness, arrival)]
    first_end = grid.end_after(greatest(ts, seconds(grid.origin), *lateness_bounds))
    last_end = grid.floor(least(saturating_add(ts, grid.size), seconds(until)))
    # The filters on ts are implied by the final filter, but can be pushed down to the file scan.
    records = records.filter(ts >= grid.origin - (grid.size - grid.slide))
    if until is not None:
        records = records.filter(ts < seconds(until))
    panes = records.withColumns({"first_end": first_end, "last_end": last_end})
    return panes.filter(col("first_end") <= col("last_end"))


def explode_panes(panes: DataFrame, grid: WindowGrid) -> DataFrame:
    """Explode each row into one row per ``window_end`` of its pane."""
    if grid.is_tumbling:
        return panes.withColumn("window_end", col("first_end")).drop(*PANE)
    window_ends = sequence(*PANE, seconds(grid.slide))
    return panes.withColumn("window_end", explode(window_ends)).drop(*PANE)


def assign_windows(
    records: DataFrame,
    grid: WindowGrid,
    *,
    lateness: Seconds | None = None,
    until: Seconds | None = None,
) -> DataFrame:
    """Assign records to windows, returning one row per record and ``window_end``."""
    return explode_panes(
        assign_panes(records, grid, lateness=lateness, until=until), grid
    )


def unpivot_metrics(records: DataFrame) -> DataFrame:
    """Unpivot metrics into ``metric`` and ``value`` rows, flagging each record's ``first`` row.

    Every record yields at least one row. ``metric`` and ``value`` are null on rows without a
    finite value.
    """
    is_valid = is_finite(col("entry_value"))
    entries = posexplode_outer("metrics").alias(
        "entry_index", "entry_name", "entry_value"
    )
    return records.select("*", entries).select(
        *(name for name in records.columns if name != "metrics"),
        when(is_valid, col("entry_name")).alias("metric"),
        when(is_valid, col("entry_value")).alias("value"),
        (coalesce("entry_index", lit(0)) == 0).alias("first"),
    )


def summarize(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate records into flat statistics, grouped by ``keys`` and metric."""
    return (
        unpivot_metrics(records.select(*dict.fromkeys((*keys, "ts", "metrics"))))
        .groupBy(*keys, "metric")
        .agg(
            count_if("first").alias("records"),
            F.max("ts").alias("last_ts"),
            *stats_aggregates(col("value")),
        )
    )


def _metric_entry() -> Column:
    return when(col("metric").isNotNull(), struct("metric", pack_stats()))


def _collect_sorted_map(entry: Column) -> Column:
    return map_from_entries(sort_array(collect_list(entry)))


def metric_map() -> Column:
    """Return an aggregate that collects a window's flat rows into a metrics map, sorted by name."""
    return _collect_sorted_map(_metric_entry())


def nest_windows(
    flat: DataFrame,
    size: Seconds,
    keys: Sequence[str] = SERIES,
    *,
    gathered: bool = False,
) -> DataFrame:
    """Aggregate flat rows into one row per window, with its bounds, sample count and ``last_ts``.

    A window's metrics are spread across partitions, so map-side aggregation would cost a sort and
    merge very few rows. Rows are shuffled first, unless ``gathered`` marks them as co-located.
    """
    window_keys = hash_prefixed_keys(*keys, "window_end")
    entries = flat.select(
        *window_keys, "records", "last_ts", _metric_entry().alias("entry")
    )
    return (
        (entries if gathered else entries.repartition("key_hash"))
        .groupBy("key_hash", *keys, "window_end")
        .agg(
            F.sum("records").alias("sample_count"),
            _collect_sorted_map(col("entry")).alias("metrics"),
            F.max("last_ts").alias("last_ts"),
        )
        .select(*keys, *window_bounds(size), "sample_count", "metrics", "last_ts")
    )


def merge_panes(
    panes: DataFrame,
    to_windows: Callable[[DataFrame], DataFrame],
    max_size: Seconds,
    keys: Sequence[str] = SERIES,
    labels: Sequence[str] = (),
    overlap: int = 1,
    processors: int = 1,
) -> DataFrame:
    """Merge flat pane statistics into nested windows, equivalent to aggregating the raw readings.

    ``to_windows`` replicates each pane with the ``window_end``, ``size`` and ``labels`` of every
    window that contains it; no window may exceed ``max_size``. Panes are first repartitioned by
    series and time block, so they are replicated, merged and nested without another shuffle.
    To bound task size, the task count scales with the input size and with ``overlap``, the maximum
    number of windows per pane. It also scales with the number of ``processors``, since each has
    its own windows, however little they overlap.
    """
    task_bytes = math.ceil(
        _STORED_BYTES_PER_MERGE_TASK / max(overlap // _WINDOWS_PER_PANE, processors)
    )
    blocks = WindowGrid(saturating_multiply(max_size, _SIZES_PER_BLOCK))
    block_starts = sequence(
        *(blocks.floor(col(end)) for end in PANE), seconds(blocks.size)
    )
    # Spark loses track of a partitioning that includes a constant key, e.g. a single processor's ID.
    partitioned_panes = (
        panes.withColumn("block", explode(block_starts))
        .withColumn("block_hash", xxhash64(*keys, "block"))
        .transform(repartition_by_size, "block_hash", task_bytes)
    )
    window_keys = [*labels, *keys, "block_hash", "size"]
    flat = (
        to_windows(partitioned_panes)
        .filter(blocks.floor(col("window_end")) == col("block"))
        .groupBy(*window_keys, "window_end", "metric")
        .agg(
            F.sum("records").alias("records"),
            F.max("last_ts").alias("last_ts"),
            *pooled_stats(),
        )
    )
    return nest_windows(flat, col("size"), window_keys, gathered=True).drop(
        "block_hash", "size"
    )


def flatten_windows(windows: DataFrame) -> DataFrame:
    """Flatten to one row per window and metric; a window without metrics keeps one row of nulls."""
    passthrough_columns = [
        name for name in windows.columns if name not in ("metrics", "last_ts")
    ]
    entries = windows.select(
        *passthrough_columns, explode_outer("metrics").alias("metric", "stats")
    )
    return entries.select(*passthrough_columns, "metric", *unpack_stats(col("stats")))


def aggregate_windows(
    records: DataFrame,
    grid: WindowGrid,
    *,
    lateness: Seconds | None = None,
    until: Seconds | None = None,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Aggregate records into nested, non-empty windows. See ``assign_panes`` for the options.

    Sliding windows are merged from panes, so each reading is processed once regardless of overlap.
    """
    panes = assign_panes(records, grid, lateness=lateness, until=until)
    if grid.is_tumbling:
        flat = summarize(explode_panes(panes, grid), [*keys, "window_end"])
        return nest_windows(flat, grid.size, keys)

    def to_windows(df: DataFrame) -> DataFrame:
        return explode_panes(df, grid).withColumn("size", seconds(grid.size))

    return merge_panes(summarize(panes, [*keys, *PANE]), to_windows, grid.size, keys)


def aggregate_resolutions(
    records: DataFrame, sizes: Sequence[int], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Aggregate records into nested tumbling windows of several sizes in a single pass."""
    base_grid = WindowGrid(math.gcd(*sizes))

    def get_window_end(size: Seconds) -> Column:
        return WindowGrid(size).end_after(col("first_end") - 1)

    def to_windows(df: DataFrame) -> DataFrame:
        panes_by_size = df.withColumn("size", explode(array(*map(seconds, set(sizes)))))
        return panes_by_size.withColumn("window_end", get_window_end(col("size")))

    panes = summarize(assign_panes(records, base_grid), [*keys, "first_end"])
    last_end = array_max(array(*map(get_window_end, sizes)))
    return merge_panes(
        panes.withColumn("last_end", last_end), to_windows, max(sizes), keys
    )


def metric_stats(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Compute the five statistics per series, window and metric, without window sample counts."""
    windowed = explode_readings(assign_windows(records, grid))
    return windowed.groupBy(*SERIES, "window_end", "metric").agg(
        *stats_aggregates(col("value"))
    )


def window_means(
    records: DataFrame, grid: WindowGrid, metrics: Sequence[str]
) -> DataFrame:
    """Return each non-empty window with its sample count and one mean column per metric."""
    means = (mean_of(metric_value(metric)).alias(metric) for metric in metrics)
    windows = assign_windows(records, grid).groupBy(*SERIES, "window_end")
    return windows.agg(count("*").alias("sample_count"), *means)


def count_samples(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the bounds and sample count of each non-empty window, without reading any metrics."""
    panes = assign_panes(records, grid)
    if grid.is_tumbling:
        partial_counts = panes.withColumn("count", lit(1))
    else:
        partial_counts = panes.groupBy(*SERIES, *PANE).count()
    return (
        explode_panes(partial_counts, grid)
        .groupBy(*SERIES, "window_end")
        .agg(F.sum("count").alias("sample_count"))
        .select(*SERIES, *window_bounds(grid.size), "sample_count")
    )


def aggregate_metric_names(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return each non-empty window with its ``metric_names`` instead of their statistics."""
    return (
        summarize(assign_windows(records, grid), [*SERIES, "window_end"])
        .groupBy(*hash_prefixed_keys(*SERIES, "window_end"))
        .agg(
            F.sum("records").alias("sample_count"),
            collect_list("metric").alias("metric_names"),
            F.max("last_ts").alias("last_ts"),
        )
        .select(
            *SERIES,
            *window_bounds(grid.size),
            "sample_count",
            "metric_names",
            "last_ts",
        )
    )


def last_window_end(records: DataFrame, grid: WindowGrid) -> int:
    """Return the end of the latest non-empty window, or the grid origin if there are no records."""
    return (
        records.agg(grid.floor(saturating_add(F.max("ts"), grid.size))).first()[0]
        or grid.origin
    )
