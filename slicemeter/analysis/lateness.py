"""Analyze stored records to measure how late and out-of-order arrivals affect windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from slicemeter.functions.grid import WindowGrid, saturating_add, seconds
from slicemeter.functions.statistics import mean_of
from slicemeter.functions.times import arrival_second
from slicemeter.operators.ordering import (
    time_block,
    with_earlier_max,
    with_running_total,
)
from slicemeter.operators.records import reading_count
from slicemeter.operators.windows import (
    PANE,
    assign_panes,
    assign_windows,
    first_open_end,
    explode_panes,
    unpivot_metrics,
)
from slicemeter.schemas import SERIES
from slicemeter.session import materialize

_MICROS_PER_HOUR = 3_600_000_000

# Arrivals are sorted in blocks of at least 2**20 microseconds (about one second).
_MIN_BLOCK_BITS = 20


def count_late_records(
    records: DataFrame, grid: WindowGrid, lateness: int
) -> DataFrame:
    """Count on-time records and readings, late records and dropped records per window.

    A record is dropped (``lost_count``) if it is late for all of its windows.
    """
    open_end = col("open_end")
    count = col("records")
    is_on_time = col("window_end") >= open_end
    # Clamp the first open window end to the pane. This keeps its cardinality low, so map-side
    # aggregation stays effective.
    upper_bound = saturating_add(col("last_end"), 1)
    clamped_end = least(
        greatest(first_open_end(grid, lateness), "first_end"), upper_bound
    )
    panes = (
        assign_panes(records, grid)
        .withColumn("readings", reading_count())
        .groupBy(*SERIES, *PANE, clamped_end.alias("open_end"))
        .agg(F.count("*").alias("records"), F.sum("readings").alias("readings"))
    )
    return (
        explode_panes(panes.withColumn("is_lost", open_end > col("last_end")), grid)
        .groupBy(*SERIES, "window_end")
        .agg(
            F.sum(when(is_on_time, count).otherwise(0)).alias("sample_count"),
            F.sum(when(is_on_time, col("readings")).otherwise(0)).alias(
                "reading_count"
            ),
            F.sum(when(~is_on_time, count).otherwise(0)).alias("late_count"),
            F.sum(when(col("is_lost"), count).otherwise(0)).alias("lost_count"),
        )
    )


def find_dropped_records(
    records: DataFrame, grid: WindowGrid, lateness: int
) -> DataFrame:
    """Return the records that arrived too late for all of their windows."""
    return records.filter(
        first_open_end(grid, lateness) > saturating_add(col("ts"), grid.size)
    )


def compare_lateness(
    records: DataFrame, window_sizes: Sequence[int], grace_periods: Sequence[int]
) -> DataFrame:
    """Count late records and affected windows for each window size, grace period and event."""
    size = col("window_duration_seconds")
    late_count = col("late")
    count = col("records")
    window_end = WindowGrid(size).end_after(col("ts"))
    scenarios = (
        struct(
            seconds(grace_period).alias("lateness_seconds"),
            count_if(col("overdue") >= grace_period).alias("late"),
        )
        for grace_period in grace_periods
    )
    return (
        records.withColumn(
            "window_duration_seconds", explode(array(*map(seconds, window_sizes)))
        )
        .withColumns(
            {"window_end": window_end, "overdue": arrival_second() - window_end}
        )
        .groupBy(*SERIES, size, "window_end")
        .agg(F.count("*").alias("records"), array(*scenarios).alias("trials"))
        .select(size, "event", count, inline("trials"))
        .groupBy(size, "lateness_seconds", "event")
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(late_count).alias("late_records"),
            F.count("*").alias("window_count"),
            count_if(late_count > 0).alias("windows_changed"),
            count_if(late_count == count).alias("windows_lost"),
        )
    )


def compare_live_with_replay(
    records: DataFrame, grid: WindowGrid, lateness: int
) -> DataFrame:
    """Return statistics that differ between a live run and a replay that includes late records."""
    value = col("value")
    is_on_time = arrival_second() < saturating_add(col("window_end"), lateness)
    agg_exprs = {
        f"{mode}_{name}": agg_func(values)
        for mode, values in (("live", when(is_on_time, value)), ("replay", value))
        for name, agg_func in (("count", F.count), ("mean", mean_of), ("max", F.max))
    }
    any_on_time = bool_or("any_live").over(Window.partitionBy(*SERIES, "window_end"))
    diff_type = (
        when(~any_on_time, "window_missed")
        .when(col("live_count") == 0, "metric_missed")
        .otherwise("changed")
    )
    return (
        unpivot_metrics(assign_windows(records, grid))
        .groupBy(*SERIES, "window_end", "metric")
        .agg(
            bool_or(is_on_time).alias("any_live"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select(
            *SERIES, "window_end", "metric", diff_type.alias("difference"), *agg_exprs
        )
        .filter(col("live_count") < col("replay_count"))
    )


def _arrival_block_bits(records: DataFrame) -> int:
    """Return log2 of a block size that spreads one hour of a single series across all cores."""
    micros_per_core = (
        _MICROS_PER_HOUR // records.sparkSession.sparkContext.defaultParallelism
    )
    return max(micros_per_core.bit_length() - 1, _MIN_BLOCK_BITS)


def profile_arrivals(records: DataFrame) -> DataFrame:
    """Compute future-dated and out-of-order record counts and the exact median delay per series.

    To avoid sorting a whole series in one task, out-of-order records are detected within blocks of
    arrival time, and the median is computed from a histogram of delays with one-second buckets.
    """
    ts = col("ts")
    count = col("count")
    delay = col("delay")
    with_delay = records.withColumn("delay", arrival_second() - ts)
    arrival = unix_micros("arrived_at").alias("arrival")
    arrivals = with_delay.filter(delay >= 0).select(*SERIES, arrival, ts)
    out_of_order_stats = (
        with_earlier_max(
            arrivals, SERIES, "arrival", "ts", _arrival_block_bits(records)
        )
        .filter(col("earlier_max") > ts)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("out_of_order"),
            F.max(col("earlier_max") - ts).alias("setback"),
        )
    )

    # Bucket all future-dated records under a delay of -1.
    histogram = with_delay.groupBy(
        *SERIES, greatest(delay, seconds(-1)).alias("delay")
    ).count()
    valid_count = when(delay >= 0, count).otherwise(0)
    reaches_median = (delay >= 0) & (2 * col("running_total") >= col("total"))
    delay_stats = (
        materialize(histogram, "delays")
        .transform(
            with_running_total, SERIES, "delay", valid_count, time_block(delay, 1)
        )
        .groupBy(*SERIES)
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(count - valid_count).alias("future_records"),
            F.min(when(reaches_median, delay)).alias("median_delay"),
        )
    )
    return delay_stats.join(out_of_order_stats, list(SERIES), "left").select(
        *SERIES,
        "record_count",
        "future_records",
        coalesce("out_of_order", lit(0)).alias("out_of_order"),
        coalesce("setback", lit(0)).alias("max_setback"),
        "median_delay",
    )
