"""Series lifecycle analysis: activity, gaps, expiry and reactivation.

Records are aggregated to one row per series and tick, then sorted within time blocks, so no task
holds an entire series. The time to live (TTL) must be positive. This guarantees that a series stays
alive until the end of a record's own window, so a lifetime never splits within a window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    sequence,
)

from slicemeter.functions.grid import Seconds, WindowGrid, seconds
from slicemeter.functions.names import join_sorted_names
from slicemeter.operators.ordering import (
    Timeline,
    time_block,
    with_adjacent,
    with_running_total,
)
from slicemeter.operators.windows import assign_windows, aggregate_metric_names
from slicemeter.schemas import SERIES
from slicemeter.session import materialize


def _validate_ttls(*ttls: int) -> None:
    if not ttls or min(ttls) <= 0:
        raise ValueError(
            f"times to live must be given and positive, but they are {list(ttls)}"
        )


def _get_active_windows(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the non-empty windows of each series with their first and last record timestamps."""
    return (
        assign_windows(records, grid)
        .groupBy(*SERIES, "window_end")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("records"),
        )
    )


def _adjacent_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
    """Build columns for the previous window's last timestamp and the next window's end."""
    return {
        "previous_ts": lag("last_ts").over(window_spec),
        "next_end": lead("window_end").over(window_spec),
    }


def _is_lifetime_start(ticks: WindowGrid, ttl: Seconds) -> Column:
    previous_ts = col("previous_ts")
    return previous_ts.isNull() | (
        col("first_ts") >= ticks.expiry_tick(previous_ts, ttl)
    )


def _last_tracked_tick(ticks: WindowGrid, ttl: Seconds) -> Column:
    """Return the last tick at which this window is the latest one of a still-tracked series."""
    return least(ticks.expiry_tick(col("last_ts"), ttl), col("next_end") - ticks.slide)


def _ticks_between(start: Column, end: Column, ticks: WindowGrid) -> Column:
    return call_function("div", end - start, seconds(ticks.slide))


def find_silent_gaps(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Find gaps between non-empty windows, with the metrics last reported before each gap."""
    start, end = col("window_end"), col("gap_end")
    return (
        with_adjacent(
            aggregate_metric_names(records, grid),
            SERIES,
            grid.slide,
            lead,
            ["window_end"],
        )
        .withColumn("gap_end", col("adjacent.window_end") - grid.slide)
        .filter(end > start)
        .select(
            *SERIES,
            start.alias("gap_start"),
            end,
            _ticks_between(start, end, grid).alias("empty_windows"),
            "last_ts",
            join_sorted_names(col("metric_names")).alias("last_fields"),
        )
    )


def split_lives(records: DataFrame, ticks: WindowGrid, ttl: int) -> DataFrame:
    """Sessionize each series, returning one row per lifetime.

    A lifetime ends at the first tick after ``ttl`` seconds of inactivity. It cannot split within a
    TTL-sized window, so records are pre-aggregated to one row per such window.
    """
    _validate_ttls(ttl)
    ttl_windows = _get_active_windows(records, WindowGrid(ttl, origin=ticks.origin))
    with_start_flags = (
        with_adjacent(ttl_windows, SERIES, ttl, lag, ["last_ts"])
        .withColumn("previous_ts", col("adjacent.last_ts"))
        .select(
            *ttl_windows.columns,
            _is_lifetime_start(ticks, ttl).cast("int").alias("births"),
        )
    )
    block = time_block(col("window_end"), ttl)
    return (
        materialize(with_start_flags, "spans")
        .transform(with_running_total, SERIES, "window_end", col("births"), block)
        .groupBy(*SERIES, col("running_total").alias("life_number"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("records").alias("record_count"),
        )
        .withColumn("expiry_tick", ticks.expiry_tick(col("last_ts"), ttl))
    )


def count_tracked_series(records: DataFrame, ticks: WindowGrid, ttl: int) -> DataFrame:
    """Count the tracked, reporting, new and expiring series at each tick."""
    _validate_ttls(ttl)
    tick, overlap = col("tick"), ttl + ticks.slide
    timeline = Timeline(SERIES, back=overlap, ahead=overlap)
    is_reporting = tick == col("window_end")
    tracked_ticks = sequence(
        "window_end", _last_tracked_tick(ticks, ttl), seconds(ticks.slide)
    )
    return (
        timeline.split(_get_active_windows(records, ticks))
        .withColumns(_adjacent_window_columns(timeline.order))
        .transform(timeline.trim)
        .withColumn("tick", explode(tracked_ticks))
        .groupBy(tick)
        .agg(
            count("*").alias("tracked"),
            count_if(is_reporting).alias("reporting"),
            count_if(is_reporting & _is_lifetime_start(ticks, ttl)).alias("started"),
            count_if(tick == ticks.expiry_tick(col("last_ts"), ttl)).alias("expiring"),
        )
    )


def compare_ttls(
    records: DataFrame, ticks: WindowGrid, ttls: Sequence[int]
) -> DataFrame:
    """Count the filled windows and series reactivations that each TTL would produce, per event.

    Filled windows are counted by subtraction, so a long TTL costs no more than a short one.
    """
    _validate_ttls(*ttls)
    ttl = col("ttl_seconds")
    next_ts = col("adjacent.first_ts")
    filled_count = _ticks_between(
        col("window_end"), _last_tracked_tick(ticks, ttl), ticks
    )
    return (
        _get_active_windows(records, ticks)
        .transform(with_adjacent, SERIES, ticks.slide, lead, ["window_end", "first_ts"])
        .withColumn("next_end", col("adjacent.window_end"))
        .withColumn("ttl_seconds", explode(array(*map(seconds, ttls))))
        .groupBy(ttl, "event")
        .agg(
            count_if(next_ts.isNull()).alias("series_count"),
            count_if(next_ts >= ticks.expiry_tick(col("last_ts"), ttl)).alias(
                "revivals"
            ),
            count("*").alias("data_windows"),
            F.sum(filled_count).alias("filled_windows"),
        )
    )
