"""Expiry notices for inactive series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_interval,
    session_window,
    unix_seconds,
)

from slicemeter.functions.grid import WindowGrid
from slicemeter.functions.times import arrival_second
from slicemeter.schemas import SERIES
from slicemeter.streaming.clock import with_event_time_column


def build_series_expiry_notices(
    records: DataFrame, tick_grid: WindowGrid, ttl: int
) -> DataFrame:
    """Emit a notice at the first tick by which a series has been inactive for ``ttl`` seconds.

    ``records`` must be watermarked. Each active period of a series is a session window, which
    every record extends to its own expiry tick. Spark emits the session and evicts its state when
    the watermark reaches that tick.
    """
    if ttl <= 0 or tick_grid.slide < 2:
        raise ValueError(
            "expiries need a positive TTL and ticks at least two seconds apart"
        )
    arrival = col("arrival")
    # Starting one second past the tick lets each task merge a series' arrivals before the shuffle,
    # and keeps an arrival exactly at an expiry tick from joining the session that ends there.
    session_start = tick_grid.floor(arrival) + 1
    gap = make_interval(secs=tick_grid.expiry_tick(arrival, ttl) - session_start)
    return (
        with_event_time_column(
            records.withColumn("arrival", arrival_second()), "seen_at", session_start
        )
        .select(*SERIES, "arrival", "seen_at")
        .groupBy(*SERIES, session_window("seen_at", gap))
        .agg(F.max(arrival).alias("last_arrival"), count("*").alias("record_count"))
        .select(
            *SERIES,
            unix_seconds("session_window.end").alias("expiry_tick"),
            "last_arrival",
            "record_count",
        )
    )
