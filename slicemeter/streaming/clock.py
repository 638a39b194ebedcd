"""Arrival-time watermarking for closing windows.

Sender timestamps cannot be trusted to drive a watermark: a clock that runs months ahead would close
every window of every series. The watermark therefore uses ``arrived_at``, while windows are still
assigned by the sender's ``ts``. Each window gets an arrival-time deadline, and Spark emits it and
evicts its state when the watermark reaches that deadline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest

from slicemeter.functions.grid import Seconds, WindowGrid, saturating_add, seconds
from slicemeter.functions.times import MAX_TIMESTAMP_SECONDS, seconds_to_timestamp
from slicemeter.operators.records import valid_records
from slicemeter.operators.windows import assign_windows, closed_until

_WATERMARK_DELAY_KEY = "spark.watermarkDelayMs"


def with_arrival_watermark(
    stream: DataFrame, disorder: int = 0, time_col: str = "arrived_at"
) -> DataFrame:
    """Add a watermark on ``time_col`` that both valid and invalid rows advance.

    ``disorder`` is the number of seconds by which the source may deliver rows out of arrival
    order, e.g. across topic partitions; windows are delayed by the same amount. The observed row
    count appears in the query progress and prevents filter pushdown below the watermark.
    """
    return stream.withWatermark(time_col, f"{disorder} seconds").observe(
        "arrivals", count("*").alias("rows")
    )


def get_watermarked_valid_records(stream: DataFrame, disorder: int = 0) -> DataFrame:
    """Return a stream's valid records, letting invalid rows still advance the arrival watermark."""
    return valid_records(with_arrival_watermark(stream, disorder))


def with_event_time_column(
    stream: DataFrame, name: str, epoch_seconds: Column
) -> DataFrame:
    """Add a TIMESTAMP column that stateful operators compare with the stream's watermark.

    Spark identifies event-time columns by the metadata that ``withWatermark`` sets.
    """
    candidates = (
        field.metadata
        for field in stream.schema
        if _WATERMARK_DELAY_KEY in field.metadata
    )
    if (watermark_metadata := next(candidates, None)) is None:
        raise ValueError("the stream has no watermark")
    return stream.select(
        "*",
        seconds_to_timestamp(epoch_seconds).alias(name, metadata=watermark_metadata),
    )


def is_deadline_out_of_range(lateness: int) -> Column:
    """Return whether all of a record's windows close after the maximum timestamp (year 9999).

    This happens when a sender uses epoch milliseconds, in which case every record opens a window.
    """
    return saturating_add(col("ts"), lateness) >= MAX_TIMESTAMP_SECONDS


def is_late(grid: WindowGrid, lateness: int) -> Column:
    """Return whether a record arrived after its earliest window had closed."""
    first_end = grid.end_after(greatest("ts", seconds(grid.origin)))
    return (first_end <= saturating_add(col("ts"), grid.size)) & (
        first_end <= closed_until(lateness)
    )


def assign_open_windows(
    records: DataFrame, grid: WindowGrid, lateness: Seconds
) -> DataFrame:
    """Return one row per record and window still open on arrival, with a ``closes_at`` deadline.

    Lateness is determined from the row alone, so results don't depend on micro-batch boundaries.
    """
    windowed = assign_windows(records, grid, lateness=lateness)
    return with_event_time_column(
        windowed, "closes_at", saturating_add(col("window_end"), lateness)
    )
