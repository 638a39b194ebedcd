"""Ingestion diagnostics for records that are missing from the published windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from slicemeter.config import ProcessorConfig
from slicemeter.functions.grid import saturating_add
from slicemeter.functions.times import arrival_hour, arrival_second
from slicemeter.operators.decode import ACCEPTED, EMPTY_ARRAY, explode_elements
from slicemeter.operators.windows import first_open_end

# A clock is unset if it reads below the threshold, and fast if it leads by more than the tolerance.
_UNSET_CLOCK_THRESHOLD_SECONDS = 365 * 86400
_CLOCK_SKEW_TOLERANCE_SECONDS = 1


def count_ingestion_outcomes(
    messages: DataFrame, config: ProcessorConfig, now: int
) -> DataFrame:
    """Count elements by arrival hour and by their outcome in a live processor as of ``now``.

    Each element has exactly one outcome, reported in ``fate``: a rejection reason, 'before_start',
    'late' (for all of its windows), 'published' (in at least one window) or 'pending'.
    """
    grid = config.grid
    ts = col("ts")
    parse_outcome = col("outcome")
    earliest_end = grid.origin + grid.slide
    last_end = grid.floor(saturating_add(ts, grid.size))
    first_end = greatest(
        grid.end_after(ts), first_open_end(grid, config.lateness), lit(earliest_end)
    )
    ingestion_outcome = (
        when(parse_outcome != ACCEPTED, parse_outcome)
        .when(grid.end_after(ts).isNull(), "pending")
        .when(last_end < earliest_end, "before_start")
        .when(last_end < first_end, "late")
        .when(saturating_add(first_end, config.lateness) <= now, "published")
        .otherwise("pending")
    )
    return (
        explode_elements(messages, with_metrics=False)
        .filter(parse_outcome != EMPTY_ARRAY)
        .groupBy(arrival_hour(), ingestion_outcome.alias("fate"))
        .agg(count("*").alias("element_count"))
    )


def find_clock_faults(raw_records: DataFrame) -> DataFrame:
    """Find devices whose raw timestamps are missing, unset, in milliseconds or in the future.

    ``max_lead`` is the maximum number of seconds a fast clock was ahead of the receiver's clock.
    """
    ts = col("ts")
    arrival = arrival_second()
    fault = col("fault")
    checks = {
        "missing_times": ts.isNull() | (ts < 0),
        "unset_times": ts < _UNSET_CLOCK_THRESHOLD_SECONDS,
        "millisecond_times": F.abs(ts / 1000 - arrival)
        < _UNSET_CLOCK_THRESHOLD_SECONDS,
        "fast_times": ts - arrival > _CLOCK_SKEW_TOLERANCE_SECONDS,
    }
    return (
        raw_records.withColumn(
            "fault", coalesce(*(when(cond, name) for name, cond in checks.items()))
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("record_count"),
            *(count_if(fault == name).alias(name) for name in checks),
            F.max(when(fault == "fast_times", ts - arrival)).alias("max_lead"),
        )
        .filter(greatest(*checks) > 0)
    )
