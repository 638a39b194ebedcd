"""Quantiles, distinct counts and heavy hitters, computed from summaries that merge map-side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
)

from slicemeter.functions.grid import WindowGrid, seconds
from slicemeter.functions.hints import hash_prefixed_keys
from slicemeter.functions.times import arrival_hour, arrival_second
from slicemeter.operators.records import explode_readings
from slicemeter.operators.windows import assign_windows
from slicemeter.schemas import SERIES, SLICE

# Sentinel ``window_end`` for rows aggregated over all time.
ALL_TIME = 0

# Each HyperLogLog sketch has 2**14 registers, giving a standard error of about 0.8%.
_HLL_BITS = 14


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.groupBy(*hash_prefixed_keys(*keys))
        .agg(count("*").alias("count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates", "key_hash")
    )


def estimate_window_percentiles(
    records: DataFrame,
    grid: WindowGrid,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles per series, window and metric, one column per entry in ``quantiles``."""
    readings = explode_readings(assign_windows(records, grid))
    keys = [*SERIES, "window_end", "metric"]
    estimates = _approx_quantiles(readings, keys, col("value"), quantiles, rank_error)
    return estimates.withColumnRenamed("count", "metric_count")


def estimate_arrival_delays(
    records: DataFrame, quantiles: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Estimate quantiles of the seconds from event time to arrival, per event and arrival hour."""
    fractional_second = pmod(unix_micros("arrived_at"), lit(1_000_000)) / 1_000_000
    delay = arrival_second() - col("ts") + fractional_second
    with_hour = records.withColumn("arrival_hour", arrival_hour())
    estimates = _approx_quantiles(
        with_hour, ["event", "arrival_hour"], delay, quantiles, rank_error
    )
    return estimates.withColumnRenamed("count", "record_count")


def estimate_distinct_devices(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Estimate distinct devices per slice, for each tumbling window and over all time.

    The all-time estimate unions the per-window sketches, so the records are scanned only once.
    """
    return (
        assign_windows(records, grid)
        .groupBy(*hash_prefixed_keys(*SLICE, "window_end"))
        .agg(
            count("*").alias("count"),
            hll_sketch_agg("device_id", _HLL_BITS).alias("sketch"),
        )
        .withColumn("period", explode(array("window_end", seconds(ALL_TIME))))
        .groupBy(*SLICE, col("period").alias("window_end"))
        .agg(
            F.sum("count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("device_estimate"),
        )
    )


def find_heavy_hitters(records: DataFrame, min_percent: int) -> DataFrame:
    """Find series that account for at least ``min_percent`` of the records in an arrival hour.

    Counts merge map-side just like a sketch, so exact counts are used. Hourly totals are joined
    back because a window function would send all series for an hour to a single task.
    """
    counts = records.groupBy(arrival_hour(), *SERIES).agg(
        count("*").alias("record_estimate")
    )
    totals = counts.groupBy("arrival_hour").agg(
        F.sum("record_estimate").alias("hour_records")
    )
    return (
        counts.join(totals, "arrival_hour")
        .filter(col("record_estimate") * 100 >= col("hour_records") * min_percent)
        .select("arrival_hour", *SERIES, "hour_records", "record_estimate")
    )
