"""Compute and merge metric statistics: mean, min, max, standard deviation and count."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    map_filter,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from slicemeter.schemas import STAT_COLUMNS, STAT_MEMBERS, STATS_TYPE

# Scale factor for the sums behind means. A power of two loses no precision, and this one prevents
# overflow even for the maximum double, which some producers send as a sentinel for "unknown".
_SUM_SCALE = 2.0**64

# Squares overflow above about 1e154, so larger standard deviations are computed at this scale.
_OVERFLOW_SCALE = 2.0**700


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def finite_metrics(metrics: Column) -> Column:
    """Filter a record's metric map to entries with finite values."""
    return map_filter(metrics, lambda _name, value: is_finite(value))


def stats_struct(*values: Column | float | None) -> Column:
    """Build a metric's statistics struct from its mean, min, max, standard deviation and count."""
    fields = (
        lit(value).alias(name) for value, name in zip(values, STAT_MEMBERS, strict=True)
    )
    return struct(*fields).cast(STATS_TYPE)


def pack_stats() -> Column:
    """Pack the flat statistics columns into a struct."""
    return stats_struct(*map(col, STAT_COLUMNS))


def unpack_stats(stats: Column) -> list[Column]:
    """Flatten a statistics struct into separate columns."""
    return _as_stat_columns(*(stats[field] for field in STAT_MEMBERS))


def mean_of(value: Column) -> Column:
    """Return a mean aggregate that is exact when all values are equal."""
    return _clamp_mean(value, avg(value / _SUM_SCALE) * _SUM_SCALE)


def std_of(value: Column, *, population: bool = False) -> Column:
    """Return a sample or population stddev aggregate; exactly 0 for one value or equal values."""
    stddev_fn = stddev_pop if population else stddev_samp
    std = _overflow_safe_std(lambda scale: stddev_fn(value * scale))
    return when(F.min(value) == F.max(value), 0.0).otherwise(std)


def stats_aggregates(value: Column) -> list[Column]:
    """Return aggregates for the mean, min, max, standard deviation and count."""
    agg_fns = (mean_of, F.min, F.max, std_of, F.count)
    return _as_stat_columns(*(agg_fn(value) for agg_fn in agg_fns))


def pooled_stats() -> list[Column]:
    """Return aggregates that merge rows of flat statistics into overall statistics.

    The between-group sum of squares for k groups, ``sum(n * (mean - pooled mean)^2)``, equals
    ``k * (cov(n * mean, mean) - pooled mean * cov(n, mean))``. Spark computes covariances from
    centred values and merges them map-side, so this takes one pass, distributes a large group
    across tasks and stays accurate for counters near 1e12, where a naive sum of squares suffers
    catastrophic cancellation.
    """
    mean, minimum, maximum, std, count = map(col, STAT_COLUMNS)
    total = F.sum(count)
    weighted_mean = try_divide(F.sum(mean / _SUM_SCALE * count), total) * _SUM_SCALE
    pooled_mean = _clamp_mean(mean, weighted_mean)
    count_covariance = covar_pop(count, mean / _SUM_SCALE)

    def compute_scaled_std(scale: float) -> Column:
        scaled_mean = mean * scale
        scaled_std = std * scale
        correction = pooled_mean * scale * (count_covariance * (scale * _SUM_SCALE))
        ss_per_group = covar_pop(count * scaled_mean, scaled_mean) - correction
        is_positive = (ss_per_group > 0) | ~is_finite(ss_per_group)
        ss_between = when(
            (F.min(mean) < F.max(mean)) & is_positive,
            F.count(mean) * F.abs(ss_per_group),
        )
        return _sample_std(
            F.sum((count - 1) * scaled_std * scaled_std) + ss_between.otherwise(0.0),
            total,
        )

    pooled_std = _overflow_safe_std(compute_scaled_std)
    return _as_stat_columns(
        pooled_mean, F.min(minimum), F.max(maximum), pooled_std, total
    )


def merge_stats(left: Column, right: Column) -> Column:
    """Merge two statistics structs, ignoring a side that is null or has a zero count."""
    total = left["count"] + right["count"]
    half_delta = right["mean"] / 2 - left["mean"] / 2
    right_weight = right["count"] / total

    def compute_scaled_std(scale: float) -> Column:
        terms = (
            (left["count"] - 1, left["std"]),
            (right["count"] - 1, right["std"]),
            (4 * right_weight * left["count"], half_delta),
        )
        return _sample_std(
            sum(weight * (value * scale) ** 2 for weight, value in terms), total
        )

    pooled = stats_struct(
        2 * (left["mean"] / 2 + right_weight * half_delta),
        least(left["min"], right["min"]),
        greatest(left["max"], right["max"]),
        _overflow_safe_std(compute_scaled_std),
        total,
    )
    return (
        when((left["count"] > 0) & (right["count"] > 0), pooled)
        .when(right["count"] > 0, right)
        .otherwise(coalesce(left, right))
    )


def _overflow_safe_std(std_fn: Callable[[float], Column]) -> Column:
    """Compute a standard deviation, falling back to scaled-down values on overflow.

    ``std_fn(scale)`` must return the standard deviation of the values multiplied by ``scale``.
    """
    std = std_fn(1.0)
    return when(is_finite(std), std).otherwise(
        std_fn(1 / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    )


def _sample_std(sum_of_squares: Column, count: Column) -> Column:
    return when(count > 1, sqrt(sum_of_squares / (count - 1))).otherwise(0.0)


def _clamp_mean(value: Column, mean: Column) -> Column:
    return least(greatest(mean, F.min(value)), F.max(value))


def _as_stat_columns(*values: Column) -> list[Column]:
    return [value.alias(name) for value, name in zip(values, STAT_COLUMNS, strict=True)]
