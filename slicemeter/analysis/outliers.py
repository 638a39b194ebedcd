"""Robust statistics using iterative sigma clipping: outliers are removed until convergence.

Every group stays distributed across the cluster. Readings of groups that contain outliers are
staged once, with a numeric surrogate key replacing the group keys. Each pass joins them to the
current group bounds and aggregates their statistics map-side. Groups that have converged are
excluded from later passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, monotonically_increasing_id

from slicemeter.functions.statistics import stats_aggregates
from slicemeter.schemas import STAT_COLUMNS
from slicemeter.session import defaults, materialize, staged

# When there are too many groups to broadcast, prefer a shuffled hash join as long as each
# partition's hash table stays small. A sort-merge join would have to sort all the readings.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


@dataclass(frozen=True)
class SigmaClippingConfig:
    """Sigma clipping settings.

    Each pass drops readings more than ``deviations`` standard deviations from the mean, for up to
    ``max_passes`` passes.
    """

    deviations: float
    max_passes: int

    def __post_init__(self) -> None:
        if self.deviations < 1:
            raise ValueError("a limit below one deviation could discard every reading")


def clip_outliers(
    df: DataFrame, keys: Sequence[str], config: SigmaClippingConfig
) -> DataFrame:
    """Compute sigma-clipped ``value`` statistics per group, with outlier and pass counts.

    Keys must not be null. The retained readings are exactly those between their minimum and
    maximum, so a group's statistics are its entire state and convergence can be checked without
    another pass over the data.
    """
    keys = list(keys)
    mean, min_value, max_value, std, count = map(col, STAT_COLUMNS)
    lower = greatest(min_value, mean - config.deviations * std).alias("lower")
    upper = least(max_value, mean + config.deviations * std).alias("upper")
    has_outliers = (std > 0) & ((lower > min_value) | (upper < max_value))
    agg_exprs = stats_aggregates(col("value"))
    pass_count = (F.max("rounds") + 1).alias("rounds")

    raw_stats = df.groupBy(*keys).agg(*agg_exprs, lit(0).alias("rounds"))
    groups = materialize(
        raw_stats.withColumn("group", monotonically_increasing_id()), "clipping"
    )
    with_group_id = df.join(groups.filter(has_outliers).select(*keys, "group"), keys)
    current_stats = groups.drop(*keys)
    converged_stats = []
    with (
        defaults(df.sparkSession, _SHUFFLED_HASH_JOIN_CONF),
        staged(with_group_id.select("group", "value")) as readings,
    ):
        for _ in range(config.max_passes):
            bounds = current_stats.filter(has_outliers).select(
                "group", "rounds", lower, upper
            )
            if bounds.isEmpty():
                break
            converged_stats.append(current_stats.filter(~has_outliers))
            inliers = readings.join(bounds, "group").filter(
                "value BETWEEN lower AND upper"
            )
            current_stats = materialize(
                inliers.groupBy("group").agg(*agg_exprs, pass_count), "clipping"
            )
    return (
        reduce(DataFrame.unionByName, converged_stats, current_stats)
        .join(groups.select(*keys, "group", count.alias("total")), "group")
        .select(
            *keys,
            "rounds",
            (col("total") - count).alias("clipped_count"),
            *STAT_COLUMNS,
        )
    )
