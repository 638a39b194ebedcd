"""Window summaries, rollups, rankings and pivots for operators and downstream models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from slicemeter.functions.grid import WindowGrid
from slicemeter.functions.names import join_sorted_names, series_label
from slicemeter.functions.statistics import mean_of, pooled_stats, std_of
from slicemeter.operators.records import metric_value
from slicemeter.operators.windows import assign_windows
from slicemeter.schemas import SERIES, SLICE

# Means that are equal when rounded to this many decimal places rank as a tie.
_RANK_DECIMALS = 6


def summarize_windows(window_metrics: DataFrame) -> DataFrame:
    """Return one row per window with its bounds, series label, sample count and metric names."""
    return window_metrics.select(
        *SERIES,
        "window_start",
        "window_end",
        series_label(),
        "sample_count",
        join_sorted_names(col("metric_names")).alias("metric_names"),
    )


def roll_up(stats: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Roll up per-series statistics to each named level, grouping by that level's slice tags."""
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(when(lit(tag in level_tags), col(tag)).alias(tag) for tag in SLICE),
        )
        for level, level_tags in levels.items()
    ]
    value_columns = (name for name in stats.columns if name not in SERIES)
    return (
        stats.select(inline(array(*grouping_sets)), *value_columns)
        .groupBy("level", *SLICE, "window_end", "metric")
        .agg(count("*").alias("series_count"), *pooled_stats())
    )


def rank_series(stats: DataFrame, metrics: Sequence[str], top_n: int) -> DataFrame:
    """Return the ``top_n`` series by mean for each window and metric, breaking ties by tags.

    Each task emits only its local ``top_n`` rows per window and metric.
    """
    mean_desc = F.round("metric_mean", _RANK_DECIMALS).desc()
    rank_window = Window.partitionBy("window_end", "metric").orderBy(mean_desc, *SERIES)
    return (
        stats.filter(col("metric").isin(*metrics))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )


def pivot_metrics(
    records: DataFrame, grid: WindowGrid, event: str, metrics: Sequence[str]
) -> DataFrame:
    """Pivot an event's metrics to one row per slice and window, with a data-independent schema.

    Each metric gets columns for its mean, population standard deviation (divisor N) and count.
    """
    agg_funcs = {
        "mean": mean_of,
        "pstd": partial(std_of, population=True),
        "count": count,
    }
    agg_exprs = [
        agg_func(metric_value(metric)).alias(f"{metric}_{suffix}")
        for metric in metrics
        for suffix, agg_func in agg_funcs.items()
    ]
    return (
        assign_windows(records.filter(col("event") == event), grid)
        .groupBy(*SLICE, "window_end")
        .agg(count("*").alias("sample_count"), *agg_exprs)
    )
