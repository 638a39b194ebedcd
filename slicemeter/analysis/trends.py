"""Time-series analysis of window means.

All functions take the output of ``metric_stats``: one row per series, window and metric, regardless
of how many records a series sends.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from slicemeter.functions.grid import WindowGrid, saturating_add, seconds
from slicemeter.functions.hints import hash_prefixed_keys
from slicemeter.operators.ordering import Timeline
from slicemeter.schemas import SERIES
from slicemeter.session import materialize

# Means whose range is within this tolerance are treated as constant.
FLAT_RANGE_TOLERANCE = 1e-6

_SERIES_METRIC_KEYS = (*SERIES, "metric")

# Weights decay by at most this many orders of magnitude per block; doubles underflow at 1e-324.
_DECADES_PER_BLOCK = 110
_DOUBLE_UNDERFLOW_DECADES = 324

_DAILY_GRID = WindowGrid(86400)


def interpolate_gaps(stats: DataFrame, step: int, max_gap: int) -> DataFrame:
    """Forward-fill and linearly interpolate the windows between means up to ``max_gap`` apart."""
    timeline = Timeline(_SERIES_METRIC_KEYS, ahead=max_gap)
    start = col("known_end")
    mean = col("metric_mean")
    lead_columns = {"next_end": "window_end", "next_mean": "metric_mean"}
    gap = col("next_end") - start
    missing_ends = sequence(
        saturating_add(start, step), col("next_end") - step, seconds(step)
    )
    linear = mean + (col("next_mean") - mean) * (col("window_end") - start) / gap
    return (
        timeline.split(stats)
        .withColumns(
            {
                name: lead(source).over(timeline.order)
                for name, source in lead_columns.items()
            }
        )
        .transform(timeline.trim)
        .withColumnRenamed("window_end", "known_end")
        .filter((gap > step) & (gap <= max_gap))
        .withColumn("window_end", explode(missing_ends))
        .select(
            *SERIES,
            "window_end",
            "metric",
            mean.alias("carried_mean"),
            linear.alias("linear_mean"),
        )
    )


def smooth_means(stats: DataFrame, step: int, retention: float) -> DataFrame:
    """Add ``smoothed_mean``, an exponentially weighted moving average (EWMA) of the window means.

    ``retention`` is the decay factor per ``step``. The recurrence is unrolled into a weighted sum
    in which each mean appears once, with a weight that decays with age. Time is split into blocks
    short enough that the weights do not underflow a double. Each row adds the running sum within
    its block to the totals of all earlier blocks whose weight has not yet underflowed to zero.
    """
    if not 0 < retention < 1:
        raise ValueError(
            f"the retention must lie between 0 and 1, but it is {retention}"
        )
    decades_per_step = -math.log10(retention)
    block_steps = max(1, int(_DECADES_PER_BLOCK / decades_per_step))
    lookback_blocks = math.ceil(
        _DOUBLE_UNDERFLOW_DECADES / (block_steps * decades_per_step)
    )
    block_length = seconds(block_steps * step)

    def decay(age: Column) -> Column:
        return F.pow(retention, age / step)

    end = col("window_end")
    offset = pmod("window_end", block_length)
    timeline = Timeline(
        _SERIES_METRIC_KEYS, back=(lookback_blocks + 1) * block_steps * step
    )
    gap = end - lag(end).over(timeline.order.orderBy("block", end))
    prior_weight = coalesce(decay(gap), lit(0.0))
    running_sum = F.sum("term").over(
        Window.partitionBy(*_SERIES_METRIC_KEYS, "stretch", "block").orderBy(end)
    )
    block_window = timeline.order.orderBy("block")
    prior_blocks_sum = sum(
        coalesce(F.sum("term").over(block_window.rangeBetween(-n, -n)), lit(0.0))
        * decay(offset + (n - 1) * block_length)
        for n in range(1, lookback_blocks + 1)
    )
    return (
        timeline.split(stats)
        .withColumn("block", call_function("div", end, block_length))
        .withColumn(
            "term",
            (1 - prior_weight) * col("metric_mean") * decay(block_length - offset),
        )
        .withColumn(
            "smoothed_mean",
            running_sum / decay(block_length - offset) + prior_blocks_sum,
        )
        .transform(timeline.trim)
        .select(*stats.columns, "smoothed_mean")
    )


def score_deviations(stats: DataFrame, lookback: int, min_windows: int) -> DataFrame:
    """Compute each mean's rolling z-score against the means in the preceding ``lookback`` seconds.

    Windows are omitted if their baseline is constant or has fewer than ``min_windows`` windows.
    """
    timeline = Timeline(_SERIES_METRIC_KEYS, back=lookback)
    mean = col("metric_mean")
    window_spec = timeline.order.rangeBetween(-lookback, -1)
    baseline = {
        "baseline_windows": count(mean).over(window_spec),
        "baseline_mean": avg(mean).over(window_spec),
        "baseline_std": stddev_samp(mean).over(window_spec),
    }
    z_score = try_divide(mean - col("baseline_mean"), "baseline_std")
    return (
        timeline.split(stats)
        .withColumns(
            baseline
            | {"span": F.max(mean).over(window_spec) - F.min(mean).over(window_spec)}
        )
        .transform(timeline.trim)
        .filter(
            (col("baseline_windows") >= min_windows)
            & (col("span") > FLAT_RANGE_TOLERANCE)
        )
        .select(
            *SERIES, "window_end", "metric", mean, *baseline, z_score.alias("score")
        )
    )


def correlate_metrics(stats: DataFrame, min_windows: int) -> DataFrame:
    """Compute pairwise Pearson correlations between the metrics of each series.

    A pair must share at least ``min_windows`` windows, so metrics with fewer windows are filtered
    out first. The means are then repartitioned by series and day, so products are summed map-side
    and each pair is shuffled once per day rather than once per window. The correlation is null if
    either metric is constant.
    """
    window_means = materialize(
        stats.select(*_SERIES_METRIC_KEYS, "window_end", "metric_mean"), "means"
    )
    eligible_keys = (
        window_means.groupBy(*_SERIES_METRIC_KEYS)
        .count()
        .filter(col("count") >= min_windows)
    )
    # Materialize this side too: Spark's skew join optimization only applies to plain inputs.
    eligible_means = window_means.join(
        materialize(eligible_keys, "tracks"), list(_SERIES_METRIC_KEYS), "semi"
    )
    means = col("means")
    a = col("a.metric_mean")
    b = col("b.metric_mean")
    both_vary = (F.max(a) - F.min(a) > FLAT_RANGE_TOLERANCE) & (
        F.max(b) - F.min(b) > FLAT_RANGE_TOLERANCE
    )
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        eligible_means.withColumn("day", _DAILY_GRID.floor(col("window_end")))
        .repartition(*SERIES, "day")
        .groupBy(*hash_prefixed_keys(*SERIES, "day", "window_end"))
        .agg(sort_array(collect_list(struct("metric", "metric_mean"))).alias("means"))
        .select(*SERIES, means, posexplode(means).alias("index", "a"))
        .withColumn("b", explode(F.slice(means, col("index") + 2, size(means))))
        .groupBy(
            *SERIES,
            col("a.metric").alias("metric_a"),
            col("b.metric").alias("metric_b"),
        )
        .agg(
            count("*").alias("window_count"),
            when(both_vary, pearson).alias("correlation"),
        )
        .filter(col("window_count") >= min_windows)
    )
