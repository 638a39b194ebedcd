"""Gap filling for windows in which a known series has no records.

Each window is first assigned a ``run_end``: the end of the last empty window that follows it, or
its own end if there is none. Each run is shuffled as a single row and only exploded at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    map_keys,
    sequence,
    size,
    struct,
    when,
)

from slicemeter.functions.grid import (
    Seconds,
    WindowGrid,
    saturating_multiply,
    saturating_add,
    seconds,
    window_bounds,
)
from slicemeter.functions.hints import evaluate_once
from slicemeter.functions.names import tag_map
from slicemeter.operators.ordering import Timeline, with_adjacent
from slicemeter.operators.strategies import CONTENT_TYPE, FillStrategy, skip, zero_fill
from slicemeter.schemas import PROCESSOR, SERIES, STATS_TYPE

# Longer runs are split into chunks of this many windows, so multi-year gaps need no large array.
WINDOWS_PER_CHUNK = 4096


def fill_empty_windows(
    windows: DataFrame,
    grid: WindowGrid,
    until: Seconds,
    *,
    strategy: FillStrategy = zero_fill,
    ttl: Seconds | None = None,
    keys: Sequence[str] = SERIES,
    only_empty: bool = False,
) -> DataFrame:
    """Return the non-empty input windows unchanged, plus empty windows filled by ``strategy``.

    Each series is filled from its first window, up to a window end of ``until`` at most. With a
    ``ttl``, filling stops after the first window end at or after the latest record's time plus the
    TTL, and resumes when the series reports again. ``only_empty`` excludes the input windows, which
    avoids shuffling their statistics.
    """
    if only_empty:
        metric_names = map_keys("metrics")
        null_stats = array_repeat(lit(None).cast(STATS_TYPE), size(metric_names))
        windows = windows.withColumn(
            "metrics", map_from_arrays(metric_names, null_stats)
        )
    elif strategy is skip:
        return windows.drop("last_ts")
    last_empty_end = least(
        col("next_end") - grid.slide,
        grid.expiry_tick(col("last_ts"), ttl),
        seconds(until),
    )
    windows_with_next = _with_next_end(windows, keys, grid.slide, ttl)
    runs = windows_with_next.withColumn(
        "run_end", greatest("window_end", last_empty_end)
    )
    if only_empty:
        end = col("window_end")
        runs = runs.filter(col("run_end") - end >= seconds(grid.slide)).withColumns(
            {
                "window_end": saturating_add(end, grid.slide),
                "sample_count": lit(0).cast("bigint"),
            }
        )
    return expand_runs(
        runs, grid, strategy, keys, rebalance=may_exceed_chunk(grid, until, ttl)
    )


def _with_next_end(
    windows: DataFrame, keys: Sequence[str], slide: Seconds, ttl: Seconds | None
) -> DataFrame:
    """Add ``next_end``, the end of the series' next window. It may be null if beyond the TTL.

    Avoids sorting a whole series in one task. A fixed TTL bounds the lookahead, saving a shuffle.
    """
    if not isinstance(ttl, int) or not isinstance(slide, int):
        windows_with_next = with_adjacent(windows, keys, slide, lead, ["window_end"])
        return windows_with_next.withColumn("next_end", col("adjacent.window_end"))
    timeline = Timeline(keys, ahead=max(ttl + slide, 0))
    next_end = lead("window_end").over(timeline.order)
    return timeline.trim(timeline.split(windows).withColumn("next_end", next_end))


def may_exceed_chunk(grid: WindowGrid, until: Seconds, ttl: Seconds | None) -> bool:
    """Return whether a run of empty windows can be longer than one chunk."""
    if any(
        isinstance(setting, Column) for setting in (until, ttl, grid.slide, grid.origin)
    ):
        return True
    return (
        until - grid.origin if ttl is None else ttl
    ) > WINDOWS_PER_CHUNK * grid.slide


def expand_runs(
    runs: DataFrame,
    grid: WindowGrid,
    strategy: FillStrategy,
    keys: Sequence[str] = SERIES,
    *,
    rebalance: bool = False,
) -> DataFrame:
    """Explode each run into one row per window, from its ``window_end`` through its ``run_end``.

    A row with samples becomes the first window of its run. All other windows are empty and are
    passed to the strategy with the row's metric names. ``rebalance`` repartitions the chunks of
    long runs across tasks.
    """
    stride = seconds(saturating_multiply(grid.slide, WINDOWS_PER_CHUNK))
    chunks = runs.withColumnRenamed("window_end", "run_start").withColumn(
        "piece_start", explode(sequence("run_start", "run_end", stride))
    )
    if rebalance:
        chunks = chunks.repartition(*keys, "piece_start")
    chunk_end = least("run_end", saturating_add(col("piece_start"), stride - 1))
    window_ends = explode(sequence("piece_start", chunk_end, seconds(grid.slide)))

    has_data = (col("window_end") == col("run_start")) & (col("sample_count") > 0)
    empty_window = struct(
        tag_map([key for key in keys if key != PROCESSOR]).alias("tags"),
        *window_bounds(grid.size),
        map_keys("metrics").alias("metric_names"),
    )
    content = when(has_data, struct("sample_count", "metrics")).otherwise(
        strategy(when(~has_data, empty_window)).cast(CONTENT_TYPE)
    )
    return (
        chunks.withColumn("window_end", window_ends)
        .withColumn("content", evaluate_once(content))
        .filter(col("content").isNotNull())
        .select(*keys, *window_bounds(grid.size), "content.*")
    )
