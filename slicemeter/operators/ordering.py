"""Skew-resistant window functions for groups that may be too large to sort in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    sequence,
    shiftright,
    struct,
    when,
)

from slicemeter.functions.grid import (
    Seconds,
    WindowGrid,
    saturating_multiply,
    saturating_add,
    seconds,
)

# Segment length as a multiple of its overlap margins, so about 3% of the rows are replicated.
_MARGINS_PER_SEGMENT = 32

# When lookback or lookahead is unbounded, a key's windows are sorted in blocks of this many slides.
WINDOWS_PER_BLOCK = 16384


@dataclass(frozen=True)
class Timeline:
    """Per-key window ordering with a bounded lookback (``back``) and lookahead (``ahead``).

    ``split`` partitions each key's history into time segments, replicating rows within range of a
    segment boundary. Window functions over ``order`` then see every row they need, while no task
    holds more than one segment of a key at a time. ``trim`` removes the replicated rows.
    """

    keys: Sequence[str]
    back: int = 0
    ahead: int = 0

    @property
    def order(self) -> WindowSpec:
        """The window spec partitioned by key and segment, ordered by ``window_end``."""
        return Window.partitionBy(*self.keys, "stretch").orderBy("window_end")

    def split(self, windows: DataFrame) -> DataFrame:
        """Replicate each row to every segment that needs it, identified by ``stretch``."""
        end = col("window_end")
        segment_grid = self._stretches
        first_segment = segment_grid.floor(
            greatest(end - seconds(self.ahead), seconds(0))
        )
        last_segment = segment_grid.floor(saturating_add(end, self.back))
        segment_starts = sequence(
            first_segment, last_segment, seconds(segment_grid.size)
        )
        return windows.withColumn("stretch", explode(segment_starts))

    def trim(self, windows: DataFrame) -> DataFrame:
        """Drop the replicas, keeping each row only in the segment containing its ``window_end``."""
        return windows.filter(
            self._stretches.floor(col("window_end")) == col("stretch")
        )

    @property
    def _stretches(self) -> WindowGrid:
        return WindowGrid(
            saturating_multiply(max(self.back + self.ahead, 1), _MARGINS_PER_SEGMENT)
        )


def time_block(time: Column, slide: Seconds) -> Column:
    """Return the start of the block of ``WINDOWS_PER_BLOCK`` slides that contains ``time``."""
    return WindowGrid(saturating_multiply(slide, WINDOWS_PER_BLOCK)).floor(time)


def with_adjacent(
    windows: DataFrame,
    keys: Sequence[str],
    slide: Seconds,
    direction: Callable[[Column], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add an ``adjacent`` struct with ``columns`` from the key's nearest window, at any distance.

    ``direction`` is ``F.lead`` for the next window or ``F.lag`` for the previous one. Neighbors are
    first resolved within each time block. Only each block's first and last rows are then sorted
    across the whole key, which avoids skew when a sender's faulty clock opens a window per record.
    """
    end = col("window_end")
    block_spec = Window.partitionBy(*keys, "block").orderBy("window_end")
    adjacent = direction(struct(*columns)).over(block_spec)
    is_interior = (
        lag(end).over(block_spec).isNotNull() & lead(end).over(block_spec).isNotNull()
    )
    return (
        windows.withColumn("block", time_block(end, slide))
        .withColumns({"adjacent": adjacent, "block": when(is_interior, col("block"))})
        .withColumn("adjacent", coalesce("adjacent", adjacent))
        .drop("block")
    )


def with_earlier_max(
    rows: DataFrame, keys: Sequence[str], order: str, value: str, block_bits: int
) -> DataFrame:
    """Add ``earlier_max``: the group's maximum ``value`` at a strictly lower ``order``, or null.

    ``order`` must be a BIGINT column and the keys must not be null. Each group is split into blocks
    of ``2 ** block_bits`` consecutive positions that are sorted independently. Only one maximum
    per block is sorted across the whole group.
    """
    block_keys = [*keys, "block"]
    blocks = rows.withColumn("block", shiftright(order, block_bits))
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_blocks_spec = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding_frame)
    )
    prior_rows_spec = (
        Window.partitionBy(*block_keys).orderBy(order).rangeBetween(*preceding_frame)
    )
    prefix_maxima = (
        blocks.groupBy(*block_keys)
        .agg(F.max(value).alias("block_max"))
        .select(
            *block_keys, F.max("block_max").over(prior_blocks_spec).alias("carried")
        )
    )
    return (
        blocks.withColumn("local_max", F.max(value).over(prior_rows_spec))
        .join(prefix_maxima, block_keys)
        .select(*rows.columns, greatest("local_max", "carried").alias("earlier_max"))
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: str, value: Column, block: Column
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group as ``running_total``, plus the group ``total``.

    Each group is split into blocks, which must be consistent with ``order``. Only one sum per block
    is sorted across the whole group. The rows are read twice, and the keys must not be null.
    """
    block_keys = [*keys, "block"]
    running_spec = Window.partitionBy(*keys).orderBy("block")
    total_spec = running_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = rows.withColumn("block", block)
    value_sum = F.sum(value)
    block_offsets = blocks.groupBy(*block_keys).agg(
        (F.sum(value_sum).over(running_spec) - value_sum).alias("carried"),
        F.sum(value_sum).over(total_spec).alias("total"),
    )
    running_total = col("carried") + value_sum.over(
        Window.partitionBy(*block_keys).orderBy(order)
    )
    return blocks.join(block_offsets, block_keys).select(
        *rows.columns, running_total.alias("running_total"), "total"
    )
