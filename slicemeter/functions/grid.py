"""Window boundary arithmetic. All times are integer epoch seconds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    try_add,
    try_multiply,
    when,
)

# A setting is a scalar, or a column when it varies by row.
Seconds = int | Column

# The maximum BIGINT, a common sentinel for "never".
NEVER = 2**63 - 1


def seconds(value: Seconds | None) -> Column:
    """Convert a setting to a BIGINT column, clamping integers to +/- ``NEVER``; null if unset."""
    return lit(_clamp_to_bigint(value) if isinstance(value, int) else value).cast(
        "bigint"
    )


def saturating_add(time: Column, duration: Seconds | None) -> Column:
    """Add ``duration`` to ``time`` (must be >= -1), returning ``NEVER`` on BIGINT overflow."""
    if isinstance(duration, int):
        max_safe_time = NEVER - max(_clamp_to_bigint(duration), 0)
    else:
        max_safe_time = NEVER - greatest(seconds(duration), seconds(0))
    # The optimizer merges nested additions, so a plain ``+`` would make a nested ``try_add`` fail.
    return when(time > max_safe_time, NEVER).otherwise(try_add(time, seconds(duration)))


def saturating_multiply(duration: Seconds, factor: int) -> Seconds:
    """Multiply a positive duration by ``factor``, capping the result at ``NEVER``."""
    if isinstance(duration, int):
        return _clamp_to_bigint(duration * factor)
    return coalesce(try_multiply(duration, lit(factor)), lit(NEVER))


def _clamp_to_bigint(number: int) -> int:
    return min(max(number, -NEVER), NEVER)


@dataclass(frozen=True)
class WindowGrid:
    """A grid of windows ``[end - size, end)`` ending at ``origin + k * slide`` for integer k >= 1.

    The slide defaults to the size (tumbling windows) and need not divide it evenly. Times are
    BIGINT rather than TIMESTAMP, so a value sent in microseconds is assigned to a far-future
    window instead of overflowing.
    """

    size: Seconds = 60
    slide: Seconds | None = None
    origin: Seconds = 0

    def __post_init__(self) -> None:
        if self.slide is None:
            object.__setattr__(self, "slide", self.size)
        if self._is_uniform and not 0 < self.slide <= self.size:
            raise ValueError(
                f"the slide must lie in (0, {self.size}], but it is {self.slide}"
            )

    @property
    def _is_uniform(self) -> bool:
        return not isinstance(self.size, Column) and not isinstance(self.slide, Column)

    @property
    def is_tumbling(self) -> bool:
        """Whether every record is guaranteed to fall in at most one window."""
        return self.slide is self.size or (self._is_uniform and self.size == self.slide)

    def floor(self, time: Column) -> Column:
        """Return the last grid point at or before ``time``."""
        return time - pmod(time - self.origin, seconds(self.slide))

    def end_after(self, time: Column) -> Column:
        """Return the first grid point strictly after ``time``, or null on BIGINT overflow."""
        return try_add(self.floor(time), seconds(self.slide))

    def expiry_tick(self, time: Column, ttl: Seconds | None) -> Column:
        """Return the first grid point >= ``time + ttl``, or null if the series never expires."""
        last_unexpired = saturating_add(time - 1, ttl)
        return self.end_after(when(last_unexpired < 0, -1).otherwise(last_unexpired))


def window_bounds(size: Seconds) -> list[Column]:
    """Return the start, end and duration columns for the window ending at ``window_end``.

    A negative start is clamped to zero, but the duration is always the full window size.
    """
    end = col("window_end")
    return [
        greatest(end - size, seconds(0)).alias("window_start"),
        end,
        seconds(size).alias("window_duration_seconds"),
    ]
