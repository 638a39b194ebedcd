"""Processor configuration, validated before any data is read."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from slicemeter.functions.grid import Seconds, WindowGrid, seconds
from slicemeter.operators.strategies import (
    CONTENT_TYPE,
    NAMED_STRATEGIES,
    FillStrategy,
    skip,
)
from slicemeter.policy.verdicts import Policy
from slicemeter.schemas import PROCESSOR, SERIES

# Default window size and allowed lateness, in seconds.
DEFAULT_SIZE = 60
DEFAULT_LATENESS = 10


class SettingError(ValueError):
    """Raised for an invalid configuration. ``status`` identifies the invalid setting."""

    def __init__(self, status: str, message: str) -> None:
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class ProcessorConfig:
    """Windowing and output settings for one processor. All durations are integer seconds.

    Attributes:
        size: Window duration.
        slide: Interval between window ends, in (0, size]. Defaults to ``size``.
        lateness: Allowed lateness, i.e. how long a window stays open after its end.
        strategy: Empty-window fill strategy: 'SKIP', 'ZERO_FILL' (case-insensitive) or a callable.
        ttl: Idle time after which a series is no longer gap-filled. If unset, it never expires.
        start_time: Origin of the window grid in epoch seconds. Defaults to the Unix epoch.
        policy: Policy evaluated on each window before publishing. Disabled if unset.
    """

    size: int = DEFAULT_SIZE
    slide: int | None = None
    lateness: int = DEFAULT_LATENESS
    strategy: str | FillStrategy = "SKIP"
    ttl: int | None = None
    start_time: int | None = None
    policy: Policy | None = None

    def __post_init__(self) -> None:
        start = self.start_time
        if start is not None and (type(start) is not int or start <= 0):
            raise SettingError(
                "bad_start_time", f"start time {start!r} is no positive integer"
            )
        if self.slide is None:
            object.__setattr__(self, "slide", self.size)
        for name in ("size", "slide", "lateness", "ttl"):
            value = getattr(self, name)
            if type(value) is not int and not (name == "ttl" and value is None):
                raise SettingError(
                    f"bad_{name}", f"{name} {value!r} is no whole number of seconds"
                )
        try:
            WindowGrid(self.size, self.slide)
        except ValueError as error:
            raise SettingError("bad_slide", str(error)) from error
        if not callable(self.strategy):
            strategy = NAMED_STRATEGIES.get(str(self.strategy).upper())
            if strategy is None:
                raise SettingError(
                    "bad_strategy", f"strategy {self.strategy!r} is unknown"
                )
            object.__setattr__(self, "strategy", strategy)

    @property
    def grid(self) -> WindowGrid:
        """The window grid for this processor."""
        return WindowGrid(self.size, self.slide, self.start_time or 0)

    @property
    def fills(self) -> bool:
        """Whether empty windows can produce output."""
        return self.strategy is not skip


class ProcessorGroup:
    """A group of processors that share a single pass over the records.

    Each record is replicated per ``processor``, the index of a configuration in the list. Settings
    resolve to scalars when they are the same for all processors and to columns otherwise, so the
    standard operators can handle every processor in one query plan.
    """

    KEYS = (PROCESSOR, *SERIES)

    def __init__(self, configs: Sequence[ProcessorConfig]) -> None:
        if not configs:
            raise ValueError("at least one processor is needed")
        self.configs = tuple(configs)

    def fan_out(self, records: DataFrame) -> DataFrame:
        """Return one row per record and processor."""
        if len(self.configs) == 1:
            return records.withColumn(PROCESSOR, lit(0))
        return records.withColumn(
            PROCESSOR, explode(lit(list(range(len(self.configs)))))
        )

    def setting(
        self, getter: Callable[[ProcessorConfig], int | None]
    ) -> Seconds | None:
        """Return the setting selected by ``getter`` for each row's processor."""
        values = [getter(config) for config in self.configs]
        if len(set(values)) == 1:
            return values[0]
        return array(*map(seconds, values))[col(PROCESSOR)]

    @property
    def grid(self) -> WindowGrid:
        """The window grid for each row's processor."""
        all_tumbling = all(config.grid.is_tumbling for config in self.configs)
        return WindowGrid(
            self.setting(lambda config: config.size),
            None if all_tumbling else self.setting(lambda config: config.slide),
            self.setting(lambda config: config.grid.origin),
        )

    @property
    def lateness(self) -> Seconds:
        """The allowed lateness for each row's processor."""
        return self.setting(lambda config: config.lateness)

    @property
    def fills(self) -> bool:
        """Whether any processor publishes empty windows."""
        return any(config.fills for config in self.configs)

    def strategy(self, window: Column) -> Column:
        """Apply the corresponding processor's fill strategy to an empty window."""
        branches = []
        for strategy in dict.fromkeys(config.strategy for config in self.configs):
            indices = [
                i
                for i, config in enumerate(self.configs)
                if config.strategy is strategy
            ]
            applies = col(PROCESSOR).isin(indices)
            branches.append(
                when(applies, strategy(when(applies, window)).cast(CONTENT_TYPE))
            )
        return coalesce(*branches)
