"""Aggregate windows for multiple processors from shared panes.

Records of a series share a pane if no processor has a window boundary between them and they missed
the same deadlines. Panes are replicated per processor only after the last shuffle, so at most one
row per reading is shuffled, regardless of the number of processors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, try_add, when

from slicemeter.config import ProcessorGroup
from slicemeter.functions.grid import WindowGrid, saturating_add, seconds
from slicemeter.operators.windows import (
    assign_panes,
    closed_until,
    merge_panes,
    explode_panes,
    summarize,
)
from slicemeter.schemas import PROCESSOR, SERIES


def aggregate_fleet(
    records: DataFrame, processors: ProcessorGroup, now: int, *, count_late: bool
) -> DataFrame:
    """Return each processor's nested, non-empty windows that are closed at epoch second ``now``."""
    ts = col("ts")
    last_ts = col("last_ts")
    configs = processors.configs
    start_ts = min(
        config.grid.origin - (config.size - config.slide) for config in configs
    )
    end_ts = now - min(config.lateness for config in configs)
    max_size = max(config.size for config in configs)

    missed_deadline = seconds(None) if count_late else _last_missed_deadline(processors)
    pane_records = records.filter(
        (ts >= seconds(start_ts)) & (ts < seconds(end_ts))
    ).withColumns({"pane_start": _pane_start(processors), "missed": missed_deadline})
    # All timestamps in a pane fall in the same windows, so last_ts can represent the whole pane.
    panes = summarize(pane_records, [*SERIES, "pane_start", "missed"]).withColumns(
        {
            "first_end": saturating_add(last_ts, 1),
            "last_end": saturating_add(last_ts, max_size),
        }
    )

    def to_windows(df: DataFrame) -> DataFrame:
        assigned = assign_panes(
            processors.fan_out(df.withColumn("ts", last_ts)),
            processors.grid,
            lateness=processors.lateness,
            until=processors.setting(lambda config: now - config.lateness),
            arrival=col("missed"),
        )
        return explode_panes(assigned, processors.grid).withColumn(
            "size", seconds(processors.grid.size)
        )

    overlap = sum(math.ceil(config.size / config.slide) for config in configs)
    return merge_panes(
        panes,
        to_windows,
        max_size,
        labels=[PROCESSOR],
        overlap=overlap,
        processors=len(configs),
    )


def _pane_start(processors: ProcessorGroup) -> Column:
    """Return the latest start or end of any window at or before a record's timestamp."""
    boundary_grids = dict.fromkeys(
        WindowGrid(config.slide, origin=(config.grid.origin - offset) % config.slide)
        for config in processors.configs
        for offset in (0, config.size)
    )
    return _latest([grid.floor(col("ts")) for grid in boundary_grids])


def _last_missed_deadline(processors: ProcessorGroup) -> Column:
    """Return the latest deadline a record missed among windows ending after its ``ts``, or null."""
    schedules = dict.fromkeys(
        (WindowGrid(config.slide, origin=config.grid.origin), config.lateness)
        for config in processors.configs
    )
    deadlines = []
    for grid, lateness in schedules:
        lower_bound = greatest("ts", seconds(grid.origin))
        closed_end = grid.floor(greatest(lower_bound, closed_until(lateness)))
        deadlines.append(
            when(closed_end > lower_bound, try_add(closed_end, seconds(lateness)))
        )
    return _latest(deadlines)


def _latest(times: list[Column]) -> Column:
    return greatest(*times) if len(times) > 1 else times[0]
