"""Streaming gap filling: emit empty windows as the watermark passes them.

An aggregation emits nothing for a window without records, so a stateful operator runs after it and
tracks each series' latest window and next deadline. It receives closed windows rather than raw
records, and emits consecutive empty windows as a single run of any length.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, map_keys, max_by, struct

from slicemeter.config import ProcessorGroup
from slicemeter.functions.grid import NEVER, seconds
from slicemeter.schemas import STAT_COLUMNS
from slicemeter.streaming.buckets import (
    BucketProcessor,
    StateByKey,
    group_by_bucket,
    iter_python_rows,
)

_OUTPUT_COLUMNS = (
    *ProcessorGroup.KEYS,
    "window_end",
    "run_end",
    "metric",
    "records",
    "last_ts",
    *STAT_COLUMNS,
)


def with_empty_window_runs(
    window_stats: DataFrame,
    processors: ProcessorGroup,
    num_buckets: int,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add runs of empty windows, from ``window_end`` through ``run_end``, to closed-window stats.

    A run has one zero-record row for each metric name in the preceding window. ``initial_state``
    comes from ``get_initial_fill_state`` and lists the series to continue filling on first start.
    """
    output = window_stats.withColumn("run_end", col("window_end")).select(
        *_OUTPUT_COLUMNS
    )
    # Spark does not prune the columns sent to Python, and converts each of them row by row.
    closed_windows = output.drop("run_end").withColumn(
        "fill_until", _fill_until(processors)
    )
    grouped_state = (
        None
        if initial_state is None
        else group_by_bucket(initial_state, ProcessorGroup.KEYS, num_buckets)
    )
    return group_by_bucket(
        closed_windows, ProcessorGroup.KEYS, num_buckets
    ).transformWithStateInPandas(
        _GapFillProcessor(processors),
        output.schema.toNullable(),
        outputMode="append",
        timeMode="EventTime",
        initialState=grouped_state,
    )


def get_initial_fill_state(
    windows: DataFrame, processors: ProcessorGroup, published_until: Column
) -> DataFrame:
    """Return the per-series state that a stream needs to resume gap filling after a batch run."""
    latest = struct(map_keys("metrics").alias("names"), "last_ts")
    return (
        windows.groupBy(*ProcessorGroup.KEYS)
        .agg(max_by(latest, "window_end").alias("latest"))
        .select(*ProcessorGroup.KEYS, "latest.*")
        .select(
            *ProcessorGroup.KEYS,
            processors.grid.floor(published_until).alias("published"),
            _fill_until(processors).alias("fill_until"),
            "names",
        )
    )


def _fill_until(processors: ProcessorGroup) -> Column:
    expiry = processors.grid.expiry_tick(
        col("last_ts"), processors.setting(lambda config: config.ttl)
    )
    fill_limit = processors.setting(lambda config: NEVER if config.fills else 0)
    return least(expiry, seconds(fill_limit))


class _SeriesFillState(NamedTuple):
    """Per-series state: the last published window end, its metric names and the fill limit."""

    published: int
    names: list[str]
    fill_until: int
    slide: int
    lateness: int

    @property
    def deadline(self) -> int:
        return self.published + self.slide + self.lateness


class _GapFillProcessor(BucketProcessor):
    """Passes closed windows through and emits runs of empty windows between and after them."""

    def __init__(self, processors: ProcessorGroup) -> None:
        super().__init__(_SeriesFillState)
        self._settings = [
            (config.slide, config.lateness) for config in processors.configs
        ]

    def _track(
        self,
        series_key: tuple,
        published: int,
        metric_names: list[str],
        fill_until: int,
    ) -> _SeriesFillState:
        processor_index, *_tags = series_key
        return _SeriesFillState(
            published, metric_names, fill_until, *self._settings[processor_index]
        )

    def handleInitialState(self, key, initialState, timerValues) -> None:
        states = self.recall()
        series_keys = iter_python_rows(initialState, *ProcessorGroup.KEYS)
        state_values = iter_python_rows(
            initialState, "published", "names", "fill_until"
        )
        for series_key, (published, metric_names, fill_until) in zip(
            series_keys, state_values
        ):
            states[series_key] = self._track(
                series_key, published, list(metric_names), fill_until
            )
        self.keep(states)

    def advance(
        self, states: StateByKey, batches: Iterator[pd.DataFrame], watermark: int
    ) -> Iterator[pd.DataFrame]:
        fill_limits, metric_names = {}, defaultdict(list)
        for pdf in batches:
            window_keys = iter_python_rows(pdf, "window_end", *ProcessorGroup.KEYS)
            for key, (metric, fill_until) in zip(
                window_keys, iter_python_rows(pdf, "metric", "fill_until")
            ):
                # fill_until depends on each metric's latest record, so it varies within a window.
                fill_limits[key] = max(fill_limits.get(key, fill_until), fill_until)
                if isinstance(metric, str):
                    metric_names[key].append(metric)
            yield pdf.assign(run_end=pdf["window_end"])[list(_OUTPUT_COLUMNS)]

        runs = []
        for key in sorted(fill_limits):
            window_end, series_key = key[0], key[1:]
            if series_key in states:
                runs += _fill_through(states, series_key, window_end - 1)
            states[series_key] = self._track(
                series_key, window_end, metric_names[key], fill_limits[key]
            )
        for series_key in list(states):
            runs += _fill_through(
                states, series_key, watermark - states[series_key].lateness
            )
            if states[series_key].published >= states[series_key].fill_until:
                del states[series_key]
        if runs:
            yield pd.DataFrame(runs, columns=_OUTPUT_COLUMNS)


def _fill_through(states: StateByKey, series_key: tuple, end: int) -> list[tuple]:
    """Advance a series' state over the empty windows through ``end`` and return the run's rows."""
    published, metric_names, fill_until, slide, _ = states[series_key]
    num_windows = (min(end, fill_until) - published) // slide
    if num_windows <= 0:
        return []
    run = (*series_key, published + slide, published + num_windows * slide)
    states[series_key] = states[series_key]._replace(published=run[-1])
    empty_stats = (None, None, None, None, 0)
    return [(*run, name, 0, 0, *empty_stats) for name in metric_names or [None]]
