"""Fill strategies for windows in which a known series has no records.

A strategy is a function from Column to Column. It takes a struct that describes the empty window:
``tags`` (a map), ``window_start``, ``window_end``, ``window_duration_seconds`` and the
``metric_names`` of the series' latest non-empty window. It returns a struct of ``sample_count``
and ``metrics``, or null to skip the window.
"""

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    from_json,
    lit,
    map_from_arrays,
    pandas_udf,
    size,
    struct,
    to_json,
    when,
)

from slicemeter.functions.statistics import stats_struct
from slicemeter.schemas import STATS_TYPE

FillStrategy = Callable[[Column], Column]

CONTENT_TYPE = f"struct<sample_count: bigint, metrics: map<string, {STATS_TYPE}>>"


def uniform_content(empty: Column, stats: Column) -> Column:
    """Build a fill result with a sample count of 0 and the same ``stats`` for every known metric."""
    metric_names = empty["metric_names"]
    metrics = map_from_arrays(metric_names, array_repeat(stats, size(metric_names)))
    return struct(lit(0).alias("sample_count"), metrics.alias("metrics"))


def skip(_empty: Column) -> Column:
    """Return null so that the empty window is not published."""
    return lit(None)


def zero_fill(empty: Column) -> Column:
    """Fill with zero counts and null statistics, so missing data isn't read as a measured 0."""
    return uniform_content(empty, stats_struct(None, None, None, None, 0))


def zero_fill_for_event(event: str) -> FillStrategy:
    """Build a strategy that fills zeros for series of one event, where no data means zero usage."""

    def strategy(empty: Column) -> Column:
        should_fill = (empty["tags"]["event"] == event) & (
            size(empty["metric_names"]) > 0
        )
        return when(
            should_fill, uniform_content(empty, stats_struct(0.0, 0.0, 0.0, 0.0, 0))
        )

    return strategy


def from_python(fill_fn: Callable[[dict], dict | None]) -> FillStrategy:
    """Wrap a Python function on dicts as a strategy. Executors call it once per empty window."""

    def fill_batch(batch: pd.Series) -> pd.Series:
        def fill_window(window_json: str) -> str | None:
            content = fill_fn(json.loads(window_json))
            return None if content is None else json.dumps(content)

        return batch.map(fill_window, na_action="ignore").astype(object)

    def strategy(empty: Column) -> Column:
        fill_udf = pandas_udf(fill_batch, "string").asNondeterministic()
        return from_json(fill_udf(to_json(empty)), CONTENT_TYPE)

    return strategy


NAMED_STRATEGIES: dict[str, FillStrategy] = {"SKIP": skip, "ZERO_FILL": zero_fill}
