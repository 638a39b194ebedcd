"""Alerts on series whose window means stay above a threshold."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from slicemeter.functions.grid import WindowGrid
from slicemeter.functions.statistics import mean_of
from slicemeter.operators.records import explode_readings
from slicemeter.schemas import SERIES, SERIES_FIELDS
from slicemeter.sources.store import append_delivery, read_deliveries
from slicemeter.streaming.buckets import (
    BucketProcessor,
    StateByKey,
    bucket_count,
    group_by_bucket,
    iter_python_rows,
)
from slicemeter.streaming.clock import assign_open_windows
from slicemeter.streaming.runner import StreamRunner

# Alert lifecycle: raised, then open until the series recovers or stops reporting.
RAISED = "raised"
OPEN = "open"
RECOVERED = "recovered"
SILENT = "silent"

_STATE_KEY = (*SERIES, "metric")
_ALERT_FIELDS = (
    "first_end",
    "raised_end",
    "last_end",
    "window_count",
    "peak_mean",
    "status",
)
_ALERT_SCHEMA = (
    f"{SERIES_FIELDS}, metric string, first_end bigint, raised_end bigint, last_end bigint, "
    "window_count bigint, peak_mean double, status string"
)

# Round means before comparing, so that floating-point summation order cannot cause a breach.
_DECIMALS = 6


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds that a metric's mean must exceed for ``min_windows`` consecutive windows."""

    limits: Mapping[str, float]
    min_windows: int = 3

    def __post_init__(self) -> None:
        if not self.limits or self.min_windows < 1:
            raise ValueError(
                "alerts need at least one limit, and runs of at least one window"
            )


def monitor_thresholds(
    records: DataFrame,
    grid: WindowGrid,
    lateness: int,
    rules: AlertRules,
    folder: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Check each window of a watermarked stream as it closes, and write alerts under ``folder``.

    ``notices`` gets one row when an alert is raised and one when it ends. If the series stops
    reporting, the alert ends as soon as the first empty window closes. ``progress`` gets a row for
    each micro-batch that extends an alert.
    """
    metric = col("metric")
    threshold = coalesce(
        *(when(metric == name, value) for name, value in rules.limits.items())
    )
    means = (
        explode_readings(assign_open_windows(records, grid, lateness))
        .where(metric.isin(*rules.limits))
        .groupBy(*_STATE_KEY, "window_end", "closes_at")
        .agg(mean_of(col("value")).alias("mean"))
        .withColumn("breaches", F.round("mean", _DECIMALS) > threshold)
    )
    buckets = group_by_bucket(
        means, _STATE_KEY, bucket_count(records.sparkSession, runner.checkpoint)
    )
    alerts = buckets.transformWithStateInPandas(
        _BreachTracker(grid.slide, lateness, rules.min_windows),
        _ALERT_SCHEMA,
        "append",
        "EventTime",
    )

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        is_progress = col("status") == OPEN
        append_delivery(batch_df.where(~is_progress), f"{folder}/notices", delivery_id)
        append_delivery(batch_df.where(is_progress), f"{folder}/progress", delivery_id)

    return runner.for_each_batch(alerts, write_batch)


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alert notices with their ``delivery`` column."""
    return read_deliveries(spark, f"{folder}/notices", _ALERT_SCHEMA)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per alert with its current status: open, recovered or silent."""
    terminal_status = when(col("status").isin(RECOVERED, SILENT), col("status"))
    return (
        read_notices(spark, folder)
        .union(read_deliveries(spark, f"{folder}/progress", _ALERT_SCHEMA))
        .groupBy(*_STATE_KEY, "first_end", "raised_end")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("last_end", "window_count", "peak_mean")
            ),
            coalesce(F.max(terminal_status), lit(OPEN)).alias("status"),
        )
    )


class _Run(NamedTuple):
    """A run of consecutive breaching windows; ``deadline`` is when the next window closes."""

    first_end: int
    last_end: int
    peak_mean: float
    deadline: int


class _BreachTracker(BucketProcessor):
    """Tracks the current run of breaches per series and metric. Only breaching keys have state."""

    def __init__(self, slide: int, lateness: int, min_windows: int) -> None:
        super().__init__(_Run)
        self._slide, self._lateness = slide, lateness
        self._run_up = (min_windows - 1) * slide

    def advance(
        self, states: StateByKey, batches: Iterator[pd.DataFrame], watermark: int
    ) -> Iterator[pd.DataFrame]:
        columns = ("window_end", "mean", "breaches", *_STATE_KEY)
        closed_windows = sorted(
            row for pdf in batches for row in iter_python_rows(pdf, *columns)
        )
        events, updated_keys = [], set()
        for window_end, mean, is_breach, *key_values in closed_windows:
            key = tuple(key_values)
            if key in states and window_end > states[key].last_end + self._slide:
                events.append((key, states.pop(key), SILENT))
            if is_breach:
                first_end, _, peak, _ = states.get(key) or _Run(
                    window_end, window_end, mean, 0
                )
                deadline = window_end + self._slide + self._lateness
                states[key] = _Run(first_end, window_end, max(peak, mean), deadline)
                updated_keys.add(key)
                if window_end == first_end + self._run_up:
                    events.append((key, states[key], RAISED))
            elif key in states:
                events.append((key, states.pop(key), RECOVERED))

        for key, run in list(states.items()):
            if run.deadline <= watermark:
                events.append((key, states.pop(key), SILENT))
            elif key in updated_keys:
                events.append((key, run, OPEN))
        if alerts := list(self._alerts(events)):
            yield pd.DataFrame(alerts, columns=[*_STATE_KEY, *_ALERT_FIELDS])

    def _alerts(self, events: list[tuple[tuple, _Run, str]]) -> Iterator[tuple]:
        for key, (first_end, last_end, peak, _), status in events:
            raised_end = first_end + self._run_up
            count = (last_end - first_end) // self._slide + 1
            if raised_end <= last_end:
                yield *key, first_end, raised_end, last_end, count, peak, status
