"""Brute-force reference windowing that checks every record against every window end."""

import statistics
from collections.abc import Iterable

import pytest

from slicemeter.config import ProcessorConfig
from slicemeter.schemas import SERIES
from tests.builders import make_stats


def expected_windows(
    records: list[dict], config: ProcessorConfig, now: int, history_before: int = 0
) -> dict:
    """Return the sample count and metrics keyed by series and window end.

    Records that arrive before ``history_before`` are never considered late.
    """
    windows = {}
    ends = range(
        (config.start_time or 0) + config.slide, now - config.lateness + 1, config.slide
    )
    for series in {_series_key(row) for row in records}:
        last_window_rows = None
        for end in ends:
            deadline = max(end + config.lateness, history_before) * 1_000_000
            window_rows = [
                row
                for row in records
                if _series_key(row) == series
                and end - config.size <= row["ts"] < end
                and row["arrived_at"] < deadline
            ]
            if window_rows:
                last_window_rows = window_rows
                windows[series, end] = len(window_rows), _aggregate_metrics(window_rows)
            elif last_window_rows and config.fills:
                idle_seconds = (
                    end - config.slide - max(row["ts"] for row in last_window_rows)
                )
                if config.ttl is None or idle_seconds < config.ttl:
                    empty_stats = make_stats(None, None, None, None, 0)
                    windows[series, end] = 0, dict.fromkeys(
                        _aggregate_metrics(last_window_rows), empty_stats
                    )
    return windows


def index_by_series_and_end(windows: Iterable[dict]) -> dict:
    """Convert nested windows to the ``expected_windows`` format, asserting that keys are unique."""
    indexed = {}
    for window in windows:
        key = _series_key(window), window["window_end"]
        assert key not in indexed
        indexed[key] = window["sample_count"], window["metrics"]
    return indexed


def _series_key(row: dict) -> tuple:
    return tuple(row[tag] for tag in SERIES)


def _aggregate_metrics(rows: list[dict]) -> dict:
    metric_maps = [row["metrics"] or {} for row in rows]
    result = {}
    for name in set().union(*metric_maps):
        values = [metrics[name] for metrics in metric_maps if name in metrics]
        std = statistics.stdev(values) if values[1:] else 0
        stats = make_stats(
            statistics.fmean(values), min(values), max(values), std, len(values)
        )
        result[name] = pytest.approx(stats, abs=1e-9)
    return result
