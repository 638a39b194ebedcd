"""Jobs for gap filling and series lifetime analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slicemeter.analysis import lifetimes
from slicemeter.analysis.trends import interpolate_gaps
from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.documents import encode_documents, parse_documents
from slicemeter.operators.fill import fill_empty_windows
from slicemeter.operators.strategies import FillStrategy, zero_fill_for_event, zero_fill
from slicemeter.operators.windows import (
    aggregate_windows,
    flatten_windows,
    last_window_end,
    metric_stats,
)
from slicemeter.queries.inputs import (
    MINUTES,
    PERIOD_END,
    PERIOD_START,
    TTL,
    USAGE_EVENT,
    read_records,
)
from slicemeter.schemas import SERIES
from slicemeter.session import work_folder
from slicemeter.sources.store import save_table


def _period_windows(
    records: DataFrame, start: int, end: int, strategy: FillStrategy
) -> DataFrame:
    grid = WindowGrid(MINUTES.size, origin=start)
    windows = aggregate_windows(records, grid, until=end)
    return fill_empty_windows(windows, grid, end, strategy=strategy)


def _windows_until_expiry(records: DataFrame, ttl: int) -> DataFrame:
    fill_end = last_window_end(records, MINUTES)
    return fill_empty_windows(
        aggregate_windows(records, MINUTES), MINUTES, fill_end, ttl=ttl
    )


def zero_fill_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = PERIOD_START,
    end: int = PERIOD_END,
) -> DataFrame:
    """Return contiguous windows per series, from its first record to the end of the period."""
    return flatten_windows(
        _period_windows(read_records(spark, data_dir), start, end, zero_fill)
    )


def zero_fill_with_ttl(
    spark: SparkSession, data_dir: str, *, ttl: int = TTL
) -> DataFrame:
    """Return the windows for each series, filling gaps only until its TTL expires."""
    return flatten_windows(_windows_until_expiry(read_records(spark, data_dir), ttl))


def encode_window_json(
    spark: SparkSession, data_dir: str, *, ttl: int = TTL
) -> DataFrame:
    """Write the ``zero_fill_with_ttl`` windows as JSON Lines and return the documents."""
    documents = encode_documents(
        _windows_until_expiry(read_records(spark, data_dir), ttl)
    )
    lines = save_table(documents, work_folder(spark, "documents"), file_format="text")
    parsed_df = parse_documents(lines.withColumn("document", col("value")))
    return parsed_df.select(*SERIES, "window_end", "sample_count", "document")


def custom_empty_window_strategy(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = PERIOD_START,
    end: int = PERIOD_END,
    event: str = USAGE_EVENT,
) -> DataFrame:
    """Store the period's windows with zeroed stats for idle usage series; return the filled rows."""
    windows = _period_windows(
        read_records(spark, data_dir), start, end, zero_fill_for_event(event)
    )
    stored_df = save_table(windows, work_folder(spark, "usage-windows"))
    return flatten_windows(stored_df.filter(col("sample_count") == 0))


def interpolate_empty_windows(
    spark: SparkSession, data_dir: str, *, longest_gap: int = 600
) -> DataFrame:
    """Interpolate missing one-minute means across short gaps."""
    stats = metric_stats(read_records(spark, data_dir), MINUTES)
    return interpolate_gaps(stats, MINUTES.slide, longest_gap)


def silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a series stopped reporting and later resumed."""
    return lifetimes.find_silent_gaps(read_records(spark, data_dir), MINUTES)


def series_lifetimes(
    spark: SparkSession, data_dir: str, *, ttl: int = TTL
) -> DataFrame:
    """Sessionize each series into lifetimes that end when its TTL expires."""
    return lifetimes.split_lives(read_records(spark, data_dir), MINUTES, ttl)


def tracked_series_per_tick(
    spark: SparkSession, data_dir: str, *, ttl: int = TTL
) -> DataFrame:
    """Count the tracked, reporting, new and expiring series per minute."""
    return lifetimes.count_tracked_series(read_records(spark, data_dir), MINUTES, ttl)


def ttl_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    ttls: Sequence[int] = (60, 300, 900, 3600, 86400),
) -> DataFrame:
    """Compare candidate TTLs by the number of filled windows and premature series expirations."""
    return lifetimes.compare_ttls(read_records(spark, data_dir), MINUTES, ttls)
