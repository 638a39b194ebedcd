"""Transformations on published windows whose raw records are no longer available."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    first,
    flatten,
    forall,
    greatest,
    lit,
    map_filter,
    map_values,
    posexplode_outer,
    size,
    try_subtract,
    when,
)

from slicemeter.functions.grid import WindowGrid, seconds, window_bounds
from slicemeter.functions.hints import hash_prefixed_keys
from slicemeter.functions.statistics import is_finite, pooled_stats, unpack_stats
from slicemeter.operators.records import default_optional_tags
from slicemeter.operators.windows import metric_map
from slicemeter.schemas import REQUIRED_TAGS, SERIES

# Problems that prevent loading a document; duplicates and missing tags are only reported.
CORRUPTION_TYPES = ("bad_bounds", "bad_count", "bad_statistics")


def deduplicate_documents(archive: DataFrame) -> DataFrame:
    """Deduplicate documents by ``publish_id``, recording the number of copies in ``deliveries``."""
    first_values = [
        first(name).alias(name) for name in archive.columns if name != "publish_id"
    ]
    return archive.groupBy("publish_id").agg(
        *first_values, count("*").alias("deliveries")
    )


def _stat_values(stats: Column) -> Column:
    return array(stats["mean"], stats["min"], stats["max"], stats["std"])


def _all_finite(stats: Column) -> Column:
    return forall(
        _stat_values(stats), lambda value: value.isNotNull() & is_finite(value)
    )


def _flatten_usable_entries(archive: DataFrame) -> DataFrame:
    """Explode valid metrics into at least one row per document that has the required tags.

    ``first`` is true for exactly one row per document.
    """
    documents = default_optional_tags(
        deduplicate_documents(archive.dropna(subset=REQUIRED_TAGS))
    )
    usable = map_filter(
        "metrics", lambda _name, stats: (stats["count"] > 0) & _all_finite(stats)
    )
    entries = posexplode_outer(usable).alias("index", "metric", "stats")
    return documents.select("*", entries).select(
        *SERIES,
        "window_duration_seconds",
        "window_end",
        "sample_count",
        (coalesce("index", lit(0)) == 0).alias("first"),
        "metric",
        *unpack_stats(col("stats")),
    )


def _sum_sample_counts() -> Column:
    return F.sum(when(col("first"), col("sample_count"))).alias("sample_count")


def merge_replicas(archive: DataFrame) -> DataFrame:
    """Merge all replicas' output into one nested row per window, with a ``documents`` count."""
    keys = [*SERIES, "window_duration_seconds", "window_end"]
    return (
        _flatten_usable_entries(archive)
        .groupBy(*keys, "metric")
        .agg(
            count_if("first").alias("documents"), _sum_sample_counts(), *pooled_stats()
        )
        .groupBy(*hash_prefixed_keys(*keys))
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("sample_count").alias("sample_count"),
            metric_map().alias("metrics"),
        )
        .select(
            *SERIES,
            *window_bounds(col("window_duration_seconds")),
            "documents",
            "sample_count",
            "metrics",
        )
    )


def downsample(archive: DataFrame, source_size: int, period: int) -> DataFrame:
    """Aggregate the documents of one window size by series and ``period_end``.

    ``data_windows`` counts the distinct windows with samples. A period has at most one window end
    per second, which bounds the size of the collected sets.
    """
    entries = _flatten_usable_entries(
        archive.filter(col("window_duration_seconds") == source_size)
    )
    period_end = WindowGrid(period).end_after(col("window_end") - 1).alias("period_end")
    data_end = when(col("first") & (col("sample_count") > 0), col("window_end"))
    data_windows = size(array_distinct(flatten(collect_list("data_ends"))))
    return (
        entries.groupBy(*SERIES, period_end, "metric")
        .agg(
            collect_set(data_end).alias("data_ends"),
            _sum_sample_counts(),
            *pooled_stats(),
        )
        .groupBy(*SERIES, "period_end")
        .agg(
            data_windows.cast("bigint").alias("data_windows"),
            F.sum("sample_count").alias("sample_count"),
            metric_map().alias("metrics"),
        )
    )


def validate_documents(archive: DataFrame) -> DataFrame:
    """Deduplicate documents and list each one's output format violations in ``problems``."""
    sample_count = col("sample_count")

    def any_metric_matches(predicate: Callable[[Column], Column]) -> Column:
        return exists(
            map_values("metrics"), lambda stats: stats.isNotNull() & predicate(stats)
        )

    def has_bad_count(stats: Column) -> Column:
        return stats["count"].isNull() | ~stats["count"].between(0, sample_count)

    def has_bad_statistics(stats: Column) -> Column:
        has_values = exists(_stat_values(stats), lambda value: value.isNotNull())
        is_invalid = (
            ~_all_finite(stats) | (stats["min"] > stats["max"]) | (stats["std"] < 0)
        )
        return ((stats["count"] == 0) & has_values) | (
            (stats["count"] > 0) & is_invalid
        )

    expected_start = greatest(
        try_subtract("window_end", "window_duration_seconds"), seconds(0)
    )
    checks = {
        "repeated": col("deliveries") > 1,
        "missing_tag": exists(array(*SERIES), lambda tag: tag.isNull()),
        "bad_bounds": col("window_start") != expected_start,
        "bad_count": (sample_count < 0) | any_metric_matches(has_bad_count),
        "bad_statistics": any_metric_matches(has_bad_statistics),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return (
        deduplicate_documents(archive)
        .withColumn("problems", problems)
        .drop("deliveries")
    )
