"""Detect inconsistent tags across producers and drift in the set of reported metrics."""

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    concat,
    explode,
    lag,
    lit,
    ltrim,
    pandas_udf,
    translate,
    trim,
    when,
)

from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.ordering import with_adjacent
from slicemeter.operators.windows import aggregate_metric_names
from slicemeter.schemas import SERIES


def _normalize_nfc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def _normalize_tag(tag: str) -> Column:
    """Normalize a tag's spelling. Uses a pandas UDF because Spark has no NFC normalization."""
    normalized = pandas_udf(_normalize_nfc, "string")(trim(tag))
    lowercased = translate(normalized, string.ascii_uppercase, string.ascii_lowercase)
    return ltrim(lowercased, lit("0")) if tag == "snssai_sd" else lowercased


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find series whose tags differ only in padding, case, Unicode form or leading zeros.

    Records are counted first so that tags are normalized only once per series.
    """
    variant_window = Window.partitionBy("family")
    count = col("record_count")
    return (
        records.groupBy(*SERIES)
        .agg(F.count("*").alias("record_count"))
        .withColumn("family", array(*map(_normalize_tag, SERIES)))
        .select(
            *SERIES,
            count,
            F.count("*").over(variant_window).alias("family_size"),
            F.sum(count).over(variant_window).alias("family_records"),
            (count == F.max(count).over(variant_window)).alias("is_main"),
        )
        .where(col("family_size") > 1)
    )


def find_metric_changes(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Find metrics added or removed between consecutive non-empty windows of a series."""
    window_metrics = aggregate_metric_names(records, grid)
    current = col("metric_names")
    previous = col("adjacent.metric_names")
    previous_end = col("adjacent.window_end").alias("previous_end")
    changed_metrics = concat(
        array_except(current, previous), array_except(previous, current)
    )
    change_type = when(array_contains(current, col("metric")), "added").otherwise(
        "removed"
    )
    return (
        with_adjacent(
            window_metrics, SERIES, grid.slide, lag, ["window_end", "metric_names"]
        )
        .withColumn("metric", explode(changed_metrics))
        .select(
            *SERIES, "window_end", "metric", previous_end, change_type.alias("change")
        )
    )
