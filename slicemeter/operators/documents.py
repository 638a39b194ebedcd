"""Serialize and parse windows in their published format: one JSON document per window.

    {"tags": {"snssai_sst": "1", "snssai_sd": "00a1f0", "dnn": "broadband", "event": "NODE_LOAD"},
     "window_start": 600, "window_end": 660, "window_duration_seconds": 60, "sample_count": 2,
     "metrics": {"cpu_pct": {"mean": 41.0, "min": 40.0, "max": 42.0, "std": 1.41, "count": 2}}}

Tags and metrics withheld by a policy are omitted. A masked metric has its digest or token in
place of the statistics; DataFrames store these in a separate ``masked_metrics`` map column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    left,
    length,
    lit,
    map_filter,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform_values,
    when,
)

from slicemeter.functions.hints import evaluate_once
from slicemeter.functions.names import tag_map
from slicemeter.functions.statistics import is_finite, stats_struct
from slicemeter.schemas import (
    HEADER_FIELDS,
    SERIES,
    STAT_MEMBERS,
    STATS_TYPE,
    WINDOW_HEADER,
)


def with_documents(
    windows: DataFrame, *, tags: Sequence[str] = SERIES, extra: Sequence[str] = ()
) -> DataFrame:
    """Add a single-line JSON ``document`` to each nested window, including ``extra`` columns."""
    metrics = transform_values("metrics", lambda _name, stats: _json_safe(stats))
    document_struct = struct(
        map_filter(tag_map(tags), lambda _name, value: value.isNotNull()).alias("tags"),
        *WINDOW_HEADER,
        *extra,
        coalesce(metrics, create_map()).alias("metrics"),
    )
    documents = windows.withColumn(
        "document", to_json(document_struct, {"ignoreNullFields": "false"})
    )
    if "masked_metrics" in windows.columns:
        return documents.withColumn("document", _with_masked_metrics(col("document")))
    return documents


def encode_documents(windows: DataFrame) -> DataFrame:
    """Serialize windows to the single ``value`` column that text and broker sinks expect."""
    return with_documents(windows).select(col("document").alias("value"))


def _with_masked_metrics(document: Column) -> Column:
    """Append the masked entries to the metrics object, which must be the document's last field.

    A map cannot mix structs with strings, and serializing a map of variants is many times slower.
    """
    document_prefix = left(document, length(document) - 2)
    separator = when(size("metrics") > 0, ",").otherwise("")
    masked_suffix = substr(to_json("masked_metrics"), lit(2))
    merged_document = concat(document_prefix, separator, masked_suffix, lit("}"))
    return when(size("masked_metrics") > 0, merged_document).otherwise(document)


def _json_safe(stats: Column) -> Column:
    """Replace NaN and infinite statistics with null, since JSON cannot represent them."""
    fields = (when(is_finite(stats[name]), stats[name]) for name in STAT_MEMBERS)
    return when(stats.isNotNull(), stats_struct(*fields))


def parse_documents(
    lines: DataFrame, *, masked: bool = False, extra: str = ""
) -> DataFrame:
    """Parse the JSON documents in the ``value`` column into nested windows, keeping other columns.

    Set ``masked`` if a policy was applied to the documents. ``extra`` is DDL for additional fields.
    """
    entry_type = "variant" if masked else STATS_TYPE
    fields = [
        "tags map<string, string>",
        HEADER_FIELDS,
        f"metrics map<string, {entry_type}>",
    ]
    schema = ", ".join(filter(None, [*fields, extra]))
    passthrough_columns = [name for name in lines.columns if name != "value"]
    windows = (
        lines.withColumn("window", evaluate_once(from_json("value", schema)))
        .select(
            *(col("window.tags")[tag].alias(tag) for tag in SERIES),
            "window.*",
            *passthrough_columns,
        )
        .drop("tags")
    )
    if not masked:
        return windows

    def filter_metrics(is_string: bool, value_type: str) -> Column:
        filtered = map_filter(
            "metrics",
            lambda _name, value: (schema_of_variant(value) == "STRING") == is_string,
        )
        return filtered.cast(f"map<string, {value_type}>")

    return windows.withColumns(
        {
            "metrics": filter_metrics(False, STATS_TYPE),
            "masked_metrics": filter_metrics(True, "string"),
        }
    )
