"""Convert between nested windows and the flat field representation used by policies.

Tags and metrics use separate sections, so a metric never overwrites a tag with the same name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    inline,
    lit,
    map_entries,
    map_from_entries,
    struct,
    transform,
    when,
)

from slicemeter.functions.hints import hash_prefixed_keys
from slicemeter.functions.statistics import unpack_stats
from slicemeter.operators.windows import metric_map
from slicemeter.schemas import SERIES, STATS_TYPE, WINDOW_HEADER

TAG_SECTION = "tag"
METRIC_SECTION = "metric"

_FIELDS_TYPE = f"array<struct<section: string, field_name: string, tag_value: string, stats: {STATS_TYPE}>>"


def to_fields(windows: DataFrame) -> DataFrame:
    """Explode windows to one row per field: ``section``, ``field_name``, and tag value or stats.

    The other window columns, including the series key, are retained to identify the window.
    """
    null_col = lit(None)
    tags = array(
        *(
            struct(lit(TAG_SECTION), lit(tag), col(tag).alias("value"), null_col)
            for tag in SERIES
        )
    )
    metrics = transform(
        map_entries(coalesce("metrics", create_map())),
        lambda entry: struct(
            lit(METRIC_SECTION), entry["key"], null_col, entry["value"]
        ),
    )
    fields = inline(concat(tags.cast(_FIELDS_TYPE), metrics.cast(_FIELDS_TYPE)))
    return (
        windows.select(*(name for name in windows.columns if name != "metrics"), fields)
        .select("*", *unpack_stats(col("stats")))
        .drop("stats", "last_ts")
    )


def from_fields(fields: DataFrame) -> DataFrame:
    """Rebuild nested windows from field rows. Missing tags are null."""
    section = col("section")
    name = col("field_name")
    tag_entry = when(section == TAG_SECTION, struct(name, "tag_value"))
    return (
        fields.withColumn("metric", when(section == METRIC_SECTION, name))
        .groupBy(*hash_prefixed_keys(*SERIES, *WINDOW_HEADER))
        .agg(
            map_from_entries(collect_list(tag_entry)).alias("tags"),
            metric_map().alias("metrics"),
        )
        .select(
            *(col("tags")[tag].alias(tag) for tag in SERIES), *WINDOW_HEADER, "metrics"
        )
    )
