"""Operators on records: rows with series tags, ``ts`` in epoch seconds and a ``metrics`` map."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    lit,
    map_concat,
    size,
    transform_keys,
    when,
)
from pyspark.sql.types import NumericType, TimestampType

from slicemeter.functions.json_values import (
    document_as,
    null_if_trailing_members,
    numeric_members,
    parse_document,
)
from slicemeter.functions.statistics import finite_metrics, is_finite
from slicemeter.functions.times import (
    arrival_second,
    to_epoch_seconds,
    seconds_to_timestamp,
    is_valid_time,
)
from slicemeter.schemas import REQUIRED_TAGS, SERIES


def is_valid_record(required_tags: Sequence[str] = REQUIRED_TAGS) -> Column:
    """Whether a row has its required tags and a usable time; never null."""
    not_null_checks = [col(name).isNotNull() for name in (*required_tags, "ts")]
    return reduce(and_, not_null_checks) & is_valid_time(col("ts"))


def default_optional_tags(df: DataFrame) -> DataFrame:
    """Default a null slice differentiator or event to the empty string."""
    optional_tags = [tag for tag in SERIES if tag not in REQUIRED_TAGS]
    return df.withColumns({tag: coalesce(tag, lit("")) for tag in optional_tags})


def valid_records(df: DataFrame) -> DataFrame:
    """Filter to valid records and fill in defaults for their optional series tags."""
    return default_optional_tags(df.filter(is_valid_record()))


def as_records(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    metric_columns: Sequence[str] = (),
    json_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert any DataFrame to records, dropping rows with a null key or an invalid timestamp.

    Each of ``metric_columns`` becomes one metric. Each of ``json_columns`` holds JSON objects whose
    numeric and boolean fields become metrics named ``<column>.<field>``.
    """
    df = df.withColumns(
        {
            f"{name}_parsed": parse_document(null_if_trailing_members(df[name]))
            for name in json_columns
        }
    )

    def extract_metrics(column: str) -> Column:
        parsed = document_as(col(f"{column}_parsed"), "map<string, variant>")
        prefixed_metrics = transform_keys(
            numeric_members(parsed),
            lambda name, _value: concat(lit(f"{column}."), name),
        )
        return coalesce(prefixed_metrics, create_map())

    scalar_maps = [
        create_map(lit(name), col(name).cast("double")) for name in metric_columns
    ]
    metrics = map_concat(*scalar_maps, *map(extract_metrics, json_columns)).cast(
        "map<string, double>"
    )
    ts = to_epoch_seconds(col(time_column), df.schema[time_column].dataType)
    records = df.select(*keys, ts.alias("ts"), metrics.alias("metrics"))
    return records.filter(is_valid_record(keys))


def explode_readings(records: DataFrame) -> DataFrame:
    """Explode records into one row per ``metric`` with a finite ``value``, keeping other columns."""
    entries = records.select("*", explode_outer("metrics").alias("metric", "value"))
    return entries.drop("metrics").filter(is_finite(col("value")))


def metric_value(metric: str) -> Column:
    """Return a record's value for ``metric``, or null if it is missing or not finite."""
    value = col("metrics")[metric]
    return when(is_finite(value), value)


def reading_count() -> Column:
    """Count the finite metric values in a record."""
    return coalesce(size(finite_metrics(coalesce("metrics", create_map()))), lit(0))


def retain_since(df: DataFrame, cutoff: int, time_column: str = "ts") -> DataFrame:
    """Keep rows whose time is at or after ``cutoff`` in epoch seconds. A null time counts as 0.

    Numeric and timestamp columns are compared without conversion to allow predicate pushdown.
    """
    time = col(time_column)
    data_type = df.schema[time_column].dataType
    if not isinstance(data_type, NumericType | TimestampType):
        time = to_epoch_seconds(time, data_type)
    is_recent = time >= (
        seconds_to_timestamp(cutoff) if isinstance(data_type, TimestampType) else cutoff
    )
    return df.filter(is_recent if cutoff > 0 else is_recent | time.isNull())


def latest_arrival(df: DataFrame) -> int:
    """Return the latest arrival time in a stored table in epoch seconds, or 0 if it is empty."""
    return df.agg(F.max(arrival_second())).first()[0] or 0
