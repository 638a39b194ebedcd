"""Parse raw JSON messages into validated records, for both batch and streaming DataFrames.

A message contains one record or an array of records. Elements are validated independently, so an
invalid one never affects the others, and no payload raises an error. Parsing needs no shuffle and
runs entirely in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    explode,
    is_variant_null,
    lit,
    octet_length,
    posexplode_outer,
    schema_of_variant,
    when,
)

from slicemeter.functions.hints import evaluate_once
from slicemeter.functions.json_values import (
    document_as,
    is_well_formed,
    json_kind,
    numeric_members,
    parse_document,
)
from slicemeter.functions.times import (
    is_valid_time,
    iso_to_epoch_seconds,
    iso_zone,
    number_to_epoch_seconds,
)
from slicemeter.schemas import SERIES, SLICE

# Validation outcomes for an element. Reject reasons are listed in order of precedence.
ACCEPTED = "accepted"
EMPTY_ARRAY = "empty_array"
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
MISSING_REQUIRED_TAG = "missing_required_tag"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (MALFORMED_JSON, NOT_AN_OBJECT, MISSING_REQUIRED_TAG, BAD_TIMESTAMP)

# Schema fragments for a record's wire format.
_TAGS = ", ".join(f"{tag}: string" for tag in SLICE)
_ENVELOPE = f"tags: struct<{_TAGS}>, event: string, timestamp: variant"
_METRICS = "metrics: map<string, variant>"


def explode_elements(messages: DataFrame, *, with_metrics: bool = True) -> DataFrame:
    """Explode each ``payload`` into one row per element, preserving the message's columns.

    Adds ``element_index``, the parsed ``element`` (null unless it is an object), the series tags,
    ``ts`` and ``outcome``. A malformed message or an empty array produces one row at index 0.
    Pass ``with_metrics=False`` to skip parsing metrics when they aren't needed.
    """
    schema = (
        f"struct<{_ENVELOPE}, {_METRICS}>" if with_metrics else f"struct<{_ENVELOPE}>"
    )
    document = col("document")
    element = col("element")
    elements = coalesce(
        document_as(document, f"array<{schema}>"), array(document_as(document, schema))
    )
    tags = element["tags"]
    outcome = (
        when(col("malformed"), MALFORMED_JSON)
        .when(col("position").isNull(), EMPTY_ARRAY)
        .when(element.isNull(), NOT_AN_OBJECT)
        .when(tags["snssai_sst"].isNull() | tags["dnn"].isNull(), MISSING_REQUIRED_TAG)
        .when(is_valid_time(col("time")), ACCEPTED)
        .otherwise(BAD_TIMESTAMP)
    )
    return (
        messages.withColumn("document", parse_document(col("payload")))
        .withColumns({"malformed": ~is_well_formed(document), "elements": elements})
        .select("*", posexplode_outer("elements").alias("position", "element"))
        .withColumn("time", evaluate_once(_parse_timestamp(element["timestamp"])))
        .select(
            *messages.columns,
            coalesce("position", lit(0)).alias("element_index"),
            element,
            tags["snssai_sst"].alias("snssai_sst"),
            coalesce(tags["snssai_sd"], lit("")).alias("snssai_sd"),
            tags["dnn"].alias("dnn"),
            coalesce(element["event"], lit("")).alias("event"),
            when(is_valid_time(col("time")), col("time")).alias("ts"),
            outcome.alias("outcome"),
        )
    )


def _parse_timestamp(timestamp: Column) -> Column:
    variant_type = schema_of_variant(timestamp)
    from_text = iso_to_epoch_seconds(timestamp.try_cast("string"))
    from_number = number_to_epoch_seconds(timestamp)
    return when(variant_type == "STRING", from_text).when(
        variant_type != "BOOLEAN", from_number
    )


def classify_elements(messages: DataFrame) -> DataFrame:
    """Return each element's ``outcome``, with ``metrics`` if valid or ``payload`` if rejected."""
    is_accepted = col("outcome") == ACCEPTED
    return (
        explode_elements(messages)
        # Null out the payload first to avoid copying it for every record of a large array.
        .withColumn("payload", evaluate_once(when(~is_accepted, col("payload"))))
        .withColumn("metrics", numeric_members(col("element.metrics")))
        .drop("element")
    )


def select_accepted(elements: DataFrame) -> DataFrame:
    """Filter classified elements to the valid records."""
    return elements.filter(col("outcome") == ACCEPTED).drop(
        "element", "payload", "outcome"
    )


def select_rejected(elements: DataFrame) -> DataFrame:
    """Filter classified elements to the rejects, with their ``reason`` and original payload."""
    return (
        elements.filter(col("outcome").isin(*REJECT_REASONS))
        .withColumnRenamed("outcome", "reason")
        .drop("element", *SERIES, "ts", "metrics")
    )


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse messages into valid records with series tags, ``ts`` and numeric ``metrics``."""
    return select_accepted(classify_elements(messages))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse messages into valid records, skipping their metrics."""
    return select_accepted(explode_elements(messages, with_metrics=False))


def parse_rejects(messages: DataFrame) -> DataFrame:
    """Return every rejected message or element with its ``reason``."""
    return select_rejected(explode_elements(messages, with_metrics=False))


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's JSON shape, element and object counts, and size in bytes."""
    object_schema = "struct<event: string>"
    document = col("document")
    items = col("items")
    is_object = document_as(document, object_schema).isNotNull()
    shape = (
        when(~is_well_formed(document), "malformed")
        .when(items.isNotNull(), "array")
        .when(is_object, "object")
        .otherwise("scalar")
    )
    element_count = coalesce(array_size(items), is_well_formed(document).cast("int"))
    object_count = coalesce(array_size(array_compact(items)), is_object.cast("int"))
    return (
        messages.withColumn("document", parse_document(col("payload")))
        .withColumn("items", document_as(document, f"array<{object_schema}>"))
        .select(
            "message_id",
            shape.alias("shape"),
            element_count.alias("element_count"),
            object_count.alias("object_count"),
            payload_bytes().alias("payload_bytes"),
        )
    )


def payload_bytes() -> Column:
    """Return the size of ``payload`` in bytes, or 0 if it is null."""
    return coalesce(octet_length("payload"), lit(0)).cast("bigint")


def describe_timestamps(messages: DataFrame) -> DataFrame:
    """Return the timestamp format and epoch seconds of each object, regardless of its tags."""
    timestamp = col("element.timestamp")
    time_format = (
        when(timestamp.isNull() | is_variant_null(timestamp), "missing")
        .when(col("ts").isNull(), "invalid")
        .when(json_kind(timestamp) == "number", "epoch")
        .when(iso_zone(timestamp.try_cast("string")) == "", "iso_plain")
        .otherwise("iso_zoned")
    )
    return (
        explode_elements(messages, with_metrics=False)
        .filter(col("element").isNotNull())
        .select("message_id", "element_index", time_format.alias("time_form"), "ts")
    )


def catalog_metrics(messages: DataFrame) -> DataFrame:
    """Summarize each event's metrics by JSON type, flagging those included in the statistics."""
    per_series = (
        explode_elements(messages)
        .filter(col("outcome") == ACCEPTED)
        .select(*SERIES, "ts", explode("element.metrics").alias("metric", "value"))
        .withColumn("json_kind", json_kind(col("value")))
        .groupBy(*SERIES, "metric", "json_kind")
        .agg(
            count("*").alias("occurrences"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    is_aggregated = col("json_kind").isin("number", "boolean").alias("aggregated")
    return per_series.groupBy("event", "metric", "json_kind", is_aggregated).agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("series_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
