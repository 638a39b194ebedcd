"""DataFrame utilities shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from slicemeter.session import defaults

# Broadcast threshold in rows; about 50 MB for a table with a few fixed-width columns.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Return a sortable key that identifies a document even if its id is null or not unique.

    The key combines ``doc_id`` with a hash of the text, so duplicate rows count as one document.
    """
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash"))


def deterministic_uniform(*cols: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the given column values."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small, avoiding a shuffle."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def filter_documents_by_key(
    documents: DataFrame, materialized_keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a "semi" or "anti" join against the keys in column ``document``."""
    key_col = temp_column_name()
    keys = broadcast_if_small(materialized_keys.select(col("document").alias(key_col)))
    return documents.join(keys, document_key() == col(key_col), how)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its class with cloudpickle, as Spark does for closures."""

    class ByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(ByValue())


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, for jobs that materialize their result."""
    with defaults(spark, _SHUFFLE_CLEANUP_CONF):
        yield
