"""Upsert changed rows into stored rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from slicemeter.functions.hints import evaluate_once

# Merges the stored and new rows for a matching key. Each is a struct of the non-key columns.
Combine = Callable[[Column, Column], Column]


def take_new(_stored: Column, new: Column) -> Column:
    """Replace the stored row with the new row."""
    return new


def upsert_rows(
    stored_rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Combine = take_new,
) -> DataFrame:
    """Return the stored rows with new keys inserted and matching rows merged by ``combine``.

    Keys must be unique and non-null on each side. ``changes`` must contain all stored columns.
    """
    value_struct = struct(*(name for name in stored_rows.columns if name not in keys))
    stored, new = col("stored"), col("new")
    merged = (
        when(new.isNull(), stored)
        .when(stored.isNull(), new)
        .otherwise(combine(stored, new))
    )
    return (
        stored_rows.select(*keys, value_struct.alias("stored"))
        .join(changes.select(*keys, value_struct.alias("new")), list(keys), "full")
        .withColumn("row", evaluate_once(merged))
        .select(*keys, "row.*")
    )
