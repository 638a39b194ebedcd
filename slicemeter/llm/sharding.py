"""Best-fit decreasing bin packing of indivisible document groups into shards.

Spark computes each group's total size and a histogram of those sizes. The packing is planned from
the histogram alone, and each group looks up its shard by its size and its rank among groups of that
size. This matches a single best-fit pass over all groups without collecting them on one machine.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from slicemeter.llm.frames import document_key, temp_column_name
from slicemeter.llm.packing import Placement, best_fit_decreasing, pack_into_bins
from slicemeter.llm.texts import lengths_to_offsets
from slicemeter.session import materialize, staged

# Group sizes are rounded up to this many significant bits: exact up to 16,384, and within 0.013%
# above that. This caps the plan at 417,792 distinct sizes, regardless of the corpus.
SIZE_BITS = 14

# The rows for each group, size or shard are hashed into this many independently sorted buckets.
NUM_HASH_BUCKETS = 4096


def assign_shards(
    documents: DataFrame,
    size: Column,
    group_key: Column,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, both contiguous from 0.

    Documents with the same ``group_key``, including null, share a shard. Pass either ``capacity``
    to pack into few shards of that size, or ``shard_count`` to get that many balanced shards (fewer
    if there are too few groups). A group that exceeds the capacity gets its own shard.
    Rows are shuffled once, so drop ``text`` first if only the assignment is needed.

    A null or negative ``size`` counts as 0, and the minimum group size is 1. Tie-breaking and slot
    order use hashes of the group keys and ids, so they don't depend on partitioning.
    Duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns are overwritten and all
    others are preserved. Empty input returns no rows.
    """
    if (capacity is None) == (shard_count is None):
        raise ValueError("give either capacity or shard_count")
    salted_key = struct(
        group_key.alias("group"), _hash_bucket(col("doc_id")).alias("number")
    )
    bucket_sizes = documents.groupBy(salted_key.alias("part")).agg(
        F.sum(greatest(size.cast("long"), lit(0))).alias("size"),
        count("*").alias("n_rows"),
    )
    with staged(bucket_sizes) as buckets:
        groups = buckets.groupBy("part.group").agg(
            _round_up_size(F.sum("size")).alias("size")
        )
        size_counts = dict(groups.groupBy("size").count().collect())
        if capacity is None:
            plan = pack_into_bins(size_counts, shard_count)
        else:
            plan = best_fit_decreasing(size_counts, capacity)
        ranked_groups = _with_offsets(groups, "size", "group", lit(1))
        group_shards = ranked_groups.select(
            "group", _planned_shard(plan).alias("shard")
        )
        joined = buckets.join(group_shards, col("part.group").eqNullSafe(col("group")))
        bucket_shards = materialize(joined.select("part", "n_rows", "shard"), "shards")

    join_col = temp_column_name()
    sort_col = temp_column_name()
    location_col = temp_column_name()
    bucket_locations = _with_offsets(
        bucket_shards, "shard", "part", col("n_rows")
    ).select(col("part").alias(join_col), struct("shard", "offset").alias(location_col))
    doc_key = document_key() if "text" in documents.columns else col("doc_id")
    index_in_bucket = (
        row_number().over(Window.partitionBy(join_col).orderBy(sort_col)) - 1
    )
    return (
        documents.withColumns({join_col: salted_key, sort_col: doc_key})
        .join(bucket_locations, join_col)
        .withColumns(
            {
                "shard": col(location_col).shard,
                "slot": col(location_col).offset + index_in_bucket,
            }
        )
        .drop(join_col, sort_col, location_col)
    )


def _hash_bucket(value: Column) -> Column:
    return pmod(xxhash64(value), lit(NUM_HASH_BUCKETS)).cast("int")


def _round_up_size(size: Column) -> Column:
    size_minus_one = greatest(size, lit(1)) - 1
    excess_bits = greatest(length(F.bin(size_minus_one)) - SIZE_BITS, lit(0))
    step = call_function("shiftleft", lit(1).cast("long"), excess_bits)
    return size_minus_one - size_minus_one % step + step


def _with_offsets(
    df: DataFrame, key_col: str, id_col: str, weight: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight`` within each key.

    Rows are hash-bucketed so that no single task has to process all rows for a key.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(key_col).orderBy("run").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(key_col, "run").orderBy(id_col).rowsBetween(*preceding_frame)
    )
    bucketed = df.withColumns({"run": _hash_bucket(col(id_col)), "weight": weight})
    bucket_offsets = (
        bucketed.groupBy(key_col, "run")
        .agg(F.sum("weight").alias("weight"))
        .select(
            key_col,
            "run",
            zeroifnull(F.sum("weight").over(preceding_buckets)).alias("offset"),
        )
    )
    offset = col("offset") + zeroifnull(F.sum("weight").over(preceding_rows))
    return (
        bucketed.join(bucket_offsets, [key_col, "run"])
        .withColumn("offset", offset)
        .drop("run", "weight")
    )


def _planned_shard(plan: Sequence[Placement]) -> Column:
    """Look up a group's shard by its ``size`` and its ``offset`` among groups of that size."""
    sizes, counts, shards = np.array(plan, np.int64).reshape(-1, 3).T
    negated_sizes = -sizes
    placement_offsets = lengths_to_offsets(counts)

    def lookup_shard(size: pa.Array, offset: pa.Array) -> pa.Array:
        global_rank = (
            placement_offsets[negated_sizes.searchsorted(-size.to_numpy())]
            + offset.to_numpy()
        )
        return pa.array(
            shards[placement_offsets.searchsorted(global_rank, "right") - 1], pa.int32()
        )

    return arrow_udf(lookup_shard, "int")("size", "offset")
