"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

One tree is built per band (half of the bits), since a matching pair is within half the distance
threshold on at least one band. The top levels of each tree partition the distinct fingerprints into
shards. Each fingerprint is assigned to one home shard and replicated as a query to other shards
within the search radius. Each shard builds a subtree over its own fingerprints and runs both local
and replicated queries. Exact duplicates share a fingerprint and are searched once, and each task
emits a spanning forest of its matches instead of every pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct

from slicemeter.llm.components import connected_components, spanning_forest
from slicemeter.llm.frames import (
    document_key,
    filter_documents_by_key,
    broadcast_object,
    deterministic_uniform,
    temp_column_name,
)
from slicemeter.llm.texts import to_python_objects, map_text_chunks
from slicemeter.llm.vantage import VantageTree, covering_bands
from slicemeter.session import materialize

_HASH_SEED = 42

# Shingles are processed in batches of this size so that the per-bit counts fit in 16 bits.
_SHINGLE_BATCH_SIZE = 4096

_SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 256

# Approximate chunk size for routing and searching fingerprints, and for merging edges.
_CHUNK_SIZE = 1 << 20

_SHARD_BLOCKS_SCHEMA = "shard int, visiting boolean, fingerprints array<bigint>"
_SHARD_BLOCKS_PER_BATCH = 256


@dataclass(frozen=True)
class SimHashRules:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints are computed from shingles of ``shingle_words`` words, and match when their Hamming
    distance is at most ``max_distance``.

    The other two settings affect performance only. Shard boundaries are computed from a sample of
    at most ``max_sample`` fingerprints. Each shard holds about ``shard_size`` fingerprints, or more
    once the sample limit is reached.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 16_384
    max_sample: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.shard_size, self.max_sample) < 1
            or self.max_distance < 0
        ):
            raise ValueError("sizes must be positive, and max_distance not negative")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle is counted. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def find_near_duplicate_groups(
    documents: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    The fingerprint is stored as a signed BIGINT. ``component_id`` is the smallest ``doc_id`` in the
    document's connected component, including its own. Null and empty texts have fingerprint 0 and
    are matched like any other. Duplicate rows get identical results. Rows with a null ID are also
    grouped, and ``component_id`` is null if every ID in the group is null. Empty input produces
    empty output.
    """
    return _with_representatives(documents, rules).select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all columns unchanged.

    Null IDs sort last and ties are broken by text hash. Duplicate rows are reduced to one.
    """
    is_representative = col("document") == col("keeper")
    duplicate_keys = materialize(
        _with_representatives(documents, rules)
        .groupBy("document", is_representative.alias("is_keeper"))
        .count()
        .filter(~col("is_keeper") | (col("count") > 1)),
        "near-duplicates",
    )
    unique_rows = filter_documents_by_key(documents, duplicate_keys, "anti")
    repeated_representatives = duplicate_keys.filter("is_keeper")
    if repeated_representatives.isEmpty():
        return unique_rows
    key_col = temp_column_name()
    repeated_rows = filter_documents_by_key(
        documents, repeated_representatives, "semi"
    ).withColumn(key_col, document_key())
    return unique_rows.union(repeated_rows.dropDuplicates([key_col]).drop(key_col))


def find_hamming_edges(fingerprints: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct and materialized.
    """
    radius = rules.max_distance
    sample = _sample_fingerprints(fingerprints, rules)
    bands = covering_bands(radius)
    routing_trees = [VantageTree(sample, _SAMPLES_PER_SHARD, band) for band in bands]
    broadcast_trees = broadcast_object(fingerprints.sparkSession, routing_trees)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _chunk_fingerprints(
            batch["fingerprint"].to_numpy() for batch in batches
        ):
            routed_blocks = (
                (leaf * len(bands) + band_index, is_replica, block)
                for band_index, routing_tree in enumerate(broadcast_trees.value)
                for leaf, is_replica, block in _route_to_shards(
                    routing_tree, points, radius
                )
            )
            for rows in batched(routed_blocks, _SHARD_BLOCKS_PER_BATCH):
                shards, is_replica, blocks = zip(*rows)
                columns = [
                    pa.array(shards, pa.int32()),
                    pa.array(is_replica),
                    pa.array(blocks),
                ]
                yield pa.record_batch(
                    columns, names=["shard", "visiting", "fingerprints"]
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(
                batch["shard"].to_pylist(),
                batch["visiting"].to_pylist(),
                batch["fingerprints"],
            )
            for batch in batches
        )
        tree = tree_shard = None
        for (shard, is_replica), shard_rows in groupby(rows, key=lambda row: row[:2]):
            chunks = _chunk_fingerprints(
                block.values.to_numpy() for _, _, block in shard_rows
            )
            if not is_replica:
                chunks = list(chunks)
                band = bands[shard % len(bands)]
                tree = VantageTree(np.concatenate(chunks), _LEAF_SIZE, band)
                tree_shard = shard
            if shard != tree_shard:
                continue
            for queries in chunks:
                src, dst = _build_spanning_forest(tree.search(queries, radius))
                yield pa.record_batch(
                    {"one": src.view(np.int64), "other": dst.view(np.int64)}
                )

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(route_partition, _SHARD_BLOCKS_SCHEMA)
        .repartition(
            sum(len(routing_tree.leaves) for routing_tree in routing_trees), "shard"
        )
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(search_partition, "one bigint, other bigint")
    )


def _with_representatives(documents: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group representative (``keeper``)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded_texts = to_python_objects(texts.cast(pa.large_binary()))
        unsigned = np.array(
            [simhash(text, rules.shingle_words) for text in encoded_texts], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    def min_key_nulls_last(key_col: str) -> Column:
        return min_by(key_col, struct(col(key_col).doc_id.isNull(), key_col))

    fingerprint = map_text_chunks(compute_fingerprints, "bigint").alias("fingerprint")
    rows = materialize(
        documents.select(document_key().alias("document"), fingerprint), "simhash"
    )
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(min_key_nulls_last("document").alias("first")),
        "fingerprints",
    )
    roots = connected_components(find_hamming_edges(distinct_fingerprints, rules))
    components = materialize(
        distinct_fingerprints.join(
            roots, col("fingerprint") == col("node"), "left"
        ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root")),
        "components",
    )
    representatives = materialize(
        components.groupBy("root").agg(min_key_nulls_last("first").alias("keeper")),
        "keepers",
    )
    return rows.join(
        components.join(representatives, "root").select("fingerprint", "keeper"),
        "fingerprint",
    )


def _sample_fingerprints(fingerprints: DataFrame, rules: SimHashRules) -> np.ndarray:
    """Collect a bounded sample of unsigned fingerprints to build trees whose leaves are shards."""
    fraction = min(
        _SAMPLES_PER_SHARD / rules.shard_size,
        rules.max_sample / max(fingerprints.count(), 1),
    )
    sampled_rows = fingerprints.select("fingerprint").filter(
        deterministic_uniform(col("fingerprint")) < fraction
    )
    sample = [row.fingerprint for row in sampled_rows.take(rules.max_sample)]
    return np.array(sample, np.int64).view(np.uint64)


def _chunk_fingerprints(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays of signed fingerprints into larger unsigned chunks."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _CHUNK_SIZE:
            yield np.concatenate(buffer).view(np.uint64)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer).view(np.uint64)


def _route_to_shards(
    routing_tree: VantageTree, points: np.ndarray, radius: int
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Assign points to their home shards and replicate them to shards within ``radius``.

    Both points of a matching pair are within range of each other's shard, so it is enough to
    replicate from the lower-numbered shard to the higher-numbered one.
    """
    home_shards = np.empty(len(points), np.int64)
    for shard, indices in routing_tree.descend(points, 0):
        home_shards[indices] = shard
        yield shard, False, points[indices].view(np.int64)
    for shard, indices in routing_tree.descend(points, radius):
        if len(replica_indices := indices[home_shards[indices] < shard]):
            yield shard, True, points[replica_indices].view(np.int64)


def _build_spanning_forest(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest incrementally, buffering about one chunk of pairs at a time."""
    buffer, size = [(np.empty(0, np.uint64),) * 2], 0
    for src, dst in pairs:
        buffer.append((src[src != dst], dst[src != dst]))
        size += len(buffer[-1][0])
        if size >= _CHUNK_SIZE:
            buffer = [spanning_forest(*map(np.concatenate, zip(*buffer)))]
            size = 0
    return spanning_forest(*map(np.concatenate, zip(*buffer)))
