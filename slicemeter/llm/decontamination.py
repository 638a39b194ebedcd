"""Detect documents that contain benchmark items, including fragmented or reordered copies.

A seed is an n-gram of ``min_match`` words. Documents are joined to items on shared seeds, which
gives an upper bound on each pair's coverage. Only pairs whose bound reaches the threshold are
tiled. The benchmark is broadcast in blocks of bounded size, so documents are never shuffled.

Benchmarks repeat the same instructions across many items, and a document containing such a phrase
would join to all of them. Each item therefore excludes its most frequent seeds from the join, as
long as their combined coverage stays below the threshold. A document that contains the item must
still share one of the remaining seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import aggregate, col, lit

from slicemeter.llm.frames import (
    document_key,
    filter_documents_by_key,
    broadcast_object,
)
from slicemeter.llm.texts import (
    RollingHash,
    Words,
    iter_chunks,
    document_text,
    concat_ranges,
)
from slicemeter.llm.tiling import Tile, count_newly_covered, tiles_at_seeds
from slicemeter.session import materialize

# Any character other than a letter, combining mark or digit is a word separator.
_SEPARATORS = r"[^\pL\pM\pN ]+"

# Seeds are prefiltered with a boolean lookup table indexed by this many leading hash bits.
_FILTER_BITS = 22

# A seed that occurs at most this many times in a block is always used as a join key.
_RARE_SEED_USES = 8

_MATCHES_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, item_id bigint, item_words bigint, "
    "tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
)
_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))


@dataclass(frozen=True)
class TilingRules:
    """Settings for matching documents against benchmark items.

    A document matches an item if tiles of at least ``min_match`` words cover ``min_coverage`` of
    the item. The corpus is scanned once for every ``block_chars`` characters of the benchmark.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_chars: int = 16 << 20

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and up to 1"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, ``item_words``, ``coverage``, ``tiles`` (in word
    positions) and the ``document`` key. Words are case-insensitive runs of letters and digits.
    The coverage threshold is inclusive. Null or empty texts never match, nor do items with fewer
    than ``min_match`` words. Duplicate rows in either input count once and null ids are preserved.
    The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts = documents.select(
        document_key().alias("document"), document_text().alias("text")
    )
    block_matches = [
        _scan(texts, _BenchmarkBlock(items, rules))
        for items in _iter_benchmark_blocks(benchmark, rules.block_chars)
    ]
    matches = (
        reduce(DataFrame.union, block_matches)
        if block_matches
        else spark.createDataFrame([], _MATCHES_SCHEMA)
    )
    covered_words = aggregate(
        "tiles.length", lit(0).cast("long"), lambda total, n: total + n
    )
    return matches.distinct().select(
        "document.doc_id",
        "item_id",
        "item_words",
        (covered_words / col("item_words")).alias("coverage"),
        "tiles",
        "document",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all columns unchanged."""
    return filter_documents_by_key(
        documents, find_contamination(documents, benchmark, rules), "anti"
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    return Words.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATORS, " ")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield blocks of items, each exceeding ``block_chars`` characters by at most one item."""
    items = benchmark.select(col("item_id").cast("long"), document_text().alias("text"))
    block, char_count = [], 0
    for item in items.filter(col("text") != "").toLocalIterator():
        block.append(item)
        char_count += len(item.text)
        if char_count >= block_chars:
            yield block
            block, char_count = [], 0
    if block:
        yield block


class _SeedIndex:
    """A sorted index from seed hashes to their start positions."""

    def __init__(self, seeds: np.ndarray, starts: np.ndarray) -> None:
        order = seeds.argsort()
        self._seeds = seeds[order]
        self._starts = starts[order]

    def starts_of(self, seeds: np.ndarray) -> np.ndarray:
        """Return all start positions of the given seeds in ascending order."""
        seeds = np.unique(seeds)
        lo = self._seeds.searchsorted(seeds)
        hi = self._seeds.searchsorted(seeds, "right")
        return np.sort(self._starts[concat_ranges(lo, hi - lo)])


class _BenchmarkBlock:
    """A block of benchmark items with an index of the seeds used as join keys."""

    def __init__(self, items: list[Row], rules: TilingRules) -> None:
        words = _split_normalized_words(
            pa.array([item.text for item in items], pa.large_string())
        )
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        self.lengths = words.counts()
        self._rules = rules
        self._offsets = words.offsets
        self._words = words.hashes()
        self._seed_at = RollingHash(self._words).windows(rules.min_match)

        starts = words.window_starts(rules.min_match)
        seeds = self._seed_at[starts]
        self._may_be_seed = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_seed[seeds >> (64 - _FILTER_BITS)] = True

        is_frequent = _frequent_seed_mask(words, seeds, rules)
        self.joined = _SeedIndex(seeds[~is_frequent], starts[~is_frequent])
        self._spared_words = np.zeros(len(items))
        item_indices, covered_words = self._covered_words(starts[is_frequent])
        self._spared_words[item_indices] = covered_words

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, list[Tile]]]:
        """Yield ``(text index, item index, tiles)`` for each matching text and item."""
        words = _split_normalized_words(texts)
        min_match = self._rules.min_match
        hashes = words.hashes()
        starts = words.window_starts(min_match)
        seeds = RollingHash(hashes).windows(min_match)[starts]
        passes_filter = self._may_be_seed[seeds >> (64 - _FILTER_BITS)]
        seeds = seeds[passes_filter]
        starts = starts[passes_filter]
        for text_idx, (lo, hi) in enumerate(
            pairwise(starts.searchsorted(words.offsets).tolist())
        ):
            if lo == hi or not len(candidates := self._candidates(seeds[lo:hi])):
                continue
            doc_words = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            doc_seeds = _SeedIndex(
                seeds[lo:hi], starts[lo:hi] - words.offsets[text_idx]
            )
            for item_idx in candidates.tolist():
                start, end = self._offsets[item_idx : item_idx + 2]
                matched_starts = doc_seeds.starts_of(
                    self._seed_at[start : end - min_match + 1]
                )
                tiles = tiles_at_seeds(
                    self._words[start:end], doc_words, matched_starts, min_match
                )
                if self._is_enough(item_idx, sum(tile.length for tile in tiles)):
                    yield text_idx, item_idx, tiles

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        if not len(matched_starts := self.joined.starts_of(seeds)):
            return matched_starts
        items, covered_words = self._covered_words(matched_starts)
        if not len(
            items := items[
                self._is_enough(items, covered_words + self._spared_words[items])
            ]
        ):
            return items
        starts = concat_ranges(
            self._offsets[items], self.lengths[items] - self._rules.min_match + 1
        )
        items, covered_words = self._covered_words(
            starts[np.isin(self._seed_at[starts], seeds)]
        )
        return items[self._is_enough(items, covered_words)]

    def _covered_words(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items with seeds at the ascending ``starts`` and their covered word counts."""
        item_indices = self._offsets.searchsorted(starts, "right") - 1
        items, inverse = np.unique(item_indices, return_inverse=True)
        return items, np.bincount(
            inverse, count_newly_covered(starts, self._rules.min_match)
        )

    def _is_enough(
        self, items: np.ndarray | int, covered_words: np.ndarray | int
    ) -> np.ndarray:
        return covered_words / self.lengths[items] >= self._rules.min_coverage


def _frequent_seed_mask(
    words: Words, seeds: np.ndarray, rules: TilingRules
) -> np.ndarray:
    """Flag each item's most frequent seeds, keeping their combined coverage below the threshold."""
    starts = words.window_starts(rules.min_match)
    item_indices = words.owners()
    lengths = words.counts()
    _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
    seed_freqs = counts[inverse]
    max_freq_per_word = np.zeros(len(item_indices), np.int64)
    for offset in range(rules.min_match):
        max_freq_per_word[starts + offset] = np.maximum(
            max_freq_per_word[starts + offset], seed_freqs
        )

    max_excluded_words = (lengths * rules.min_coverage).astype(np.int64)
    max_excluded_words -= (
        max_excluded_words / np.maximum(lengths, 1) >= rules.min_coverage
    )
    sorted_freqs = max_freq_per_word[np.lexsort((-max_freq_per_word, item_indices))]
    cutoff_freqs = sorted_freqs[
        (words.offsets[:-1] + max_excluded_words)[item_indices[starts]]
    ]
    return seed_freqs > np.maximum(cutoff_freqs, _RARE_SEED_USES)


def _scan(texts: DataFrame, benchmark_block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = broadcast_object(texts.sparkSession, benchmark_block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = broadcast_block.value
        for chunk in iter_chunks(batches):
            if matches := list(block.matches(chunk["text"])):
                row_indices, item_indices, tiles = map(list, zip(*matches))
                yield pa.record_batch(
                    {
                        "document": chunk["document"].take(row_indices),
                        "item_id": block.item_ids.take(item_indices),
                        "item_words": block.lengths[item_indices],
                        "tiles": pa.array(tiles, _TILES_TYPE),
                    }
                )

    try:
        return materialize(texts.mapInArrow(scan, _MATCHES_SCHEMA), "contamination")
    finally:
        broadcast_block.destroy()
