"""Exact substring deduplication using seed-and-extend matching.

1. **Seed.** In every window of ``min_words`` words, winnowing selects the ``anchor_words``-gram
   with the smallest hash. Identical windows select the same anchor at the same offset, so no repeat
   is missed, and only about one position in seven is shuffled. Exact duplicate texts, and seeds
   that occur verbatim earlier in the same text, are known repeats and skip the join and extension.
2. **Join.** Each seed whose anchor occurs more than once is joined to that anchor's earliest seed.
   A passage shared by a million documents therefore produces only a million pairs.
3. **Extend.** Each pair is compared word by word in both directions. Seeds that diverge from the
   earliest seed may still match each other, so their unmatched parts are expanded into full
   windows, and each window is matched to its earliest occurrence.
4. **Merge.** Overlapping matches within a document are merged into maximal repeats.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    nullif,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from slicemeter.functions.hints import evaluate_once
from slicemeter.llm.cutting import remove_passages
from slicemeter.llm.frames import (
    broadcast_if_small,
    document_key,
    short_lived_shuffles,
    temp_column_name,
)
from slicemeter.llm.texts import (
    RollingHash,
    Words,
    chunk_bounds,
    iter_chunks,
    document_text,
    to_python_objects,
)
from slicemeter.session import materialize, staged

_DOCUMENT_KEY_FIELD = "document struct<doc_id: bigint, text_hash: bigint>"
_SUMMARIES_SCHEMA = (
    f"{_DOCUMENT_KEY_FIELD}, digest binary, n_words bigint, anchors array<bigint>, "
    "own_repeats array<struct<start: bigint, end: bigint>>"
)
_SEEDS_SCHEMA = f"{_DOCUMENT_KEY_FIELD}, anchor bigint, start int, lead int, length int, passage string"
_CLEANED_TEXT_TYPE = (
    "struct<text: string, n_words: bigint, n_removed: bigint, "
    "repeats: array<struct<start: bigint, end: bigint, source_id: bigint>>>"
)


@dataclass(frozen=True)
class RepeatRules:
    """Configuration for substring deduplication.

    ``min_words`` is the minimum length of a repeat. ``anchor_words`` affects performance, not which
    words are removed: a smaller value produces fewer anchors but more chance matches.
    """

    min_words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")


def remove_repeats(
    documents: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Remove passages that duplicate earlier text from the ``text`` column of ``documents``.

    A word is removed if it falls in a window of ``min_words`` words that also occurs earlier,
    either in a document with a smaller ``doc_id`` or starting earlier in the same document. Windows
    are matched against the original input. The remaining text keeps its line breaks and spacing,
    and a text without repeats is unchanged.

    All other columns are preserved, and three are added or replaced: ``n_words`` (the input word
    count), ``n_removed`` and ``repeats``. Each maximal repeat has its word positions (end
    exclusive) and the ``source_id`` of a document with an earlier occurrence of its beginning.

    Null and empty texts have no words and are left unchanged. Null IDs sort first, and different
    texts with the same ID are ordered by hash. Duplicate rows are treated as one document and all
    receive the same result. Empty input produces empty output.
    """
    texts = documents.select(
        document_key().alias("document"), document_text().alias("text")
    )
    with short_lived_shuffles(documents.sparkSession):
        with staged(_summarize_documents(texts, rules)) as summaries:
            with_originals = _with_originals(summaries)
            known_repeats = materialize(
                _find_copies_and_self_repeats(with_originals), "plain-repeats"
            )
            shared_anchors = _find_shared_anchors(
                with_originals.where(col("original").isNull())
            )
        with staged(_find_shared_seeds(texts, shared_anchors, rules)) as seeds:
            extended_seeds = materialize(_extend_seeds(seeds, rules), "extensions")
        matches = known_repeats.union(
            _find_earliest_seed_matches(extended_seeds, rules)
        )
        matches = matches.union(_find_remaining_matches(extended_seeds, rules))
        spans = sort_array(collect_set(struct("start", "end", "source_id"))).alias(
            "matches"
        )
        matches_by_document = materialize(
            matches.groupBy("document").agg(spans), "repeats"
        )

    key_col = temp_column_name()
    matches_col = temp_column_name()
    result_col = temp_column_name()
    return (
        documents.withColumn(key_col, document_key())
        .join(matches_by_document.toDF(key_col, matches_col), key_col, "left")
        .withColumn(
            result_col,
            arrow_udf(_clean_text_batches, _CLEANED_TEXT_TYPE)(
                document_text(), matches_col
            ),
        )
        .withColumn("text", coalesce(col(result_col).text, col("text").cast("string")))
        .withColumns(
            {
                name: col(result_col)[name]
                for name in ("n_words", "n_removed", "repeats")
            }
        )
        .drop(key_col, matches_col, result_col)
    )


class _Seeds(NamedTuple):
    """Anchors selected by winnowing a batch of texts, with positions in the flattened word array.

    ``starts`` and ``lengths`` span the windows that selected each anchor. A seed never needs to
    match beyond that span, because the next window belongs to another seed.
    """

    anchors: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def only(self, mask: np.ndarray) -> "_Seeds":
        return _Seeds(*(column[mask] for column in self))


def _winnow(words: Words, rules: RepeatRules) -> _Seeds:
    hashes = RollingHash(words.hashes()).windows(rules.anchor_words)
    anchors_per_window = rules.min_words - rules.anchor_words + 1
    n_windows = max(len(hashes) - anchors_per_window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, anchors_per_window):
        candidates = hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (candidates < min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)

    window_starts = words.window_starts(rules.min_words)
    selected = window_starts + min_offsets[window_starts]
    first_indices = np.flatnonzero(np.diff(selected, prepend=-1))
    positions = selected[first_indices]
    lengths = np.diff(first_indices, append=len(selected)) + rules.min_words - 1
    doc_indices = words.offsets.searchsorted(positions, "right") - 1
    return _Seeds(
        hashes[positions].view(np.int64),
        positions,
        window_starts[first_indices],
        lengths,
        doc_indices,
    )


def _is_repeated_seed(words: Words, seeds: _Seeds) -> np.ndarray:
    """Return a mask of the seeds that duplicate an earlier seed in the same text."""
    keys = pd.DataFrame({"owner": seeds.owners, "anchor": seeds.anchors})
    is_repeat = keys.duplicated(keep=False).to_numpy(copy=True)
    candidates = seeds.only(is_repeat)
    passages = to_python_objects(
        words.passages(candidates.starts, candidates.lengths).joined()
    )
    is_repeat[is_repeat] = keys[is_repeat].assign(passage=passages).duplicated()
    return is_repeat


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans sorted by start, returning each group's first index and its end."""
    max_ends = np.maximum.accumulate(np.append(0, ends))
    first_indices = np.flatnonzero(starts >= max_ends[:-1])
    return first_indices, max_ends[np.append(first_indices, len(starts))[1:]]


def _group_by_document(
    words: Words, positions: np.ndarray, values: pa.Array
) -> pa.Array:
    """Group values into one list per text, given their sorted positions in the flattened words."""
    offsets = pa.array(positions.searchsorted(words.offsets), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def _summarize_documents(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Compute each document's self-repeats (``own_repeats``) and its other seeds' ``anchors``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"])
            seeds = _winnow(words, rules)
            is_repeat = _is_repeated_seed(words, seeds)
            unique = seeds.only(~is_repeat)
            repeated = seeds.only(is_repeat)
            first_indices, ends = _merge_overlapping_spans(
                repeated.starts, repeated.starts + repeated.lengths
            )
            starts = repeated.starts[first_indices]
            doc_offsets = words.offsets[repeated.owners[first_indices]]
            spans = pa.StructArray.from_arrays(
                [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "document": chunk["document"],
                    "digest": chunk["digest"],
                    "n_words": words.counts(),
                    "anchors": _group_by_document(
                        words, unique.places, pa.array(unique.anchors)
                    ),
                    "own_repeats": _group_by_document(words, starts, spans),
                }
            )

    return texts.withColumn("digest", _digest(col("text"))).mapInArrow(
        summarize_partition, _SUMMARIES_SCHEMA
    )


def _digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use in equality comparisons."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def _with_originals(summaries: DataFrame) -> DataFrame:
    """Keep texts with at least one full window and add each exact duplicate's ``original`` key."""
    with_anchors = summaries.where(size("anchors") > 0)
    duplicate_digests = (
        summaries.groupBy("digest")
        .agg(F.min("document").alias("original"), count("*").alias("uses"))
        .where(col("uses") > 1)
    )
    joined = with_anchors.join(
        broadcast_if_small(materialize(duplicate_digests, "copied")), "digest", "left"
    )
    return joined.withColumn("original", nullif("original", "document"))


def _find_copies_and_self_repeats(summaries: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate, and ``own_repeats`` for other documents."""
    is_duplicate = col("original").isNotNull()
    full_span = struct(lit(0), "n_words")
    spans = when(
        is_duplicate, array(full_span).cast(summaries.schema["own_repeats"].dataType)
    )
    source_id = coalesce("original", "document").doc_id.alias("source_id")
    return summaries.select(
        "document", inline(spans.otherwise(col("own_repeats"))), source_id
    )


def _find_shared_anchors(summaries: DataFrame) -> DataFrame:
    """For each ``doc_id``, collect the ``anchors`` that occur more than once in the corpus."""
    anchors = summaries.select("document.doc_id", explode("anchors").alias("anchor"))
    duplicate_anchors = (
        anchors.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    with staged(duplicate_anchors) as shared_anchors:
        grouped = anchors.join(shared_anchors, "anchor", "semi").groupBy("doc_id")
        return materialize(
            grouped.agg(collect_set("anchor").alias("anchors")), "anchors"
        )


def _find_shared_seeds(
    texts: DataFrame, shared_anchors: DataFrame, rules: RepeatRules
) -> DataFrame:
    """Return seeds of shared anchors, each with its ``passage`` and anchor offset (``lead``)."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"])
            seeds = _winnow(words, rules)
            seeds = seeds.only(
                np.isin(seeds.anchors, chunk["anchors"].flatten().to_numpy())
            )
            seeds = seeds.only(~_is_repeated_seed(words, seeds))
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(seeds.owners),
                    "anchor": seeds.anchors,
                    "start": (seeds.starts - words.offsets[seeds.owners]).astype(
                        np.int32
                    ),
                    "lead": (seeds.places - seeds.starts).astype(np.int32),
                    "length": seeds.lengths.astype(np.int32),
                    "passage": words.passages(seeds.starts, seeds.lengths).joined(),
                }
            )

    join_condition = col("document.doc_id").eqNullSafe(col("doc_id"))
    return texts.join(shared_anchors, join_condition).mapInArrow(
        extract_seeds, _SEEDS_SCHEMA
    )


def _extend_seeds(seeds: DataFrame, rules: RepeatRules) -> DataFrame:
    """Find each seed's word range, ``low`` to ``high``, that matches its anchor's earliest seed.

    The earliest seed itself is excluded. ``passage`` is null unless it differs from that seed's.
    """
    earliest = F.min(struct("document", "start", "lead", "passage")).alias("first")
    first_seeds = materialize(seeds.groupBy("anchor").agg(earliest), "first-seeds")
    first_seed = col("first")
    anchor_offset = col("lead")

    def reversed_prefix(words: Column, offset: Column) -> Column:
        return reverse(F.slice(words, 1, offset))

    def suffix(words: Column, offset: Column) -> Column:
        return F.slice(words, offset + 1, rules.min_words)

    def count_matching_words(slice_words: Callable[[Column, Column], Column]) -> Column:
        seed_words = slice_words(split("passage", " "), anchor_offset)
        first_seed_words = slice_words(split(first_seed.passage, " "), first_seed.lead)
        is_equal = zip_with(
            seed_words, first_seed_words, lambda left, right: left.eqNullSafe(right)
        )
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    differs = (col("passage") != first_seed.passage) | (
        anchor_offset != first_seed.lead
    )
    return (
        seeds.join(first_seeds, "anchor")
        .where(
            (col("document") != first_seed.document)
            | (col("start") != first_seed.start)
        )
        .select(
            "document",
            "start",
            "length",
            first_seed.document.doc_id.alias("source_id"),
            when(differs, anchor_offset - count_matching_words(reversed_prefix))
            .otherwise(0)
            .alias("low"),
            when(differs, anchor_offset + count_matching_words(suffix))
            .otherwise(col("length"))
            .alias("high"),
            when(differs, col("passage")).alias("passage"),
        )
    )


def _find_earliest_seed_matches(
    extended_seeds: DataFrame, rules: RepeatRules
) -> DataFrame:
    start = col("start")
    low = col("low")
    high = col("high")
    return extended_seeds.where(high - low >= rules.min_words).select(
        "document",
        (start + low).alias("start"),
        (start + high).alias("end"),
        "source_id",
    )


def _find_remaining_matches(extended_seeds: DataFrame, rules: RepeatRules) -> DataFrame:
    """Find duplicates among the windows that did not match their anchor's earliest seed.

    Identical windows share an anchor, so every duplicate of an unmatched window is also unmatched.
    """
    offset = col("offset")
    window_size = rules.min_words
    window_text = concat_ws(" ", F.slice("words", offset + 1, window_size))
    unmatched_windows = (
        extended_seeds.where(col("high") - col("low") < col("length"))
        .withColumn("words", evaluate_once(split("passage", " ")))
        .withColumn("offset", explode(sequence(lit(0), col("length") - window_size)))
        .where((offset < col("low")) | (offset + window_size > col("high")))
        .select(
            _digest(window_text).alias("window"),
            struct("document", (col("start") + offset).alias("start")).alias("place"),
        )
    )
    windows = materialize(unmatched_windows, "windows")
    duplicate_windows = (
        windows.groupBy("window")
        .agg(F.min("place").alias("first"), count("*").alias("uses"))
        .where(col("uses") > 1)
    )
    return (
        windows.join(materialize(duplicate_windows, "first-windows"), "window")
        .where(col("place") != col("first"))
        .select(
            "place.document",
            "place.start",
            (col("place.start") + window_size).alias("end"),
            col("first.document.doc_id").alias("source_id"),
        )
    )


def _clean_text_batches(
    columns: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, matches in columns:
        for bounds in chunk_bounds(texts):
            yield _remove_matched_spans(texts[bounds], matches[bounds])


def _remove_matched_spans(texts: pa.Array, sorted_matches: pa.Array) -> pa.Array:
    """Merge each document's overlapping matches into repeats and remove them from its text.

    Unchanged texts are returned as null to avoid serializing them back from Python.
    """
    words = Words.split(texts)
    matches = sorted_matches.flatten()
    doc_indices = pc.list_parent_indices(sorted_matches).to_numpy()
    doc_offsets = words.offsets[doc_indices]
    starts = doc_offsets + matches.field("start").to_numpy()
    first_indices, ends = _merge_overlapping_spans(
        starts, doc_offsets + matches.field("end").to_numpy()
    )
    starts = starts[first_indices]
    doc_offsets = doc_offsets[first_indices]

    n_removed = np.bincount(
        doc_indices[first_indices], ends - starts, len(texts)
    ).astype(np.int64)
    changed_indices = pa.array(np.arange(len(texts)), mask=n_removed == 0)
    repeats = pa.StructArray.from_arrays(
        [
            starts - doc_offsets,
            ends - doc_offsets,
            matches.field("source_id").take(first_indices),
        ],
        ["start", "end", "source_id"],
    )
    return pa.record_batch(
        {
            "text": remove_passages(texts, words, starts, ends).take(changed_indices),
            "n_words": words.counts(),
            "n_removed": n_removed,
            "repeats": _group_by_document(words, starts, repeats),
        }
    ).to_struct_array()
