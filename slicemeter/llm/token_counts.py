"""Token counts per field or section, computed from the character spans of a document's tokens.

Tokenizing each section separately would produce different tokens at its boundaries than the model
sees. Instead, each document is tokenized once and its token spans are joined to its section
intervals. Both are in the same row, so the join takes two binary searches and needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    ifnull,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from slicemeter.llm.frames import broadcast_object
from slicemeter.llm.texts import (
    iter_chunks,
    document_text,
    to_python_objects,
    concat_ranges,
)
from slicemeter.llm.tokenizing import SpanFinder, Vocabulary

SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"

_COUNTS_SCHEMA = (
    "doc_id bigint, section_index int, section string, start bigint, end bigint, "
    "n_tokens double, n_crossing bigint, doc_tokens bigint"
)
_COUNT_FIELDS = pa.struct(
    {
        "doc_id": pa.int64(),
        "section_index": pa.int32(),
        "section": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_tokens": pa.float64(),
        "n_crossing": pa.int64(),
        "doc_tokens": pa.int64(),
    }
)

Section = tuple[str | None, int, int]


class CrossingPolicy(Enum):
    """Policy for allocating a token that overlaps multiple sections."""

    FIRST = "in the earliest of them"
    LARGEST_OVERLAP = (
        "in the one that holds most of its characters; of equals, the earliest"
    )
    PROPORTIONAL = "in each of them, by its share of the overlapping characters"


def count_section_tokens(
    documents: DataFrame,
    sections: str | Column,
    tokenizer_file: str,
    crossing_policy: CrossingPolicy = CrossingPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Count tokens per section, returning one row for each section of each document.

    ``sections`` is either a column of ``SECTIONS_TYPE`` with code point offsets (end exclusive), or
    a regular expression whose matches define the sections, each named after the group that matched.
    Sections are indexed by start, then end. They may overlap or leave gaps, and are clipped to the
    text. A null bound defaults to the start or end of the text. Null sections and null lists are
    ignored.

    ``n_tokens`` is a whole number unless the policy is proportional. ``n_crossing`` counts the
    tokens that cross the section's boundaries. Tokens outside every section are reported in an
    extra row with a null ``section_index``, so a document's counts sum to its ``doc_tokens``. A
    document without sections, such as a null or empty text, has only that row. Duplicate rows are
    counted separately, null IDs are preserved, and empty input produces empty output.
    """
    vocabulary = broadcast_object(
        documents.sparkSession, Vocabulary.read(tokenizer_file)
    )
    pattern = re.compile(sections) if isinstance(sections, str) else None
    sections_col = lit(None) if pattern else sections

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        find_spans = None
        for chunk in iter_chunks(batches):
            find_spans = find_spans or vocabulary.value.span_finder()
            rows = []
            for doc_id, text, raw_sections in zip(
                chunk["doc_id"].to_pylist(),
                to_python_objects(chunk["text"]),
                chunk["sections"].to_pylist(),
            ):
                doc_sections = (
                    _match_sections(pattern, text)
                    if pattern
                    else _clip_sections(raw_sections or [], len(text))
                )
                rows.extend(
                    _document_rows(
                        doc_id, text, doc_sections, find_spans, crossing_policy
                    )
                )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _COUNT_FIELDS))

    return documents.select(
        col("doc_id").cast("long"),
        document_text().alias("text"),
        sections_col.cast(SECTIONS_TYPE).alias("sections"),
    ).mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    tokenizer_file: str,
    separator: str = "\n",
    crossing_policy: CrossingPolicy = CrossingPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and apply ``count_section_tokens`` to the result.

    Each field becomes a section. Null fields are treated as empty strings.
    """
    values = [make_valid_utf8(ifnull(col(f).cast("string"), lit(""))) for f in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    documents = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("fields"),
    )
    return count_section_tokens(
        documents, col("fields"), tokenizer_file, crossing_policy
    )


def allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    crossing_policy: CrossingPolicy,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and its number of boundary-crossing tokens."""
    # Some tokenizers trim a whitespace token to an empty span; map it to the preceding character.
    token_ends = np.maximum(token_ends, 1)
    token_starts = np.minimum(token_starts, token_ends - 1)

    first_tokens = token_ends.searchsorted(starts, "right")
    n_overlapping = np.where(
        starts < ends, token_starts.searchsorted(ends) - first_tokens, 0
    )
    token_indices = concat_ranges(first_tokens, n_overlapping)
    section_indices = np.repeat(np.arange(len(starts)), n_overlapping)
    span_starts = token_starts[token_indices]
    span_ends = token_ends[token_indices]
    overlap = np.minimum(span_ends, ends[section_indices]) - np.maximum(
        span_starts, starts[section_indices]
    )

    if crossing_policy is CrossingPolicy.PROPORTIONAL:
        weights = overlap / np.bincount(token_indices, overlap)[token_indices]
    else:
        priority = len(starts) - section_indices
        if crossing_policy is CrossingPolicy.LARGEST_OVERLAP:
            priority += overlap * len(starts)
        max_priority = np.zeros(len(token_starts), np.int64)
        np.maximum.at(max_priority, token_indices, priority)
        weights = priority == max_priority[token_indices]
    n_crossing = np.bincount(
        section_indices[overlap < span_ends - span_starts], minlength=len(starts)
    )
    return np.bincount(section_indices, weights, minlength=len(starts)), n_crossing


def _match_sections(pattern: re.Pattern, text: str) -> list[Section]:
    return [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]


def _clip_sections(raw_sections: list[dict | None], text_length: int) -> list[Section]:
    sections = []
    for section in filter(None, raw_sections):
        start = min(max(section["start"] or 0, 0), text_length)
        end = (
            text_length
            if section["end"] is None
            else min(max(section["end"], start), text_length)
        )
        sections.append((section["name"], start, end))
    return sorted(sections, key=lambda section: section[1:])


def _document_rows(
    doc_id: int | None,
    text: str,
    sections: list[Section],
    find_spans: SpanFinder,
    crossing_policy: CrossingPolicy,
) -> Iterator[tuple]:
    token_starts, token_ends = find_spans(text)
    total_tokens = len(token_starts)
    starts, ends = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    n_tokens, n_crossing = allocate_tokens(
        token_starts, token_ends, starts, ends, crossing_policy
    )
    for index, (section, *counts) in enumerate(
        zip(sections, n_tokens.tolist(), n_crossing.tolist())
    ):
        yield doc_id, index, *section, *counts, total_tokens
    n_unallocated = round(total_tokens - n_tokens.sum())
    if n_unallocated or not sections:
        yield doc_id, None, None, None, None, n_unallocated, 0, total_tokens
