"""Tests for section token counts against a per-token reference using the tokenizer's offsets."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from slicemeter.llm.queries import LINE_SECTIONS
from slicemeter.llm.token_counts import (
    SECTIONS_TYPE,
    CrossingPolicy,
    allocate_tokens,
    count_field_tokens,
    count_section_tokens,
)
from slicemeter.llm.tokenizing import Vocabulary, tokenizer_path
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

RANKS = tokenizer_path("byte_bpe_50k.tiktoken")
BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def offsets_of():
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_allocation(token_spans, sections, policy):
    counts = [0.0] * len(sections)
    for token_start, token_end in token_spans:
        overlaps = [
            len(range(max(token_start, start), min(token_end, end)))
            for start, end in sections
        ]
        if not any(overlaps):
            continue
        if policy is CrossingPolicy.PROPORTIONAL:
            counts = [
                count + overlap / sum(overlaps)
                for count, overlap in zip(counts, overlaps)
            ]
        elif policy is CrossingPolicy.FIRST:
            counts[[overlap > 0 for overlap in overlaps].index(True)] += 1
        else:
            counts[overlaps.index(max(overlaps))] += 1
    return counts


@given(
    st.lists(st.integers(1, 6), max_size=12),
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 12)), max_size=6),
    st.sampled_from(CrossingPolicy),
)
def test_allocation_matches_reference_for_each_policy(token_lengths, spans, policy):
    ends = np.cumsum(token_lengths, dtype=np.int64)
    starts = ends - np.array(token_lengths, np.int64)
    sections = sorted((start, start + length) for start, length in spans)
    counts, _ = allocate_tokens(
        starts, ends, *np.array(sections, np.int64).reshape(-1, 2).T, policy
    )
    assert counts.tolist() == pytest.approx(
        reference_token_allocation(zip(starts, ends), sections, policy)
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], generate_text(1), "a" + " " * 2001 + "b \n" * 3 + "   "],
)
def test_tiktoken_spans_match_huggingface_offsets(offsets_of, text):
    assert list(zip(*Vocabulary.read(RANKS).span_finder()(text))) == offsets_of(text)


def test_encodes_very_long_whitespace_run():
    text = " " * 1_100_000 + "x"
    assert Vocabulary.read(RANKS).span_finder()(text)[1][-1] == len(text)


def test_edge_case_line_tokens_sum_to_document_totals_without_shuffle(
    spark, offsets_of
):
    counts_df = count_section_tokens(
        make_df(spark, make_edge_case_rows()), LINE_SECTIONS, RANKS
    )
    token_counts, line_counts = Counter(), Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        token_counts[doc_id] += len(offsets_of(text))
        line_counts[doc_id] += len(re.findall(LINE_SECTIONS, text or "")) or 1
    totals = counts_df.groupBy("doc_id").agg(F.sum("n_tokens"), F.count("*")).collect()
    assert {row[0]: row[1:] for row in totals} == {
        key: (token_counts[key], line_counts[key]) for key in line_counts
    }
    assert "hashpartitioning" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("tokenizer_file", [RANKS, tokenizer_path("word_bpe_49k.json")])
@pytest.mark.parametrize(
    ("crossing", "head", "tail"),
    [
        (CrossingPolicy.FIRST, 1, 0),
        (CrossingPolicy.LARGEST_OVERLAP, 0, 1),
        (CrossingPolicy.PROPORTIONAL, 0.4, 0.6),
    ],
)
def test_boundary_crossing_token_is_allocated_by_policy(
    spark, tokenizer_file, crossing, head, tail
):
    sections = [("tail", 2, 5), None, ("head", None, 2), ("beyond", 99, None)]
    documents_df = spark.createDataFrame(
        [(1, "hello world", sections)],
        f"doc_id bigint, text string, parts {SECTIONS_TYPE}",
    )
    counts_df = count_section_tokens(
        documents_df, col("parts"), tokenizer_file, crossing
    )
    assert collect_tuples(
        counts_df, "section_index", "section", "n_tokens", "n_crossing", "doc_tokens"
    ) == [
        (0, "head", head, 1, 2),
        (1, "tail", tail, 1, 2),
        (2, "beyond", 0, 0, 2),
        (None, None, 1, 0, 2),
    ]


def test_fields_are_concatenated_before_encoding(spark):
    records_df = spark.createDataFrame(
        [(1, "inter", None, "national law")],
        "doc_id bigint, a string, b string, text string",
    )
    counts_df = count_field_tokens(records_df, ["a", "b", "text"], RANKS, separator="")
    assert collect_tuples(counts_df, "section", "n_tokens") == [
        ("a", 0),
        ("b", 0),
        ("text", 2),
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_section_tokens(make_df(spark, []), LINE_SECTIONS, RANKS).collect() == []
    )
