"""Tests for decontamination, checking greedy string tiling against a brute-force reference."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from slicemeter.llm import decontamination, tiling
from slicemeter.llm.decontamination import (
    TilingRules,
    drop_contaminated,
    find_contamination,
)
from slicemeter.llm.texts import RollingHash, Words
from slicemeter.llm.tiling import greedy_tiles
from tests.builders import collect_tuples
from tests.llm.corpus import (
    make_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

ITEM_WORDS = [f"q{i}" for i in range(20)]
BENCHMARK = [
    (7, " ".join(ITEM_WORDS)),
    (8, generate_text(77, 40)),
    (9, "too few words"),
    (10, None),
    (11, "?!"),
]

token_sequences = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiling(item, document, min_match):
    item, document, tiles = list(item), list(document), []
    while True:
        longest = (0, 0, 0)
        for item_pos in range(len(item)):
            for doc_pos in range(len(document)):
                matches = [
                    a == b for a, b in zip(item[item_pos:], document[doc_pos:])
                ] + [False]
                if matches.index(False) > longest[2]:
                    longest = (item_pos, doc_pos, matches.index(False))
        item_pos, doc_pos, length = longest
        if length < min_match:
            return sorted(tiles)
        tiles.append(longest)
        item[item_pos : item_pos + length], document[doc_pos : doc_pos + length] = (
            "i" * length,
            "d" * length,
        )


def embed_passages(seed, *passages):
    return " ".join(
        f"{generate_text(seed, 30)} {' '.join(passage)}" for passage in passages
    )


def make_block(texts, rules=TilingRules()):
    items = [Row(item_id=item_id, text=text) for item_id, text in enumerate(texts)]
    return decontamination._BenchmarkBlock(items, rules)


@settings(max_examples=300, deadline=None)
@given(token_sequences, token_sequences, st.integers(1, 5))
def test_greedy_tiles_match_reference(item, document, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(document, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(item, document, min_match)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(token_sequences, min_size=1, max_size=5),
    st.lists(token_sequences, min_size=1, max_size=3),
    st.integers(1, 4),
    st.sampled_from([0.1, 0.3, 0.5, 0.7, 1.0]),
)
def test_pruning_common_seeds_preserves_all_matches(
    items, documents, min_match, min_coverage
):
    expected = [
        (doc_index, item_id, tiles)
        for doc_index, document in enumerate(documents)
        for item_id, item in enumerate(items)
        if (tiles := reference_greedy_tiling(item, document, min_match))
        and sum(length for _, _, length in tiles) / len(item) >= min_coverage
    ]
    item_texts, doc_texts = (
        [" ".join(map(str, seq)) for seq in seqs] for seqs in (items, documents)
    )
    with patch.object(decontamination, "_RARE_SEED_USES", 0):
        block = make_block(item_texts, TilingRules(min_match, min_coverage))
    assert list(block.matches(pa.array(doc_texts))) == expected


def test_phrase_shared_by_all_items_yields_no_candidates():
    phrase = "which of the following statements is correct"
    items = [f"{phrase} {generate_text(seed, 20)}" for seed in range(200)]
    block = make_block(items)
    seeds = RollingHash(Words.split(pa.array([phrase])).hashes()).windows(4)
    assert not len(block.joined.starts_of(seeds))

    partial_item = " ".join(items[5].split()[:14])
    assert list(block.matches(pa.array([phrase, partial_item]))) == [
        (1, 5, [(0, 0, 14)])
    ]


def test_full_benchmark_copy_tiles_only_a_short_span_per_item():
    items = [generate_text(seed, 30) for seed in range(100)]
    with patch.object(tiling, "greedy_tiles", wraps=greedy_tiles) as tiling_spy:
        matches = list(make_block(items).matches(pa.array([" ".join(items)])))
    assert matches == [(0, item_id, [(0, 30 * item_id, 30)]) for item_id in range(100)]
    assert max(len(call.args[1]) for call in tiling_spy.call_args_list) < 60


@pytest.mark.parametrize("block_chars", [1 << 20, 100])
def test_detects_full_reordered_and_half_items_but_not_lower_coverage(
    spark, block_chars
):
    texts = [
        embed_passages(0, ITEM_WORDS).upper().replace(" ", ",\n"),
        embed_passages(
            1, ITEM_WORDS[15:], ITEM_WORDS[:4], ITEM_WORDS[9:15], ITEM_WORDS[4:9]
        ),
        embed_passages(2, ITEM_WORDS[3:13]),
        embed_passages(3, ITEM_WORDS[3:12]),
        embed_passages(4, *[ITEM_WORDS[:8]] * 5),
        embed_passages(5, *(ITEM_WORDS[start : start + 3] for start in range(18))),
        embed_passages(6, ITEM_WORDS[:7], ITEM_WORDS[6:10]),
        generate_text(7, 220_000) + " " + BENCHMARK[1][1],
    ]
    benchmark = make_df(spark, BENCHMARK + BENCHMARK[:1], "benchmark")
    rules = TilingRules(block_chars=block_chars)
    matches = find_contamination(
        make_df(spark, make_document_rows(texts)), benchmark, rules
    )
    expected = [(0, 7, 1), (1, 7, 1), (2, 7, 0.5), (7, 8, 1)]
    assert collect_tuples(matches, "doc_id", "item_id", "coverage") == expected
    reordered = matches.filter("doc_id = 1").first()
    assert reordered.tiles == [(0, 65, 4), (4, 135, 5), (9, 99, 6), (15, 30, 5)]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_drops_contaminated_rows_and_preserves_edge_cases(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("slicemeter.llm.frames.BROADCAST_ROWS", broadcast_rows)
    contaminated_rows = [
        (doc_id, embed_passages(1, ITEM_WORDS)) for doc_id in (None, 1000, 5, 5)
    ]
    documents = make_df(spark, make_edge_case_rows() + contaminated_rows)
    result = drop_contaminated(
        documents, make_df(spark, [(None, " ".join(ITEM_WORDS))], "benchmark")
    )
    assert result.columns == documents.columns
    assert collect_tuples(result, "doc_id", "text") == collect_tuples(
        make_df(spark, make_edge_case_rows()), "doc_id", "text"
    )


def test_handles_empty_tables_and_tables_without_seeds(spark):
    documents = make_df(spark, make_document_rows(["too few words", None]))
    assert drop_contaminated(documents, make_df(spark, [], "benchmark")).count() == 2
    assert (
        drop_contaminated(documents, make_df(spark, BENCHMARK[2:], "benchmark")).count()
        == 2
    )
    assert (
        drop_contaminated(
            make_df(spark, []), make_df(spark, BENCHMARK, "benchmark")
        ).count()
        == 0
    )
