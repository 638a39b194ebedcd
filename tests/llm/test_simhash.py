"""Tests for SimHash grouping against bitwise reference fingerprints and all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from slicemeter.llm.components import connected_components, spanning_forest
from slicemeter.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    simhash,
)
from slicemeter.llm.vantage import VantageTree, covering_bands
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def find_close_pairs(points, max_distance):
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return points[left], points[right]


@pytest.fixture(scope="module")
def points():
    """Return isolated fingerprints, chains of near-duplicates, and one dense cluster."""
    rng = random.Random(5)
    values = {0, 3, 2**64 - 1, 2**63 - 1}

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(500):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 9])):
            values.add(value := flip_random_bits(value, rng.randint(1, 3)))
    values |= {flip_random_bits(2**63, rng.randint(1, 3)) for _ in range(600)}
    return np.array(sorted(values), np.uint64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", "a b c " * 9, generate_text(1, 9000)]
)
def test_simhash_matches_bitwise_majority_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize(("leaf_size", "reach"), [(1, 2), (16, 0), (16, 2), (200, 5)])
def test_tree_search_matches_brute_force(points, leaf_size, reach):
    matches = VantageTree(points, leaf_size).search(points, reach)
    pairs = [pair for left, right in matches for pair in zip(left, right)]
    assert sorted(pairs) == sorted(zip(*find_close_pairs(points, reach)))


def test_triangle_inequality_prunes_most_comparisons(points):
    tree = VantageTree(points, 8)
    comparisons = sum(
        len(tree.leaves[leaf]) * len(query_indices)
        for leaf, query_indices in tree.descend(points, 2)
    )
    assert comparisons < len(points) ** 2 / 4


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_spanning_forest_preserves_connectivity(edges):
    nodes, roots = spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(edges)


def test_connected_components_handles_long_chain_hub_and_self_loops(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (7000, 7000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_tuples(roots_df, "node", "root") == sorted(
        reference_connected_components(edges).items()
    )


def test_hamming_edges_preserve_connectivity_across_small_shards(spark, points):
    signed_values = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, SimHashRules(shard_size=64)).collect()
    expected = zip(
        *(side.view(np.int64).tolist() for side in find_close_pairs(points, 2))
    )
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        generate_text(seed % 6, 900) + " more" * (seed % 5) + f" end{seed % 4}"
        for seed in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper().replace(" ", "\t ")]
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = [(a, b) for a, _ in enumerate(texts) for b in range(a)]
    roots = reference_connected_components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert any(fingerprints[node] != fingerprints[root] for node, root in roots.items())

    groups_df = find_near_duplicate_groups(make_df(spark, make_document_rows(texts)))
    actual = collect_tuples(groups_df, "doc_id", "fingerprint", "component_id")
    assert [(doc_id, value % 2**64, root) for doc_id, value, root in actual] == [
        (doc_id, value, roots.get(doc_id, doc_id))
        for doc_id, value in enumerate(fingerprints)
    ]


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    documents_df = make_df(spark, [*make_edge_case_rows(), (5, generate_text(904))])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [-(2**63), 5, 1000, *range(1003, 1009), 2**63 - 1, 2**63 - 1]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("reach", range(6))
def test_banded_trees_together_find_all_close_pairs(reach):
    rng = np.random.default_rng(reach)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (3, 4, 400), np.uint64)
    centres = rng.integers(0, 2**64, (4, 1), np.uint64)
    points = np.unique(centres ^ np.bitwise_xor.accumulate(flip_masks))
    pair_indices = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= reach)
    actual = {
        pair
        for band in covering_bands(reach)
        for left, right in VantageTree(points, 8, band).search(points, reach)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == set(map(tuple, points[pair_indices].tolist()))


def test_leaf_size_is_respected_when_points_share_a_band():
    points = np.random.default_rng(0).integers(0, 2**32, 5000, np.uint64)
    for band in covering_bands(2):
        assert max(map(len, VantageTree(points, 32, band).leaves)) <= 32


def test_banded_search_visits_fewer_leaves_than_full_width_search():
    points = np.random.default_rng(0).integers(0, 2**64, 1 << 17, np.uint64)

    def count_leaf_visits(tree):
        return sum(
            len(query_indices) for _, query_indices in tree.descend(points[:500], 2)
        )

    banded_visits = sum(
        count_leaf_visits(VantageTree(points, 32, band)) for band in covering_bands(2)
    )
    assert banded_visits < count_leaf_visits(VantageTree(points, 32)) / 2
