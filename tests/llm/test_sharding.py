"""Tests for bin packing against an item-by-item best-fit-decreasing reference."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from slicemeter.llm.packing import best_fit_decreasing, pack_into_bins
from slicemeter.llm.queries import stored_size, text_digest
from slicemeter.llm.sharding import assign_shards
from tests.builders import collect_tuples
from tests.llm.corpus import make_df, make_document_rows, make_edge_case_rows

item_sizes = st.lists(st.integers(1, 60), max_size=120)


def reference_bin_packing(items, capacity):
    bins = []
    for size in sorted(items, reverse=True):
        if candidates := [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]:
            max(candidates, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_bin_contents(plan):
    bins = defaultdict(list)
    for size, count, bin_id in plan:
        bins[bin_id] += [size] * count
    return [bins[bin_id] for bin_id in range(len(bins))]


def assert_contiguous_slots(sharded_df):
    slots = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df, "shard", "slot"):
        slots[shard].append(slot)
    assert list(slots) == list(range(len(slots)))
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )


@given(item_sizes, st.integers(1, 100))
def test_best_fit_decreasing_matches_reference(items, capacity):
    assert get_bin_contents(
        best_fit_decreasing(Counter(items), capacity)
    ) == reference_bin_packing(items, capacity)


@given(item_sizes, st.integers(1, 12))
def test_fixed_bin_count_packs_all_items_evenly(items, bin_count):
    bins = get_bin_contents(pack_into_bins(Counter(items), bin_count))
    assert len(bins) <= bin_count and sorted(sum(bins, [])) == sorted(items)
    assert all(
        sum(bin_items) <= sum(items) / bin_count + max(items) for bin_items in bins
    )


def test_bin_tree_stays_shallow_with_many_distinct_sizes():
    plan = best_fit_decreasing(dict.fromkeys(range(20_001, 40_001), 1), 40_000)
    assert len(get_bin_contents(plan)) == 20_000


def test_shard_assignment_matches_reference(spark):
    rng = random.Random(1)
    texts = [rng.choice("abcdefgh") * rng.randint(1, 12) for _ in range(150)]
    sharded_df = assign_shards(
        make_df(spark, make_document_rows(texts)),
        length("text"),
        col("text"),
        capacity=31,
    )
    shards = defaultdict(Counter)
    for shard, text in collect_tuples(sharded_df, "shard", "text"):
        shards[shard][text] += len(text)
    expected = reference_bin_packing(
        [len(text) * n for text, n in Counter(texts).items()], 31
    )
    assert [
        sorted(groups.values(), reverse=True) for groups in shards.values()
    ] == expected
    assert_contiguous_slots(sharded_df)


def test_hot_key_is_isolated_and_other_shards_are_balanced(spark):
    skewed_df = spark.range(30_000).select(
        col("id").alias("doc_id"),
        when(col("id") % 3 > 0, col("id")).alias("family"),
        when(col("id") % 100 == 1, 20_001)
        .otherwise(col("id") % 7 + 400)
        .alias("bytes"),
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, col("bytes"), col("family"), shard_count=9)
        for df in (skewed_df, skewed_df.repartition(5))
    )
    loads_df = sharded_df.groupBy("shard").agg(
        F.sum("bytes").alias("load"), F.count("family").alias("n")
    )
    hot_shard, *other_shards = collect_tuples(loads_df, "shard", "load", "n")
    assert hot_shard[2] == 0 and len(other_shards) == 8
    assert max(load for _, load, _ in other_shards) < 1.005 * min(
        load for _, load, _ in other_shards
    )
    assert_contiguous_slots(sharded_df)
    assert collect_tuples(sharded_df, "doc_id", "shard", "slot") == collect_tuples(
        repartitioned_df, "doc_id", "shard", "slot"
    )


def test_edge_case_rows_get_slots_and_preserve_columns(spark):
    documents_df = make_df(spark, make_edge_case_rows()).withColumn(
        "slot", lit("stale")
    )
    sharded_df = assign_shards(
        documents_df, stored_size(), text_digest(), shard_count=4
    )
    assert sharded_df.columns == [*documents_df.columns, "shard"]
    assert collect_tuples(sharded_df, "doc_id", "text", "size") == collect_tuples(
        documents_df, "doc_id", "text", "size"
    )
    assert_contiguous_slots(sharded_df)


def test_null_and_negative_sizes_are_treated_as_zero(spark):
    sharded_df = assign_shards(
        make_df(spark, make_edge_case_rows()),
        col("n_chars"),
        col("doc_id"),
        capacity=99,
    )
    assert set(collect_tuples(sharded_df, "shard")) == {(0,)}


def test_handles_empty_input_and_rejects_conflicting_limits(spark):
    documents_df = make_df(spark, [])
    assert (
        assign_shards(
            documents_df, stored_size(), text_digest(), shard_count=3
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(
            documents_df, stored_size(), text_digest(), shard_count=3, capacity=9
        )
