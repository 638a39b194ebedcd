"""Tests for substring deduplication against a reference that stores every word window."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slicemeter.llm.cutting import remove_passages
from slicemeter.llm.substrings import RepeatRules, remove_repeats
from slicemeter.llm.texts import Words
from tests.builders import collect_tuples
from tests.llm.corpus import (
    make_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_remove_words(text, removed_indices):
    parts = re.split(r"([^\x20\x09-\x0D]+)", text)
    separators, words = parts[::2], parts[1::2]
    output = [separators[0]]
    for is_removed, run in groupby(range(len(words)), removed_indices.__contains__):
        indices = list(run)
        at_start = indices[0] == 0
        at_end = indices[-1] == len(words) - 1
        next_separator = separators[indices[-1] + 1]
        if not is_removed:
            output += [part for i in indices for part in (words[i], separators[i + 1])]
        elif at_start and at_end:
            return ""
        elif at_end or (
            not at_start and next_separator.count("\n") > output[-1].count("\n")
        ):
            output[-1] = next_separator
    return "".join(output)


def reference_substring_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text, *_ in sorted(rows):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = reference_remove_words(text, removed_indices)
        assert split_words(deduplicated_text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((doc_id, deduplicated_text, len(words), len(removed_indices)))
    return results


def run_substring_dedup(spark, rows, rules=RepeatRules()):
    result_df = remove_repeats(make_df(spark, rows), rules)
    return collect_tuples(result_df, "doc_id", "text", "n_words", "n_removed")


@pytest.mark.parametrize(
    ("width", "anchor", "letters"), [(6, 2, "abcd"), (9, 4, "ab"), (4, 4, "abcdefg")]
)
def test_matches_reference_on_random_repeats(spark, width, anchor, letters):
    rng = random.Random(width)
    rows = make_document_rows(
        " ".join(rng.choices(letters, k=rng.randrange(45))) for _ in range(40)
    )
    assert run_substring_dedup(
        spark, rows, RepeatRules(width, anchor)
    ) == reference_substring_dedup(rows, width)


def test_matches_reference_on_copies_edits_and_overlapping_excerpts(spark):
    rng = random.Random(2)
    source_words = split_words(generate_text(0, 300))
    texts = ["again " * 70, "tick tock " * 30, *[generate_text(1)] * 30]
    for seed in range(2, 60):
        start = rng.randrange(280)
        excerpt = source_words[start : start + rng.choice([19, 20, 21, 35, 80])]
        if seed % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "edited"
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 9),
                    "\n".join(excerpt),
                    generate_text(-seed, seed % 4),
                ]
            )
        )
    rng.shuffle(texts)
    assert run_substring_dedup(
        spark, make_document_rows(texts, -20)
    ) == reference_substring_dedup(make_document_rows(texts, -20), 20)


def test_repeat_spans_are_maximal_and_include_source_id(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 25)
    rows = make_document_rows(
        [
            f"x {text_a}",
            f"{text_b} y",
            f"a b {text_a} c {text_b}",
            f"x {text_a}",
            "z " * 50,
        ]
    )
    repeats = dict(
        collect_tuples(remove_repeats(make_df(spark, rows)), "doc_id", "repeats")
    )
    assert repeats == {
        0: [],
        1: [],
        2: [(2, 62, 0), (63, 88, 1)],
        3: [(0, 61, 0)],
        4: [(1, 50, 4)],
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("aé漢  \n\n\t\r", max_size=16), max_size=5), st.randoms())
def test_removing_arbitrary_words_matches_reference(texts, rng):
    column = pa.array(["sliced off", *texts])[1:]
    words = Words.split(column)
    starts = np.flatnonzero([rng.random() < 0.5 for _ in words.values])
    expected = [
        reference_remove_words(text, set(starts - offset))
        for text, offset in zip(texts, words.offsets)
    ]
    assert remove_passages(column, words, starts, starts + 1).to_pylist() == expected


def test_preserves_whitespace_and_other_columns(spark):
    boilerplate = generate_text(1, 30)
    first_text = f"Title\n\n{boilerplate}\n"
    documents_df = make_df(
        spark,
        make_document_rows(
            [first_text, f"def f():\n\treturn  1 {boilerplate}\n\n  - end\n"]
        ),
    )
    result_df = remove_repeats(documents_df)
    assert dict(collect_tuples(result_df, "doc_id", "text")) == {
        0: first_text,
        1: "def f():\n\treturn  1\n\n  - end\n",
    }
    assert result_df.columns == [*documents_df.columns, "n_removed", "repeats"]
    changed_columns = ("text", "n_words", "n_removed", "repeats")
    assert sorted(result_df.drop(*changed_columns).collect()) == sorted(
        documents_df.drop(*changed_columns).collect()
    )


def test_preserves_edge_case_texts_and_orders_null_ids_first(spark):
    suffix = " ".join(split_words(make_edge_case_rows()[8][1])[-20:])
    rows = [*make_edge_case_rows(), (2000, suffix), (-5, generate_text(904))]
    expected = [
        (doc_id, text, len(split_words(text)), 0)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected += [(2000, "", 20, 20), (-5, "", 120, 120)]
    assert sorted(run_substring_dedup(spark, rows), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_rejects_oversized_anchor(spark):
    assert run_substring_dedup(spark, []) == []
    with pytest.raises(ValueError):
        RepeatRules(min_words=5, anchor_words=6)
