"""Tests for quality rules, using reference counts and synthetic low-quality documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slicemeter.llm.profiles import CHARACTER_CLASSES, TextProfiles, character_class
from slicemeter.llm.quality import (
    fit_references,
    jensen_shannon,
    evaluate_quality,
    filter_by_quality,
)
from tests.builders import collect_tuples
from tests.llm.corpus import (
    COMMON_WORDS,
    make_df,
    make_document_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Deliberately low-quality texts, each paired with the rule it violates.
LOW_QUALITY_CASES = [
    ("characters", generate_text(50).upper()),
    ("characters", generate_text(51).replace(" ", "### ")),
    ("characters", generate_text(52).replace(" ", " | ")),
    (
        "words",
        " ".join(word for word in generate_text(53, 900).split() if len(word) > 5),
    ),
    ("words", generate_text(54, 600, "de").replace("ü", "u")),
    ("repetitive", "buy it now " * 40),
    ("too_short", generate_text(55, 49)),
]


def reference_quality_counts(text):
    words, text = split_words(text), text or ""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def clean_rows():
    lengths = [50, 60, 120, 400, 900] * 8
    return [
        (doc_id, generate_text(doc_id, length, lang), lang, "web", 0)
        for first_id, lang in ((100, "en"), (200, "de"))
        for doc_id, length in enumerate(lengths, first_id)
    ]


@pytest.fixture(scope="module")
def references(spark, clean_rows):
    """Fit references on a corpus dominated by duplicates of one low-quality text."""
    return fit_references(
        make_df(
            spark,
            clean_rows + make_document_rows([LOW_QUALITY_CASES[0][1]] * 200, first=300),
        )
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\r.", max_size=40), min_size=1, max_size=5))
def test_profiles_match_reference_counts(texts):
    profiles = TextProfiles(pa.array(["skipped", *texts])[1:])
    assert profiles.word_counts().tolist() == [
        reference_quality_counts(text)[0] for text in texts
    ]
    assert profiles.duplicate_lines().tolist() == [
        reference_quality_counts(text)[3] for text in texts
    ]
    assert profiles.repeated_words().tolist() == [
        reference_quality_counts(text)[4] for text in texts
    ]
    for text, class_counts, word_counts in zip(
        texts,
        profiles.class_counts(),
        profiles.common_word_counts(["a", "é"]),
        strict=True,
    ):
        words = [word.strip(".") for word in split_words(text)]
        char_classes = list(map(character_class, text))
        assert class_counts.tolist() == [
            char_classes.count(name) for name in CHARACTER_CLASSES
        ]
        assert [*word_counts[:2], word_counts.sum()] == [
            words.count("a"),
            words.count("é"),
            len(words),
        ]


def test_jensen_shannon_distance_matches_definition():
    observed = [0.5, 0.5, 0.0]
    reference = [0.1, 0.6, 0.3]
    divergence = sum(
        prob * math.log2(2 * prob / (p + q)) / 2
        for p, q in zip(observed, reference)
        for prob in (p, q)
        if prob
    )
    distances = jensen_shannon(np.array([[4, 4, 0], [1, 6, 3]]), np.array(reference))
    assert distances.tolist() == pytest.approx([math.sqrt(divergence), 0], abs=1e-7)
    assert jensen_shannon(np.array([[0, 3]]), np.array([1.0, 0.0])).tolist() == [1]


def test_fits_common_words_per_language(references):
    assert references.keys() == {"en", "de"}
    assert set(references["de"].common_words) == set(COMMON_WORDS["de"])


def test_rejects_low_quality_text_with_reason_and_keeps_clean_text(
    spark, references, clean_rows
):
    documents = make_df(
        spark, make_document_rows(text for _, text in LOW_QUALITY_CASES) + clean_rows
    )
    result = evaluate_quality(documents, references)
    expected = [(reason, False) for reason, _ in LOW_QUALITY_CASES] + [
        (None, True)
    ] * len(clean_rows)
    assert [
        row[1:] for row in collect_tuples(result, "doc_id", "reason", "kept")
    ] == expected


def test_thresholds_are_inclusive_and_distance_is_null_for_short_text_or_unknown_lang(
    spark, references
):
    distinct_words = [f"w{i}" for i in range(45)]
    half_repeated = " ".join(distinct_words + distinct_words[:15])
    one_char_words = " ".join(map(chr, range(0x4E00, 0x4E00 + 50)))
    rows = [
        (1, half_repeated, None),
        (2, half_repeated + " w15", None),
        (3, one_char_words, "en"),
    ]
    result = evaluate_quality(make_df(spark, rows), references)
    assert collect_tuples(result, "doc_id", "base_failed", "class_distance") == [
        (1, False, None),
        (2, True, None),
        (3, False, None),
    ]


def test_edge_case_rows_have_exact_counts_and_are_filtered_without_shuffle(
    spark, references
):
    documents = make_df(spark, make_edge_case_rows())
    result = evaluate_quality(
        documents, references | fit_references(documents, min_documents=1)
    )
    expected = Counter(
        (doc_id, *reference_quality_counts(text))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter(collect_tuples(result, "doc_id", *COUNT_COLUMNS)) == expected

    filtered = filter_by_quality(documents, references)
    assert (
        filtered.columns == documents.columns
        and "hashpartitioning" not in get_physical_plan(filtered)
    )
    assert Counter(collect_tuples(filtered, "doc_id", "text")) == Counter(
        row[:2] for row in make_edge_case_rows() if len(split_words(row[1])) >= 50
    )


def test_empty_table_yields_no_references_or_results(spark):
    assert fit_references(make_df(spark, [])) == {}
    assert evaluate_quality(make_df(spark, []), {}).collect() == []
