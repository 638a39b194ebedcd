"""Quality filters that compare a document's character and word distributions with its language's.

Prose in a given language has fairly stable proportions of letters, whitespace, punctuation and
common words. Markup, tables, all-caps text and keyword lists do not. ``fit_references`` estimates
these distributions from the whole corpus, after which evaluation needs no shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    length,
    make_valid_utf8,
    percentile,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from slicemeter.llm.frames import short_lived_shuffles
from slicemeter.llm.profiles import CHARACTER_CLASSES, TextProfiles
from slicemeter.llm.texts import chunk_bounds, document_text

# Upper bound on the number of languages, which limits the data collected and sent to tasks.
MAX_LANGUAGES = 10_000
_MAX_COMMON_WORD_LENGTH = 40

# Each task pre-aggregates and flushes its word counts to the shuffle at this buffer size.
_MAX_BUFFERED_WORD_COUNTS = 500_000

_QUALITY_RESULT_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, base_failed: boolean, kept: boolean, "
    "class_distance: double, word_distance: double, reason: string>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated word trigrams. A histogram is compared only if the text has at least ``min_chars``
    characters or ``min_words`` words. Short texts still deviate due to sampling noise, so each
    squared threshold is raised by ``noise_allowance`` times the expected divergence at that size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 200
    max_class_distance: float = 0.17
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words (other words in a last bin)."""

    common_words: tuple[str, ...]
    class_shares: np.ndarray
    word_shares: np.ndarray


def fit_references(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = 16,
    min_documents: int = 10,
) -> dict[str, LanguageReference]:
    """Fit reference distributions for each ``lang`` with enough data.

    A language needs ``min_documents`` distinct texts of at least ``rules.min_words`` words. Common
    words are ranked by document frequency, with ties broken alphabetically. Each proportion is the
    median over the language's distinct texts, making it robust to outliers and duplicates.
    Null languages are skipped, and empty input returns no references.
    """
    texts = documents.select(_language().alias("lang"), document_text().alias("text"))
    texts = texts.where(col("lang").isNotNull())
    with short_lived_shuffles(documents.sparkSession):
        common_words = _find_common_words(texts, num_common_words, min_documents)
        medians = _median_proportions(
            texts, common_words, rules.min_words, min_documents
        )
    n_classes = len(CHARACTER_CLASSES)
    return {
        lang: LanguageReference(
            common_words[lang],
            _normalize_counts(values[:n_classes]),
            _normalize_counts(values[n_classes:]),
        )
        for lang, values in medians.items()
    }


def evaluate_quality(
    documents: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the ``doc_id``, counts, distances and ``kept`` flag for each input row.

    ``reason`` is the first failed rule: too_short, repetitive, characters or words. A distance is
    null, and its check is skipped, if the text is too short or its ``lang`` is null or has no
    reference. Null or empty text counts as too short. A document exactly at a threshold passes.
    Duplicate rows get identical results, null ids are preserved, and empty input returns no rows.
    """
    result = _quality_result_column(references, rules).alias("verdict")
    return documents.select("doc_id", result).select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame,
    references: Mapping[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    return documents.where(_quality_result_column(references, rules).kept)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) from each row of ``counts`` to ``reference``."""

    def entropy(proportions: np.ndarray) -> np.ndarray:
        return -(proportions * np.log2(np.where(proportions > 0, proportions, 1))).sum(
            axis=-1
        )

    proportions = _normalize_counts(counts)
    divergence = (
        entropy((proportions + reference) / 2)
        - (entropy(proportions) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _language() -> Column:
    return make_valid_utf8(col("lang").cast("string"))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _profile_by_language(
    langs: pa.Array, texts: pa.Array
) -> Iterator[tuple[str | None, np.ndarray, TextProfiles]]:
    """Yield the language, row indices and text profiles of each single-language chunk."""
    for bounds in chunk_bounds(texts):
        encoded_langs = langs[bounds].dictionary_encode(null_encoding="encode")
        codes = encoded_langs.indices.to_numpy()
        for code, lang in enumerate(encoded_langs.dictionary.to_pylist()):
            row_indices = bounds.start + np.flatnonzero(codes == code)
            yield lang, row_indices, TextProfiles(texts.take(row_indices))


def _find_common_words(
    texts: DataFrame, top_k: int, min_documents: int
) -> dict[str, tuple[str, ...]]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False)
        totals = grouped.aggregate([("uses", "sum")])
        return totals.rename_columns(["lang", "word", "uses"]).to_batches()

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for lang, _, profiles in _profile_by_language(batch["lang"], batch["text"]):
                words, doc_freqs = profiles.word_spread()
                langs = pa.repeat(lang, len(words))
                buffer.append(
                    pa.table({"lang": langs, "word": words, "uses": doc_freqs})
                )
                n_buffered += len(words)
                if n_buffered >= _MAX_BUFFERED_WORD_COUNTS:
                    yield from merge_counts(buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield from merge_counts(buffer)

    rank_window = Window.partitionBy("lang").orderBy(desc("uses"), "word")
    top_words = (
        texts.mapInArrow(count_doc_freqs, "lang string, word string, uses bigint")
        .where(length("word").between(1, _MAX_COMMON_WORD_LENGTH))
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") >= min_documents)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_k)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")))
    )
    return {lang: tuple(words) for lang, words in _collect_language_rows(top_words)}


def _median_proportions(
    texts: DataFrame,
    common_words: Mapping[str, tuple[str, ...]],
    min_words: int,
    min_documents: int,
) -> dict[str, np.ndarray]:
    """Compute the median character class and word proportions for each language.

    Proportions are rounded to basis points, so an exact median needs at most 10,001 counters.
    """

    def compute_proportions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, row_indices, profiles in _profile_by_language(
                batch["lang"], batch["text"]
            ):
                if lang not in common_words:
                    continue
                histograms = profiles.class_counts(), profiles.common_word_counts(
                    common_words[lang]
                )
                has_min_words = profiles.word_counts() >= min_words
                proportions = np.hstack(
                    [_normalize_counts(counts) for counts in histograms]
                )[has_min_words]
                basis_points = np.rint(proportions * 10_000).astype(np.int16)
                keys = batch.select(["lang", "text_hash"]).take(
                    row_indices[has_min_words]
                )
                yield keys.append_column(
                    "shares", pa.array(list(basis_points), pa.list_(pa.int16()))
                )

    medians = (
        texts.withColumn("text_hash", xxhash64("text"))
        .mapInArrow(
            compute_proportions, "lang string, text_hash bigint, shares array<smallint>"
        )
        .distinct()
        .select("lang", posexplode("shares").alias("bin", "share"))
        .groupBy("lang", "bin", "share")
        .count()
        .groupBy("lang", "bin")
        .agg(
            percentile("share", 0.5, col("count")).alias("median"),
            F.sum("count").alias("n"),
        )
        .where(col("n") >= min_documents)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("bin", "median")))["median"])
    )
    return {lang: np.array(values) for lang, values in _collect_language_rows(medians)}


def _collect_language_rows(df: DataFrame) -> list:
    rows = df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} frequent values; it must name languages"
        )
    return rows


def _quality_result_column(
    references: Mapping[str, LanguageReference], rules: QualityRules
) -> Column:
    def evaluate_batch(langs: pa.Array, texts: pa.Array) -> pa.Array:
        index_chunks, results = [], []
        for lang, row_indices, profiles in _profile_by_language(langs, texts):
            index_chunks.append(row_indices)
            results.append(_evaluate_profiles(profiles, references.get(lang), rules))
        return pa.concat_arrays(results).take(np.concatenate(index_chunks).argsort())

    return arrow_udf(evaluate_batch, _QUALITY_RESULT_TYPE)(_language(), document_text())


def _evaluate_profiles(
    profiles: TextProfiles, reference: LanguageReference | None, rules: QualityRules
) -> pa.StructArray:
    n_words = profiles.word_counts()
    class_counts = profiles.class_counts()
    n_chars = class_counts.sum(axis=1)
    n_repeat_words = profiles.repeated_words()
    violations = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
    }
    base_failed = violations["too_short"] | violations["repetitive"]

    class_distance = word_distance = np.full(len(n_words), np.nan)
    if reference:
        common_word_counts = profiles.common_word_counts(reference.common_words)
        class_distance, violations["characters"] = _compare_histograms(
            class_counts,
            reference.class_shares,
            rules.min_chars,
            rules.max_class_distance,
            rules,
        )
        word_distance, violations["words"] = _compare_histograms(
            common_word_counts,
            reference.word_shares,
            rules.min_words,
            rules.max_word_distance,
            rules,
        )

    reason = np.select(list(violations.values()), list(violations), "")
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": n_chars - class_counts[:, CHARACTER_CLASSES.index("blank")],
            "n_symbols": class_counts[:, CHARACTER_CLASSES.index("markup")],
            "n_dup_lines": profiles.duplicate_lines(),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": reason == "",
            "class_distance": pa.array(class_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
            "reason": pa.array(reason, mask=reason == ""),
        }
    ).to_struct_array()


def _compare_histograms(
    counts: np.ndarray,
    reference: np.ndarray,
    min_total: int,
    max_distance: float,
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance and whether it exceeds the noise-adjusted threshold.

    The distance is NaN if the histogram has too few samples.
    """
    totals = counts.sum(axis=1)
    distance = np.where(
        totals >= max(min_total, 1), jensen_shannon(counts, reference), np.nan
    )
    sampling_noise = (len(reference) - 1) / (8 * math.log(2) * np.maximum(totals, 1))
    return (
        distance,
        distance**2 > max_distance**2 + rules.noise_allowance * sampling_noise,
    )
