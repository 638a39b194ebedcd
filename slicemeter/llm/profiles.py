"""Per-text counts and histograms for a chunk of texts, used by the quality rules."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicemeter.llm.texts import Words, utf8_bytes

CHARACTER_CLASSES = (
    "blank",
    "markup",
    "lower_ascii",
    "upper",
    "other_letter",
    "digit",
    "punctuation",
    "symbol",
    "other",
)

# Characters in the "blank" and "markup" classes, and the class of each major Unicode category.
_WHITESPACE = " \t\n\x0b\x0c\r"
_MARKUP = "#*$%&|<>"
_CATEGORY_CLASSES = {
    "L": "other_letter",
    "M": "other_letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}

# Punctuation trimmed from a word before it is looked up in the common word list.
_SENTENCE_MARKS = ".,;:!?¡¿\"'()«»“”„‘’"

_REPEAT_WINDOW = 3


def character_class(character: str) -> str:
    """Classify a character as one of ``CHARACTER_CLASSES``."""
    if character in _WHITESPACE:
        return "blank"
    if character in _MARKUP:
        return "markup"
    if "a" <= character <= "z":
        return "lower_ascii"
    category = unicodedata.category(character)
    return "upper" if category == "Lu" else _CATEGORY_CLASSES.get(category[0], "other")


class TextProfiles:
    """Statistics for a batch of texts, with one value or histogram per text unless noted."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = Words.split(texts)
        self._owners = self._words.owners()
        self._coded = self._words.values.dictionary_encode()

    def word_counts(self) -> np.ndarray:
        """Count the words in each text."""
        return self._words.counts()

    def class_counts(self) -> np.ndarray:
        """Count each text's code points in each of ``CHARACTER_CLASSES``."""
        concatenated = str(utf8_bytes(self._texts)[0], "utf-8")
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        code_point_counts = np.bincount(code_points)
        class_lookup = np.zeros(len(code_point_counts), np.uint8)
        for code_point in np.flatnonzero(code_point_counts):
            class_lookup[code_point] = CHARACTER_CLASSES.index(
                character_class(chr(code_point))
            )
        text_indices = np.repeat(
            np.arange(len(self._texts)), pc.utf8_length(self._texts).to_numpy()
        )
        return self._histograms(
            text_indices, class_lookup[code_points], len(CHARACTER_CLASSES)
        )

    def common_word_counts(self, common_words: Sequence[str]) -> np.ndarray:
        """Count occurrences of each of ``common_words``, with a final bin for all other words."""
        normalized = self._plain_forms()
        bins = pc.index_in(
            normalized, pa.array(common_words, normalized.type)
        ).fill_null(len(common_words))
        return self._histograms(
            self._owners, bins.take(self._coded.indices), len(common_words) + 1
        )

    def word_spread(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct normalized words and the document frequency of each."""
        normalized = self._plain_forms().dictionary_encode()
        word_ids = (
            normalized.indices.take(self._coded.indices).to_numpy().astype(np.int64)
        )
        word_text_pairs = pc.unique(
            word_ids * len(self._texts) + self._owners
        ).to_numpy()
        return normalized.dictionary, np.bincount(word_text_pairs // len(self._texts))

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line in the same text."""
        lines_per_text = pc.split_pattern(self._texts, "\n")
        lines = lines_per_text.flatten()
        is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[is_non_blank]
        line_ids = (
            lines.dictionary_encode().indices.to_numpy()[is_non_blank].astype(np.int64)
        )
        distinct_line_text_indices = pc.unique(
            line_ids * len(self._texts) + text_indices
        ).to_numpy() % len(self._texts)
        return self._totals(text_indices) - self._totals(distinct_line_text_indices)

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by a trigram that occurs more than once in the same text."""
        word_ids = self._coded.indices.to_numpy()
        starts = self._words.window_starts(_REPEAT_WINDOW)
        prefix_ids = self._owners[starts]
        # An n-gram can only repeat if its prefix does, so each step prunes the candidates.
        for offset in range(_REPEAT_WINDOW):
            prefix_keys = (
                prefix_ids.astype(np.int64) * len(self._coded.dictionary)
                + word_ids[starts + offset]
            )
            prefix_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
            starts = starts[is_repeated]
            prefix_ids = prefix_ids[is_repeated]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
        return self._totals(self._owners[is_covered])

    def _plain_forms(self) -> pa.Array:
        return pc.utf8_lower(pc.utf8_trim(self._coded.dictionary, _SENTENCE_MARKS))

    def _totals(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self._texts))

    def _histograms(
        self, text_indices: np.ndarray, bins: Sequence[int], bin_count: int
    ) -> np.ndarray:
        flat_indices = text_indices * bin_count + np.asarray(bins)
        return np.bincount(
            flat_indices, minlength=len(self._texts) * bin_count
        ).reshape(-1, bin_count)
