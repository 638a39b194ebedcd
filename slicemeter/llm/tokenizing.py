"""Serializable tokenizers that are shipped to tasks, so executors need no vocabulary file."""

import base64
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from slicemeter.llm.texts import Words, to_python_objects, utf8_bytes

# Standard byte-level BPE pre-tokenization pattern. ``\s+(?!\S)`` is matched in chunks of up to
# 1,000 characters, which is equivalent but avoids overflowing the regex engine on a million spaces.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"

# These limits keep each worker's token id cache to about 100 MB.
_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 40

_PROBE_TEXT = f" One  two,\nthree.\t4\r\n5 \x0b'six\x0cé \n\ncamelCase it's. ñu, {string.ascii_letters}"

# Maps a text to each token's start (inclusive) and end (exclusive) offsets, in code points.
SpanFinder = Callable[[str], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` JSON file, or of a ``.tiktoken`` file of byte-level ranks."""

    content: str
    is_ranks: bool

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary file from the local disk of the machine submitting the job."""
        return cls(Path(path).read_text(encoding="utf-8"), path.endswith(".tiktoken"))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer from the JSON content, with truncation and padding disabled."""
        if self.is_ranks:
            raise ValueError("a tokenizers JSON file is needed here, not a rank file")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def span_finder(self) -> SpanFinder:
        """Return a single-pass token span finder that treats special tokens as plain text."""
        return self._spans_by_rank() if self.is_ranks else self._spans_by_offsets()

    def _spans_by_offsets(self) -> SpanFinder:
        tokenizer = self.tokenizer()
        tokenizer.encode_special_tokens = True

        def find_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
            offsets = tokenizer.encode(text, add_special_tokens=False).offsets
            bounds = np.fromiter(chain.from_iterable(offsets), np.int64)
            return bounds[0::2], bounds[1::2]

        return find_spans

    def _spans_by_rank(self) -> SpanFinder:
        """Build a span finder from token byte lengths, since tokens cover the text contiguously.

        A token containing part of a multi-byte character spans the whole character.
        """
        lines = map(str.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        lengths_by_rank = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths_by_rank[list(ranks.values())] = [len(token) for token in ranks]

        def find_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
            byte_lengths = lengths_by_rank[
                encoding.encode_to_numpy(text, disallowed_special=())
            ]
            ends = byte_lengths.cumsum()
            if text.isascii():
                return ends - byte_lengths, ends
            cumulative_chars = (
                np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
            ).cumsum()
            return cumulative_chars[ends - byte_lengths] - 1, cumulative_chars[ends - 1]

        return find_spans


class TextEncoder:
    """Encodes texts to token ids using a ``tokenizers`` file, without adding special tokens.

    If a tokenizer lowercases, drops whitespace and splits letters from punctuation, encoding word
    by word is equivalent to encoding the whole text. When a probe text confirms this, each distinct
    word is encoded once and cached, which is several times faster. Broadcast the encoder so that
    workers reuse their cache across tasks.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = vocabulary.tokenizer()
        self.id_count = max(tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.id_count <= 1 << 16 else np.uint32)
        self.goes_by_words = _WordIdCache(tokenizer, self.dtype).suits_tokenizer()
        self._vocabulary = vocabulary
        self._word_ids: _WordIdCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if self._word_ids is None:
            self._word_ids = _WordIdCache(self._vocabulary.tokenizer(), self.dtype)
        if self.goes_by_words:
            words = Words.split(texts)
            dict_array = words.values.dictionary_encode()
            word_ids = list(
                map(
                    self._word_ids.__getitem__, to_python_objects(dict_array.dictionary)
                )
            )
            data, offsets = utf8_bytes(
                pa.array(word_ids, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[words.offsets]
        else:
            encoded_texts = list(
                map(self._word_ids.encode_whole, to_python_objects(texts))
            )
            data, offsets = utf8_bytes(pa.array(encoded_texts, pa.large_binary()))
        return data.view(self.dtype), offsets // self.dtype.itemsize


class _WordIdCache(dict[str, bytes]):
    """A lazily populated cache of packed token ids, keyed by word."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._type_code = dtype.char

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.isascii():
            # Lowercasing is the only preprocessing these words need, so call the model directly.
            ids = self._by_model(word) if word.islower() else self[word.lower()]
        elif len(word) > 1 and word[-1] in ".," and word[-2] in string.ascii_letters:
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.encode_whole(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode_whole(self, text: str) -> bytes:
        """Encode a text with the full tokenizer pipeline and return the packed ids."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._type_code, ids).tobytes()

    def suits_tokenizer(self) -> bool:
        """Check that per-word encoding is correct on the probe text and splits no added token."""
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(token.isalpha() or re.search(r"[\s.,]", token) for token in added):
            return False
        return b"".join(
            self[word] for word in _PROBE_TEXT.split()
        ) == self.encode_whole(_PROBE_TEXT)

    def _by_model(self, word: str) -> bytes:
        return array(
            self._type_code, [token.id for token in self._model.tokenize(word)]
        ).tobytes()
