"""Reading texts inside tasks: bounded chunks, words and rolling hashes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Tasks work on about this much text at a time. A longer text is still taken whole.
CHUNK_BYTES = 1 << 20

# Any odd number will do as the base of hashes modulo 2^64; this one is 2^64 over the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def document_text() -> Column:
    """The ``text`` column as valid UTF-8, with null read as empty."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def chunk_bounds(texts: pa.Array) -> list[slice]:
    """Consecutive runs of texts, each of at most ``CHUNK_BYTES`` plus one text."""
    chunk = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task, in order, in chunks that hold a bounded amount of ``text``."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"]):
            yield batch[bounds]


def map_text_chunks(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column of one value per document, which ``compute`` derives from chunks of texts."""

    def evaluate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            for bounds in chunk_bounds(texts):
                yield compute(texts[bounds])

    return arrow_udf(evaluate, result_type)(document_text())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that part them."""
    whole = texts.cast(pa.large_binary())
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(whole) + 1, 8 * whole.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_python_objects(values: pa.Array) -> list:
    """Strings or bytes as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """The words of some texts, end to end: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """The matches of ``WORD_PATTERN`` in each text."""
        pieces = pc.ascii_split_whitespace(texts)
        flat = pieces.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        return cls(
            flat.filter(filled), lengths_to_offsets(filled)[pieces.offsets.to_numpy()]
        )

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def window_starts(self, length: int) -> np.ndarray:
        """The places at which ``length`` consecutive words of one text begin."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        coded = self.values.cast(pa.large_binary()).dictionary_encode()
        distinct = map(xxhash.xxh3_64_intdigest, to_python_objects(coded.dictionary))
        return np.fromiter(distinct, np.uint64, len(coded.dictionary))[
            coded.indices.to_numpy()
        ]

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Runs of these words, as texts of their own."""
        return type(self)(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def keeping(self, kept: np.ndarray) -> Self:
        """The same texts with only the words that ``kept`` marks."""
        return type(self)(
            self.values.filter(kept), lengths_to_offsets(kept)[self.offsets]
        )

    def joined(self) -> pa.Array:
        """Each text's words, joined by single spaces."""
        offsets = pa.array(self.offsets, pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.values.cast(pa.string())), " "
        )


class RollingHash:
    """Karp-Rabin hashes of all windows of a sequence of word hashes, for any window length."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window at each place that has ``length`` values left."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]
