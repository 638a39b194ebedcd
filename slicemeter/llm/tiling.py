"""Greedy string tiling of two word sequences by running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slicemeter.llm.texts import RollingHash, lengths_to_offsets, concat_ranges


class Tile(NamedTuple):
    """A match of ``length`` words between an item and a document, with its start in each."""

    item_start: int
    doc_start: int
    length: int


class _MarkedSequence:
    """A word sequence with a mask of the words already covered by tiles."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hashes = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain no marked words."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hashes.windows(length)[starts]


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly select the longest match of at least ``min_match`` unmarked words.

    Both inputs are sequences of word hashes. Ties are broken by earliest position in the item, then
    in the document. Tiles may appear in any order, so reordered passages are still detected. Long
    matches are searched first, which leaves few unmarked windows to look up for shorter ones.
    """
    item = _MarkedSequence(item_words)
    document = _MarkedSequence(doc_words)
    tiles = []
    length = min(len(item_words), len(doc_words))
    while length >= min_match and not item.marked.all():
        tiles += _mark_tiles(
            item, document, list(_maximal_matches(item, document, length)), length
        )
        length = max(length // 2, min_match) if length > min_match else 0
    return sorted(tiles)


def tiles_at_seeds(
    item_words: np.ndarray,
    doc_words: np.ndarray,
    seed_starts: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Run ``greedy_tiles`` on the seed windows only, so the rest of the document adds no cost.

    ``seed_starts`` holds the sorted positions where the document matches ``min_match`` consecutive
    words of the item. Every tile consists of such windows, so only they need tiling. Each gap
    between them is replaced by a sentinel that does not occur in the item.
    """
    positions = concat_ranges(seed_starts, count_newly_covered(seed_starts, min_match))
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    sentinel = np.setdiff1d(
        np.arange(len(item_words) + 1, dtype=np.uint64), item_words
    )[0]
    tiles = greedy_tiles(
        item_words, np.insert(doc_words[positions], gaps, sentinel), min_match
    )
    original_positions = np.insert(positions, gaps, -1)
    return [
        tile._replace(doc_start=int(original_positions[tile.doc_start]))
        for tile in tiles
    ]


def count_newly_covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Count the words in each window that no later window covers. ``starts`` must be ascending."""
    return np.minimum(np.diff(starts, append=starts[-1:] + length), length)


def _maximal_matches(
    item: _MarkedSequence, document: _MarkedSequence, length: int
) -> Iterator[Tile]:
    """Yield maximal matches of at least ``length`` unmarked words, verified word by word."""
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = document.free_windows(length)
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_starts_by_hash[window_hash].append(start)

    def is_unmarked_match(
        item_index: int | slice, doc_index: int | slice
    ) -> np.ndarray:
        is_marked = item.marked[item_index] | document.marked[doc_index]
        return (item.words[item_index] == document.words[doc_index]) & ~is_marked

    is_shared = np.isin(doc_hashes, item_hashes)
    for doc_start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        for item_start in item_starts_by_hash[window_hash]:
            if (
                item_start
                and doc_start
                and is_unmarked_match(item_start - 1, doc_start - 1)
            ):
                continue
            max_length = min(
                len(item.words) - item_start, len(document.words) - doc_start
            )
            is_match = is_unmarked_match(
                slice(item_start, item_start + max_length),
                slice(doc_start, doc_start + max_length),
            )
            match_length = max_length if is_match.all() else int(is_match.argmin())
            if match_length >= length:
                yield Tile(item_start, doc_start, match_length)


def _mark_tiles(
    item: _MarkedSequence,
    document: _MarkedSequence,
    matches: list[Tile],
    min_length: int,
) -> list[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping matches."""
    queue = [
        (-length, item_start, doc_start) for item_start, doc_start, length in matches
    ]
    heapq.heapify(queue)
    tiles = []
    while queue and np.count_nonzero(~item.marked) >= min_length:
        neg_length, item_start, doc_start = heapq.heappop(queue)
        item_slice = slice(item_start, item_start - neg_length)
        doc_slice = slice(doc_start, doc_start - neg_length)
        is_unmarked = ~(item.marked[item_slice] | document.marked[doc_slice])
        if is_unmarked.all():
            item.marked[item_slice] = document.marked[doc_slice] = True
            tiles.append(Tile(item_start, doc_start, -neg_length))
            continue
        boundaries = np.flatnonzero(np.diff(is_unmarked, prepend=False, append=False))
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start >= min_length:
                heapq.heappush(
                    queue, (start - end, item_start + start, doc_start + start)
                )
    return tiles
