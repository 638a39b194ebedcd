"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Each split picks the candidate vantage point with the highest distance variance over a sample.
_CANDIDATES = 16
_DISTANCE_SAMPLE_SIZE = 256

# Maximum number of queries compared against a leaf at a time.
_QUERY_BATCH_SIZE = 1024


class Band(NamedTuple):
    """The bit mask a tree computes distances on, and the maximum Hamming distance on those bits."""

    mask: np.uint64
    limit: int


ALL_BITS = Band(np.uint64(2**64 - 1), 64)


def covering_bands(max_distance: int) -> list[Band]:
    """Return 32-bit bands such that any pair within ``max_distance`` is within some band's limit.

    A pair exceeding both limits differs in more than ``max_distance`` bits. Distances in 64
    dimensions concentrate around the median, so a full-radius query crosses many split boundaries.
    One tree per half, searched with at most half the radius, finds the same pairs while visiting
    far fewer leaves.
    """
    low_mask = np.uint64(2**32 - 1)
    bands = Band(low_mask, max_distance // 2), Band(~low_mask, (max_distance - 1) // 2)
    return [band for band in bands if band.limit >= 0]


class _Split(NamedTuple):
    """An internal node; ``inner`` holds the points within ``radius`` of ``vantage`` on ``band``."""

    band: Band
    vantage: np.uint64
    radius: int
    inner: "_Split | int"
    outer: "_Split | int"


class VantageTree:
    """Partitions distinct unsigned ``points`` near their median distance, down to ``leaf_size``.

    Distances are computed on ``band``, falling back to all bits for points identical on that band.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, band: Band = ALL_BITS
    ) -> None:
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.unique(points), max(leaf_size, 1), band)

    def descend(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of queries within ``max_distance`` of its region.

        By the triangle inequality, if a query is at distance ``d`` from a vantage point, its
        matches are between ``d - max_distance`` and ``d + max_distance`` from that point. Branches
        outside this range are pruned. With ``max_distance`` 0, each query reaches exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            differing_bits = (queries[query_indices] ^ node.vantage) & node.band.mask
            distance = np.bitwise_count(differing_bits).astype(np.int16)
            search_radius = min(max_distance, node.band.limit)
            stack.append(
                (node.inner, query_indices[distance - search_radius <= node.radius])
            )
            stack.append(
                (node.outer, query_indices[distance + search_radius > node.radius])
            )

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query-point pairs within ``max_distance`` bits, in batches of two parallel arrays.

        A pair is guaranteed to be found if it is also within the limit of the tree's band.
        """
        for leaf_index, query_indices in self.descend(queries, max_distance):
            points = self.leaves[leaf_index]
            for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                batch = queries[query_indices[start : start + _QUERY_BATCH_SIZE]]
                matches = np.flatnonzero(
                    np.bitwise_count(batch[:, None] ^ points) <= max_distance
                )
                if len(matches):
                    yield batch[matches // len(points)], points[matches % len(points)]

    def _grow(self, points: np.ndarray, leaf_size: int, band: Band) -> _Split | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        masked = points & band.mask
        if (masked == masked[0]).all():
            band, masked = ALL_BITS, points
        candidates = masked[:: -(-len(masked) // _CANDIDATES)]
        sample = masked[:: -(-len(masked) // _DISTANCE_SAMPLE_SIZE)]
        vantage = candidates[
            np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
        ]
        distance = np.bitwise_count(masked ^ vantage)
        cumulative_counts = np.bincount(distance).cumsum()[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        inner = self._grow(points[distance <= radius], leaf_size, band)
        outer = self._grow(points[distance > radius], leaf_size, band)
        return _Split(band, vantage, radius, inner, outer)
