"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of equal size are interchangeable, and the best-fit bin for one remains the best fit as long
as the next still fits. They are therefore placed in batches, so planning time is proportional to
the number of distinct sizes and bins, regardless of the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of the next ``count`` items of ``size`` to ``bin``."""

    size: int
    count: int
    bin: int


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign each item, largest first, to the bin with the least free space that fits it.

    ``counts`` maps positive sizes to item counts. Ties go to the oldest bin. A new bin is opened
    only if the item fits in no existing bin; an item larger than ``capacity`` gets its own bin.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    placements, open_bins, bin_count = [], None, 0
    for size in sorted(counts, reverse=True):
        remaining = counts[size]
        while remaining:
            open_bins, best_fit = _pop_at_least(open_bins, (size, 0))
            if best_fit is None:
                best_fit = (max(capacity, size), bin_count)
                bin_count = bin_count + 1
            free_space, bin_id = best_fit
            placed_count = min(remaining, free_space // size)
            placements.append(Placement(size, placed_count, bin_id))
            open_bins = _insert(open_bins, (free_space - placed_count * size, bin_id))
            remaining -= placed_count
    return placements


def pack_into_bins(counts: Mapping[int, int], bin_count: int) -> list[Placement]:
    """Run best-fit decreasing at a near-minimal capacity that needs at most ``bin_count`` bins.

    Bin loads are roughly balanced, except for bins holding a single item above the mean load.
    """
    if bin_count < 1:
        raise ValueError(f"the number of bins must be positive, not {bin_count}")

    def try_pack(capacity: int) -> list[Placement] | None:
        placements = best_fit_decreasing(counts, capacity)
        return (
            placements
            if all(placement.bin < bin_count for placement in placements)
            else None
        )

    lower_bound = _balanced_bin_load(counts, bin_count) - 1
    # Excess capacity in every bin accumulates as slack in the last one, so search at high precision.
    step = precision = max(1, lower_bound // (bin_count << 12))
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, step * 2
    while step > precision:
        step //= 2
        if (candidate := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = candidate
    return best


def _balanced_bin_load(counts: Mapping[int, int], bin_count: int) -> int:
    """Return the mean load of the remaining bins after each item above that mean gets its own."""
    total = sum(size * count for size, count in counts.items())
    for size in sorted(counts, reverse=True):
        if size * bin_count <= total:
            break
        total = total - size * counts[size]
        bin_count = bin_count - counts[size]
    return max(1, -(-total // bin_count))


_Key = tuple[int, int]


class _Node(NamedTuple):
    """A node in an AVL tree of open bins, keyed by ``(free space, bin id)``."""

    left: "_Node | None"
    key: _Key
    right: "_Node | None"
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: _Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: _Key, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: _Key) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_at_least(
    tree: _Node | None, min_key: _Key
) -> tuple[_Node | None, _Key | None]:
    """Remove the smallest key >= ``min_key``; return the new tree and that key (None if absent)."""
    if tree is None:
        return None, None
    if tree.key >= min_key:
        left, popped_key = _pop_at_least(tree.left, min_key)
        if popped_key:
            return _rebalance(left, tree.key, tree.right), popped_key
        right, successor = _pop_at_least(tree.right, min_key)
        return (
            _rebalance(tree.left, successor, right) if successor else tree.left
        ), tree.key
    right, popped_key = _pop_at_least(tree.right, min_key)
    return (_rebalance(tree.left, tree.key, right) if popped_key else tree), popped_key
