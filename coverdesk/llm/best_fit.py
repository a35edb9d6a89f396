"""Best-fit-decreasing bin packing. Items of equal size are placed in bulk."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class _Node(NamedTuple):
    """A node in an AVL tree of bins, ordered by `key`: (free space, bin id)."""

    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Build a node, rotating if the subtree heights differ by more than one."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.key, left.left, _make_node(key, inner, right))
        new_left = _make_node(left.key, left.left, inner.left)
        return _make_node(inner.key, new_left, _make_node(key, inner.right, right))
    if balance_factor < -1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(right.key, _make_node(key, left, inner), right.right)
        new_right = _make_node(right.key, inner.right, right.right)
        return _make_node(inner.key, _make_node(key, left, inner.left), new_right)
    return _make_node(key, left, right)


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _Node(key, None, None, 1)
    if key < tree.key:
        return _rebalance(tree.key, _insert(tree.left, key), tree.right)
    return _rebalance(tree.key, tree.left, _insert(tree.right, key))


def _pop_best_fit(
    tree: _Node | None, size: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Pop the bin with the least free space that fits `size`. Return its key and the new tree."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        best_key, right = _pop_best_fit(tree.right, size)
        return best_key, _rebalance(tree.key, tree.left, right) if best_key else tree
    best_key, left = _pop_best_fit(tree.left, size)
    if best_key:
        return best_key, _rebalance(tree.key, left, tree.right)
    successor, right = _pop_best_fit(tree.right, size)
    return tree.key, _rebalance(successor, tree.left, right) if successor else tree.left


class Placement(NamedTuple):
    """An assignment of `count` items of equal `size` to `bin`, contiguous from `offset`."""

    size: int
    count: int
    bin: int
    offset: int


def best_fit_decreasing(
    counts: Iterable[tuple[int, int]], capacity: int
) -> Iterator[Placement]:
    """Pack items, given as (positive size, count), largest first, into bins numbered from 0.

    Each item goes into the fullest bin that fits it, or a new bin if none does. That bin remains
    the best fit until no more items of that size fit, so bulk placement is equivalent to placing
    items individually. An item larger than `capacity` gets its own bin.
    """
    tree, num_bins = None, 0
    for size, remaining in sorted(counts, reverse=True):
        while remaining:
            best_key, tree = _pop_best_fit(tree, size)
            free_space, bin_id = best_key or (capacity, num_bins)
            num_bins += best_key is None
            count = min(remaining, max(1, free_space // size))
            yield Placement(size, count, bin_id, capacity - free_space)
            remaining -= count
            if free_space > count * size:
                tree = _insert(tree, (free_space - count * size, bin_id))
