"""Task-local suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008)."""

import numpy as np

from coverdesk.llm.arrays import run_start_mask


def _sort_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort unsigned 64-bit keys, along with the sorted keys.

    If each key and its index fit in 64 bits, a plain sort replaces argsort at a third of the cost.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        order = keys.argsort()
        return order, keys[order]
    packed = np.sort(
        keys << np.uint64(index_bits) | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & np.uint64(2**index_bits - 1)).view(
        np.int64
    ), packed >> np.uint64(index_bits)


def _prefix_doubling_keys(ranks: np.ndarray, width: int) -> np.ndarray:
    """Build sort keys for substrings of `2 * width` bytes from the ranks of their two halves."""
    return ranks[:-width] * np.uint64(int(ranks.max()) + 1) + ranks[width:]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order, sorted_keys = _sort_order(keys)
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(run_start_mask(sorted_keys), dtype=np.uint32)
    return ranks


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    `lcp` holds each suffix's longest common prefix (LCP) length with its predecessor in suffix
    order. Pointer jumping tracks the running minimum and stops once it falls below `min_length`.
    """
    lcp = lcp.copy()
    pointer = np.arange(len(positions)) - 1
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[positions[pointer[active]] > positions[active]]):
        skipped = pointer[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointer[active] = pointer[skipped]
        active = active[lcp[active] >= min_length]
    return lcp


class SuffixArray:
    """The suffixes of `data` at `starts`, sorted by prefix doubling to at least `depth` bytes.

    `starts` lists the suffixes in text order. It may contain duplicate offsets, so repeated text
    only needs to be stored once. Every suffix must have at least `depth` bytes, and match lengths
    are capped at `depth`.
    """

    def __init__(self, data: bytes, starts: np.ndarray, depth: int) -> None:
        self._ranks = {1: np.frombuffer(data + bytes(4 * depth), np.uint8)}
        width = 1
        while 2 * width <= depth:
            keys = _prefix_doubling_keys(self._ranks[width], width)
            width *= 2
            self._ranks[width] = (
                keys.astype(np.uint32) if width < 4 else _dense_ranks(keys)
            )
        self.order, keys = _sort_order(
            _prefix_doubling_keys(self._ranks[width], width)[starts]
        )
        unequal = np.flatnonzero(keys[:-1] != keys[1:])
        lengths = self._common_prefix(
            starts[self.order[unequal]], starts[self.order[unequal + 1]]
        )
        self.common_prefixes = np.full(len(starts) - 1, depth, np.int32)
        self.common_prefixes[unequal] = np.minimum(lengths, depth)

    def _common_prefix(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(left_starts), np.int64)
        for width, ranks in reversed(self._ranks.items()):
            lengths += width * (
                ranks[left_starts + lengths] == ranks[right_starts + lengths]
            )
        return lengths

    def _longest_factors(self, positions: np.ndarray, min_length: int) -> np.ndarray:
        forward_lcp = np.append(0, self.common_prefixes)
        reverse_lcp = np.append(0, self.common_prefixes[::-1])
        previous_lcp = _lcp_with_previous_smaller(positions, forward_lcp, min_length)
        next_lcp = _lcp_with_previous_smaller(positions[::-1], reverse_lcp, min_length)[
            ::-1
        ]
        factors = np.empty(len(positions), np.int64)
        factors[self.order] = np.maximum(previous_lcp, next_lcp)
        return np.where(factors >= min_length, factors, 0)

    def longest_previous_factors(self, min_length: int = 1) -> np.ndarray:
        """Return each suffix's longest match length with an earlier one; 0 if below `min_length`.

        The longest match is with the previous or next smaller position in suffix order.
        """
        return self._longest_factors(self.order, min_length)

    def longest_next_factors(self, min_length: int = 1) -> np.ndarray:
        """Return each suffix's longest match length with a later one; 0 if below `min_length`."""
        return self._longest_factors(-self.order, min_length)
