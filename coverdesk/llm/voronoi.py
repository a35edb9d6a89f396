"""A task-local metric-space similarity join of sets (after Jacox and Samet's Quickjoin, 2008).

Jaccard distance, 1 - similarity, is a metric. Each set belongs to the Voronoi cell of its nearest
pivot. By the triangle inequality, a set with a match within `radius` in another cell is at most
`2 * radius` farther from that cell's pivot than from its own. Replicating the sets in that window
to the other cell therefore preserves every pair, and the cells can be joined independently.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from coverdesk.llm.arrays import Lists, sizes_to_offsets

PIVOTS = 16

# Split a region into cells only if at most this fraction of its candidate pairs remains.
MAX_SPLIT_COST_RATIO = 0.8

_EPSILON = 1e-9


class OverlapIndex:
    """An inverted index for computing exact overlaps between one set and all sets in a region.

    Each set is stored as its difference from the region's majority set. This preserves symmetric
    differences and reduces a cluster of near duplicates to their edits.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        all_shingles = np.concatenate(sets)
        _, column, counts = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        row = np.repeat(np.arange(len(sets)), self.sizes)
        majority = 2 * counts > len(sets)
        in_majority = majority[column]
        is_missing = np.ones((len(sets), majority.sum()), bool)
        is_missing[row[in_majority], np.cumsum(majority)[column[in_majority]] - 1] = (
            False
        )
        missing_rows, missing_columns = np.nonzero(is_missing)
        row = np.concatenate([row[~in_majority], missing_rows])
        column = np.concatenate(
            [column[~in_majority], np.flatnonzero(majority)[missing_columns]]
        )
        self._oddities = np.bincount(row, minlength=len(sets))
        self._of_set = Lists(
            column[row.argsort(kind="stable")], sizes_to_offsets(self._oddities)
        )
        self._sets_with = Lists(
            row[column.argsort()], sizes_to_offsets(np.bincount(column))
        )

    def overlaps(self, set_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between the given set and every set."""
        diffs = self._of_set.values[slice(*self._of_set.offsets[set_idx : set_idx + 2])]
        shared_diffs = np.bincount(
            self._sets_with.take(diffs).values, minlength=len(self.sizes)
        )
        symmetric_diff = self._oddities + len(diffs) - 2 * shared_diffs
        intersection = (self.sizes + self.sizes[set_idx] - symmetric_diff) // 2
        return intersection, intersection + symmetric_diff


def assign_voronoi_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask assigning sets (columns) to pivot cells (rows). The first sets are the pivots.

    A pivot close to an earlier one gets no cell, since its window would hold all its neighbours.
    Each pair only needs to be compared once, so sets are replicated only to lower-numbered cells.
    """
    selected_pivots: list[int] = []
    for pivot in range(len(distances)):
        if (distances[pivot, selected_pivots] > 3 * radius).all():
            selected_pivots.append(pivot)
    distances = distances[selected_pivots]
    in_window = distances <= distances.min(axis=0) + 2 * radius + _EPSILON
    return in_window & (
        np.arange(len(selected_pivots))[:, None] <= distances.argmin(axis=0)
    )


class RegionJoin:
    """Merges similar sets into components. Sets with equal `labels` are already connected."""

    def __init__(
        self, sets: Sequence[np.ndarray], labels: Sequence[int], threshold: Fraction
    ):
        self.labels = np.array(labels)
        self._sets, self._threshold = sets, threshold

    def _probe(
        self, index: OverlapIndex, members: np.ndarray, position: int
    ) -> np.ndarray:
        """Connect one member to all its matches and return its Jaccard distance to each member."""
        intersection, union = index.overlaps(position)
        is_match = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        matched_labels = self.labels[members[is_match]]
        if matched_labels.min() != matched_labels.max():
            self.labels[np.isin(self.labels, matched_labels)] = matched_labels.min()
        return 1 - intersection / union

    def split(
        self, members: np.ndarray, num_pivots: int
    ) -> tuple[OverlapIndex, np.ndarray]:
        """Probe the first members as pivots and return the index and a cell mask for the rest."""
        index = OverlapIndex([self._sets[member] for member in members])
        distances = np.stack(
            [self._probe(index, members, pivot) for pivot in range(num_pivots)]
        )
        return (
            index,
            assign_voronoi_cells(distances, float(1 - self._threshold))[:, num_pivots:],
        )

    def join(self, members: np.ndarray) -> None:
        """Merge the components of all similar pairs in `members`, updating `labels` in place."""
        if len(members) < 2 or (self.labels[members] == self.labels[members[0]]).all():
            return
        num_pivots = min(PIVOTS, len(members) // 2)
        index, in_cell = self.split(members, num_pivots)
        if (in_cell.sum(axis=1) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(members) ** 2:
            del index
            for cell_mask in in_cell:
                self.join(members[num_pivots:][cell_mask])
            return
        # Splitting prunes too few pairs, so probe directly. Members of the largest component are
        # already connected and don't need to probe each other.
        _, first_idx, counts = np.unique(
            self.labels[members], return_index=True, return_counts=True
        )
        representative = members[first_idx[counts.argmax()]]
        for position in range(num_pivots, len(members)):
            if self.labels[members[position]] != self.labels[representative]:
                self._probe(index, members, position)
