"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for one shard.

Nodes are unit vectors, numbered in random order. Layer `l` holds the first `n / degree^l` nodes,
so it is stored as an adjacency table of node ids, with -1 for an empty slot. Searches and inserts
are batched so that they can be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 256
_NO_NODE = -1
_SAME_DIRECTION = 1 - 1e-14


def _top_k_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` nodes of each row and their scores, in descending order of score."""
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index over `vectors`, with one adjacency table per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build a graph with up to `degree` neighbours per node, doubled in the bottom layer."""
        layers = [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), _NO_NODE, np.int32)
            )
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + BATCH_SIZE, len(vectors))), degree, beam
            )
        return graph

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each query and the nodes in its row."""
        cosines = (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, cosines)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search from each entry point and return the nearest nodes found, with scores."""
        nodes = np.full((len(queries), beam), _NO_NODE)
        scores = np.full(nodes.shape, -np.inf)
        nodes[:, 0], scores[:, :1] = entry_points, self._scores(
            queries, entry_points[:, None]
        )
        pending = nodes != _NO_NODE
        # Index -1 maps to the extra last column, so empty slots always count as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = visited[np.arange(len(queries)), entry_points] = True
        while len(rows := np.flatnonzero(pending.any(axis=1))):
            slots = np.where(pending[rows], scores[rows], -np.inf).argmax(axis=1)
            pending[rows, slots] = False
            neighbours = layer[nodes[rows, slots]]
            neighbours[visited[rows[:, None], neighbours]] = _NO_NODE
            visited[rows[:, None], neighbours] = True
            merged = np.hstack([scores[rows], self._scores(queries[rows], neighbours)])
            top_k = (
                np.arange(len(rows))[:, None],
                np.argpartition(-merged, beam, axis=1)[:, :beam],
            )
            scores[rows] = merged[top_k]
            nodes[rows] = np.hstack([nodes[rows], neighbours])[top_k]
            pending[rows] = np.hstack([pending[rows], neighbours != _NO_NODE])[top_k]
        return _top_k_nodes(nodes, scores, beam)

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select up to `k` diverse neighbours from candidates sorted by descending score.

        A candidate closer to an already selected neighbour than to the query is pruned in favour
        of one in a new direction, which keeps clusters connected. Pruned candidates are only used
        to fill remaining slots.
        """
        candidates = self.vectors[nodes]
        thresholds = np.minimum(scores, _SAME_DIRECTION)[:, None, :]
        occludes = candidates @ candidates.transpose(0, 2, 1) > thresholds
        selected = nodes != _NO_NODE
        for slot in range(nodes.shape[1] - 1):
            selected[:, slot + 1 :] &= ~(
                occludes[:, slot, slot + 1 :] & selected[:, slot, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(~selected, axis=1, kind="stable")[:, :k], 1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune neighbour lists that overflow."""
        max_degree = layer.shape[1]
        rows, slots = np.nonzero(layer[new_nodes] != _NO_NODE)
        sources = new_nodes[rows]
        targets = layer[new_nodes[rows], slots]
        missing = (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[missing]
        targets = targets[missing]
        order = np.lexsort(
            [-(self.vectors[sources] * self.vectors[targets]).sum(axis=1), targets]
        )
        affected, first_idx, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - first_idx[row]
        candidates = np.full(
            (len(affected), min(max_degree, ranks.max(initial=0) + 1)), _NO_NODE
        )
        nearest = ranks < max_degree
        candidates[row[nearest], ranks[nearest]] = sources[order][nearest]
        merged = -np.sort(-np.hstack([layer[affected], candidates]), axis=1)
        overflowing = np.flatnonzero(merged[:, max_degree] != _NO_NODE)
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            scores = self._scores(self.vectors[affected[batch]], merged[batch])
            merged[batch, :max_degree] = self._diverse(
                *_top_k_nodes(merged[batch], scores, 2 * max_degree), max_degree
            )
        layer[affected] = merged[:, :max_degree]

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros(len(new_nodes), np.int64)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            layer_beam = beam if len(layer_nodes) else 1
            nearest, scores = self._walk(
                layer, self.vectors[new_nodes], entry_points, layer_beam
            )
            entry_points = nearest[:, 0]
            if not len(layer_nodes):
                continue
            # Nodes in the same batch aren't reachable in the graph yet, so compare them pairwise.
            nearest = nearest[: len(layer_nodes)]
            scores = scores[: len(layer_nodes)]
            vectors = self.vectors[layer_nodes]
            pair_scores = np.where(
                np.eye(len(layer_nodes), dtype=bool), -np.inf, vectors @ vectors.T
            )
            nodes = np.hstack(
                [nearest, np.broadcast_to(layer_nodes, pair_scores.shape)]
            )
            scores = np.hstack(
                [np.where(nearest < new_nodes[0], scores, -np.inf), pair_scores]
            )
            nodes = np.where(np.isfinite(scores), nodes, _NO_NODE)
            neighbours = self._diverse(*_top_k_nodes(nodes, scores, beam), degree)
            layer[layer_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(layer, layer_nodes)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per unit vector, nearest first, padded with -1."""
        entry_points = np.zeros(len(queries), np.int64)
        for layer in reversed(self.layers[1:]):
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        return self._walk(self.layers[0], queries, entry_points, beam)[0]
