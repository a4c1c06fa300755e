"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018), stored in flat arrays.

Similarity is the inner product. Searches and insertions are batched so that NumPy can vectorise
them. Each insertion batch is small relative to the graph built so far.
"""

import math
from dataclasses import dataclass

import numpy as np

from hailstone.llm.arrays import lengths_to_offsets

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
NODES_PER_STEP = 4


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with nodes numbered by descending level: layer ``l`` holds the first ``layer_sizes[l]``.

    ``neighbours`` stores adjacency lists from the bottom layer up, with ``2 * degree`` slots per node in the
    bottom layer and ``degree`` in the others. Unused slots hold ``NO_NODE``. Node 0 is the entry point.
    """

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
    ) -> "Graph":
        """Build a graph from ``vectors``, which should be in random order."""
        levels = np.floor(rng.exponential(1 / math.log(degree), len(vectors))).astype(
            int
        )
        sizes = np.bincount(levels)[::-1].cumsum()[::-1]
        graph = cls(
            vectors,
            degree,
            sizes,
            np.full(degree * (sizes.sum() + sizes[0]), NO_NODE, np.int32),
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(
                    len(vectors),
                    n_inserted + min(1 + n_inserted // 8, SEARCH_BATCH_SIZE),
                ),
            )
            entry_points = np.zeros(len(batch), np.int32)
            for level in reversed(range(len(sizes))):
                in_layer = batch < sizes[level]
                width = beam_width if in_layer.any() else 1
                candidates, scores = graph._search_layer(
                    level, vectors[batch], entry_points, width
                )
                entry_points = candidates[:, 0]
                if in_layer.any():
                    graph._link(
                        level, batch[in_layer], candidates[in_layer], scores[in_layer]
                    )
            n_inserted += len(batch)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists, with one row per node."""
        widths = np.where(
            np.arange(len(self.layer_sizes)) == 0, 2 * self.degree, self.degree
        )
        start, end = lengths_to_offsets(self.layer_sizes * widths)[level : level + 2]
        return self.neighbours[start:end].reshape(-1, widths[level])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found per query, nearest first and padded with ``NO_NODE``."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            nearest, _ = self._search_layer(
                level, queries, nearest[:, 0], 1 if level else beam_width
            )
        return nearest

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer until each query's top ``beam_width`` nodes have all been expanded."""
        layer = self.layer(level)
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "qd,qd->q", queries, self.vectors[entry_points]
        )
        in_frontier = nodes != NO_NODE
        # The extra column is a sentinel, indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        while len(active):
            rows = active[:, None]
            to_expand = np.argsort(~in_frontier[active], axis=1, kind="stable")[
                :, :NODES_PER_STEP
            ]
            candidates = np.where(
                in_frontier[rows, to_expand][:, :, None],
                layer[nodes[rows, to_expand]],
                NO_NODE,
            )
            in_frontier[rows, to_expand] = False
            is_new = np.empty(candidates.shape, bool)
            for i in range(candidates.shape[1]):
                is_new[:, i] = ~visited[rows, candidates[:, i]]
                visited[rows, candidates[:, i]] = True
            candidates = np.where(is_new, candidates, NO_NODE).reshape(len(active), -1)
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            top_idx = (
                np.arange(len(active))[:, None],
                np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam_width],
            )
            scores[active] = merged_scores[top_idx]
            nodes[active] = np.hstack([nodes[active], candidates])[top_idx]
            in_frontier[active] = np.hstack(
                [in_frontier[active], candidates != NO_NODE]
            )[top_idx]
            active = active[in_frontier[active].any(axis=1)]
        return nodes, scores

    def _link(
        self,
        level: int,
        new_nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Add bidirectional edges from new nodes to selected candidates, pruning adjacency lists that overflow."""
        layer = self.layer(level)
        selected = layer[new_nodes, : self.degree] = self._diverse(
            candidates, scores, self.degree
        )
        sources, slots = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[sources, slots], kind="stable")
        sources, slots = sources[order], slots[order]
        targets, first_idx, row = np.unique(
            selected[sources, slots], return_index=True, return_inverse=True
        )
        column = (
            (layer[targets] != NO_NODE).sum(axis=1)[row]
            + np.arange(len(row))
            - first_idx[row]
        )
        width = layer.shape[1]
        adjacency = np.full(
            (len(targets), max(width, column.max()) + 1), NO_NODE, np.int32
        )
        adjacency[:, :width], adjacency[row, column] = (
            layer[targets],
            new_nodes[sources],
        )
        layer[targets] = adjacency[:, :width]
        has_overflow = adjacency[:, width] != NO_NODE
        to_prune = targets[has_overflow]
        adjacency = adjacency[has_overflow]
        layer[to_prune] = self._diverse(
            adjacency, self._scores(self.vectors[to_prune], adjacency), width
        )

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours with the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any selected neighbour, then backfill with the nearest others.
        """
        order = np.arange(len(scores))[:, None], np.argsort(
            -scores, axis=1, kind="stable"
        )
        candidates = candidates[order]
        scores = scores[order]
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        ranking = np.argsort(is_pruned, axis=1, kind="stable")
        return np.take_along_axis(candidates, ranking[:, :count], axis=1)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, scores)
