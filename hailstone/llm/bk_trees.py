"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hailstone.llm.arrays import bounded_slices, ragged_range

DISTANCES = 65
MAX_FRONTIER_SIZE = 1 << 18


class Forest(NamedTuple):
    """A collection of BK-trees, one per distinct value of ``fingerprint & mask``.

    ``nodes`` lists the fingerprints in level order, roots first. Each non-root node has an entry in
    ``edges``: its parent's index times 65, plus its Hamming distance to that parent. The entries are
    sorted, so a node's children within a distance range form a contiguous slice of the array.
    """

    mask: int
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, mask: int) -> "Forest":
        """Insert distinct fingerprints level by level. The first to map to an edge becomes its child node."""
        pending = np.sort(fingerprints)
        keys = pending & mask
        nodes, edges, n_inserted = [], [], 0
        while len(pending):
            unique_keys, first_idx, parent_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            nodes.append(pending[first_idx])
            edges.append(unique_keys if n_inserted else unique_keys[:0])
            keys = (n_inserted + parent_idx) * DISTANCES + hamming_distance(
                pending, nodes[-1][parent_idx]
            )
            n_inserted += len(first_idx)
            pending = np.delete(pending, first_idx)
            keys = np.delete(keys, first_idx)
        return cls(mask, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of probe and node indices for pairs within ``radius`` whose masked bits match.

        By the triangle inequality, a subtree can contain a match only if its edge distance is within
        ``radius`` of the probe's distance to the parent.
        """
        root_keys = self.nodes[: len(self.nodes) - len(self.edges)] & self.mask
        root_idx = np.searchsorted(root_keys, probes & self.mask).clip(
            max=len(root_keys) - 1
        )
        matched_idx = np.flatnonzero(root_keys[root_idx] == probes & self.mask)
        stack = [
            (matched_idx, root_idx[matched_idx], np.ones(len(matched_idx), np.int64))
        ]
        while stack:
            probe_idx, starts, counts = stack.pop()
            probe_idx = np.repeat(probe_idx, counts)
            node_idx = ragged_range(starts, counts)
            distance = hamming_distance(probes[probe_idx], self.nodes[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            min_distance = (distance - radius).clip(min=0)
            max_distance = (distance + radius).clip(max=DISTANCES - 1)
            starts = np.searchsorted(self.edges, node_idx * DISTANCES + min_distance)
            counts = (
                np.searchsorted(
                    self.edges, node_idx * DISTANCES + max_distance, "right"
                )
                - starts
            )
            for batch in bounded_slices(counts, MAX_FRONTIER_SIZE):
                stack.append(
                    (probe_idx[batch], len(root_keys) + starts[batch], counts[batch])
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
