"""A vectorized forest of BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65
# Maximum number of (probe, node) pairs processed per search step.
_VISITS_PER_STEP = 1 << 16


class Forest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and each bucket's first node is its root.

    The edge from node n to its child at Hamming distance d has the key ``65 * n + d``. ``edges`` holds the sorted
    keys, so a node's children within a distance range are contiguous in ``children``.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the trees level by level. The first node per edge key becomes the child; the rest form its subtree."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        roots = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        parents = roots[pending]
        edges = [pending[:0]]
        children = [pending[:0]]
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            unique_keys, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys)
            children.append(pending[first_indices])
            parents = pending[first_indices][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        edge_order = np.argsort(edges)
        return cls(buckets, fingerprints, edges[edge_order], children[edge_order])

    def within(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(probes, nodes)`` index batches, matching each probe to the nodes in its bucket within ``radius``.

        By the triangle inequality, a probe at distance d from a node only needs to follow the edges from d - radius
        to d + radius. Depth-first traversal keeps memory bounded regardless of the number of matches.
        """
        roots = np.searchsorted(self.buckets, buckets).clip(max=len(self.buckets) - 1)
        probes_with_tree = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(probes_with_tree, roots[probes_with_tree])]
        while stack:
            probes, nodes = stack.pop()
            distance = _hamming_distance(fingerprints[probes], self.fingerprints[nodes])
            yield probes[distance <= radius], nodes[distance <= radius]
            low = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + (distance - radius).clip(min=0)
            )
            fanout = (
                np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES + (distance + radius).clip(max=64),
                    "right",
                )
                - low
            )
            probes = np.repeat(probes, fanout)
            nodes = self.children[
                np.repeat(low - np.cumsum(fanout) + fanout, fanout)
                + np.arange(len(probes))
            ]
            for start in range(0, len(probes), _VISITS_PER_STEP):
                stack.append(
                    (
                        probes[start : start + _VISITS_PER_STEP],
                        nodes[start : start + _VISITS_PER_STEP],
                    )
                )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
