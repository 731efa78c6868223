"""NumPy kernels that run in a single task on a subgraph of bounded size.

Road networks are thousands of hops in diameter, so one shuffle per hop is impractical. These kernels run all
traversal steps within a subgraph in memory; Spark partitions the graph and exchanges results between subgraphs.
"""

import sys
from collections.abc import Iterator
from copy import copy

import numpy as np
from pyspark import cloudpickle

# Serialize these kernels with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Searches are batched into arrays of this many (search, vertex) slots.
MAX_SLOTS = 1 << 21
NO_MARK = np.iinfo(np.int64).max

# Delta-stepping step size, as a multiple of the median edge weight.
_STRIDE_EDGES = 64

# Number of directions tried per bisection, and of neighbour-averaging iterations per direction.
_SPLIT_ATTEMPTS = 4
_SMOOTHING_STEPS = 40


class Piece:
    """A subgraph with edges indexed by source. Vertex ``v`` of search ``s`` is stored at *slot* ``s * size + v``."""

    def __init__(self, src: np.ndarray, dst: np.ndarray):
        self.ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
        self.size = len(self.ids)
        self._index(*np.split(endpoints, 2))

    def flipped(self) -> "Piece":
        """Return a copy with every edge reversed, preserving vertex and edge indices."""
        reversed_graph = copy(self)
        reversed_graph._index(self.heads, self.tails)
        return reversed_graph

    def _index(self, tails: np.ndarray, heads: np.ndarray) -> None:
        self.tails, self.heads = tails, heads
        self.degree = np.bincount(self.tails, minlength=self.size)
        self._by_tail = np.argsort(self.tails, kind="stable")
        self._first = np.cumsum(self.degree) - self.degree
        self._shift = self.heads - self.tails

    def locate(self, ids: np.ndarray) -> np.ndarray:
        """Return the vertex index of each id, or -1 if it is not in this subgraph."""
        indices = np.searchsorted(self.ids, ids).clip(max=self.size - 1)
        return np.where(self.ids[indices] == ids, indices, -1)

    def follow(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source slot, destination slot and edge index of every outgoing edge of ``slots``."""
        vertices = slots % self.size
        out_degree = self.degree[vertices]
        offsets = np.repeat(
            self._first[vertices] - (np.cumsum(out_degree) - out_degree), out_degree
        )
        edges = self._by_tail[offsets + np.arange(len(offsets))]
        src_slots = np.repeat(slots, out_degree)
        return src_slots, src_slots + self._shift[edges], edges

    def batches(self, n_searches: int) -> Iterator[tuple[int, int]]:
        """Yield ``(start, stop)`` ranges of searches whose slots fit in one array."""
        batch_size = max(1, MAX_SLOTS // self.size)
        return (
            (start, min(start + batch_size, n_searches))
            for start in range(0, n_searches, batch_size)
        )


def relax_edges(
    subgraph: Piece, weights, seeds, bounds, goals, inherit_mark: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the minimum ``(cost, mark)`` of each slot, from seeds given as (slots, costs, marks).

    Each step expands only the slots within delta of their search's cheapest pending slot (delta-stepping, Meyer
    and Sanders, 2003). Expanding all pending slots would repeat much of the work whenever a cheaper path was found.

    A mark is the predecessor's id, or the seed's mark if ``inherit_mark`` is set. Each search stops at its bound,
    or at the cost of its farthest goal once all are reached. ``goals`` holds slots, with -1 meaning no goal.
    ``bounds`` is updated in place. Edges of infinite weight are never traversed.
    """
    best_costs = np.full(len(bounds) * subgraph.size, np.inf)
    marks = np.empty(len(best_costs), np.int64)
    goals = np.sort(goals[goals >= 0])
    goal_searches, goal_offsets = np.unique(goals // subgraph.size, return_index=True)
    bounds.clip(max=np.finfo(float).max, out=bounds)
    delta = _STRIDE_EDGES * np.median(weights[:: 1 + len(weights) // 1000])
    (dst_slots, new_costs, new_marks), pending = seeds, np.empty(0, np.int64)
    while len(dst_slots) or len(pending):
        marks[dst_slots[new_costs < best_costs[dst_slots]]] = NO_MARK
        np.minimum.at(best_costs, dst_slots, new_costs)
        is_best = new_costs == best_costs[dst_slots]
        np.minimum.at(marks, dst_slots[is_best], new_marks[is_best])
        bounds[goal_searches] = np.minimum(
            bounds[goal_searches], np.maximum.reduceat(best_costs[goals], goal_offsets)
        )

        pending = _sorted_unique(np.concatenate([pending, dst_slots[is_best]]))
        min_pending_costs = np.full(len(bounds), np.inf)
        searches = pending // subgraph.size
        np.minimum.at(min_pending_costs, searches, best_costs[pending])
        within_delta = best_costs[pending] <= min_pending_costs[searches] + delta
        src_slots, dst_slots, edges = subgraph.follow(pending[within_delta])
        pending = pending[~within_delta & (best_costs[pending] <= bounds[searches])]

        src_costs = best_costs[src_slots]
        dst_costs = best_costs[dst_slots]
        new_costs = src_costs + weights[edges]
        new_marks = (
            marks[src_slots] if inherit_mark else subgraph.ids[subgraph.tails[edges]]
        )
        # A zero-cost edge must not win a predecessor tie, or two vertices could become each other's predecessor.
        wins_tie = (
            (new_costs == dst_costs)
            & (new_marks < marks[dst_slots])
            & (inherit_mark | (new_costs > src_costs))
        )
        should_relax = ((new_costs < dst_costs) | wins_tie) & (
            new_costs <= bounds[dst_slots // subgraph.size]
        )
        dst_slots = dst_slots[should_relax]
        new_costs = new_costs[should_relax]
        new_marks = new_marks[should_relax]
    return best_costs, marks


def recompute_marks_from_root(
    subgraph: Piece, best_costs, marks, seed_slots, path_lengths, path_ids
) -> np.ndarray:
    """Update ``marks`` in place to follow the lexicographically smallest shortest paths, compared from the root.

    Every edge must cost 1. ``path_ids`` holds the concatenated seed paths, of the given ``path_lengths``, each ending
    at the root. At each level, paths are ranked by their prefix's rank and then by the next vertex id.
    Returns the indices of the seeds selected for their slot.
    """
    root_offsets = np.cumsum(path_lengths) - 1
    seed_ranks = seed_slots // subgraph.size
    selected_seeds = []
    frontier = seed_slots[:0]
    frontier_ranks = seed_slots[:0]
    level = 0
    while len(frontier) or level < path_lengths.max():
        src_slots, dst_slots, _ = subgraph.follow(frontier)
        is_tight = best_costs[dst_slots] == level
        active_seeds = np.flatnonzero(path_lengths > level)
        at_seed_slot = (path_lengths[active_seeds] == level + 1) & (
            best_costs[seed_slots[active_seeds]] == level
        )
        slots = np.concatenate(
            [np.where(at_seed_slot, seed_slots[active_seeds], -1), dst_slots[is_tight]]
        )
        prefix_ranks = np.concatenate(
            [
                seed_ranks[active_seeds],
                np.repeat(frontier_ranks, subgraph.degree[frontier % subgraph.size])[
                    is_tight
                ],
            ]
        )
        next_ids = np.concatenate(
            [
                path_ids[root_offsets[active_seeds] - level],
                subgraph.ids[dst_slots[is_tight] % subgraph.size],
            ]
        )
        order = np.lexsort((next_ids, prefix_ranks))
        ranks = np.zeros(len(slots), np.int64)
        ranks[order[1:]] = np.cumsum(
            (np.diff(prefix_ranks[order]) != 0) | (np.diff(next_ids[order]) != 0)
        )
        order = order[slots[order] >= 0]
        frontier, first_indices = np.unique(slots[order], return_index=True)
        selected, seed_ranks[active_seeds], level = (
            order[first_indices],
            ranks[: len(active_seeds)],
            level + 1,
        )
        frontier_ranks = ranks[selected]
        via_edge = selected >= len(active_seeds)
        marks[frontier[via_edge]] = subgraph.ids[
            src_slots[is_tight][selected[via_edge] - len(active_seeds)] % subgraph.size
        ]
        selected_seeds.append(active_seeds[selected[~via_edge]])
    return np.concatenate(selected_seeds)


def trace_paths(
    subgraph: Piece, marks, slots, seed_slots
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow predecessor marks from each slot back to a seed slot.

    Returns the list offsets, the concatenated vertex ids (excluding seeds), and the index of each path's seed.
    """
    current_slots = slots.copy()
    is_seed = np.zeros(len(marks), bool)
    seed_order = np.argsort(seed_slots)
    is_seed[seed_slots] = True
    index_chunks = [np.empty(0, np.int64)]
    id_chunks = [np.empty(0, np.int64)]
    active = np.flatnonzero(~is_seed[current_slots])
    while len(active):
        vertices = current_slots[active] % subgraph.size
        index_chunks.append(active)
        id_chunks.append(subgraph.ids[vertices])
        current_slots[active] += (
            subgraph.locate(marks[current_slots[active]]) - vertices
        )
        active = active[~is_seed[current_slots[active]]]
    path_indices = np.concatenate(index_chunks)
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(path_indices, minlength=len(slots)))]
    )
    seed_indices = seed_order[
        np.searchsorted(seed_slots, current_slots, sorter=seed_order)
    ]
    return (
        offsets,
        np.concatenate(id_chunks)[np.argsort(path_indices, kind="stable")],
        seed_indices,
    )


def compute_reach_and_dependencies(
    subgraph: Piece, sources: np.ndarray, radius: int, scores: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each source's reach within ``radius`` hops and, if ``scores`` is set, each vertex's Brandes dependency."""
    reach = np.ones(len(sources), np.int64)
    dependency = np.zeros(subgraph.size)
    path_counts, slot_dependency = np.zeros((2, max(MAX_SLOTS, subgraph.size)))
    for start, stop in subgraph.batches(len(sources)):
        frontiers = [np.arange(stop - start) * subgraph.size + sources[start:stop]]
        level_edges = []
        path_counts[frontiers[0]] = 1
        for _ in range(radius):
            src_slots, dst_slots, _edges = subgraph.follow(frontiers[-1])
            unvisited = path_counts[dst_slots] == 0
            src_slots = src_slots[unvisited]
            dst_slots = dst_slots[unvisited]
            np.add.at(path_counts, dst_slots, path_counts[src_slots])
            level_edges.append((src_slots, dst_slots))
            frontiers.append(_sorted_unique(dst_slots))
        for src_slots, dst_slots in reversed(level_edges[1:] if scores else []):
            np.add.at(
                slot_dependency,
                src_slots,
                path_counts[src_slots]
                / path_counts[dst_slots]
                * (1 + slot_dependency[dst_slots]),
            )
        visited = np.concatenate(frontiers)
        reach[start:stop] = np.bincount(visited // subgraph.size)
        if scores:
            np.add.at(dependency, visited % subgraph.size, slot_dependency[visited])
            slot_dependency[visited] = 0
        path_counts[visited] = 0
    return reach, dependency


def label_connected_components(
    tails: np.ndarray, heads: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Label each vertex in ``range(n_vertices)`` with the lowest index in its component, ignoring edge direction."""
    root = np.arange(n_vertices)
    while len(tails):
        np.minimum.at(root, np.maximum(tails, heads), np.minimum(tails, heads))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[tails] != root[heads]
        tails = root[tails[unmerged]]
        heads = root[heads[unmerged]]
    return root


def prune_leaves(subgraph: Piece, protected: np.ndarray) -> np.ndarray:
    """Return a mask of the vertices removed by iteratively pruning unprotected leaves. Edges must be symmetric."""
    degree = np.where(protected, np.inf, subgraph.degree)
    pruned = np.zeros(subgraph.size, bool)
    leaves = np.flatnonzero(degree <= 1)
    while len(leaves):
        pruned[leaves] = True
        neighbours = subgraph.follow(leaves)[1]
        np.subtract.at(degree, neighbours, 1.0)
        leaves = _sorted_unique(
            neighbours[(degree[neighbours] <= 1) & ~pruned[neighbours]]
        )
    return pruned


def find_scc_roots(subgraph: Piece) -> np.ndarray:
    """Return the representative of each vertex's strongly connected component.

    Bidirectional edges are contracted first. Then, under a random ordering, each vertex finds its lowest ancestor and
    lowest descendant. If they match, that is its root. An edge whose endpoints differ in either lies on no cycle.
    """
    bidirectional = np.isin(
        subgraph.tails * subgraph.size + subgraph.heads,
        subgraph.heads * subgraph.size + subgraph.tails,
        kind="sort",
    )
    root = label_connected_components(
        subgraph.tails[bidirectional], subgraph.heads[bidirectional], subgraph.size
    )
    endpoints = root[np.stack([subgraph.tails, subgraph.heads])]
    rng = np.random.default_rng(0)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        active_vertices = rng.permutation(_sorted_unique(endpoints.ravel()))
        rank = np.empty(subgraph.size, np.int64)
        new_root = np.arange(subgraph.size)
        rank[active_vertices] = np.arange(len(active_vertices))
        tails, heads = rank[endpoints]
        ancestor, descendant = (
            _min_reaching_vertex(*direction, len(active_vertices))
            for direction in ((tails, heads), (heads, tails))
        )
        new_root[active_vertices[ancestor == descendant]] = active_vertices[
            ancestor[ancestor == descendant]
        ]
        root = new_root[root]
        endpoints = new_root[
            endpoints[
                :,
                (ancestor[tails] == ancestor[heads])
                & (descendant[tails] == descendant[heads]),
            ]
        ]
    return root


def _min_reaching_vertex(
    tails: np.ndarray, heads: np.ndarray, n_vertices: int
) -> np.ndarray:
    labels = np.arange(n_vertices)
    while (improves := labels[tails] < labels[heads]).any():
        np.minimum.at(labels, heads[improves], labels[tails[improves]])
        labels = labels[labels]
    return labels


def assign_labels_by_bisection(
    tails: np.ndarray, heads: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Assign the sorted ``labels``, one per vertex, keeping the edge cut small. Edges must be symmetric.

    The vertices are bisected at the midpoint of the label range, and each side is partitioned recursively.
    """
    if labels[0] == labels[-1]:
        return labels
    n_lower = np.searchsorted(labels, (labels[0] + labels[-1] + 1) // 2)
    splits = (
        np.argsort(order) < n_lower
        for order in _generate_bisection_orders(tails, heads, len(labels))
    )
    lower_mask = min(
        splits, key=lambda mask: np.count_nonzero(mask[tails] != mask[heads])
    )
    assignments = np.empty_like(labels)
    for mask, side_labels in (
        (lower_mask, labels[:n_lower]),
        (~lower_mask, labels[n_lower:]),
    ):
        is_internal = mask[tails] & mask[heads]
        local_index = np.cumsum(mask) - 1
        assignments[mask] = assign_labels_by_bisection(
            local_index[tails[is_internal]],
            local_index[heads[is_internal]],
            side_labels,
        )
    return assignments


def _generate_bisection_orders(
    tails: np.ndarray, heads: np.ndarray, n_vertices: int
) -> Iterator[np.ndarray]:
    """Yield vertex orderings sorted by connected component, then by position between two peripheral vertices.

    Averaging over neighbours smooths the hop counts towards a spectral ordering, which gives straighter cuts.
    """
    vertices = np.arange(n_vertices)
    subgraph = Piece(
        np.concatenate([tails, vertices]), np.concatenate([heads, vertices])
    )
    components = label_connected_components(tails, heads, n_vertices)
    component_ends = np.cumsum(np.unique(components, return_counts=True)[1]) - 1

    def compute_hops_from_farthest(distance: np.ndarray) -> np.ndarray:
        sources = np.lexsort((distance, components))[component_ends]
        seeds = (sources, np.zeros(len(sources)), sources)
        return relax_edges(
            subgraph,
            np.ones(len(subgraph.tails)),
            seeds,
            np.array([np.inf]),
            np.array([-1]),
            True,
        )[0]

    min_hops = compute_hops_from_farthest(vertices)
    for _ in range(_SPLIT_ATTEMPTS):
        hops_from_start = compute_hops_from_farthest(min_hops)
        hops_from_end = compute_hops_from_farthest(hops_from_start)
        min_hops = np.minimum.reduce([min_hops, hops_from_start, hops_from_end])
        position = hops_from_start - hops_from_end
        for _ in range(_SMOOTHING_STEPS):
            position = (
                np.bincount(subgraph.tails, position[subgraph.heads]) / subgraph.degree
            )
        yield np.lexsort((position, components))
        yield np.lexsort((-position, components))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
