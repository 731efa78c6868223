"""Per-cell graph contraction and upward search, run inside the tasks of :mod:`waymark.routing.shortcuts`.

Vertices are indexed in id order. The ``road`` column encodes a path as the big-endian bytes of its vertex indices,
excluding the first, so encoded paths can be concatenated directly and sort in the same order as their vertex ids.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``growth`` is the edge count at the start of a level minus the count at the start of the previous level.
LEVEL_STATS_SCHEMA = "level long, retired long, growth long"

# A ``shared`` edge connects two portals (boundary vertices), so other cells may emit it too.
CONTRACTED_SCHEMA = "src long, dst long, hops int, path array<long>, level int, removed long, cell long, shared boolean"

# Each row is a path from ``src`` to the core (``forward`` is true) or from the core to ``dst`` (false). If ``forward``
# is null, it is the best route where a pair's two searches meet, ``settled`` if no route via the core can be shorter.
UPWARD_SEARCH_SCHEMA = "src long, dst long, hops int, path array<long>, steps int, forward boolean, settled boolean"

# Number of pairs searched per batch, to limit memory use.
_BATCH_PAIRS = 2048

_INT64_MAX = np.iinfo(np.int64).max


class CellContraction:
    """Contracts a cell of ``(src, dst, up, down)`` links. Rows with a null ``src`` list portals, which are never removed."""

    def __init__(self, rows: pa.Table, max_degree: int):
        links = rows.filter(rows["src"].is_valid())
        portals = rows.filter(rows["src"].is_null())
        self.ids, endpoints = np.unique(
            np.concatenate(_columns_to_numpy(links, "src", "dst")), return_inverse=True
        )
        allowed = np.concatenate(_columns_to_numpy(links, "up", "down"))
        self.edges = _select_best_per_pair(
            pa.table(
                {
                    "src": endpoints[allowed],
                    "dst": np.roll(endpoints, len(links))[allowed],
                }
            )
        )
        self.portal = np.isin(self.ids, portals["dst"].to_numpy())
        self.hashes = _murmur3_hash(
            42, self.ids.astype(np.uint32), (self.ids >> 32).astype(np.uint32)
        )
        self.cell = rows["cell"][0].as_py()
        self.max_degree = max_degree

    def tally(self) -> pa.Table:
        """Contract until no vertex can be removed and return per-level statistics as :data:`LEVEL_STATS_SCHEMA`."""
        stats, prev_edge_count = [], 0
        for level in count():
            growth = len(self.edges) - prev_edge_count
            prev_edge_count = len(self.edges)
            stats.append(
                {"level": level, "retired": len(self._retire(level)), "growth": growth}
            )
            if not stats[-1]["retired"]:
                return pa.Table.from_pylist(stats)

    def run(self, n_levels: int) -> pa.Table:
        """Contract ``n_levels`` levels and return the removed and remaining edges as :data:`CONTRACTED_SCHEMA`."""
        src, dst = _columns_to_numpy(self.edges, "src", "dst")
        hops = np.ones(len(src), np.int32)
        self.edges = pa.table(
            {"src": src, "dst": dst, "hops": hops, "road": _encode_paths(dst, hops)}
        )
        removed_edges = [
            self._described(self._retire(level), level) for level in range(n_levels)
        ]
        return pa.concat_tables([*removed_edges, self._described(self.edges, None)])

    def _retire(self, level: int) -> pa.Table:
        """Contract the vertices that rank below all their neighbours; return their edges with the ``removed`` endpoint."""
        src, dst = _columns_to_numpy(self.edges, "src", "dst")
        degree = np.bincount(np.concatenate([src, dst]), minlength=len(self.ids))
        tiebreaker = _murmur3_hash(self.hashes, np.array([level], np.uint32)).view(
            np.int32
        )
        rank = (
            np.where(degree <= 2, 5, degree.clip(max=self.max_degree + 1)) << 33
        ) + tiebreaker
        rank[self.portal], min_neighbour_rank = _INT64_MAX, np.full(
            len(rank), _INT64_MAX
        )
        np.minimum.at(min_neighbour_rank, src, rank[dst])
        np.minimum.at(min_neighbour_rank, dst, rank[src])
        is_removed = (degree <= self.max_degree) & (rank < min_neighbour_rank)

        incoming = np.flatnonzero(is_removed[dst])
        match_idx, outgoing = _find_join_indices(dst[incoming], src)
        not_loop = src[incoming[match_idx]] != dst[outgoing]
        shortcuts = _concat_paths(
            self.edges.take(incoming[match_idx][not_loop]),
            self.edges.take(outgoing[not_loop]),
        )
        incident = is_removed[src] | is_removed[dst]
        removed_edges = self.edges.filter(incident).append_column(
            "removed", pa.array(np.where(is_removed[src], src, dst)[incident])
        )
        self.edges = _select_best_per_pair(
            pa.concat_tables([self.edges.filter(~incident), shortcuts])
        )
        return removed_edges

    def _described(self, edges: pa.Table, level: int | None) -> pa.Table:
        (src, dst), nulls = _columns_to_numpy(edges, "src", "dst"), pa.nulls(
            len(edges), pa.int64()
        )
        return pa.table(
            {
                **_decode_paths(edges, self.ids),
                "level": pa.repeat(pa.scalar(level, pa.int32()), len(edges)),
                "removed": (
                    nulls if level is None else self.ids[edges["removed"].to_numpy()]
                ),
                "cell": nulls if level is None else np.full(len(edges), self.cell),
                "shared": self.portal[src] & self.portal[dst],
            }
        )


class UpwardSearch:
    """Searches the edges removed by a cell's contraction for the ``(src, dst)`` pairs with an endpoint in that cell.

    Edges are ``(level, src, onward, along)``, where ``onward`` is the path after ``src`` and ``along`` is true if
    ``src`` is the removed endpoint.
    """

    def __init__(self, edges: pa.Table, pairs: pa.Table):
        hops = pc.list_value_length(edges["onward"]).to_numpy()
        path_ids = pc.list_flatten(edges["onward"]).to_numpy()
        endpoints = [
            edges["src"].to_numpy(),
            path_ids[np.cumsum(hops) - 1],
            *_columns_to_numpy(pairs, "src", "dst"),
        ]
        self.ids, vertex_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
        src, dst, *pair_columns = np.split(
            vertex_idx, np.cumsum([len(column) for column in endpoints[:-1]])
        )
        self.pairs = _select_best_per_pair(pa.table(pair_columns, ["src", "dst"]))
        along = edges["along"].to_numpy()
        self.level = np.full(len(self.ids), _INT64_MAX)
        self.level[np.where(along, src, dst)] = edges["level"].to_numpy()
        upward_edges = pa.table(
            {"src": src, "dst": dst, "hops": hops, "steps": np.ones_like(hops)}
        )
        upward_edges = upward_edges.append_column(
            "road", _encode_paths(np.searchsorted(self.ids, path_ids), hops)
        )
        self.stairs = {
            True: upward_edges.filter(along).sort_by("src"),
            False: upward_edges.filter(~along).sort_by("dst"),
        }

    def run(self) -> pa.Table:
        """Return the best routes found, plus core access paths for unsettled pairs, as :data:`UPWARD_SEARCH_SCHEMA`."""
        batches = (
            self.pairs.slice(offset, _BATCH_PAIRS)
            for offset in range(0, len(self.pairs), _BATCH_PAIRS)
        )
        return pa.concat_tables(
            [rows for pairs in batches for rows in self._meet(pairs)]
        )

    def _meet(self, pairs: pa.Table) -> Iterator[pa.Table]:
        src, dst = _columns_to_numpy(pairs, "src", "dst")
        up = _select_best_per_pair(self._climb(np.unique(src), True))
        down = self._climb(np.unique(dst), False).sort_by("dst")
        pair_idx, down_idx = _find_join_indices(dst, down["dst"].to_numpy())
        match_idx, up_idx = _find_join_indices(
            src[pair_idx] << 32 | down["src"].to_numpy()[down_idx], _pack_pair_keys(up)
        )
        routes = _select_best_per_pair(
            _concat_paths(up.take(up_idx), down.take(down_idx[match_idx]))
        )
        routed_idx = np.searchsorted(_pack_pair_keys(pairs), _pack_pair_keys(routes))
        hops = np.full(len(pairs), np.inf)
        hops[routed_idx] = routes["hops"].to_numpy()

        (entries, hops_to_core), (exits, hops_from_core) = self._at_core(
            up, "src", "dst"
        ), self._at_core(down, "dst", "src")
        settled = hops <= hops_to_core[src] + 1 + hops_from_core[dst]
        yield self._described(routes, None, settled[routed_idx])
        for forward, paths, root_col, roots in (
            (True, entries, "src", src),
            (False, exits, "dst", dst),
        ):
            paths = paths.filter(
                np.isin(paths[root_col].to_numpy(), roots[~settled])
                & (paths["hops"].to_numpy() > 0)
            )
            yield self._described(paths, forward, np.zeros(len(paths), bool))

    def _climb(self, roots: np.ndarray, forward: bool) -> pa.Table:
        """Find the best path between each root and every vertex above it, expanding vertices in ascending level order."""
        upward_edges, (from_col, to_col) = self.stairs[forward], (
            ("src", "dst") if forward else ("dst", "src")
        )
        zeros = np.zeros(len(roots), np.int32)
        edge_keys = upward_edges[from_col].to_numpy()
        finalized = []
        frontier = pa.table(
            {
                "src": roots,
                "dst": roots,
                "hops": zeros,
                "steps": zeros,
                "road": _encode_paths(roots[:0], zeros),
            }
        )
        while len(frontier):
            levels = self.level[frontier[to_col].to_numpy()]
            is_lowest = levels == levels.min()
            finalized.append(_select_best_per_pair(frontier.filter(is_lowest)))
            path_idx, edge_idx = _find_join_indices(
                finalized[-1][to_col].to_numpy(), edge_keys
            )
            paths = finalized[-1].take(path_idx)
            edges = upward_edges.take(edge_idx)
            frontier = pa.concat_tables(
                [
                    frontier.filter(~is_lowest),
                    (
                        _concat_paths(paths, edges)
                        if forward
                        else _concat_paths(edges, paths)
                    ),
                ]
            )
        return pa.concat_tables(finalized).combine_chunks()

    def _at_core(
        self, paths: pa.Table, root_col: str, vertex_col: str
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the paths that reach the core, and the minimum hop count between each root and the core."""
        access_paths = paths.filter(
            self.level[paths[vertex_col].to_numpy()] == _INT64_MAX
        )
        min_hops = np.full(len(self.ids), np.inf)
        np.minimum.at(min_hops, *_columns_to_numpy(access_paths, root_col, "hops"))
        return access_paths, min_hops

    def _described(
        self, paths: pa.Table, forward: bool | None, settled: np.ndarray
    ) -> pa.Table:
        direction = pa.repeat(pa.scalar(forward, pa.bool_()), len(paths))
        return pa.table(
            {
                **_decode_paths(paths, self.ids),
                "steps": paths["steps"],
                "forward": direction,
                "settled": settled,
            }
        )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _pack_pair_keys(table: pa.Table) -> np.ndarray:
    return table["src"].to_numpy() << 32 | table["dst"].to_numpy()


def _select_best_per_pair(candidates: pa.Table) -> pa.Table:
    """Deduplicate and sort by ``(src, dst)``, keeping the row that sorts first on the remaining columns."""
    candidates, keys = candidates.combine_chunks(), _pack_pair_keys(candidates)
    keyed = candidates.drop_columns(["src", "dst"]).add_column(0, "key", pa.array(keys))
    order = pc.sort_indices(
        keyed, [(name, "ascending") for name in keyed.column_names]
    ).to_numpy()
    return candidates.take(order[np.diff(keys[order], prepend=-1) != 0])


def _find_join_indices(
    left_keys: np.ndarray, right_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of an inner join on the keys. ``right_keys`` must be sorted."""
    starts = np.searchsorted(right_keys, left_keys)
    n_matches = np.searchsorted(right_keys, left_keys, "right") - starts
    left_idx = np.repeat(np.arange(len(left_keys)), n_matches)
    return (
        left_idx,
        np.arange(len(left_idx))
        + (starts + n_matches - np.cumsum(n_matches))[left_idx],
    )


def _concat_paths(first: pa.Table, second: pa.Table) -> pa.Table:
    """Concatenate the paths in ``first`` and ``second`` row by row."""
    combined = {
        name: (_concat_binary if name == "road" else pc.add)(first[name], second[name])
        for name in first.column_names[2:]
    }
    return pa.table({"src": first["src"], "dst": second["dst"], **combined})


def _concat_binary(first, second):
    return pc.binary_join_element_wise(first, second, pa.scalar(b"", pa.large_binary()))


def _encode_paths(vertex_idx: np.ndarray, hops: np.ndarray) -> pa.Array:
    """Encode a flat array of vertex indices as binary paths whose lengths are given by ``hops``."""
    offsets = 4 * np.append(0, np.cumsum(hops, dtype=np.int64))
    data = vertex_idx.astype(">u4").tobytes()
    return pa.Array.from_buffers(
        pa.large_binary(), len(hops), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode_paths(paths: pa.Table, ids: np.ndarray) -> dict:
    """Return the columns ``src, dst, hops, path``, with vertex indices and binary paths decoded to vertex ids."""
    src, dst, hops = _columns_to_numpy(paths, "src", "dst", "hops")
    full_paths = _concat_binary(
        _encode_paths(src, np.ones_like(src)), paths["road"].combine_chunks()
    )
    offsets = np.append(0, np.cumsum(hops + 1))
    path_ids = ids[np.frombuffer(full_paths.buffers()[2] or b"", ">u4", offsets[-1])]
    return {
        "src": ids[src],
        "dst": ids[dst],
        "hops": hops,
        "path": pa.ListArray.from_arrays(offsets, path_ids),
    }


def _murmur3_hash(state, *words: np.ndarray) -> np.ndarray:
    """Compute MurmurHash3 of 32-bit words. Matches ``F.hash``, so a vertex ranks the same inside and outside a cell."""
    for word in words:
        word = word * np.uint32(0xCC9E2D51)
        state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
    state = state ^ 4 * len(words)
    state = (state ^ state >> 16) * np.uint32(0x85EBCA6B)
    state = (state ^ state >> 13) * np.uint32(0xC2B2AE35)
    return state ^ state >> 16
