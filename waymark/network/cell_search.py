"""Executor-side logic for :mod:`waymark.network.flood`: search one cell starting from its incoming messages."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from waymark.network import kernels

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A search starts at ``root`` and follows edges, in reverse if ``flipped``. ``lane`` splits up a root with many goals.
SEARCH_KEY = ["flipped", "root", "lane"]

# A label's full path is ``leg`` (the part inside the cell) followed by ``rest`` (the incoming message's path).
# ``n_goals`` is the search's goal count if the label is at a goal vertex, and 0 otherwise.
SEARCH_RESULT_SCHEMA = (
    "flipped boolean, root long, lane long, cell long, cut boolean, rest array<long>, "
    "id long, cost double, mark long, bound double, portal boolean, n_goals long, leg array<long>"
)


class _Cell:
    """A cell's rows as indexed arrays. Rows with a null ``src`` identify vertices to report rather than edges."""

    def __init__(self, rows: pa.Table, report_all: bool):
        edges = rows.filter(rows["src"].is_valid())
        watched_vertices = rows.filter(rows["src"].is_null())
        self.piece = kernels.Piece(edges["src"].to_numpy(), edges["dst"].to_numpy())
        self.weights = edges["cost"].to_numpy()
        self.watched = np.full(self.piece.size, report_all)
        self.portal = np.zeros(self.piece.size, bool)
        if watched_vertices:
            indices = self.piece.locate(watched_vertices["dst"].to_numpy())
            self.watched[indices] = True
            self.portal[indices] = watched_vertices["portal"].to_numpy()


@dataclass(frozen=True)
class CellSearch:
    """Per-cell search: ``traces`` records paths, ``marks_source`` propagates marks, ``report_all`` emits all labels.

    With ``hop_costs``, every edge costs 1 and a reverse search prefers the lexicographically smallest root-first path.
    """

    traces: bool = False
    marks_source: bool = False
    report_all: bool = False
    hop_costs: bool = False

    def pack(self, rows: pa.Table) -> pa.Table:
        """Serialize a cell into one ``(cell, packed)`` row so its index is built once and reused across passes."""
        return pa.table(
            {
                "cell": rows["cell"][:1],
                "packed": [cloudpickle.dumps(_Cell(rows, self.report_all))],
            }
        )

    def run(self, packed: pa.Table, messages: pa.Table) -> pa.Table:
        """Return labels at watched vertices and goals as :data:`SEARCH_RESULT_SCHEMA`. Goal messages have null cost."""
        cell = cloudpickle.loads(packed["packed"][0].as_buffer())
        results = []
        for flipped in pc.unique(messages["flipped"]).to_pylist():
            subgraph = cell.piece.flipped() if flipped else cell.piece
            sorted_messages = messages.filter(pc.field("flipped") == flipped).sort_by(
                [(name, "ascending") for name in SEARCH_KEY]
            )
            keys = np.column_stack(
                [sorted_messages[name].to_numpy() for name in SEARCH_KEY]
            )
            search_indices = np.concatenate(
                [[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]
            )
            for low, high in subgraph.batches(search_indices[-1] + 1):
                start, end = np.searchsorted(search_indices, [low, high])
                slots = (
                    search_indices[start:end] - low
                ) * subgraph.size + subgraph.locate(
                    sorted_messages["id"][start:end].to_numpy()
                )
                results.append(
                    self._run_batch(
                        cell,
                        subgraph,
                        sorted_messages[start:end],
                        slots,
                        flipped and self.hop_costs,
                    )
                )
        return pa.concat_tables(results)

    def _run_batch(
        self,
        cell: _Cell,
        subgraph: kernels.Piece,
        messages: pa.Table,
        message_slots: np.ndarray,
        from_root: bool,
    ):
        """Run a batch of searches. ``message_slots`` holds each message's flattened (search, vertex) index."""
        is_goal = messages["cost"].is_null().to_numpy()
        seeds = messages.filter(~is_goal)
        seed_slots = message_slots[~is_goal]
        goal_slots = message_slots[is_goal]
        search_offsets = np.flatnonzero(
            np.diff(seed_slots // subgraph.size, prepend=-1)
        )
        bounds = np.minimum.reduceat(seeds["bound"].to_numpy(), search_offsets)
        n_goals = np.zeros(len(search_offsets), np.int64)
        n_goals[goal_slots // subgraph.size] = (
            messages["n_goals"].filter(is_goal).to_numpy()
        )
        # A search can terminate early only if all of its goals are in this cell.
        all_goals_local = n_goals == np.bincount(
            goal_slots // subgraph.size, minlength=len(search_offsets)
        )
        seed_costs = seeds["cost"].to_numpy()
        seed_marks = seeds["mark"].to_numpy()
        stop_slots = goal_slots[all_goals_local[goal_slots // subgraph.size]]
        best_costs, marks = kernels.relax_edges(
            subgraph,
            cell.weights,
            (seed_slots, seed_costs, seed_marks),
            bounds,
            stop_slots,
            self.marks_source,
        )

        slots = np.flatnonzero(best_costs < np.inf)
        should_report = cell.watched[slots % subgraph.size] | np.isin(slots, goal_slots)
        slots = slots[
            should_report & (best_costs[slots] <= bounds[slots // subgraph.size])
        ]
        leg_offsets, leg_vertices, seed_indices = (
            np.zeros(len(slots) + 1, int),
            slots[:0],
            search_offsets[slots // subgraph.size],
        )
        if self.traces:
            path_lengths = pc.list_value_length(seeds["path"]).to_numpy()
            path_vertices = pc.list_flatten(seeds["path"]).to_numpy()
            unchanged_seeds = np.flatnonzero(
                (best_costs[seed_slots] == seed_costs)
                & (marks[seed_slots] == seed_marks)
            )
            if from_root:
                unchanged_seeds = kernels.recompute_marks_from_root(
                    subgraph, best_costs, marks, seed_slots, path_lengths, path_vertices
                )
            # Skip incoming labels that did not improve; the sending cell has already reported them.
            slots = slots[
                ~np.isin(
                    slots,
                    seed_slots[unchanged_seeds[path_lengths[unchanged_seeds] > 1]],
                )
            ]
            leg_offsets, leg_vertices, end_indices = kernels.trace_paths(
                subgraph, marks, slots, seed_slots[unchanged_seeds]
            )
            seed_indices = unchanged_seeds[end_indices]
        search_indices, vertex_indices = np.divmod(slots, subgraph.size)

        return pa.table(
            {
                **{
                    name: seeds[name].take(seed_indices)
                    for name in (*SEARCH_KEY, "cell", "cut")
                },
                "rest": seeds["path"].take(seed_indices),
                "id": subgraph.ids[vertex_indices],
                "cost": best_costs[slots],
                "mark": np.zeros(len(slots), np.int64) if from_root else marks[slots],
                "bound": bounds[search_indices],
                "portal": cell.portal[vertex_indices],
                "n_goals": n_goals[search_indices] * np.isin(slots, goal_slots),
                "leg": pa.ListArray.from_arrays(leg_offsets, leg_vertices),
            }
        )
