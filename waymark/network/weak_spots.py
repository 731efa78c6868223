"""Network vulnerability analysis: dead-end branches and bridges (links whose removal disconnects the network)."""

from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.network import kernels
from waymark.network.cells import (
    CELL_EDGES,
    Cells,
    partition_links,
    flag_boundary_vertices,
)
from waymark.network.flood import find_nearest_sources, build_spanning_forest
from waymark.operators.graph import explode_endpoints, canonicalize_edges
from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

_TOKENS = ("token_a", "token_b")


def find_branches(
    links: DataFrame, positions: DataFrame | None = None, capacity: int = CELL_EDGES
) -> DataFrame:
    """Return ``(id, anchor_id, depth)`` for each vertex outside the 2-core.

    ``anchor_id`` is the core vertex that its branch attaches to, and ``depth`` is the distance to that vertex.
    Both are null if the network is a tree, which has no 2-core.
    """
    cells = partition_links(links, positions, capacity)
    core_vertices = explode_endpoints(_find_two_core_links(cells)).distinct()
    nearest_anchors = find_nearest_sources(
        cells, core_vertices.withColumn("source", F.col("id"))
    )
    branch_vertices = (
        cells.vertices.select("id")
        .distinct()
        .join(nearest_anchors, "id", "left")
        .filter("cost IS NULL OR cost > 0")
    )
    return branch_vertices.select(
        "id",
        F.col("source").alias("anchor_id"),
        F.col("cost").cast("int").alias("depth"),
    )


def _find_two_core_links(cells: Cells) -> DataFrame:
    """Return the links in the 2-core by iteratively pruning leaves within each cell.

    A boundary vertex is kept until its links in all other cells have been pruned.
    """

    def prune_cell(rows: pa.Table) -> pa.Table:
        links = rows.filter(rows["id"].is_null())
        boundary_ids = rows["id"].drop_null()
        src = links["src"].to_numpy()
        dst = links["dst"].to_numpy()
        subgraph = kernels.Piece(np.concatenate([src, dst]), np.concatenate([dst, src]))
        is_pruned = kernels.prune_leaves(
            subgraph, np.isin(subgraph.ids, boundary_ids.to_numpy())
        )
        return links.filter(
            ~(is_pruned[subgraph.tails] | is_pruned[subgraph.heads])[: len(src)]
        ).drop_columns("id")

    links = cells.edges.filter("src < dst").select("cell", "cut", "src", "dst")
    finalized = []
    prev_n_active = inf
    prev_remaining = None
    while True:
        boundary_vertices = (
            flag_boundary_vertices(links.filter(F.col("cut") & cells.any_cut))
            .filter("portal")
            .select("cell", "id")
        )
        pruned = (
            repartition_by_keys(union_all([links, boundary_vertices]), "cell")
            .groupBy("cell")
            .applyInArrow(prune_cell, links.schema)
        )
        remaining, n_active = materialize_with_count(pruned, F.col("cut"))
        drop_materialized(prev_remaining)
        if n_active in (0, prev_n_active):
            return union_all([*finalized, remaining])
        prev_remaining = remaining if finalized else None
        finalized = finalized or [remaining.filter("NOT cut")]
        links, prev_n_active = remaining.filter("cut"), n_active


def find_bridges(
    links: DataFrame, positions: DataFrame | None = None, capacity: int = CELL_EDGES
) -> DataFrame:
    """Return ``(low_id, high_id, n_low_side, n_high_side)`` for each bridge, i.e. each link that lies on no cycle.

    Each link outside a spanning tree assigns the same 128-bit hash to both endpoints. The hashes in a subtree XOR to
    zero if no such link leaves it, in which case the link to its parent is a bridge (Pritchard and Thurimella, 2011).
    There are no false negatives; a false positive requires all 128 bits to cancel by chance.
    """
    cells = partition_links(links, positions, capacity)
    forest = materialize(build_spanning_forest(cells))
    non_tree_links = cells.edges.filter("src < dst").join(
        canonicalize_edges(forest.toDF("src", "dst")), ["src", "dst"], "left_anti"
    )
    hashed_links = non_tree_links.withColumns(
        {hash_col: F.xxhash64(F.lit(hash_col), "src", "dst") for hash_col in _TOKENS}
    )
    tree_vertices = forest.select(
        "id", F.col("parent").alias("above"), F.lit(1).alias("size")
    )
    contributions = union_all(
        [
            tree_vertices,
            explode_endpoints(hashed_links, *_TOKENS),
            cells.vertices.drop("portal"),
        ]
    ).fillna(0, list(_TOKENS))
    subtrees = _subtree_totals_by_cell(contributions, cells.any_cut)

    zero_hash_subtrees = subtrees.filter(
        " AND ".join(f"{hash_col} = 0" for hash_col in _TOKENS)
    )
    zero_hash_subtrees = materialize(
        zero_hash_subtrees.selectExpr("id", "size", "above AS parent", "network")
    )
    network_sizes = zero_hash_subtrees.filter("parent IS NULL").selectExpr(
        "network", "size AS total"
    )
    bridges = zero_hash_subtrees.dropna(subset="parent").join(network_sizes, "network")
    n_child_side = F.col("size")
    n_parent_side = F.col("total") - F.col("size")
    child_is_low = F.col("id") < F.col("parent")
    return bridges.select(
        F.least("id", "parent").alias("low_id"),
        F.greatest("id", "parent").alias("high_id"),
        F.when(child_is_low, n_child_side).otherwise(n_parent_side).alias("n_low_side"),
        F.when(child_is_low, n_parent_side)
        .otherwise(n_child_side)
        .alias("n_high_side"),
    )


def _subtree_totals_by_cell(shares: DataFrame, any_cut: bool) -> DataFrame:
    """Compute :func:`_subtree_totals` from per-vertex contributions (``shares``) that include cell assignments.

    Cell boundaries split a tree into fragments. Only the fragment roots are aggregated with joins; their totals are
    then added to their parent vertices, and each cell aggregates its own fragments locally.
    """
    cell_aggs = [F.min(name).alias(name) for name in ("cell", "cut", "network")]
    vertices = shares.groupBy("id").agg(*_subtree_aggregates(), *cell_aggs)
    if not any_cut:
        return _local_subtree_totals(vertices)
    vertices = materialize(vertices)
    fragments = materialize(_local_subtree_totals(vertices.filter("cut")))
    roots = fragments.filter("id = top")
    fragment_tree = roots.drop("top").join(
        fragments.selectExpr("id AS above", "top"), "above", "left"
    )
    root_totals = _subtree_totals(
        fragment_tree.selectExpr("id", "top AS above", "size", *_TOKENS)
    ).drop("above")
    parent_contributions = (
        root_totals.join(roots.select("id", "above").dropna(), "id")
        .drop("id")
        .withColumnRenamed("above", "id")
    )
    updated_vertices = (
        union_all([vertices.filter("cut"), parent_contributions])
        .groupBy("id")
        .agg(*_subtree_aggregates(), *cell_aggs)
    )
    return _local_subtree_totals(vertices.filter("NOT cut").union(updated_vertices))


def _local_subtree_totals(vertices: DataFrame) -> DataFrame:
    """Return each vertex's totals over the descendants reachable within its cell, and its fragment root (``top``)."""
    reducers = {"size": np.add} | dict.fromkeys(_TOKENS, np.bitwise_xor)

    def aggregate_cell(rows: pa.Table) -> pa.Table:
        ancestor_idx = (
            pc.index_in(rows["above"], rows["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        root_idx = np.where(ancestor_idx < 0, np.arange(len(rows)), ancestor_idx)
        totals = {name: rows[name].to_numpy().copy() for name in reducers}
        while len(active_idx := np.flatnonzero(ancestor_idx >= 0)):
            for name, reducer in reducers.items():
                reducer.at(
                    totals[name], ancestor_idx[active_idx], totals[name][active_idx]
                )
            ancestor_idx[active_idx], root_idx = (
                ancestor_idx[ancestor_idx[active_idx]],
                root_idx[root_idx],
            )
        return pa.table(
            dict(zip(rows.column_names, rows.columns))
            | totals
            | {"top": rows["id"].take(root_idx)}
        )

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*vertices.dtypes, ("top", "long")]
    )
    return (
        repartition_by_keys(vertices, "cell")
        .groupBy("cell")
        .applyInArrow(aggregate_cell, schema)
    )


def _subtree_aggregates() -> list[Column]:
    return [
        F.max("above").alias("above"),
        F.sum("size").alias("size"),
        *[F.bit_xor(c).alias(c) for c in _TOKENS],
    ]


def _subtree_totals(shares: DataFrame) -> DataFrame:
    """Sum ``size`` and XOR the hash columns over each subtree by pointer jumping, in O(log depth) iterations.

    After iteration k, a vertex's totals cover its descendants fewer than 2^k levels down, and ``above`` is its
    ancestor 2^k levels up.
    """
    agg_exprs, state = _subtree_aggregates(), None
    while True:
        prev_state = state
        state, n_active = materialize_with_count(
            shares.groupBy("id").agg(*agg_exprs), F.col("above").isNotNull()
        )
        drop_materialized(prev_state)
        if not n_active:
            return state
        active = state.dropna(subset="above")
        next_ancestors = active.select("id", F.col("above").alias("via")).join(
            active.select(F.col("id").alias("via"), "above"), "via"
        )
        ancestor_contributions = active.drop("id").withColumnRenamed("above", "id")
        shares = union_all(
            [state.drop("above"), ancestor_contributions, next_ancestors.drop("via")]
        )
