"""Least-cost paths between vertex pairs, with optimizations that limit the search space."""

from dataclasses import replace
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.network import flood
from waymark.network.cells import Cells
from waymark.operators.graph import HUB_DEGREE, find_hubs
from waymark.plans.joins import semi_join, anti_join, skew_aware_join
from waymark.plans.workspace import materialize

# Cost bound for the first search pass in a network split across cells, as a multiple of the average edge cost.
HORIZON_EDGES = 64

# Endpoints with more pairs than this are salted across several searches, so no single task traces all their paths.
GOALS_PER_SEARCH = 4096

_PAIR_KEYS = ["root", "goal"]


def find_paths_between(
    cells: Cells, pairs: DataFrame, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return ``(root, goal, cost, path)`` for each distinct ``(root, goal)`` pair that has a path.

    The path is listed from goal to root. If every edge costs 1, ties are broken lexicographically in that order.
    Pairs in different networks are dropped without a search, and pairs with a common endpoint share a search.
    """
    hubs = find_hubs(cells.edges.selectExpr("src AS id"), hub_degree)
    vertex_networks = cells.vertices.select("id", "network", "cut")
    pairs_with_network = pairs.join(
        vertex_networks.toDF("root", "network", "cut"), "root"
    )
    pending = pairs_with_network.join(
        vertex_networks.toDF("goal", "network", "cut"), ["goal", "network", "cut"]
    ).distinct()
    if not cells.any_cut:
        return _search_pairs(cells, pending.withColumn("bound", F.lit(inf)), hubs)

    # A search is unbounded until it reaches its goal, so a goal just across a cell boundary would make it scan its
    # whole cell and all adjacent ones. A bounded first pass resolves such nearby pairs cheaply.
    pending = materialize(_drop_unreachable_goals(cells.cut_networks(), pending))
    initial_bound = (
        HORIZON_EDGES * cells.cut_networks().edges.agg(F.avg("cost")).first()[0]
    )
    first_pass_paths = materialize(
        _search_pairs(
            cells,
            pending.withColumn(
                "bound", F.when(F.col("cut"), initial_bound).otherwise(inf)
            ),
            hubs,
        )
    )
    unresolved_pairs = (
        pending.filter("cut")
        .join(first_pass_paths, _PAIR_KEYS, "left_anti")
        .withColumn("bound", F.lit(inf))
    )
    return first_pass_paths.union(
        _search_pairs(cells.cut_networks(), unresolved_pairs, hubs)
    )


def _orient_pairs_by_frequency(pairs: DataFrame, allow_flip: bool) -> DataFrame:
    """Map each pair to a search ``root``, a salt (``lane``) and a target ``id``.

    If ``allow_flip`` is set, pairs whose goal is the more frequent endpoint are reversed and flagged ``flipped``.
    """
    with_counts = pairs
    for endpoint in _PAIR_KEYS:
        with_counts = skew_aware_join(
            with_counts,
            pairs.groupBy(endpoint).agg(F.count("*").alias(f"n_{endpoint}")),
            endpoint,
        )
    return with_counts.withColumn(
        "flipped", (F.col("n_goal") > F.col("n_root")) & allow_flip
    ).selectExpr(
        "flipped",
        "if(flipped, goal, root) AS root",
        f"pmod(xxhash64(root, goal), ceil(if(flipped, n_goal, n_root) / {GOALS_PER_SEARCH})) AS lane",
        "if(flipped, root, goal) AS id",
        "bound",
    )


def _search_pairs(cells: Cells, pairs: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Find the least-cost path for each ``(root, goal, bound)`` that has one within its bound.

    Every search through a hub would explore the same large subgraph. To avoid that, searches stop at hubs,
    one search runs from each hub, and the two path segments are joined.
    """
    pairs = materialize(pairs)
    if hubs is None:
        paths = flood.paths_to_goals(
            cells,
            _orient_pairs_by_frequency(pairs, True),
            hop_costs=cells.edges.filter("cost != 1").isEmpty(),
        )
        endpoint_exprs = [
            "if(flipped, id, root) AS root",
            "if(flipped, root, id) AS goal",
        ]
        return paths.selectExpr(
            *endpoint_exprs, "cost", "if(flipped, reverse(path), path) AS path"
        )
    flagged_edges = cells.edges.join(
        hubs.selectExpr("id AS src", "true AS barred"), "src", "left"
    )
    hub_blocked_cells = replace(
        cells,
        edges=flagged_edges.withColumn(
            "cost", F.when(F.col("barred"), inf).otherwise(F.col("cost"))
        ),
    )
    root_paths = flood.paths_to_goals(
        hub_blocked_cells, _orient_pairs_by_frequency(pairs, False), also=hubs
    ).select("root", "id", "cost", "path")
    paths_from_hubs = flood.find_paths_from_roots(
        cells, hubs.toDF("root"), pairs.selectExpr("goal AS id").distinct()
    )

    paths_to_hubs = pairs.join(root_paths.join(hubs, "id"), "root")
    paths_via_hubs = paths_to_hubs.join(
        paths_from_hubs.toDF("id", "goal", "onward_cost", "onward_path"), ["goal", "id"]
    ).selectExpr(
        *_PAIR_KEYS,
        "cost + onward_cost AS cost",
        "onward_path || slice(path, 2, size(path)) AS path",
    )
    simple_paths = paths_via_hubs.filter("size(array_distinct(path)) = size(path)")
    candidates = (
        simple_paths.union(root_paths).join(pairs, _PAIR_KEYS).filter("cost <= bound")
    )
    return (
        candidates.groupBy(*_PAIR_KEYS)
        .agg(F.expr("min(struct(cost, path)) AS best"))
        .select(*_PAIR_KEYS, "best.*")
    )


def _drop_unreachable_goals(cells: Cells, pairs: DataFrame) -> DataFrame:
    """Drop pairs whose goal is provably cut off by one-way edges, as each would scan an entire large network.

    A single multi-source search starts from a pseudorandom vertex of every cell. If it reaches a root but not its
    goal, the goal is unreachable from that root.
    """
    pivots = cells.vertices.groupBy("cell").agg(
        F.expr("min_by(id, xxhash64(id)) AS id"), F.expr("0L AS source")
    )
    reached = flood.find_nearest_sources(
        replace(cells, edges=cells.edges.withColumn("cost", F.lit(0.0))), pivots
    )
    unreached = materialize(
        anti_join(cells.vertices, reached, "id").select("id").distinct()
    )
    unreachable_pairs = anti_join(
        semi_join(pairs, unreached.toDF("goal"), "goal"), unreached.toDF("root"), "root"
    )
    return anti_join(pairs, unreachable_pairs, _PAIR_KEYS)
