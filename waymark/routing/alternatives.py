"""K-shortest loopless routes for each request."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.graph import HUB_DEGREE, Graph, drop_incident_edges, find_hubs
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import union_all
from waymark.plans.workspace import materialize, materialize_with_count
from waymark.routing import balls
from waymark.routing.fewest_hops import (
    MAX_HOPS,
    PAIR_KEYS,
    concat_route_parts,
    bidirectional_search,
    drop_unknown_vertex_paths,
    labels_to_route_part,
)

# Lower hop limits to try before the full search.
_EARLY_LIMITS = (4,)

# Number of top-ranked subpaths per endpoint pair to check for dominance over all the others.
_LEADING_STRETCHES = 32

_LOOPLESS = "size(array_distinct(path)) > hops"


def find_k_shortest_routes(
    graph: Graph,
    requests: DataFrame,
    choices: int = 3,
    max_hops: int = MAX_HOPS,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return each request's top ``choices`` routes as ``choice, hops, path``, ranked by hops and then vertex ids.

    A second-best route need not consist of optimal subpaths, so all loopless half-routes are enumerated. Their
    number grows rapidly where roads are dense, but pairs in those areas have enough routes at a low hop limit
    and are excluded from the full search.
    """
    arcs = balls.store_arcs(graph.edges)
    hubs = find_hubs(arcs, hub_degree)
    pending_pairs = materialize(
        drop_unknown_vertex_paths(
            requests.select(*PAIR_KEYS).distinct(), requests, graph.vertices
        )
    )
    results = []
    for limit in (limit for limit in _EARLY_LIMITS if limit < max_hops):
        ranked = materialize(
            _find_top_k_routes(arcs, hubs, pending_pairs, choices, limit)
        )
        completed_pairs = ranked.filter(
            (F.col("choice") == choices) | (F.col("hops") == 0)
        ).select(*PAIR_KEYS)
        results.append(ranked.join(completed_pairs, PAIR_KEYS, "left_semi"))
        pending_pairs = pending_pairs.join(completed_pairs, PAIR_KEYS, "left_anti")
    results.append(_find_top_k_routes(arcs, hubs, pending_pairs, choices, max_hops))
    return skew_aware_join(requests, union_all(results), PAIR_KEYS)


def _find_top_k_routes(
    arcs: DataFrame,
    hubs: DataFrame | None,
    pairs: DataFrame,
    choices: int,
    max_hops: int,
) -> DataFrame:
    if hubs is None:
        walks = bidirectional_search(arcs, pairs, max_hops, balls.keep_all)
    else:
        walks = _build_walks_via_hubs(arcs, hubs, materialize(pairs), choices, max_hops)
    return _select_top_k_paths(walks.filter(_LOOPLESS), choices)


def _select_top_k_paths(paths: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*PAIR_KEYS).orderBy("hops", "path"))
    return paths.select(*PAIR_KEYS, rank.alias("choice"), "hops", "path").filter(
        F.col("choice") <= k
    )


def _build_walks_via_hubs(
    arcs: DataFrame, hubs: DataFrame, pairs: DataFrame, choices: int, max_hops: int
) -> DataFrame:
    """Build candidate walks, including each pair's best routes, from subpaths with no intermediate hub.

    A hub is expanded only by the search rooted at it, so its neighbours are enumerated once, not once per request.
    """
    zero_hop_paths = hubs.selectExpr(
        "id AS src", "id AS dst", "0 AS hops", "array(id) AS path"
    )
    hub_labels = balls.grow(
        balls.build_path_seeds(hubs, "id", "id"), arcs, 1, balls.keep_all, wide=True
    )
    seeds = balls.build_path_seeds(pairs, *PAIR_KEYS).unionByName(hub_labels)
    non_hub_arcs = arcs.join(hubs, "id", "left_anti")
    labels = balls.grow(
        seeds, non_hub_arcs, (max_hops + 1) // 2, balls.keep_all, wide=True
    )
    meeting_labels = union_all(
        [
            labels.filter("hops = 0"),
            labels.filter("hops > 0").join(hubs, "id", "left_anti"),
        ]
    )
    first_halves = labels_to_route_part(
        labels.filter("forward"), "first", root="src", vertex="via"
    )
    second_halves = labels_to_route_part(
        meeting_labels.filter("NOT forward"), "second", root="dst", vertex="via"
    )

    def concat_halves(halves: DataFrame) -> DataFrame:
        return concat_route_parts(
            halves.filter("first_hops - second_hops IN (0, 1)"), max_hops
        ).drop("n_paths")

    def build_subpaths(src_join_type: str, dst_join_type: str) -> DataFrame:
        prefixes = first_halves.join(hubs.toDF("src"), "src", src_join_type)
        suffixes = second_halves.join(hubs.toDF("dst"), "dst", dst_join_type)
        halves = prefixes.join(suffixes, "via")
        return materialize(
            _prune_dominated_paths(
                concat_halves(halves).filter("hops > 0"), choices, max_hops
            )
        )

    hub_to_hub = frontier = build_subpaths("left_semi", "left_semi")
    hub_paths = [zero_hop_paths]
    frontier_size = hub_to_hub.count()
    while frontier_size:
        hub_paths.append(frontier)
        extended = _extend_paths(
            frontier.withColumnRenamed("dst", "via"), hub_to_hub, ["via"], max_hops
        )
        frontier, frontier_size = materialize_with_count(
            _prune_dominated_paths(extended, choices, max_hops)
        )
    to_first_hub = (
        build_subpaths("left_anti", "left_semi")
        .union(zero_hop_paths)
        .withColumnRenamed("dst", "via")
    )
    to_last_hub = _extend_paths(
        to_first_hub, union_all(hub_paths), ["via"], max_hops
    ).withColumnRenamed("dst", "via")
    from_last_hub = build_subpaths("left_semi", "left_anti").union(zero_hop_paths)
    paths_via_hubs = _extend_paths(
        pairs.join(to_last_hub, "src"), from_last_hub, ["via", "dst"], max_hops
    )
    return paths_via_hubs.union(
        concat_halves(
            drop_incident_edges(pairs, hubs)
            .join(second_halves, "dst")
            .join(first_halves, ["via", "src"])
        )
    )


def _extend_paths(
    paths: DataFrame, suffixes: DataFrame, join_keys: list[str], max_hops: int
) -> DataFrame:
    """Append ``suffixes`` to ``paths`` at ``via``, keeping the loopless results within the hop limit."""
    joined = paths.join(suffixes.toDF("via", "dst", "more_hops", "more"), join_keys)
    extended = joined.selectExpr(
        *PAIR_KEYS,
        "hops + more_hops AS hops",
        "path || slice(more, 2, more_hops) AS path",
    )
    return extended.filter(f"hops <= {max_hops} AND {_LOOPLESS}")


def _prune_dominated_paths(paths: DataFrame, choices: int, max_hops: int) -> DataFrame:
    """Return the loopless paths, dropping those that provably cannot be part of a top-ranked route.

    The rest of a route has fewer than ``max_hops`` vertices, each of which blocks the top-ranked paths containing it.
    If at least ``choices`` of them must remain unblocked, they dominate all lower-ranked paths with the same endpoints.
    """
    paths = materialize(paths.filter(_LOOPLESS))
    top_paths = _select_top_k_paths(paths, _LEADING_STRETCHES).drop("choice")
    interior_vertices = top_paths.select(
        *PAIR_KEYS, F.explode("path").alias("id")
    ).filter("id NOT IN (src, dst)")
    vertex_counts = interior_vertices.groupBy(*PAIR_KEYS, "id").count()
    unprunable_pairs = (
        vertex_counts.filter(
            _LEADING_STRETCHES - F.col("count") * (max_hops - 1) < choices
        )
        .select(*PAIR_KEYS)
        .distinct()
    )
    return top_paths.join(unprunable_pairs, PAIR_KEYS, "left_anti").union(
        paths.join(unprunable_pairs, PAIR_KEYS, "left_semi")
    )
