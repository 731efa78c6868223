"""Fewest-hop routing for a table of requests, using a single bidirectional breadth-first search.

The search expands forward from every distinct source and backward from every distinct target, each to half the hop
limit, and finds a route where the two meet. This halves the number of levels, and an endpoint shared by many
requests, such as a depot, is searched only once.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from copy import copy

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.text import format_route
from waymark.operators.graph import HUB_DEGREE, Graph, drop_incident_edges, find_hubs
from waymark.operators.requests import resolve_endpoints
from waymark.plans.joins import semi_join, anti_join, skew_aware_join
from waymark.plans.layout import pinned, repartition_by_keys, union_all
from waymark.plans.workspace import (
    COMPACT_PARQUET_OPTIONS,
    drop_materialized,
    materialize,
    write_table,
)
from waymark.routing import balls
from waymark.sources.files import SharedPath
from waymark.sources.store import get_published_path, publishing

# Default maximum route length, in edges (inclusive).
MAX_HOPS = 10

PAIR_KEYS = ["src", "dst"]

# Forward and backward labels are first joined at this radius. The search continues only for unmatched pairs.
_NEAR_RADIUS = 3

# Optional label columns, mapped to the SQL expressions that combine them across the two parts of a route.
_MEASURE_EXPRS = {
    "hops": "first_hops + second_hops",
    "path": "first_path || slice(second_path, 2, second_hops)",
    "n_paths": "first_n_paths * second_n_paths",
    "graphs": "first_graphs & second_graphs",
}


def add_route_status(
    requests: DataFrame, vertices: DataFrame, routes: DataFrame
) -> DataFrame:
    """Left join the requests to ``routes``, which must have a ``path`` column, and add ``status``.

    The status is ``found``, ``no_path``, or ``unknown_node`` when an endpoint is not in ``vertices``.
    """
    status_expr = "CASE WHEN NOT known THEN 'unknown_node' WHEN path IS NULL THEN 'no_path' ELSE 'found' END AS status"
    result_exprs = [
        f"if(known, {name}, NULL) AS {name}"
        for name in routes.columns
        if name not in PAIR_KEYS
    ]
    resolved = resolve_endpoints(requests, vertices).withColumn(
        "known", F.expr("src_known AND dst_known")
    )
    return skew_aware_join(resolved, routes, PAIR_KEYS, "left").select(
        *requests.columns, *map(F.expr, (status_expr, *result_exprs))
    )


def drop_unknown_vertex_paths(
    paths: DataFrame, requests: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Drop the zero-hop paths produced by requests from an unknown vertex id to itself."""
    self_pairs = requests.filter("src = dst").select(*PAIR_KEYS).distinct()
    unknown_pairs = self_pairs.join(
        vertices.selectExpr("id AS src"), "src", "left_anti"
    )
    return paths.join(unknown_pairs, PAIR_KEYS, "left_anti")


def bidirectional_search(
    arcs: DataFrame, pairs: DataFrame, max_hops: int | None, merge: balls.MergeRule
) -> DataFrame:
    """Return ``(src, dst, hops, path, n_paths)`` candidates, each split at its middle vertex to avoid duplicates.

    The candidates include every fewest-hop path and, with :func:`balls.keep_all`, every simple path.
    With :func:`balls.keep_distance`, only hop counts are returned.
    """
    if _is_short_search(max_hops) and merge in (
        balls.keep_distance,
        balls.keep_best,
        balls.keep_ties,
    ):
        return _search_by_frontier_expansion(arcs, pairs, max_hops, merge)
    radius = None if max_hops is None else (max_hops + 1) // 2
    labels = balls.grow(
        _build_seed_labels(pairs, *PAIR_KEYS, merge),
        arcs,
        radius,
        merge,
        last_merge=balls.keep_all,
    )
    return _join_forward_backward_labels(pairs, labels, max_hops)


def _build_seed_labels(
    df: DataFrame, forward_col: str, backward_col: str, merge: balls.MergeRule
) -> DataFrame:
    seeds = balls.build_path_seeds(df, forward_col, backward_col)
    return seeds.drop("path", "n_paths") if merge is balls.keep_distance else seeds


def _is_short_search(max_hops: int | None) -> bool:
    return max_hops is not None and 0 <= max_hops <= 2 * balls.RIPPLE_LEVELS


def _ensure_cached(arcs: DataFrame) -> AbstractContextManager[DataFrame]:
    return nullcontext(arcs) if arcs.is_cached else pinned(arcs, "id")


def _search_by_frontier_expansion(
    arcs: DataFrame,
    pairs: DataFrame,
    max_hops: int,
    merge: balls.MergeRule,
    graph_mask: int | None = None,
) -> DataFrame:
    """Find candidate paths. For overlaid graphs, search each pair until it has a route in every graph in ``graph_mask``."""
    pairs = materialize(pairs)
    radius = (max_hops + 1) // 2
    keep_ties = merge is balls.keep_ties
    seeds = _build_seed_labels(pairs, *PAIR_KEYS, merge).distinct()
    seeds = (
        seeds if "path" in seeds.columns else seeds.withColumn("previous", F.col("id"))
    )
    seeds = seeds.withColumn("graphs", F.lit(graph_mask)) if graph_mask else seeds
    with _ensure_cached(arcs) as cached_arcs:
        near_labels = balls.ripple(
            seeds, cached_arcs, min(radius, _NEAR_RADIUS), keep_ties
        )
        if radius <= _NEAR_RADIUS:
            return _join_forward_backward_labels(pairs, near_labels, max_hops)
        matched = near_paths = materialize(
            _join_forward_backward_labels(pairs, near_labels, max_hops)
        )
        if graph_mask:
            matched = (
                near_paths.groupBy(*PAIR_KEYS)
                .agg(F.bit_or("graphs").alias("graphs"))
                .filter(F.col("graphs") == graph_mask)
            )
        unmatched = materialize(anti_join(pairs, matched, PAIR_KEYS))
        frontier = semi_join(
            near_labels.filter(f"hops = {_NEAR_RADIUS}"),
            balls.build_path_seeds(unmatched, *PAIR_KEYS),
            ["root", "forward"],
        )
        far_labels = balls.ripple(
            frontier, cached_arcs, radius - _NEAR_RADIUS, keep_ties
        )
    drop_materialized(pairs, near_labels)
    return near_paths.union(
        _join_forward_backward_labels(
            unmatched,
            far_labels.filter(f"hops > {_NEAR_RADIUS} OR NOT forward"),
            max_hops,
        )
    )


def _join_forward_backward_labels(
    pairs: DataFrame, labels: DataFrame, max_hops: int | None
) -> DataFrame:
    first = labels_to_route_part(
        labels.filter("forward"), "first", root="src", vertex="via"
    )
    second = labels_to_route_part(
        labels.filter("NOT forward"), "second", root="dst", vertex="via"
    )
    parts = pairs.join(second, "dst").join(first, ["via", "src"])
    return concat_route_parts(
        parts.filter("first_hops - second_hops IN (0, 1)"), max_hops
    )


def labels_to_route_part(
    labels: DataFrame, prefix: str, root: str, vertex: str
) -> DataFrame:
    """Project labels as the ``first`` or ``second`` part of a route, with the given root and vertex column names."""
    measures = [
        f"{measure} AS {prefix}_{measure}"
        for measure in _MEASURE_EXPRS
        if measure in labels.columns
    ]
    return labels.selectExpr(f"root AS {root}", f"id AS {vertex}", *measures)


def concat_route_parts(parts: DataFrame, max_hops: int | None) -> DataFrame:
    """Concatenate each row's two parts (see :func:`labels_to_route_part`) and keep the routes within ``max_hops``."""
    measures = [
        f"{expr} AS {name}"
        for name, expr in _MEASURE_EXPRS.items()
        if f"first_{name}" in parts.columns
    ]
    paths = parts.selectExpr(*PAIR_KEYS, *measures)
    return paths if max_hops is None else paths.filter(f"hops <= {max_hops}")


def _select_best_routes(candidates: DataFrame) -> DataFrame:
    by_length = candidates.groupBy(*PAIR_KEYS, "hops").agg(
        F.expr("min(path) AS path"), F.expr("sum(n_paths) AS n_paths")
    )
    return (
        by_length.groupBy(*PAIR_KEYS)
        .agg(F.expr("min(struct(hops, path, n_paths)) AS best"))
        .select(*PAIR_KEYS, "best.*")
    )


class Router:
    """Materializes a graph once and searches it for any number of request tables.

    Vertex ids may be of any orderable type. ``max_hops=None`` runs an exhaustive search, which suits small
    graphs; :mod:`waymark.routing.long_range` does so efficiently on large ones. If ``arcs`` is provided, the graph is
    not materialized again.
    """

    def __init__(
        self,
        graph: Graph,
        max_hops: int | None = MAX_HOPS,
        hub_degree: int = HUB_DEGREE,
        arcs: DataFrame | None = None,
    ):
        if max_hops is not None and max_hops < 0:
            raise ValueError(f"max_hops must not be negative, but is {max_hops}")
        self.max_hops = max_hops
        self.vertices = graph.vertices
        self.arcs = balls.store_arcs(graph.edges) if arcs is None else arcs
        self.hub_degree = hub_degree

    @staticmethod
    def prepare(graph: Graph, path: str) -> None:
        """Write the graph to ``path`` in a search-ready format, so later runs can skip preprocessing."""
        with publishing(graph.edges.sparkSession, path) as folder:
            write_table(
                graph.vertices.sortWithinPartitions("id"),
                f"{folder}/vertices",
                **COMPACT_PARQUET_OPTIONS,
            )
            write_table(
                balls.edges_to_links(graph.edges).sortWithinPartitions("low"),
                f"{folder}/links",
                **COMPACT_PARQUET_OPTIONS,
            )

    @staticmethod
    def load(
        spark: SparkSession, path: str, max_hops: int | None = MAX_HOPS
    ) -> "Router":
        """Load a router from a graph written to ``path`` by :meth:`prepare` or :meth:`Graph.save`."""
        folder = get_published_path(spark, path)
        if "links" not in SharedPath(spark, folder).names():
            return Router(Graph.load(spark, path), max_hops)
        arcs = balls.links_to_arcs(spark.read.parquet(f"{folder}/links"))
        return Router(
            Graph(spark.read.parquet(f"{folder}/vertices"), balls.arcs_to_edges(arcs)),
            max_hops,
            arcs=arcs,
        )

    @property
    def edges(self) -> DataFrame:
        """The stored ``(src, dst)`` edges, without self-loops."""
        return balls.arcs_to_edges(self.arcs)

    @property
    def hubs(self) -> DataFrame | None:
        """The hub ids, or ``None`` if there are none. Recomputed on each access, with no shuffle if the arcs are pinned."""
        return find_hubs(self.arcs, self.hub_degree)

    @contextmanager
    def pinned(self) -> Iterator["Router"]:
        """Yield a router with the graph cached by join key, so repeated searches do not reshuffle the graph."""
        with pinned(self.arcs, "id") as arcs, pinned(self.vertices, "id") as vertices:
            router = self._with_arcs(arcs)
            router.vertices = vertices
            yield router

    def without(self, edges: DataFrame) -> "Router":
        """Return a router that excludes the given distinct ``(src, dst)`` edges, without rematerializing the graph."""
        closed_arcs = edges.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (id, next, bars_along)"
        )
        combined = repartition_by_keys(
            union_all([self.arcs, repartition_by_keys(closed_arcs, "id")]), "id"
        )
        arcs = combined.groupBy("id", "next").agg(
            F.expr("max(along) AND max(bars_along) IS NOT TRUE AS along"),
            F.expr("max(against) AND min(bars_along) IS NOT FALSE AS against"),
        )
        return self._with_arcs(arcs.filter("along OR against"))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the requests with ``status, hops, path, n_paths``; the last three are null if no route is found."""
        return add_route_status(requests, self.vertices, self.search(requests))

    def best_paths(self, requests: DataFrame) -> DataFrame:
        """Return ``(src, dst, hops, path, n_paths)`` per routable pair: the smallest fewest-hop path and the tie count."""
        return drop_unknown_vertex_paths(self.search(requests), requests, self.vertices)

    def search(self, requests: DataFrame) -> DataFrame:
        """Find routes like :meth:`best_paths`, without validating that the endpoints exist in the graph."""
        return _select_best_routes(self._candidates(requests, balls.keep_best))

    def distances(self, requests: DataFrame) -> DataFrame:
        """Return ``(src, dst, hops)`` per routable pair. Paths are not tracked, so far less data is shuffled."""
        min_hops = (
            self._candidates(requests, balls.keep_distance)
            .groupBy(*PAIR_KEYS)
            .agg(F.min("hops").alias("hops"))
        )
        return drop_unknown_vertex_paths(min_hops, requests, self.vertices)

    def tied_paths(self, requests: DataFrame) -> DataFrame:
        """Return ``(src, dst, hops, path)`` for every fewest-hop path of each pair."""
        rank = F.rank().over(Window.partitionBy(*PAIR_KEYS).orderBy("hops"))
        ranked = self._candidates(requests, balls.keep_ties).withColumn("rank", rank)
        return drop_unknown_vertex_paths(
            ranked.filter("rank = 1").select(*PAIR_KEYS, "hops", "path"),
            requests,
            self.vertices,
        )

    def _with_arcs(self, arcs: DataFrame) -> "Router":
        router = copy(self)
        router.arcs = arcs
        return router

    def _candidates(self, requests: DataFrame, merge: balls.MergeRule) -> DataFrame:
        """Return candidate paths that include every fewest-hop path.

        Expanding through a hub would duplicate all its neighbours for each nearby root. To avoid this fan-out,
        hubs are excluded from the main search, and each gets its own forward and backward search instead.
        """
        pairs = requests.select(*PAIR_KEYS).distinct()
        with _ensure_cached(self.arcs) as cached_arcs:
            hubs = self._with_arcs(cached_arcs).hubs
            if hubs is None:
                return bidirectional_search(cached_arcs, pairs, self.max_hops, merge)
            arcs = cached_arcs.join(
                hubs.selectExpr("id AS next", "true AS to_hub"), "next", "left"
            )
            hub_free = bidirectional_search(
                arcs.filter("to_hub IS NULL"),
                drop_incident_edges(pairs, hubs),
                self.max_hops,
                merge,
            )
            return hub_free.unionByName(self._through_hubs(arcs, hubs, pairs, merge))

    def _through_hubs(
        self, arcs: DataFrame, hubs: DataFrame, pairs: DataFrame, merge: balls.MergeRule
    ) -> DataFrame:
        """Return candidate paths that contain a hub, each split at its first hub to avoid duplicates."""
        arcs = arcs.withColumn("against", F.expr("against AND to_hub IS NULL"))
        labels = balls.grow(
            _build_seed_labels(hubs, "id", "id", merge),
            arcs,
            self.max_hops,
            merge,
            wide=True,
        )
        first = labels_to_route_part(
            labels.filter("NOT forward"), "first", root="via", vertex="src"
        )
        second = labels_to_route_part(
            labels.filter("forward"), "second", root="via", vertex="dst"
        )
        return concat_route_parts(
            pairs.join(first, "src").join(second, ["dst", "via"]), self.max_hops
        )


def search_both_graphs(
    first: Graph, second: Graph, pairs: DataFrame, max_hops: int | None = MAX_HOPS
) -> list[DataFrame]:
    """Return :meth:`Router.search` results for distinct pairs in each of two graphs, traversing shared paths once.

    Falls back to one router per graph for long searches and for graphs with hubs.
    """
    if _is_short_search(max_hops):
        with pinned(balls.store_overlaid_arcs(first.edges, second.edges), "id") as arcs:
            if find_hubs(arcs) is None:
                bits = (balls.FIRST, balls.SECOND)
                candidates = materialize(
                    _search_by_frontier_expansion(
                        arcs, pairs, max_hops, balls.keep_best, sum(bits)
                    )
                )
                return [
                    _select_best_routes(candidates.filter(f"(graphs & {bit}) > 0"))
                    for bit in bits
                ]
    return [Router(graph, max_hops).search(pairs) for graph in (first, second)]


def batch_routes(
    graph: Graph, requests: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return one result per request; see :meth:`Router.answer`. Ties are broken by the numerically smallest ids."""
    return Router(graph, max_hops).answer(materialize(requests))


def find_shortest_paths(
    graph: Graph, requests: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return one row per request and fewest-hop ``path``. Requests without a route are dropped."""
    return skew_aware_join(
        requests, Router(graph, max_hops).tied_paths(requests), PAIR_KEYS
    )


def build_tied_route_lines(
    graph: Graph, requests: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return the routable requests, with ``n_paths`` and all their tied routes concatenated in ``value``."""
    lines = format_routes(Router(graph, max_hops).tied_paths(requests))
    return skew_aware_join(requests, concat_tied_routes(lines, PAIR_KEYS), PAIR_KEYS)


def format_routes(paths: DataFrame) -> DataFrame:
    """Drop rows with a null ``path`` and add ``value``, the path formatted as ``a -> b -> c``."""
    return paths.dropna(subset="path").withColumn("value", format_route())


def concat_tied_routes(
    lines: DataFrame, keys: list[str], separator: str = ""
) -> DataFrame:
    """Group by ``keys``, counting the formatted routes as ``n_paths`` and concatenating them in byte order as ``value``.

    By default there is no delimiter between one route's last id and the next one's first, matching legacy route files.
    """
    concatenated = F.array_join(F.sort_array(F.collect_list("value")), separator)
    return lines.groupBy(*keys).agg(
        F.count("*").alias("n_paths"), concatenated.alias("value")
    )
