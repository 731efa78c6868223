"""Reports on computed routes: lengths, street legs, edge loads and route changes.

Each report works on ``paths``, with one row per distinct ``(src, dst)`` as returned by :meth:`Router.best_paths`,
so duplicate requests for a pair are processed only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.arrays import consecutive_id_pairs
from waymark.functions.geo import distance_between, haversine_m
from waymark.functions.tags import first_tag, first_tag_is
from waymark.operators.graph import Graph, deduplicate_edges
from waymark.operators.ways import find_edges_between, build_road_edges
from waymark.plans.joins import semi_join, anti_join, skew_aware_join
from waymark.plans.workspace import materialize
from waymark.routing.fewest_hops import (
    MAX_HOPS,
    PAIR_KEYS,
    Router,
    search_both_graphs,
    add_route_status,
)

STEP_KEYS = ["from_id", "to_id"]


def explode_route_steps(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per edge, with its other columns, a zero-based ``seq``, ``from_id`` and ``to_id``."""
    steps = paths.select(
        "*", F.posexplode(consecutive_id_pairs("path")).alias("seq", "step")
    )
    flattened = steps.withColumns(
        {"from_id": F.col("step.src"), "to_id": F.col("step.dst")}
    )
    return flattened.dropna(subset="to_id").drop("path", "step")


def measure_routes(paths: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each route's ``hops``, ``length_m``, straight-line distance ``direct_m`` and ``detour`` ratio.

    The length is null if any vertex on the route has no position.
    """
    route_vertices = materialize(
        paths.select(*PAIR_KEYS, "hops", F.posexplode("path").alias("seq", "id"))
    )
    points = skew_aware_join(
        route_vertices, semi_join(positions, route_vertices, "id"), "id", "left"
    )
    window = Window.partitionBy(*PAIR_KEYS).orderBy("seq")
    step_length = haversine_m(
        F.lag("lat").over(window), F.lag("lon").over(window), F.col("lat"), F.col("lon")
    )
    endpoint_coords = [
        agg_fn(axis, "seq").alias(f"{endpoint}_{axis}")
        for endpoint, agg_fn in (("src", F.min_by), ("dst", F.max_by))
        for axis in ("lat", "lon")
    ]
    length = F.when(
        F.every(F.col("lat").isNotNull()), F.coalesce(F.sum("stride"), F.lit(0.0))
    )
    totals = (
        points.withColumn("stride", step_length)
        .groupBy(*PAIR_KEYS, "hops")
        .agg(length.alias("length_m"), *endpoint_coords)
    )
    metrics = totals.select(
        *PAIR_KEYS, "hops", "length_m", distance_between().alias("direct_m")
    )
    return metrics.withColumn("detour", F.try_divide("length_m", "direct_m"))


def build_route_legs(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Group each route's consecutive edges on the same ``street`` into a zero-based ``leg``, with endpoints and ``hops``.

    Where roads overlap, an edge takes its name from the road that was read first.
    """
    steps = materialize(explode_route_steps(paths.select(*PAIR_KEYS, "path")))
    road_edges = find_edges_between(
        roads.withColumn("street", first_tag("name")),
        steps.select(*STEP_KEYS).toDF(*PAIR_KEYS),
    )
    street_candidates = road_edges.select(*PAIR_KEYS, "street", "read_no").toDF(
        *STEP_KEYS, "street", "read_no"
    )
    streets = street_candidates.groupBy(*STEP_KEYS).agg(
        F.min_by("street", "read_no").alias("street")
    )

    window = Window.partitionBy(*PAIR_KEYS).orderBy("seq")
    street_changed = (F.col("seq") > 0) & ~F.col("street").eqNullSafe(
        F.lag("street").over(window)
    )
    street_steps = skew_aware_join(steps, streets, STEP_KEYS).withColumn(
        "turns", street_changed
    )
    legs = street_steps.withColumn("leg", F.count_if("turns").over(window))
    return legs.groupBy(
        *PAIR_KEYS, F.col("leg").cast("int").alias("leg"), "street"
    ).agg(
        F.min_by("from_id", "seq").alias("from_id"),
        F.max_by("to_id", "seq").alias("to_id"),
        F.count("*").cast("int").alias("hops"),
    )


def compute_edge_loads(paths: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the requests and distinct origins for each edge used by a route."""
    demand = paths.join(requests.groupBy(*PAIR_KEYS).count(), PAIR_KEYS)
    by_origin = (
        explode_route_steps(demand)
        .groupBy(*STEP_KEYS, "src")
        .agg(F.sum("count").alias("count"))
    )
    return by_origin.groupBy(*STEP_KEYS).agg(
        F.sum("count").alias("n_requests"), F.count("*").alias("n_origins")
    )


def is_closed() -> Column:
    """Return a predicate for roads that are under construction or closed to all traffic."""
    return first_tag_is("highway", "construction") | first_tag_is("access", "no")


def find_rerouted_requests(
    router: Router, roads: DataFrame, closure_filter: Column, requests: DataFrame
) -> DataFrame:
    """Return the requests whose route changes when roads matching ``closure_filter`` close, with old and new results.

    An edge is kept if it also belongs to an open road. Removing edges cannot improve a route, so only routes
    that use a closed edge are recomputed.
    """
    candidate_edges = materialize(
        deduplicate_edges(build_road_edges(roads.filter(closure_filter)))
    )
    closed_edges = materialize(
        anti_join(
            candidate_edges,
            find_edges_between(roads.filter(~closure_filter), candidate_edges),
            PAIR_KEYS,
        )
    )
    with router.pinned() as cached_router:
        old = materialize(cached_router.search(requests).drop("n_paths"))
        blocked_steps = explode_route_steps(old).join(
            closed_edges.toDF(*STEP_KEYS), STEP_KEYS, "left_semi"
        )
        affected = materialize(old.join(blocked_steps, PAIR_KEYS, "left_semi"))
        new = cached_router.without(closed_edges).search(affected).drop("n_paths")
    return skew_aware_join(
        requests,
        _prefix_result_columns(affected, "old").join(
            _prefix_result_columns(new, "new"), PAIR_KEYS, "left"
        ),
        PAIR_KEYS,
    )


def find_changed_routes(
    old_graph: Graph, new_graph: Graph, requests: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the requests whose status or path differs between two graphs, with old and new results."""
    pairs = materialize(requests.select(*PAIR_KEYS).distinct())
    old_routes, new_routes = search_both_graphs(old_graph, new_graph, pairs, max_hops)
    before = _prefix_result_columns(
        add_route_status(pairs, old_graph.vertices, old_routes), "old"
    )
    after = _prefix_result_columns(
        add_route_status(pairs, new_graph.vertices, new_routes), "new"
    )
    unchanged = (F.col("old_status") == F.col("new_status")) & F.col(
        "old_path"
    ).eqNullSafe(F.col("new_path"))
    return skew_aware_join(
        requests, before.join(after, PAIR_KEYS).filter(~unchanged), PAIR_KEYS
    )


def _prefix_result_columns(results: DataFrame, prefix: str) -> DataFrame:
    return results.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in results.columns if name not in PAIR_KEYS}
    )
