"""Routing jobs that read a map and a request file and write an adjacency file and a route file."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.adjacency import (
    build_adjacency_lines,
    format_adjacency,
    sort_neighbors,
    collect_vertex_neighbors,
)
from waymark.operators.graph import Graph, build_road_graph
from waymark.operators.nodes import flatten_nodes
from waymark.operators.requests import invalid_route_requests, parse_route_requests
from waymark.operators.ways import filter_highways, flag_oneway, flatten_ways
from waymark.plans.layout import add_global_row_numbers
from waymark.plans.workspace import materialize, materialize_with_count, scratch_scope
from waymark.routing.fewest_hops import (
    MAX_HOPS,
    PAIR_KEYS,
    Router,
    batch_routes,
    format_routes,
    build_tied_route_lines,
)
from waymark.routing.reports import STEP_KEYS, explode_route_steps
from waymark.sources.files import SharedPath
from waymark.sources.osm import read_osm_nodes, read_osm_ways
from waymark.sources.store import Table, get_published_path
from waymark.sources.text import (
    join_text_parts,
    read_text_lines,
    staged_single_text,
    write_single_text,
    write_text_parts,
)
from waymark.sources.xml import ORIGIN

# Appended to the route file's path to name the report of skipped request lines.
SKIPPED_SUFFIX = ".skipped"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RouteJobResult:
    """Outputs of a routing job: ``adjacency`` lines, ``routes`` for all valid requests, and ``skipped`` lines."""

    adjacency: DataFrame
    routes: DataFrame
    skipped: DataFrame


def write_routes(
    routes: DataFrame, path: str, order_by: str = "line_no", append: bool = False
) -> None:
    """Write one line per route found, in request order. With ``append``, add them after any existing lines."""
    spark = routes.sparkSession
    lines = format_routes(routes).select(
        F.lit(1).alias("section"), F.col(order_by).alias("line_no"), "value"
    )
    if append and SharedPath(spark, path).is_file():
        lines = lines.unionByName(
            read_text_lines(spark, path).withColumn("section", F.lit(0))
        )
    write_single_text(lines, path, ["section", "line_no"])


def route_job(
    spark: SparkSession,
    map_path: str,
    requests_path: str,
    adjacency_path: str,
    routes_path: str,
    max_hops: int | None = MAX_HOPS,
    keep_mark: bool = False,
    all_ties: bool = False,
    parts: bool = False,
) -> RouteJobResult:
    """Publish the map's sorted adjacency file, then a fewest-hop route for each routable request.

    The adjacency file is built from ways only, so it includes refs to missing nodes; routes never use those. A byte
    order mark (BOM) in the request file is stripped unless ``keep_mark`` is set. With ``all_ties``, each line
    concatenates all tied routes for its request. With ``parts``, each output is a directory of sorted part files,
    which avoids merging them in a single task.
    """
    write_text = write_text_parts if parts else write_single_text
    roads = materialize(
        filter_highways(flatten_ways(read_osm_ways(spark, map_path).drop(*ORIGIN)))
    )
    adjacency = materialize(build_adjacency_lines(flag_oneway(roads)))
    write_text(adjacency, adjacency_path, ["id"])

    nodes = materialize(flatten_nodes(read_osm_nodes(spark, map_path)).select("id"))
    requests, skipped = _read_requests(spark, requests_path, routes_path, keep_mark)
    graph = build_road_graph(nodes, roads)
    if all_ties:
        routes = lines = materialize(build_tied_route_lines(graph, requests, max_hops))
    else:
        routes = materialize(batch_routes(graph, requests, max_hops))
        lines = format_routes(routes)
    write_text(lines, routes_path, ["line_no"])
    return RouteJobResult(adjacency, routes, skipped)


def inferred_route_job(
    spark: SparkSession,
    map_path: str,
    requests_path: str,
    adjacency_path: str,
    routes_path: str,
    max_hops: int | None = MAX_HOPS,
    keep_mark: bool = False,
) -> RouteJobResult:
    """Run a variant of :func:`route_job` with XML schema inference, on a graph of road nodes with edge lengths.

    Any ``oneway=yes`` tag makes a road one-way, and neighbours are sorted lexicographically. Both results include
    ``length_m``: the total length of a vertex's outgoing edges, or of a route. Neither is published until both are
    complete.
    """
    nodes = materialize(flatten_nodes(read_osm_nodes(spark, map_path, infer=True)))
    roads = materialize(
        filter_highways(
            flatten_ways(read_osm_ways(spark, map_path, infer=True).drop(*ORIGIN))
        )
    )
    road_graph = build_road_graph(
        nodes, roads, "road", lengths=True, oneway="any", order_by=F.struct(*ORIGIN)
    )
    graph = Graph(materialize(road_graph.vertices), materialize(road_graph.edges))

    lines = format_adjacency(
        sort_neighbors(collect_vertex_neighbors(graph.vertices, graph.edges), "text")
    )
    adjacency = materialize(
        _with_total_length(
            lines, graph.edges.withColumnRenamed("src", "id"), ["id"], F.lit(True)
        )
    )

    requests, skipped = _read_requests(spark, requests_path, routes_path, keep_mark)
    results = materialize(batch_routes(graph, requests, max_hops))
    steps = explode_route_steps(results.select("line_no", "path")).join(
        graph.edges.toDF(*STEP_KEYS, "length_m"), STEP_KEYS
    )
    routes = _with_total_length(results, steps, ["line_no"], F.col("path").isNotNull())

    with staged_single_text(adjacency, adjacency_path, ["id"]):
        write_routes(results, routes_path)
    return RouteJobResult(adjacency, routes, skipped)


def resumable_route_job(
    graph: Graph,
    requests: DataFrame,
    routes_path: str,
    checkpoint_path: str,
    batches: int = 3,
    stop_after: int | None = None,
    max_hops: int | None = MAX_HOPS,
    parts: bool = False,
) -> bool:
    """Route ``(request_no, src, dst)`` requests in equal batches, publishing cumulative results after each batch.

    The first run saves the graph and the batched requests under ``checkpoint_path``. Later runs reuse them and skip
    completed batches. Each batch sorts and formats only its own lines, which are concatenated with earlier output.
    With ``parts``, each batch publishes the cumulative results as a new directory of sorted part files, which avoids
    merging them in a single task. ``stop_after`` limits the number of batches per run.

    Return whether all batches are complete.
    """
    spark = requests.sparkSession
    request_table = Table(spark, f"{checkpoint_path}/requests")
    result_table = Table(spark, f"{checkpoint_path}/answers")
    if not request_table.exists():
        Router.prepare(graph, f"{checkpoint_path}/graph")
        request_table.replace(_assign_batches(requests, batches), batch=batches - 1)

    def publish_routes() -> None:
        if parts:
            write_text_parts(
                format_routes(result_table.read()), routes_path, ["request_no"]
            )
            return
        batch_dirs = [
            get_published_path(spark, f"{checkpoint_path}/lines/{batch_id}")
            for batch_id in range(result_table.last_batch() + 1)
        ]
        join_text_parts(spark, batch_dirs, routes_path)

    pending_batches = range(
        result_table.last_batch() + 1, request_table.last_batch() + 1
    )
    if result_table.exists():
        # The previous run may have stopped between committing a batch and publishing it.
        publish_routes()
    batches_to_run = pending_batches[:stop_after]
    if batches_to_run:
        with Router.load(
            spark, f"{checkpoint_path}/graph", max_hops
        ).pinned() as router:
            for batch_id in batches_to_run:
                with scratch_scope(spark):
                    routes = materialize(
                        router.answer(
                            request_table.read().filter(f"batch = {batch_id}")
                        )
                    )
                    write_text_parts(
                        format_routes(routes),
                        f"{checkpoint_path}/lines/{batch_id}",
                        ["request_no"],
                    )
                    result_table.append(routes, batch_id)
                publish_routes()
    return len(batches_to_run) == len(pending_batches)


def _assign_batches(requests: DataFrame, batches: int) -> DataFrame:
    if batches < 1:
        raise ValueError(f"batches must be at least 1, but is {batches}")
    numbered = add_global_row_numbers(
        requests.select("request_no", *PAIR_KEYS), ["request_no"], "place"
    )
    batch_id = F.call_function(
        "div", F.col("place") * batches, F.lit(max(1, numbered.count()))
    )
    return numbered.withColumn("batch", batch_id).drop("place")


def _read_requests(
    spark: SparkSession, path: str, routes_path: str, keep_mark: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the valid requests and the skipped lines, and write a report of the skipped lines."""
    lines = read_text_lines(spark, path, keep_mark).withColumnRenamed("value", "line")
    skipped, n_skipped = materialize_with_count(invalid_route_requests(lines))
    report_path = f"{routes_path}{SKIPPED_SUFFIX}"
    write_single_text(
        skipped.withColumnRenamed("message", "value"), report_path, ["line_no"]
    )
    if n_skipped:
        _log.warning("skipped %d invalid request lines; see %s", n_skipped, report_path)
    return parse_route_requests(lines), skipped


def _with_total_length(
    df: DataFrame, parts: DataFrame, key: list[str], condition: Column
) -> DataFrame:
    """Add ``length_m``, summed over the ``parts`` rows that match on ``key``, or 0 if none match.

    The total is null if ``condition`` is not met or any matching part has a null length.
    """
    sums = parts.groupBy(*key).agg(
        F.sum("length_m").alias("sum"), F.some(F.isnull("length_m")).alias("gaps")
    )
    total = F.when(
        condition & ~F.col("gaps").eqNullSafe(True), F.coalesce("sum", F.lit(0.0))
    )
    return df.join(sums, key, "left").select(*df.columns, total.alias("length_m"))
