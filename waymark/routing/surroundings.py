"""A persisted, range-partitioned graph that lets a small batch of requests read only the subgraph it needs."""

from pyspark.sql import DataFrame

from waymark.operators.graph import Graph, explode_endpoints
from waymark.plans.joins import anti_join
from waymark.plans.layout import union_all
from waymark.plans.workspace import materialize, materialize_with_count
from waymark.routing.balls import store_arcs
from waymark.routing.fewest_hops import Router
from waymark.sources.store import Table

# At this many requests per range partition, extracting a subgraph costs more than searching the full graph.
BUSY_RANGE_REQUESTS = 1024


class RangePartitionedGraph:
    """A graph stored under ``path``, range-partitioned by id. It is written on first use and reused by later runs."""

    def __init__(self, graph: Graph, path: str):
        spark = graph.edges.sparkSession
        self.vertices = Table(spark, f"{path}/vertices", ["id"])
        self.arcs = Table(spark, f"{path}/arcs", ["id", "next"])
        # Write the arcs last, so a run interrupted between the writes never leaves tables from different maps.
        if not self.arcs.exists():
            self.vertices.replace(graph.vertices.select("id"))
            self.arcs.replace(store_arcs(graph.edges))

    def router(self, requests: DataFrame, max_hops: int) -> Router:
        """Return a router over the subgraph around the requests, or over all stored arcs for a large batch."""
        if (
            self.arcs.has_ranges()
            and requests.count() < BUSY_RANGE_REQUESTS * self.arcs.n_parts()
        ):
            return Router(self.around(requests, max_hops), max_hops)
        return Router(
            Graph(self.vertices.read(), self._edges()), max_hops, arcs=self.arcs.read()
        )

    def around(self, requests: DataFrame, max_hops: int) -> Graph:
        """Return a subgraph containing every route of up to ``max_hops`` edges for the ``(src, dst)`` requests.

        Its vertices are only the request endpoints that exist in the graph. Its edges are those within half the hop
        limit forward from any source or backward from any target, and only their partitions are read. A graph with
        a single partition keeps all its edges.
        """
        endpoints = self.vertices.matching(explode_endpoints(requests), "id")
        if not self.arcs.has_ranges():
            return Graph(endpoints, self._edges())

        reached = requests.selectExpr(
            "stack(2, true, src, false, dst) AS (forward, id)"
        )
        frontiers = []
        arcs_by_hop = []
        for _ in range(max(1, (max_hops + 1) // 2)):
            unvisited = (
                anti_join(reached, union_all(frontiers), reached.columns)
                if frontiers
                else reached
            )
            frontier, frontier_size = materialize_with_count(unvisited.distinct())
            frontiers.append(frontier)
            incident_arcs = self.arcs.matching(frontier, "id").join(frontier, "id")
            arcs_by_hop.append(
                materialize(incident_arcs.filter("if(forward, along, against)"))
            )
            if not frontier_size:
                break
            reached = arcs_by_hop[-1].selectExpr("forward", "next AS id")
        edges = union_all(arcs_by_hop).selectExpr(
            "if(forward, id, next) AS src", "if(forward, next, id) AS dst"
        )
        return Graph(endpoints, edges.distinct())

    def _edges(self) -> DataFrame:
        return self.arcs.read().filter("along").selectExpr("id AS src", "next AS dst")
