"""A persisted contraction hierarchy for finding long routes in few steps (Geisberger et al., 2008).

Each level contracts an independent set of low-degree vertices, replacing each one with shortcuts between its
neighbours. The graph that remains when contraction is no longer worthwhile is the *core*. Hop distances between
the remaining vertices are preserved.

A graph with positions is partitioned into cells, and one task contracts all levels of a cell; portals (boundary
vertices) stay in the core. Without positions, partitioning could make nearly every vertex a portal, so each level
is a pass over the full graph.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.arrays import array_tail
from waymark.network.cells import CELL_EDGES, partition_edges
from waymark.operators.graph import Graph, symmetrize_links, explode_endpoints
from waymark.plans.joins import semi_join, anti_join, skew_aware_join
from waymark.plans.layout import pinned, repartition_by_keys, union_all
from waymark.plans.workspace import (
    COMPACT_PARQUET_OPTIONS,
    drop_materialized,
    materialize,
    materialize_with_count,
    scratch_scope,
    write_table,
)
from waymark.routing import balls
from waymark.routing.cell_levels import (
    UPWARD_SEARCH_SCHEMA,
    CONTRACTED_SCHEMA,
    LEVEL_STATS_SCHEMA,
    UpwardSearch,
    CellContraction,
)
from waymark.routing.fewest_hops import PAIR_KEYS, add_route_status
from waymark.routing.long_range import find_least_cost_routes
from waymark.routing.reports import STEP_KEYS, explode_route_steps
from waymark.sources.store import get_published_path, publishing

# Contraction stops when a level would remove no more than this fraction of the remaining edges.
MIN_RETIRED_SHARE = 0.05

# Higher-degree vertices stay in the core, so contracting a vertex adds at most 8 * 8 shortcuts.
MAX_REMOVED_DEGREE = 16

# A cell with more pairs than this is replicated across tasks to mitigate skew.
PAIRS_PER_TASK = 1 << 15

# Per-step penalty that breaks ties in favour of a shortcut over its underlying path. Too small to add up to a hop.
_STEP_TOLL = 2.0**-24

_LABEL = ["forward", "root", "id"]
_MEASURES = ["hops", "steps", "path"]
_SCHEMA = (
    "src long, dst long, hops int, path array<long>, level int, removed long, cell long"
)


@dataclass(frozen=True)
class ShortcutIndex:
    """A contraction hierarchy whose ``edges`` have the columns ``(src, dst, hops, path, level, removed, cell)``.

    ``path`` is the edge's vertex sequence in the original graph. The edge was removed at ``level``, when its endpoint
    ``removed`` was contracted, in ``cell`` if the graph was partitioned. All three are null for core edges.
    """

    edges: DataFrame

    @staticmethod
    def build(
        edges: DataFrame,
        path: str,
        positions: DataFrame | None = None,
        capacity: int = CELL_EDGES,
    ) -> "ShortcutIndex":
        """Contract the road graph until a level removes too few edges, and publish it, replacing any index at ``path``.

        Pass ``positions`` for a large graph. The index is the same unless a network exceeds a cell's ``capacity``.
        """
        with publishing(edges.sparkSession, path) as folder:
            if positions is None:
                _contract_full_graph(edges, folder)
            else:
                with scratch_scope(edges.sparkSession):
                    _contract_cells(edges, folder, positions, capacity)
        return ShortcutIndex.load(edges.sparkSession, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ShortcutIndex":
        return ShortcutIndex(
            spark.read.schema(_SCHEMA).parquet(get_published_path(spark, path))
        )

    def routes(
        self,
        vertices: DataFrame,
        requests: DataFrame,
        positions: DataFrame | None = None,
    ) -> DataFrame:
        """Return the requests with ``status``, a fewest-hop ``path`` of any length, and its ``hops`` and ``steps``.

        An upward search runs from each endpoint, and routes are found where the two meet. The core is searched only
        for pairs that reach it in few enough hops to improve on that route. All other searches stay within their cell.
        """
        pairs = materialize(requests.select(*PAIR_KEYS).distinct())
        cell_results = self._climb_cells(pairs)
        settled = cell_results.filter("settled").select(*PAIR_KEYS, *_MEASURES)
        pairs = materialize(anti_join(pairs, settled, PAIR_KEYS))
        seeds = (
            balls.build_path_seeds(pairs, *PAIR_KEYS)
            .drop("n_paths")
            .withColumn("steps", F.lit(0))
        )
        endpoint_exprs = [
            "if(forward, src, dst) AS root",
            "if(forward, dst, src) AS id",
        ]
        cell_labels = cell_results.dropna(subset="forward").selectExpr(
            "forward", *endpoint_exprs, *_MEASURES
        )
        labels = self._climb(
            _select_best_per_key(
                repartition_by_keys(seeds.unionByName(cell_labels), "root", "forward"),
                _LABEL,
            )
        )
        up = labels.filter("forward").selectExpr("root AS src", "id AS dst", *_MEASURES)
        down = labels.filter("NOT forward").selectExpr(
            "id AS src", "root AS dst", *_MEASURES
        )
        suffixes = pairs.join(
            down.toDF("top", "dst", "more_hops", "more_steps", "more"), "dst"
        )
        joined_routes = suffixes.join(
            up.withColumnRenamed("dst", "top"), ["src", "top"]
        ).selectExpr(
            *PAIR_KEYS,
            "hops + more_hops AS hops",
            "steps + more_steps AS steps",
            "path || slice(more, 2, more_hops) AS path",
        )
        cell_routes = cell_results.filter("forward IS NULL AND NOT settled").select(
            *PAIR_KEYS, *_MEASURES
        )
        best_routes = materialize(
            _select_best_per_key(joined_routes.union(cell_routes))
        )
        refined = _select_best_per_key(
            best_routes.union(
                self._through_core(pairs, up, down, best_routes, positions)
            )
        )
        return add_route_status(requests, vertices, settled.union(refined))

    def _climb_cells(self, pairs: DataFrame) -> DataFrame:
        """Run the upward search for each pair over all levels of the cells where its endpoints were contracted."""
        cell_edges = self.edges.dropna(subset="cell")
        endpoints = explode_endpoints(pairs.dropna(), *PAIR_KEYS)
        keys = ["cell", "shard"]
        vertex_cells = cell_edges.groupBy(F.col("removed").alias("id")).agg(
            F.min("cell").alias("cell")
        )
        queries = materialize(
            skew_aware_join(endpoints, semi_join(vertex_cells, endpoints, "id"), "id")
            .select("cell", *PAIR_KEYS)
            .distinct()
        )
        shard_counts = materialize(
            queries.groupBy("cell").agg(
                F.ceil(F.count("*") / PAIRS_PER_TASK).alias("shards")
            )
        )
        sharded = queries.join(shard_counts, "cell").selectExpr(
            "cell", "pmod(xxhash64(src, dst), shards) AS shard", *PAIR_KEYS
        )
        arcs = cell_edges.selectExpr(
            "cell",
            "level",
            "src",
            "slice(path, 2, hops) AS onward",
            "src = removed AS along",
        )
        replicated = arcs.join(
            shard_counts.selectExpr(
                "cell", "explode(sequence(0L, shards - 1)) AS shard"
            ),
            "cell",
        )
        cogrouped = (
            repartition_by_keys(replicated, *keys)
            .groupBy(*keys)
            .cogroup(repartition_by_keys(sharded, *keys).groupBy(*keys))
        )
        return materialize(
            cogrouped.applyInArrow(
                lambda edges, shard_pairs: UpwardSearch(edges, shard_pairs).run(),
                UPWARD_SEARCH_SCHEMA,
            )
        )

    def _climb(self, seeds: DataFrame) -> DataFrame:
        """Return each seed's best label at every vertex reachable upward, using the levels that belong to no cell.

        A vertex is expanded at its own level, by which point its label is final.
        """
        global_edges = self.edges.filter("cell IS NULL")
        max_level = global_edges.agg(F.max("level")).first()[0]
        if max_level is None:
            return materialize(seeds)
        arcs = global_edges.selectExpr(
            "level",
            "removed",
            "src = removed AS along",
            "if(src = removed, dst, src) AS above",
            "hops AS rise",
            "path AS road",
        )
        path_expr = (
            "if(forward, path || slice(road, 2, rise), slice(road, 1, rise) || path)"
        )
        update_exprs = [
            "coalesce(above, id) AS id",
            "hops + coalesce(rise, 0) AS hops",
            "steps + int(moves) AS steps",
        ]
        labels, checkpoint = seeds, None
        for start_level in range(0, max_level + 1, balls.LEVELS_PER_PLAN):
            labels = repartition_by_keys(labels, "root", "forward")
            for level in range(
                start_level, min(start_level + balls.LEVELS_PER_PLAN, max_level + 1)
            ):
                join_cond = F.expr("id = removed AND forward = along AND moves")
                exploded = labels.withColumn("moves", F.explode(F.lit([False, True])))
                candidates = exploded.join(
                    arcs.filter(f"level = {level}"), join_cond, "left"
                ).filter("NOT moves OR rise > 0")
                candidates = candidates.selectExpr(
                    "forward",
                    "root",
                    *update_exprs,
                    f"if(moves, {path_expr}, path) AS path",
                )
                labels = _select_best_per_key(candidates, _LABEL)
            previous, checkpoint = checkpoint, (labels := materialize(labels))
            drop_materialized(previous)
        return labels

    def _through_core(
        self,
        pairs: DataFrame,
        up: DataFrame,
        down: DataFrame,
        best_routes: DataFrame,
        positions: DataFrame | None,
    ) -> DataFrame:
        """Find routes through the core, treating each upward path that reaches it as an additional edge."""
        core = self.edges.filter("level IS NULL").selectExpr(
            *PAIR_KEYS, "hops", "1 AS steps", "path"
        )
        entries = semi_join(up, explode_endpoints(core).toDF("dst"), "dst")
        exits = semi_join(down, explode_endpoints(core).toDF("src"), "src")
        for paths, key in ((entries, "src"), (exits, "dst")):
            pairs = skew_aware_join(
                pairs, paths.groupBy(key).agg(F.min("hops").alias(f"{key}_hops")), key
            )
        candidates = pairs.join(best_routes, PAIR_KEYS, "left").filter(
            "hops IS NULL OR src_hops + dst_hops + 1 < hops"
        )
        candidates, n_candidates = materialize_with_count(candidates.select(*PAIR_KEYS))
        if not n_candidates:
            return best_routes
        access_edges = (
            semi_join(entries, candidates, "src")
            .union(semi_join(exits, candidates, "dst"))
            .filter("src != dst")
        )
        search_edges = core.union(materialize(access_edges))
        cost = F.col("hops") + _STEP_TOLL * F.col("steps")
        graph = Graph(
            explode_endpoints(candidates).distinct(),
            search_edges.withColumn("cost", cost),
        )
        routes = find_least_cost_routes(graph, candidates, positions).select(
            *PAIR_KEYS, "path"
        )
        segments = explode_route_steps(routes).join(
            search_edges.toDF(*STEP_KEYS, "hops", "steps", "road"), STEP_KEYS
        )
        ordered = F.sort_array(
            F.collect_list(F.struct("seq", array_tail("road").alias("ids")))
        )
        totals = (F.sum(name).cast("int").alias(name) for name in ("hops", "steps"))
        return segments.groupBy(*PAIR_KEYS).agg(
            *totals, F.concat(F.array("src"), F.flatten(ordered.ids)).alias("path")
        )


def _select_best_per_key(
    candidates: DataFrame, keys: list[str] = PAIR_KEYS
) -> DataFrame:
    return (
        candidates.groupBy(*keys)
        .agg(F.min(F.struct(*_MEASURES)).alias("best"))
        .select(*keys, "best.*")
    )


def _contract_cells(
    edges: DataFrame, folder: str, positions: DataFrame, capacity: int
) -> None:
    """Contract each cell and write the index. The graph is shuffled into cells once, regardless of the level count."""
    cells = partition_edges(
        balls.edges_to_links(edges).toDF(*PAIR_KEYS, "up", "down"),
        positions,
        max(1, capacity // 2),
    )
    portals = cells.vertices.filter("portal").selectExpr("cell", "cut", "id AS dst")
    max_degree = MAX_REMOVED_DEGREE
    with pinned(union_all([cells.edges, portals]), "cell") as partitioned:
        level_stats = partitioned.groupBy("cell").applyInArrow(
            lambda table: CellContraction(table, max_degree).tally(), LEVEL_STATS_SCHEMA
        )
        n_levels = _count_effective_levels(level_stats)

        def contract(df: DataFrame) -> DataFrame:
            by_cell = df.groupBy("cell")
            return by_cell.applyInArrow(
                lambda table: CellContraction(table, max_degree).run(n_levels),
                CONTRACTED_SCHEMA,
            )

        parts = [contract(partitioned.filter("NOT cut"))]
        if cells.any_cut:
            cut_results = materialize(contract(partitioned.filter("cut")))
            parts += [
                cut_results.filter("NOT shared"),
                _select_shortest_per_pair(cut_results.filter("shared")),
            ]
        write_table(union_all(parts).drop("shared"), folder, **COMPACT_PARQUET_OPTIONS)


def _count_effective_levels(level_stats: DataFrame) -> int:
    """Count the leading levels that each remove enough of the remaining edges, summed across all cells."""
    n_edges = 0
    for level, n_removed, edge_delta in sorted(
        level_stats.groupBy("level").sum("retired", "growth").collect()
    ):
        n_edges += edge_delta
        if n_removed <= MIN_RETIRED_SHARE * n_edges:
            return level
    return 0


def _contract_full_graph(edges: DataFrame, folder: str) -> None:
    base_edges = edges.filter("src != dst").select(
        *PAIR_KEYS, F.lit(1).alias("hops"), F.array(*PAIR_KEYS).alias("path")
    )
    remaining, n_edges = materialize_with_count(base_edges)
    for level in count():
        marked, n_removed = materialize_with_count(
            _mark_removed(remaining, level), F.col("removed").isNotNull()
        )
        if n_removed <= MIN_RETIRED_SHARE * n_edges:
            break
        marked.dropna(subset="removed").withColumn("level", F.lit(level)).write.parquet(
            folder, mode="append"
        )
        previous, (remaining, n_edges) = remaining, materialize_with_count(
            _bridge(marked)
        )
        drop_materialized(previous, marked)
    remaining.write.parquet(folder, mode="append")
    drop_materialized(remaining, marked)


def _mark_removed(edges: DataFrame, level: int) -> DataFrame:
    """Add ``removed``: the endpoint to contract, if any, which ranks below all its neighbours by degree, then hash."""
    # Rank dead ends just above pass-through vertices (four edges), so a dead-end street contracts to one shortcut.
    degree = F.when(F.col("count") <= 2, 5).otherwise(
        F.least("count", F.lit(MAX_REMOVED_DEGREE + 1))
    )
    rank = F.shiftleft(degree, 33) + F.hash("id", F.lit(level))
    ranks = explode_endpoints(edges).groupBy("id").count().withColumn("rank", rank)
    neighbours = symmetrize_links(edges.select(*PAIR_KEYS)).join(
        ranks.select(F.col("id").alias("src"), "rank"), "src"
    )
    min_neighbour_ranks = neighbours.groupBy(F.col("dst").alias("id")).agg(
        F.min("rank").alias("rival")
    )
    is_contractible = (F.col("count") <= MAX_REMOVED_DEGREE) & (
        F.col("rank") < F.col("rival")
    )
    removed = ranks.join(min_neighbour_ranks, "id").filter(is_contractible).select("id")
    for endpoint in PAIR_KEYS:
        edges = edges.join(
            removed.select("id", "id").toDF(endpoint, f"{endpoint}_removed"),
            endpoint,
            "left",
        )
    return edges.select(
        *PAIR_KEYS,
        "hops",
        "path",
        F.coalesce("src_removed", "dst_removed").alias("removed"),
    )


def _bridge(marked: DataFrame) -> DataFrame:
    """Return the remaining edges plus shortcuts through each contracted vertex, keeping the shortest per pair."""
    incoming = marked.filter("dst = removed").select(
        "removed", "src", F.col("path").alias("before")
    )
    outgoing = marked.filter("src = removed").select(
        "removed", "dst", array_tail("path").alias("after")
    )
    shortcuts = (
        incoming.join(outgoing, "removed")
        .filter("src != dst")
        .select(*PAIR_KEYS, F.concat("before", "after"))
    )
    return _select_shortest_per_pair(
        marked.filter("removed IS NULL").select(*PAIR_KEYS, "path").union(shortcuts)
    )


def _select_shortest_per_pair(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct((F.size("path") - 1).alias("hops"), "path"))
    return (
        candidates.groupBy(*PAIR_KEYS)
        .agg(best.alias("best"))
        .select(*PAIR_KEYS, "best.*")
    )
