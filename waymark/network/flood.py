"""Shortest-path searches with no hop limit over a graph partitioned into cells.

In each pass, every search runs to completion within the cells it has reached. Labels at portals (boundary vertices)
are shuffled to neighbouring cells if they improve on those sent earlier. The number of passes therefore scales with
the number of cells a route crosses, not its edge count. Cells are indexed once and stay cached in their partitions.
Edges must have a non-negative ``cost``; an infinite cost makes an edge impassable.

A *label* ``(id, cost, mark, path)`` belongs to one search, identified by :data:`SEARCH_KEY`. Its ``mark`` is the
tie-breaker: either the predecessor of ``id`` or the source the label originated from.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.network.cell_search import SEARCH_RESULT_SCHEMA, SEARCH_KEY, CellSearch
from waymark.network.cells import Cells
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import pinned, repartition_by_keys, union_all
from waymark.plans.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Cells with more searches than this are replicated across tasks to mitigate skew.
SEARCHES_PER_TASK = 1024

# An unbounded search in a split component scans entire cells, so it counts as this many additional searches.
_UNBOUNDED_WEIGHT = 64

# Compact the intermediate tables after this many passes to keep query plans and scratch space from growing.
PASSES_PER_FOLD = 12

_LABEL = [*SEARCH_KEY, "id"]


def paths_to_goals(
    cells: Cells,
    goals: DataFrame,
    also: DataFrame | None = None,
    hop_costs: bool = False,
) -> DataFrame:
    """Return the search key and ``(id, cost, path)`` for each distinct ``(id, bound)`` goal within the bound.

    Vertices in ``also`` are included if they cost no more than the farthest goal. Paths end at the root.
    """
    goals = materialize(goals)
    searches = goals.groupBy(*SEARCH_KEY).agg(
        F.max("bound").alias("bound"), F.count("*").alias("n_goals")
    )
    goals_with_counts = skew_aware_join(
        goals.select(_LABEL), searches.drop("bound"), SEARCH_KEY
    )
    search = CellSearch(traces=True, hop_costs=hop_costs)
    return _propagate_labels(
        cells, _build_seed_labels(searches, "root"), search, also, goals_with_counts
    ).select(*_LABEL, "cost", "path")


def find_paths_from_roots(
    cells: Cells, roots: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``(root, id, cost, path)`` for each target reachable from each distinct root. Paths end at the root."""
    return _propagate_labels(
        cells, _build_seed_labels(roots, "root"), CellSearch(traces=True), targets
    ).select("root", "id", "cost", "path")


def compute_costs_within_limit(
    cells: Cells, roots: DataFrame, limit: float, targets: DataFrame | None = None
) -> DataFrame:
    """Return ``(root, id, cost)`` for all vertices, or only ``targets``, within ``limit`` of each distinct root."""
    seeds = _build_seed_labels(roots.withColumn("bound", F.lit(limit)), "root")
    labels = _propagate_labels(
        cells, seeds, CellSearch(report_all=targets is None), targets
    )
    root_labels = roots.select(
        "root", F.col("root").alias("id"), F.lit(0.0).alias("cost")
    )
    if targets is not None:
        root_labels = root_labels.join(targets, "id", "left_semi")
    return (
        labels.filter("id != root")
        .select("root", "id", "cost")
        .unionByName(root_labels)
    )


def find_nearest_sources(cells: Cells, sources: DataFrame) -> DataFrame:
    """Return ``(id, source, cost)`` for each vertex reachable from any ``(id, source)``; lowest source breaks ties."""
    seeds = _build_seed_labels(
        sources.select("id", F.col("source").alias("mark")), "id"
    )
    labels = _propagate_labels(
        cells, seeds, CellSearch(marks_source=True, report_all=True)
    )
    return labels.select("id", F.col("mark").alias("source"), "cost")


def build_spanning_forest(cells: Cells) -> DataFrame:
    """Return a shortest-path tree per component as ``(id, parent)``, null at the root. Edges must be bidirectional."""
    seeds = _build_seed_labels(
        cells.vertices.filter("id = network").select("id").distinct(), "id"
    )
    return _propagate_labels(cells, seeds, CellSearch(report_all=True)).select(
        "id", F.nullif("mark", "id").alias("parent")
    )


def _build_seed_labels(df: DataFrame, start_col: str) -> DataFrame:
    """Build a zero-cost label for each vertex in ``start_col``, using defaults for missing columns."""
    defaults = {
        "flipped": False,
        "root": 0,
        "lane": 0,
        "mark": F.col(start_col),
        "bound": inf,
    }
    with_defaults = df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in df.columns
        }
    )
    label_exprs = [f"{start_col} AS id", "0D AS cost", "mark", "double(bound)"]
    return with_defaults.selectExpr(
        "flipped", "bigint(root)", "bigint(lane)", *label_exprs
    )


def _propagate_labels(
    cells: Cells,
    seeds: DataFrame,
    search: CellSearch,
    targets: DataFrame | None = None,
    goals: DataFrame | None = None,
) -> DataFrame:
    """Run the searches and return the final labels, restricted to ``targets`` and each search's ``goals`` if given."""
    vertex_cells = cells.vertices.select("id", "cell", "cut")
    seeds = seeds.withColumn(
        "path", F.array("id") if search.traces else F.array().cast("array<long>")
    )
    messages = (
        seeds.withColumn("n_goals", F.lit(None).cast("long"))
        if goals is None
        else union_all([seeds, goals])
    )
    messages, load = materialize_with_metric(
        messages.join(vertex_cells, "id"), _estimate_search_load()
    )
    cell_rows = _build_cell_rows(cells, targets)
    labels = materialize(
        _search_single_pass(
            cell_rows.filter("NOT cut").drop("cut"), messages.filter("NOT cut"), search
        )
    )
    if cells.any_cut:
        by_cell = repartition_by_keys(
            cell_rows.filter("cut").drop("cut"), "cell"
        ).groupBy("cell")
        packed = by_cell.applyInArrow(
            lambda rows: search.pack(rows), "cell long, packed binary"
        )
        with pinned(packed, "cell") as cached_cells:
            labels = union_all(
                [
                    labels,
                    _iterate_until_converged(
                        cells, cached_cells, messages.filter("cut"), search, load
                    ),
                ]
            )

    if targets is not None:
        labels = labels.join(
            targets.withColumn("wanted", F.lit(True)), "id", "left"
        ).filter("n_goals > 0 OR wanted")
    elif goals is not None:
        labels = labels.filter("n_goals > 0")
    return (
        union_all([labels.filter("NOT cut"), _select_best_labels(labels.filter("cut"))])
        if cells.any_cut
        else labels
    )


def _build_cell_rows(cells: Cells, targets: DataFrame | None) -> DataFrame:
    """Return each cell's edges, plus rows with a null ``src`` for the vertices whose labels must be reported."""
    dfs = [
        cells.edges.select("cell", "cut", "src", "dst", F.col("cost").cast("double"))
    ]
    vertex_rows = cells.vertices.select(
        "cell", "cut", F.col("id").alias("dst"), "portal"
    )
    if cells.any_cut:
        dfs.append(vertex_rows.filter("portal"))
    if targets is not None:
        dfs.append(
            vertex_rows.join(
                targets.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
        )
    return union_all(dfs)


def _search_single_pass(
    cell_rows: DataFrame, messages: DataFrame, search: CellSearch
) -> DataFrame:
    """Search unsplit components in one pass. Each task indexes its own cell to avoid shuffling the index."""
    group_keys = ["cell", "shard"]
    sharded_messages = materialize(_assign_shards(messages))
    replicas = repartition_by_keys(
        cell_rows.join(
            materialize(sharded_messages.select(group_keys).distinct()), "cell"
        ),
        *group_keys,
    )
    cogrouped = replicas.groupBy(*group_keys).cogroup(
        repartition_by_keys(sharded_messages, *group_keys).groupBy(*group_keys)
    )
    return _assemble_paths(
        cogrouped.applyInArrow(
            lambda cell, rows: search.run(search.pack(cell), rows), SEARCH_RESULT_SCHEMA
        )
    )


def _iterate_until_converged(
    cells: Cells,
    packed: DataFrame,
    initial_messages: DataFrame,
    search: CellSearch,
    load: int,
) -> DataFrame:
    goals = initial_messages.filter("cost IS NULL")
    portals = cells.vertices.filter("portal").select("id", "cell", "cut")
    sent_messages = [initial_messages.dropna(subset="cost").drop("n_goals")]
    results = []
    while True:
        messages = union_all(
            [
                sent_messages[-1],
                goals.join(sent_messages[-1], ["cell", *SEARCH_KEY], "left_semi"),
            ]
        )
        labels, n_portal_labels = materialize_with_count(
            _search_cells(packed, messages, search, load), F.col("portal")
        )
        results.append(labels)
        if not n_portal_labels:
            break
        improved_labels = _filter_improved_labels(
            labels, union_all(sent_messages), union_all(results)
        ).withColumnRenamed("cell", "from_cell")
        outgoing_labels = improved_labels.join(portals, "id").filter(
            "cell != from_cell"
        )
        next_messages, load = materialize_with_metric(
            outgoing_labels.select(sent_messages[0].columns), _estimate_search_load()
        )
        if not load:
            break
        if len(sent_messages) >= PASSES_PER_FOLD:
            stale_tables = sent_messages + results
            sent_messages = [materialize(union_all(sent_messages))]
            results = [materialize(union_all(results))]
            drop_materialized(*stale_tables)
        sent_messages.append(next_messages)
    drop_materialized(*sent_messages)
    return union_all(results)


def _label_sort_key() -> Column:
    """Return the sort key for one search's labels at a vertex. Reverse searches compare paths root-first."""
    return F.expr("struct(cost, mark, if(flipped, reverse(path), path) AS order)")


def _select_best_labels(labels: DataFrame) -> DataFrame:
    best_labels = labels.groupBy(*_LABEL).agg(
        F.min(F.struct(_label_sort_key().alias("q"), "bound", "cell")).alias("best")
    )
    path_expr = "if(flipped, reverse(best.q.order), best.q.order) AS path"
    return best_labels.selectExpr(
        *_LABEL, "best.q.cost", "best.q.mark", path_expr, "best.bound", "best.cell"
    )


def _filter_improved_labels(
    labels: DataFrame, sent_messages: DataFrame, results: DataFrame
) -> DataFrame:
    """Keep portal labels that are better than all previously sent ones and can still improve their search."""
    previous_labels = sent_messages.select(
        *[F.col(name).alias(f"sent_{name}") for name in _LABEL],
        _label_sort_key().alias("sent_quality"),
    )
    is_dominated = [F.col(name) == F.col(f"sent_{name}") for name in _LABEL] + [
        F.col("sent_quality") <= _label_sort_key()
    ]
    improved_labels = _select_best_labels(labels.filter("portal")).join(
        previous_labels, is_dominated, "left_anti"
    )
    goal_costs = (
        results.filter("cut AND n_goals > 0")
        .groupBy(*_LABEL, "n_goals")
        .agg(F.min("cost").alias("cost"))
    )
    search_bounds = goal_costs.groupBy(*SEARCH_KEY).agg(
        F.expr("if(count(*) = max(n_goals), max(cost), NULL) AS farthest")
    )
    return (
        improved_labels.join(search_bounds, SEARCH_KEY, "left")
        .withColumn("bound", F.least("bound", "farthest"))
        .filter("cost <= bound")
    )


def _search_cells(
    packed: DataFrame, messages: DataFrame, search: CellSearch, load: int
) -> DataFrame:
    """Run one pass, shuffling messages to the cached cells. Only a skewed cell's extra shards need a replica."""

    def search_groups(
        cell_rows: DataFrame, cell_messages: DataFrame, *group_keys: str
    ) -> DataFrame:
        cogrouped = cell_rows.groupBy(*group_keys).cogroup(
            repartition_by_keys(
                cell_messages.toDF(*cell_messages.columns), *group_keys
            ).groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            lambda cell, rows: search.run(cell, rows), SEARCH_RESULT_SCHEMA
        )

    def search_cached_cells(cell_messages: DataFrame) -> DataFrame:
        return search_groups(
            packed.join(cell_messages.select("cell").distinct(), "cell", "left_semi"),
            cell_messages,
            "cell",
        )

    if load <= SEARCHES_PER_TASK:
        return _assemble_paths(search_cached_cells(messages))
    sharded_messages = _assign_shards(messages)
    is_extra_shard = F.col("shard") > 0
    replicas = packed.join(
        sharded_messages.filter(is_extra_shard).select("cell", "shard").distinct(),
        "cell",
    )
    replica_results = search_groups(
        repartition_by_keys(replicas.filter(is_extra_shard), "cell", "shard"),
        sharded_messages.filter(is_extra_shard),
        "cell",
        "shard",
    )
    return _assemble_paths(
        replica_results.union(
            search_cached_cells(sharded_messages.filter(~is_extra_shard))
        )
    )


def _assign_shards(messages: DataFrame) -> DataFrame:
    """Assign each message to a ``shard`` of its cell by hashing its search key."""
    shard_counts = messages.groupBy("cell").agg(
        F.ceil(_estimate_search_load() / SEARCHES_PER_TASK).cast("int").alias("shards")
    )
    return messages.join(shard_counts, "cell").withColumn(
        "shard", F.pmod(F.hash(*SEARCH_KEY), F.col("shards"))
    )


def _assemble_paths(results: DataFrame) -> DataFrame:
    # Zero-cost edges can create cycles. Drop those paths, since an equal-cost label without the cycle exists.
    return (
        results.filter("NOT arrays_overlap(leg, rest)")
        .withColumn("path", F.concat("leg", "rest"))
        .drop("leg", "rest")
    )


def _estimate_search_load() -> Column:
    """Estimate the number of distinct searches in the messages, giving extra weight to unbounded ones."""
    search_hash = F.xxhash64(*SEARCH_KEY)
    is_unbounded = F.col("cut") & (F.col("bound") == inf)
    return F.approx_count_distinct(
        search_hash
    ) + _UNBOUNDED_WEIGHT * F.approx_count_distinct(F.when(is_unbounded, search_hash))
