"""Multi-source breadth-first search, implemented as one join per level.

A *label* ``(forward, root, id, hops)`` records that ``id`` is ``hops`` edges from ``root``, following edge direction
if ``forward`` and reversing it otherwise. It may also hold the ``path`` between them, in travel order, and
``n_paths``, the number of such paths it represents. The labels of one root form its *ball*.

Searches traverse *arcs* ``(id, next, along, against)``: ``along`` is set if an edge leads from ``id`` to ``next``, and
``against`` if the reverse edge exists. Forward and backward searches thus share the same rows for a two-way street.

Two similar graphs can be *overlaid*: ``along`` and ``against`` are then bitmasks with one bit per graph, and a
label's ``graphs`` bitmask identifies the graphs that contain its paths.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

# Levels in one query plan share a single shuffle of the arcs; larger plans take too long to optimise.
LEVELS_PER_PLAN = 5

# Without deduplication across levels, suboptimal labels accumulate. Beyond this radius, retaining earlier labels is cheaper.
RIPPLE_LEVELS = 10

# Bit flags for the two overlaid graphs.
FIRST, SECOND = 1, 2

_KEY = ["id", "root", "forward"]

# Merges the labels at one vertex: the settled label and the new candidates, which are flagged as ``moved``.
MergeRule = Callable[[DataFrame], DataFrame]


def keep_distance(arrivals: DataFrame, *more: str) -> DataFrame:
    """Keep the minimum hop count per label key, plus any aggregate expressions in ``more``."""
    return arrivals.groupBy(*_KEY).agg(*map(F.expr, ("min(hops) AS hops", *more)))


def keep_count(arrivals: DataFrame, *more: str) -> DataFrame:
    """Keep the minimum hop count and the number of shortest paths."""
    return keep_distance(
        arrivals,
        "coalesce(max(if(moved, NULL, n_paths)), sum(n_paths)) AS n_paths",
        *more,
    )


def keep_best(arrivals: DataFrame) -> DataFrame:
    """Extend :func:`keep_count` with the lexicographically smallest shortest path, whose subpaths are also minimal."""
    return keep_count(
        arrivals, "coalesce(max(if(moved, NULL, path)), min(path)) AS path"
    )


def keep_ties(arrivals: DataFrame) -> DataFrame:
    """Keep every path with the fewest hops."""
    rank = F.expr(f"rank() OVER (PARTITION BY {', '.join(_KEY)} ORDER BY hops)")
    return arrivals.withColumn("rank", rank).filter("rank = 1").drop("rank", "moved")


def keep_all(arrivals: DataFrame) -> DataFrame:
    """Keep every loopless path."""
    return arrivals.drop("moved")


def edges_to_links(edges: DataFrame) -> DataFrame:
    """Return each vertex pair with its direction flags as ``(low, high, up, down)``, dropping duplicates and self-loops."""
    pairs = edges.filter("src != dst").groupBy(
        F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high")
    )
    return pairs.agg(F.expr("max(src < dst) AS up"), F.expr("max(src > dst) AS down"))


def links_to_arcs(links: DataFrame) -> DataFrame:
    """Expand each link into two arcs, one from each endpoint."""
    return links.selectExpr(
        "stack(2, low, high, up, down, high, low, down, up) AS (id, next, along, against)"
    )


def arcs_to_edges(arcs: DataFrame) -> DataFrame:
    """Convert arcs back to directed ``(src, dst)`` edges."""
    return arcs.filter("along").selectExpr("id AS src", "next AS dst")


def store_arcs(edges: DataFrame) -> DataFrame:
    """Convert ``(src, dst)`` edges to arcs, materialized once per vertex pair. Drops duplicates and self-loops."""
    return links_to_arcs(materialize(edges_to_links(edges).sortWithinPartitions("low")))


def store_overlaid_arcs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Build arcs as in :func:`store_arcs` for two overlaid graphs, storing shared links once."""
    joined = edges_to_links(first).join(
        edges_to_links(second).toDF("low", "high", "also_up", "also_down"),
        ["low", "high"],
        "full",
    )
    bitmask_exprs = [
        f"if({direction}, {FIRST}, 0) + if(also_{direction}, {SECOND}, 0) AS {direction}"
        for direction in ("up", "down")
    ]
    return links_to_arcs(materialize(joined.selectExpr("low", "high", *bitmask_exprs)))


def build_forward_seeds(df: DataFrame, root: str = "id") -> DataFrame:
    """Build zero-hop forward labels without paths at each row's ``id``, rooted at the column named by ``root``."""
    return df.selectExpr("true AS forward", f"{root} AS root", "id", "0 AS hops")


def build_path_seeds(df: DataFrame, forward: str, backward: str) -> DataFrame:
    """Build zero-hop labels with paths for the ids in the columns named by ``forward`` and ``backward``."""
    roots = df.selectExpr(
        f"stack(2, true, {forward}, false, {backward}) AS (forward, root)"
    )
    return roots.selectExpr(
        "*", "root AS id", "0 AS hops", "array(root) AS path", "1L AS n_paths"
    )


def grow(
    seeds: DataFrame,
    arcs: DataFrame,
    radius: int | None,
    merge: MergeRule,
    last_merge: MergeRule | None = None,
    wide: bool = False,
) -> DataFrame:
    """Run BFS from the distinct seeds for up to ``radius`` hops, or until the frontier is empty if ``None``.

    The last level is the largest; ``last_merge`` overrides its merge rule for callers that aggregate it anyway.
    Labels are initially partitioned by root and direction, which avoids further shuffles if the arcs are small enough
    to broadcast. Set ``wide`` for potentially large searches, such as a hub's, to spread them over all tasks instead.
    """
    labels = seeds.distinct()
    previous_labels = None
    steps = arcs.withColumnRenamed("id", "tail")
    for start in count(0, LEVELS_PER_PLAN):
        end = (
            start + LEVELS_PER_PLAN
            if radius is None
            else min(start + LEVELS_PER_PLAN, radius)
        )
        labels = repartition_by_keys(labels, "id" if wide else "root", "forward")
        for level in range(start, end):
            merge_rule = last_merge if last_merge and level + 1 == radius else merge
            labels = merge_rule(_advance(labels, steps, level))
        labels, frontier_size = materialize_with_count(labels, F.expr(f"hops = {end}"))
        drop_materialized(previous_labels)
        if end == radius or not frontier_size:
            return labels
        previous_labels = labels


def ripple(
    rim: DataFrame, arcs: DataFrame, levels: int, every_path: bool = False
) -> DataFrame:
    """Expand the frontier ``rim`` by ``levels`` hops and materialize all levels. Pass arcs pre-partitioned by ``id``.

    Unlike in :func:`grow`, each label is shuffled once and never merged across levels. The result therefore also has
    suboptimal labels, possibly several per vertex; callers take the minimum. Labels within a level are merged before
    expansion unless ``every_path`` is set. Labels without a path record the ``previous`` vertex instead.
    """
    agg_funcs = {"path": F.min, "n_paths": F.sum, "previous": F.min}
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in agg_funcs.items()
        if name in rim.columns
    ]
    updates = {
        "id": "next",
        "hops": "hops + 1",
        "path": "if(forward, path || array(next), array(next) || path)",
        "previous": "tail",
    }
    avoids_revisit = (
        "NOT array_contains(path, next)"
        if "path" in rim.columns
        else "NOT next <=> previous"
    )
    is_traversable = "if(forward, along, against)"
    group_keys = [*_KEY, "hops"]
    if "graphs" in rim.columns:
        updates["graphs"] = f"graphs & {is_traversable}"
        is_traversable = f"({updates['graphs']}) > 0"
        group_keys = [*group_keys, "graphs"]
    select_exprs = [f"{updates.get(name, name)} AS {name}" for name in rim.columns]
    join_condition = F.expr(f"id = tail AND {is_traversable} AND {avoids_revisit}")
    # The join implies this filter. Applying it here lets all levels reuse the shuffles upstream of the initial frontier.
    frontiers = [rim.filter("id IS NOT NULL")]
    steps = arcs.withColumnRenamed("id", "tail").hint("merge")
    for _ in range(levels):
        frontier = repartition_by_keys(frontiers[-1], "id")
        frontier = (
            frontier if every_path else frontier.groupBy(*group_keys).agg(*agg_exprs)
        )
        frontiers.append(frontier.join(steps, join_condition).selectExpr(*select_exprs))
    return materialize(union_all(frontiers))


def _advance(labels: DataFrame, steps: DataFrame, level: int) -> DataFrame:
    """Return the existing labels plus the one-hop expansions of those at ``level``, flagged as ``moved``.

    Passing the settled labels through the join reads ``labels`` once, so plan size grows linearly with levels.
    """
    join_condition = "id = tail AND moved AND if(forward, along, against)"
    if "path" in labels.columns:
        join_condition += " AND NOT array_contains(path, next)"
    updates = {
        "id": "coalesce(next, id)",
        "hops": "hops + int(moved)",
        "path": "CASE WHEN NOT moved THEN path WHEN forward THEN path || array(next) ELSE array(next) || path END",
    }
    exploded = labels.selectExpr(
        "*", f"explode(if(hops = {level}, array(false, true), array(false))) AS moved"
    )
    candidates = exploded.join(steps, F.expr(join_condition), "left").filter(
        "NOT moved OR next IS NOT NULL"
    )
    return candidates.selectExpr(
        *[f"{updates.get(name, name)} AS {name}" for name in labels.columns], "moved"
    )
