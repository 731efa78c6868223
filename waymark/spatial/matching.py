"""Match noisy position traces to the road graph with the Viterbi algorithm (after Newson and Krumm, 2009).

A trace has one GPS fix per traversed edge, recorded near the edge's midpoint. A spatial join finds each fix's candidate
edges, and one pass over a trip's fixes selects the connected chain that minimizes the sum of squared distances.

Fixes with few candidates are processed as arrays within one row. Transitions into and out of a dense fix use joins on
the shared vertex, so the work is linear in its candidates and no row has to hold them all. Both strategies produce
the same chain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import midpoint
from waymark.operators.nodes import attach_coordinates
from waymark.operators.roadmap import RoadMap
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from waymark.spatial.nearest import find_sites_within_radius

# A fix with more candidate edges than this is dense. The threshold affects only the query plan, never the result.
_ROW_EDGES = 128

_CHAIN = "struct<breaks int, cost double, steps array<struct<seq long, from_id long, to_id long>>>"


def match_traces(
    road_map: RoadMap,
    fixes: DataFrame,
    radii_m: tuple[float, ...] = (40.0, 160.0, 640.0),
) -> DataFrame:
    """Match each ``(trip, seq, lat, lon)`` fix to a directed edge, returning ``(trip, seq, from_id, to_id)``.

    Trips with no connected chain at one radius are retried with the next. At the last radius, the chain with the
    fewest breaks is used, and fixes with no candidate edge get nulls.
    """
    edges = attach_coordinates(
        road_map.graph.edges.filter("src != dst"), materialize(road_map.positions)
    )
    edge_midpoints = materialize(
        edges.withColumns(midpoint()).select(
            F.struct("src", "dst").alias("id"), "lat", "lon"
        )
    )
    fixes = pending_fixes = materialize(fixes.select("trip", "seq", "lat", "lon"))
    matched_dfs = []
    for radius in radii_m:
        fix_counts = pending_fixes.groupBy("trip").count()
        chains = fix_counts.join(
            _find_best_chains(pending_fixes, edge_midpoints, radius), "trip", "left"
        )
        needs_retry = ~F.expr("breaks = 0 AND size(steps) = count").eqNullSafe(True) & (
            radius != radii_m[-1]
        )
        chains, n_to_retry = materialize_with_count(chains, needs_retry)
        matched_dfs.append(
            chains.filter(~needs_retry).select("trip", F.inline("steps"))
        )
        if not n_to_retry:
            break
        pending_fixes = fixes.join(chains.filter(needs_retry), "trip", "left_semi")
    return fixes.select("trip", "seq").join(
        union_all(matched_dfs), ["trip", "seq"], "left"
    )


def _find_best_chains(
    fixes: DataFrame, edge_midpoints: DataFrame, radius_m: float
) -> DataFrame:
    """Return each trip's best chain as ``(trip, breaks, cost, steps)``, skipping fixes with no edge within the radius."""
    fix = F.struct("trip", F.col("seq").cast("long").alias("seq")).alias("fix")
    edge = F.struct(
        "site_id.src", "site_id.dst", F.pow("distance_m", 2).alias("cost")
    ).alias("edge")
    candidates = materialize(
        fixes.join(
            find_sites_within_radius(fixes, edge_midpoints, radius_m), ["lat", "lon"]
        ).select(fix, edge)
    )
    legs, max_leg = materialize_with_metric(_assign_legs(candidates), F.max("leg"))

    empty_chain = F.struct(F.lit(0), F.lit(0.0), F.array()).cast(_CHAIN)
    chains = legs.select("trip", "last_leg").distinct().withColumn("chain", empty_chain)
    completed_dfs = []
    for leg in range((max_leg or 0) + 1):
        previous_chains = chains
        leg_candidates = candidates.join(legs.filter(F.col("leg") == leg), "fix")
        if leg:
            chains = _extend_chains_by_join(chains, leg_candidates.filter("joined"))
        joined_chains = chains
        chains = _extend_chains_in_row(chains, leg_candidates.filter("NOT joined"))
        best_chains = (
            chains.filter(F.col("last_leg") == leg)
            .groupBy("trip")
            .agg(F.min("chain").alias("chain"))
        )
        completed_dfs.append(materialize(best_chains.select("trip", "chain.*")))
        drop_materialized(previous_chains, joined_chains)
    drop_materialized(candidates, legs, chains)
    return union_all(completed_dfs)


def _assign_legs(candidates: DataFrame) -> DataFrame:
    """Assign each fix to a trip ``leg``. A new leg starts at each ``joined`` fix: a dense fix or the one after it."""
    trip_window = Window.partitionBy("trip")
    is_dense = F.col("count") > _ROW_EDGES
    ordered_window = trip_window.orderBy("seq")
    return (
        candidates.groupBy("fix")
        .count()
        .select("fix", "fix.*", "count")
        .withColumn("joined", is_dense | F.lag(is_dense, 1, False).over(ordered_window))
        .withColumn("leg", F.count_if("joined").over(ordered_window))
        .withColumn("last_leg", F.max("leg").over(trip_window))
    )


def _extend_chains_by_join(chains: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best chain to each candidate end vertex. ``candidates`` must cover a single fix per trip."""
    chain, best_chain = F.col("chain"), F.min("chain")
    connected_chains = chains.groupBy(
        "trip", _chain_end_vertex(chain).alias("src")
    ).agg(best_chain.alias("connected"))
    fallback_chains = chains.groupBy("trip").agg(
        best_chain.withField("breaks", best_chain.breaks + 1).alias("broken")
    )
    next_edges = candidates.select("trip", "last_leg", "seq", "edge", "edge.src")
    transitions = skew_aware_join(
        skew_aware_join(next_edges, connected_chains, ["trip", "src"], "left"),
        fallback_chains,
        "trip",
    )
    extended_chain = _extend_chain(
        F.least("connected", "broken"), F.col("seq"), F.col("edge")
    )
    return materialize(
        transitions.groupBy("trip", "last_leg", "edge.dst")
        .agg(F.min(extended_chain).alias("chain"))
        .drop("dst")
    )


def _extend_chains_in_row(chains: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extend each trip's chains by folding over its fixes. Trips without candidates keep their chains unchanged."""

    def viterbi_step(current_chains: Column, fix: Column) -> Column:
        def extend_best_chain(edge: Column) -> Column:
            def add_break_penalty(chain: Column) -> Column:
                is_disconnected = F.coalesce(
                    _chain_end_vertex(chain) != edge.src, F.lit(False)
                )
                return chain.withField(
                    "breaks", chain.breaks + is_disconnected.cast("int")
                )

            best_predecessor = F.array(
                F.array_min(F.transform(current_chains, add_break_penalty))
            )
            return F.transform(
                best_predecessor, lambda chain: _extend_chain(chain, fix.seq, edge)
            )

        return F.flatten(F.transform(fix.edges, extend_best_chain)).cast(
            f"array<{_CHAIN}>"
        )

    edges_by_fix = candidates.groupBy("trip", "seq").agg(
        F.collect_list("edge").alias("edges")
    )
    sorted_fixes = F.sort_array(F.collect_list(F.struct("seq", "edges"))).alias("fixes")
    trips = materialize(edges_by_fix.groupBy("trip").agg(sorted_fixes))
    grouped_chains = (
        repartition_by_keys(chains, "trip")
        .join(trips, "trip", "left_semi")
        .groupBy("trip", "last_leg")
    )
    trip_states = grouped_chains.agg(
        F.collect_list("chain").cast(f"array<{_CHAIN}>").alias("chains")
    ).join(trips, "trip")
    extended_chains = trip_states.select(
        "trip",
        "last_leg",
        F.explode(F.aggregate("fixes", "chains", viterbi_step)).alias("chain"),
    )
    all_chains = materialize(
        extended_chains.unionByName(chains.join(trips, "trip", "left_anti"))
    )
    drop_materialized(trips)
    return all_chains


def _chain_end_vertex(chain: Column) -> Column:
    return F.try_element_at(chain.steps, F.lit(-1)).to_id


def _extend_chain(chain: Column, seq: Column, edge: Column) -> Column:
    step = F.struct(
        seq.alias("seq"), edge.src.alias("from_id"), edge.dst.alias("to_id")
    )
    return F.struct(
        chain.breaks, chain.cost + edge.cost, F.concat(chain.steps, F.array(step))
    ).cast(_CHAIN)
