"""Exact neighbourhood metrics around hubs, at a cost linear in hub degree.

Every origin near a hub reaches the hub's neighbours, so searching from each origin would be quadratic. Instead, each
path is split at its first hub. Origins search only the hub-free subgraph, and each hub is searched once in both
directions. Origins with identical hub labels share a signature (the ``kind`` column), so results beyond the hubs are
computed once per signature.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import union_all
from waymark.plans.workspace import materialize
from waymark.routing import balls


class HubSplit:
    """Forward and backward searches from a graph's hubs, up to ``radius`` hops."""

    def __init__(self, edges: DataFrame, hubs: DataFrame, radius: int):
        self._hubs, self._radius = hubs, radius
        arcs = balls.store_arcs(edges).join(
            hubs.selectExpr("id AS next", "true AS to_hub"), "next", "left"
        )
        self._arcs = materialize(
            arcs.withColumn("against", F.expr("against AND to_hub IS NULL"))
        )
        bidirectional_seeds = build_path_count_seeds(hubs).withColumn(
            "forward", F.explode(F.lit([True, False]))
        )
        self._labels = balls.grow(
            bidirectional_seeds, self._arcs, radius, balls.keep_count, wide=True
        )
        by_direction = (
            self._labels.filter(condition) for condition in ("NOT forward", "forward")
        )
        self._inbound, self._outbound = (
            df.selectExpr("id", "root AS hub", "hops", "n_paths") for df in by_direction
        )

    @property
    def near(self) -> DataFrame:
        """The ``id`` of each vertex that reaches a hub within the radius, including the hubs themselves."""
        return self._inbound.select("id").distinct()

    def rings(self, origins: DataFrame) -> DataFrame:
        """Return ``(origin, hops, n_new)``: the number of vertices first reached at each hop, per distinct origin."""
        inbound = self._inbound.join(origins, "id", "left_semi").drop("n_paths")
        signatures = _compute_label_signatures(inbound).withColumnRenamed("id", "root")
        hub_access = (
            signatures.select("kind", F.inline("access"))
            .distinct()
            .withColumnRenamed("hops", "before")
        )
        via_hubs = hub_access.join(self._outbound, "hub").filter(
            F.col("before") + F.col("hops") <= self._radius
        )
        via_hub_distances = materialize(
            via_hubs.groupBy("kind", "id").agg(F.expr("min(before + hops) AS far"))
        )
        via_hub_counts = skew_aware_join(
            signatures, via_hub_distances.groupBy("kind", "far").count(), "kind"
        ).select("root", "far", "count")

        # If a hub-free path is shorter, count the vertex at that distance instead of its distance via a hub.
        local_labels = (
            self._local(origins)
            .join(signatures, "root", "left")
            .join(via_hub_distances, ["kind", "id"], "left")
        )
        corrections = local_labels.filter("far IS NULL OR hops < far").selectExpr(
            "root", "stack(2, hops, 1L, far, -1L)"
        )
        counts = via_hub_counts.union(corrections).toDF("origin", "hops", "n").dropna()
        return (
            counts.groupBy("origin", "hops")
            .agg(F.sum("n").alias("n_new"))
            .filter("n_new > 0")
        )

    def dependencies(self) -> list[DataFrame]:
        """Return ``(id, betweenness)`` DataFrames that sum to the contribution of all sources in :attr:`near`."""
        sources = _compute_label_signatures(self._inbound)
        targets = _compute_label_signatures(self._outbound)
        local_labels = self._local(self.near)
        by_signature = materialize(
            self._crossings(
                _explode_signature_groups(sources, "src").join(
                    _explode_signature_groups(targets, "dst"), "hub"
                )
            )
        )

        # Signature totals assume every pair routes via a hub. Correct for pairs with a hub-free path at least as short.
        local_pairs = local_labels.selectExpr(
            "root AS src", "id AS dst", "hops AS local_hops", "n_paths AS local_paths"
        )
        candidates = local_pairs.join(
            _select_endpoint_labels(self._inbound, "src"), "src"
        ).join(_select_endpoint_labels(self._outbound, "dst"), ["dst", "hub"])
        hub_free_fraction = F.expr(
            "CASE sign(far - local_hops) WHEN 1 THEN 1D WHEN 0 THEN local_paths / (local_paths + ways) END"
        )
        by_pair = materialize(
            self._crossings(candidates).withColumn(
                "kept", F.coalesce(hub_free_fraction, F.lit(0.0))
            )
        )
        corrections = by_pair.withColumn("share", -F.col("share") * F.col("kept"))

        flows = []
        for endpoint, opposite, signatures in (
            ("src", "dst", sources),
            ("dst", "src", targets),
        ):
            agg_exprs = [
                F.lit(endpoint == "dst").alias("forward"),
                F.expr(f"sum(share * {opposite}_size) AS weight"),
            ]
            signature_weights = by_signature.groupBy(
                F.col(endpoint).alias("kind"), "hub"
            ).agg(*agg_exprs)
            flows += [
                skew_aware_join(signatures, signature_weights, "kind"),
                corrections.groupBy(F.col(endpoint).alias("id"), "hub").agg(*agg_exprs),
            ]
        by_label = union_all(flows).groupBy("forward", F.col("hub").alias("root"), "id")
        weights = by_label.agg(F.sum("weight").alias("weight"))
        local_weights = (
            by_pair.groupBy("src", "dst")
            .agg(F.max("kept"))
            .toDF("root", "id", "weight")
        )
        labels = union_all(
            [
                self._labels.join(weights, ["forward", "root", "id"], "left").fillna(
                    0.0, "weight"
                ),
                local_labels.join(local_weights, ["root", "id"], "left").fillna(
                    1.0, "weight"
                ),
            ]
        )
        interior_crossings = union_all([by_signature, corrections]).filter(
            "src_hops > 0 AND dst_hops > 0"
        )
        hub_contributions = interior_crossings.selectExpr(
            "hub AS id", "share * src_size * dst_size AS betweenness"
        )
        return [
            hub_contributions,
            *accumulate_dependencies(materialize(labels), self._arcs, self._radius),
        ]

    def _local(self, origins: DataFrame) -> DataFrame:
        seeds = build_path_count_seeds(origins.join(self._hubs, "id", "left_anti"))
        return balls.grow(
            seeds, self._arcs.filter("to_hub IS NULL"), self._radius, balls.keep_count
        )

    def _crossings(self, candidates: DataFrame) -> DataFrame:
        """Keep each pair's shortest routes via a hub.

        ``far`` is their length, ``ways`` the total path count, and ``share`` the fraction with this hub as first hub.
        """
        pair_window = Window.partitionBy("src", "dst")
        candidates = candidates.withColumn("far", F.expr("src_hops + dst_hops")).filter(
            F.col("far") <= self._radius
        )
        shortest = candidates.withColumn(
            "least", F.min("far").over(pair_window)
        ).filter("far = least")
        paths_via_hub = F.col("src_paths") * F.col("dst_paths")
        return shortest.withColumn(
            "ways", F.sum(paths_via_hub).over(pair_window)
        ).withColumn("share", paths_via_hub / F.col("ways"))


def build_path_count_seeds(vertices: DataFrame) -> DataFrame:
    """Build forward seeds for searches that count shortest paths."""
    return balls.build_forward_seeds(vertices).withColumn("n_paths", F.lit(1.0))


def accumulate_dependencies(
    labels: DataFrame, arcs: DataFrame, radius: int
) -> list[DataFrame]:
    """Accumulate Brandes dependencies from the deepest BFS level inwards, scaling each target by its ``weight``."""
    label_keys = ["id", "root", "forward"]
    frontier = labels.filter(f"hops = {radius}").withColumn("betweenness", F.lit(0.0))
    contributions = []
    for hops in range(radius - 1, 0, -1):
        credit_per_path = frontier.selectExpr(
            "forward",
            "root",
            "id AS next",
            "(weight + betweenness) / n_paths AS credit",
        )
        propagated = credit_per_path.join(arcs, "next").filter(
            "if(forward, along, against)"
        )
        credit_totals = propagated.groupBy(*label_keys).agg(
            F.sum("credit").alias("credit")
        )
        level_labels = labels.filter(f"hops = {hops}").join(
            credit_totals, label_keys, "left"
        )
        frontier = materialize(
            level_labels.withColumn(
                "betweenness", F.expr("n_paths * coalesce(credit, 0)")
            )
        )
        contributions.append(frontier.select("id", "betweenness"))
    return contributions


def _compute_label_signatures(labels: DataFrame) -> DataFrame:
    """Return ``(id, access, kind)``: each vertex's sorted labels and their MD5 hash."""
    collected = labels.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(labels.drop("id").columns))).alias(
            "access"
        )
    )
    return materialize(collected.withColumn("kind", F.md5(F.to_json("access"))))


def _explode_signature_groups(signatures: DataFrame, endpoint: str) -> DataFrame:
    group_counts = signatures.groupBy(F.col("kind").alias("id"), "access").count()
    return _select_endpoint_labels(
        group_counts.select("id", "count", F.inline("access")), endpoint, size="count"
    )


def _select_endpoint_labels(
    labels: DataFrame, endpoint: str, size: str = "1L"
) -> DataFrame:
    metric_exprs = [
        f"hops AS {endpoint}_hops",
        f"n_paths AS {endpoint}_paths",
        f"{size} AS {endpoint}_size",
    ]
    return labels.selectExpr("hub", f"id AS {endpoint}", *metric_exprs)
