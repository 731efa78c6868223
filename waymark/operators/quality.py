"""Map data profiling and quality checks, focused on issues that affect routing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.arrays import consecutive_id_pairs, array_length, rows
from waymark.functions.geo import is_valid_coordinate
from waymark.functions.tags import (
    any_tag_is,
    first_tag,
    first_tag_is,
    has_tag,
    tag_entries,
)
from waymark.operators.graph import canonicalize_edges, find_missing_refs
from waymark.operators.ways import (
    ONEWAY_KEY,
    ONEWAY_VALUE,
    explode_way_refs,
    explode_way_segments,
)
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import estimate_partition_count, union_all
from waymark.plans.sequences import get_latest_per_key, sessionize

RULES = (
    "node_repeated",
    "node_conflict",
    "node_no_position",
    "way_repeated",
    "way_too_short",
    "way_null_ref",
    "way_missing_node",
    "way_self_loop",
    "way_repeated_key",
)


def get_top_tag_values(nodes: DataFrame, ways: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` values by ``n_elements`` per ``(kind, tag_key)``, with the distinct count ``n_values``."""

    def explode_latest_tags(elements: DataFrame, id_col: str, kind: str) -> DataFrame:
        latest = get_latest_per_key(
            elements.select(id_col, "read_no", tag_entries().alias("tags")),
            [id_col],
            "read_no",
        )
        return latest.select(
            F.lit(kind).alias("kind"), F.inline(F.array_distinct("tags"))
        ).dropna()

    tags = explode_latest_tags(nodes, "id", "node").union(
        explode_latest_tags(ways, "way_id", "way")
    )
    counts = tags.groupBy("kind", "tag_key", "tag_value").agg(
        F.count("*").alias("n_elements")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all the values of a key.
    rank = F.row_number().over(
        Window.partitionBy("kind", "tag_key").orderBy(F.desc("n_elements"), "tag_value")
    )
    top_values = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    cardinality = counts.groupBy("kind", "tag_key").agg(
        F.count_if(F.col("n_elements") > 0).alias("n_values")
    )
    return top_values.join(cardinality, ["kind", "tag_key"])


def sessionize_edits(
    nodes: DataFrame, road_refs: DataFrame, gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Group each editor's node edits into sessions, with start and end times, node count and road node count."""
    edits = sessionize(
        nodes.select("uid", "id", "edited_at").dropna(), "uid", "edited_at", gap
    )
    per_node = edits.groupBy("uid", "session", "id").agg(
        F.min("edited_at").alias("first"), F.max("edited_at").alias("last")
    )
    flagged = per_node.join(road_refs.withColumn("on_road", F.lit(True)), "id", "left")
    return (
        flagged.groupBy("uid", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.count("*").alias("n_nodes"),
            F.count("on_road").alias("n_road_nodes"),
        )
        .drop("session")
    )


def find_rule_violations(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return ``(rule, id)`` for each element that violates one of :data:`RULES` in any of its rows.

    Duplicate ids are rare, so map-side aggregation would hold a whole input split in memory for no benefit.
    Rows are repartitioned by id first, with a partition count that scales with the input size.
    """

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    tag_keys = F.array_compact("tag_keys")
    node_rules = {
        "node_repeated": F.count("*") > 1,
        "node_conflict": has_conflicting_values("lat") | has_conflicting_values("lon"),
        "node_no_position": F.some(~is_valid_coordinate()),
    }
    way_row_checks = {
        "way_too_short": array_length("refs") < 2,
        "way_null_ref": F.exists("refs", F.isnull),
        "way_self_loop": F.exists(
            consecutive_id_pairs("refs"), lambda pair: pair.src == pair.dst
        ),
        "way_repeated_key": F.size(F.array_distinct(tag_keys)) < F.size(tag_keys),
    }
    way_rules = {"way_repeated": F.count("*") > 1} | {
        name: F.some(name) for name in way_row_checks
    }
    node_partitions = estimate_partition_count(nodes)
    way_partitions = estimate_partition_count(ways)
    missing_refs = explode_way_refs(ways).join(
        find_missing_refs(ways, nodes, max(node_partitions, way_partitions)), "id"
    )
    return union_all(
        [
            _evaluate_rules(nodes.repartition(node_partitions, "id"), node_rules),
            _evaluate_rules(
                ways.withColumns(way_row_checks)
                .withColumnRenamed("way_id", "id")
                .repartition(way_partitions, "id"),
                way_rules,
            ),
            missing_refs.select(
                F.lit("way_missing_node").alias("rule"), F.col("way_id").alias("id")
            ).distinct(),
        ]
    )


def _evaluate_rules(elements: DataFrame, rules: dict[str, Column]) -> DataFrame:
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    evaluated = elements.groupBy("id").agg(violations.alias("rules"))
    return evaluated.select(F.explode("rules").alias("rule"), "id").dropna(
        subset="rule"
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Return ``(rule, n_ids, min_id)`` for every rule, including rules with no violations."""
    ids_by_rule = {rule: F.when(F.col("rule") == rule, F.col("id")) for rule in RULES}
    totals = violations.agg(
        *[
            F.struct(F.count(ids).alias("n"), F.min(ids).alias("least")).alias(rule)
            for rule, ids in ids_by_rule.items()
        ]
    )
    return totals.select(
        rows(
            *[
                {"rule": F.lit(r), "n_ids": f"{r}.n", "min_id": f"{r}.least"}
                for r in RULES
            ]
        )
    )


def find_missing_nodes(roads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the roads that reference each missing node, and flag whether it is an interior node of any of them."""
    missing_refs = explode_way_refs(
        roads.withColumn("last_seq", F.size("refs") - 1)
    ).join(find_missing_refs(roads, nodes), "id")
    return missing_refs.groupBy(F.col("id").alias("node_id")).agg(
        F.count_distinct("way_id").alias("n_ways"),
        F.min("way_id").alias("min_way_id"),
        F.some((F.col("seq") > 0) & (F.col("seq") < F.col("last_seq"))).alias(
            "cuts_road"
        ),
    )


def find_suspected_oneway_roads(roads: DataFrame) -> DataFrame:
    """Return ``(way_id, reason, oneway_value)`` for two-way roads whose tags suggest they are one-way."""
    oneway_tag = first_tag(ONEWAY_KEY)
    reason = (
        F.when(any_tag_is(ONEWAY_KEY, ONEWAY_VALUE), "later_yes")
        .when(F.trim(oneway_tag) == "-1", "reversed")
        .when(oneway_tag.rlike(r"(?i)\A *(yes|true|1) *\z"), "other_spelling")
        .when(
            ~has_tag(ONEWAY_KEY) & first_tag_is("junction", "roundabout"), "roundabout"
        )
    )
    classified = roads.filter(~F.col("oneway")).select(
        "way_id", reason.alias("reason"), oneway_tag.alias("oneway_value")
    )
    return classified.dropna(subset="reason")


def find_shared_segments(roads: DataFrame) -> DataFrame:
    """Return segments ``low_id < high_id`` shared by multiple roads, with way ids and a direction conflict flag."""
    forward_bit, backward_bit = 1, 2
    direction_mask = F.when(~F.col("oneway"), forward_bit | backward_bit).when(
        F.col("src") < F.col("dst"), forward_bit
    )
    segments = canonicalize_edges(
        explode_way_segments(roads).withColumn(
            "directions", direction_mask.otherwise(backward_bit)
        )
    )
    per_road = segments.groupBy("src", "dst", "way_id").agg(
        F.bit_or("directions").alias("directions")
    )
    shared = (
        per_road.groupBy("src", "dst")
        .agg(
            F.count("*").alias("n_ways"),
            (F.min("directions") != F.max("directions")).alias("conflict"),
        )
        .filter("n_ways > 1")
    )
    with_way_ids = (
        per_road.join(shared, ["src", "dst"])
        .groupBy(*shared.columns)
        .agg(F.sort_array(F.collect_list("way_id")).alias("way_ids"))
    )
    return with_way_ids.withColumnsRenamed({"src": "low_id", "dst": "high_id"})


def find_colocated_nodes(positions: DataFrame) -> DataFrame:
    """Return ``(id, keep_id, n_nodes)`` for nodes with identical coordinates; ``keep_id`` is their smallest id."""
    locations = positions.groupBy("lat", "lon").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("n_nodes")
    )
    return skew_aware_join(
        positions, locations.filter("n_nodes > 1"), ["lat", "lon"]
    ).select("id", "keep_id", "n_nodes")
