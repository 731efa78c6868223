"""Convert ways to the directed segments of the road network."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import consecutive_id_pairs
from waymark.functions.tags import any_tag_is, first_tag_is, has_tag
from waymark.operators.elements import flatten_element
from waymark.plans.sequences import get_latest_per_key

# The tag key that marks a way as a road, and the key and value that mark a road as one-way.
ROAD_KEY = "highway"
ONEWAY_KEY = "oneway"
ONEWAY_VALUE = "yes"

OnewayMatch = Literal["first", "any"]


def flatten_ways(raw_ways: DataFrame) -> DataFrame:
    """Convert ``(_id, nd, tag)`` to ``(way_id, refs, tag_keys, tag_vals)``, keeping other columns."""
    return (
        flatten_element(raw_ways, "way_id")
        .withColumn("refs", F.col("nd._ref"))
        .drop("nd")
    )


def deduplicate_ways(ways: DataFrame, order_by: str = "read_no") -> DataFrame:
    """Return the latest row per way id."""
    return get_latest_per_key(ways, ["way_id"], order_by)


def filter_highways(ways: DataFrame, key: str = ROAD_KEY) -> DataFrame:
    """Return the ways that have the tag ``key``, regardless of its value. Footpaths also count as roads."""
    return ways.filter(has_tag(key))


def flag_oneway(
    roads: DataFrame, match: OnewayMatch = "first", name: str = "oneway"
) -> DataFrame:
    """Flag roads where the first (or any) ``oneway`` tag is exactly ``yes``. Other values are treated as two-way."""
    matchers = {"first": first_tag_is, "any": any_tag_is}
    if match not in matchers:
        raise ValueError(f"match must be 'first' or 'any', not {match!r}")
    return roads.withColumn(name, matchers[match](ONEWAY_KEY, ONEWAY_VALUE))


def select_roads(ways: DataFrame, match: OnewayMatch = "first") -> DataFrame:
    """Filter ways to roads and add the ``oneway`` flag."""
    return flag_oneway(filter_highways(ways), match)


def explode_way_refs(ways: DataFrame) -> DataFrame:
    """Return one row per non-null ref, with the way's columns, the zero-based index ``seq`` and the node ``id``."""
    return (
        ways.select("*", F.posexplode("refs").alias("seq", "id"))
        .dropna(subset="id")
        .drop("refs")
    )


def explode_way_segments(roads: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive non-null refs, with the road's columns, ``seq``, ``src`` and ``dst``."""
    pairs = roads.select(
        "*", F.posexplode(consecutive_id_pairs("refs")).alias("seq", "pair")
    )
    return (
        pairs.select("*", "pair.*").drop("refs", "pair").dropna(subset=["src", "dst"])
    )


def directed_edges(segments: DataFrame) -> DataFrame:
    """Return a forward edge per segment, plus a reversed ``backward`` edge unless one-way. Duplicates are kept."""
    both_directions = F.expr(
        "stack(2, false, src, dst, true, dst, src) AS (backward, src, dst)"
    )
    other_cols = [name for name in segments.columns if name not in ("src", "dst")]
    return segments.select(*other_cols, both_directions).filter(
        "NOT (backward AND oneway)"
    )


def build_road_edges(roads: DataFrame) -> DataFrame:
    """Return every directed edge that the roads allow, with the columns of its source road."""
    return directed_edges(explode_way_segments(roads))


def find_edges_between(roads: DataFrame, endpoint_pairs: DataFrame) -> DataFrame:
    """Return :func:`build_road_edges` rows matching a ``(src, dst)`` pair in either direction, shuffling two-way segments once."""
    join_keys = endpoint_pairs.selectExpr(
        "least(src, dst) AS _low", "greatest(src, dst) AS _high"
    ).distinct()
    join_condition = F.expr("least(src, dst) = _low AND greatest(src, dst) = _high")
    return directed_edges(
        explode_way_segments(roads).join(join_keys, join_condition, "left_semi")
    )


def get_terminal_nodes(roads: DataFrame) -> DataFrame:
    """Return each road's last ref as ``(way_id, id)``, skipping roads where it is null."""
    return roads.select(
        "way_id", F.try_element_at("refs", F.lit(-1)).alias("id")
    ).dropna(subset="id")
