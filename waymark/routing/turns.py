"""Routing with turn restrictions.

The standard search runs on a graph of *states*: a vertex and the *block* of its exits that the route may take next.
The exits of a restricted junction are ranked by id, and a block is an aligned range of 1, 2, 4, ... exits, as in a
segment tree. A restricted entry links to the few blocks that cover its allowed exits, and all entries share these
blocks. A junction of degree d with one banned turn per entry therefore needs about d log d edges, compared with
d squared for enumerating its turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import array_length
from waymark.functions.tags import first_tag, has_tag
from waymark.operators.graph import Graph, symmetrize_links, explode_endpoints
from waymark.operators.ways import explode_way_refs, explode_way_segments
from waymark.plans.joins import semi_join, skew_aware_join
from waymark.plans.layout import add_global_row_numbers, union_all
from waymark.plans.workspace import materialize
from waymark.routing.fewest_hops import MAX_HOPS, PAIR_KEYS, Router, add_route_status

# Sentinel block ids: all exits, for unrestricted entries, and no exits, so a route can end after a restricted entry.
_ALL, _NONE = 0, -1

_ENTRY_KEYS = ["entry", "via"]


def validate_restrictions(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Return distinct ``(relation_id, from_way, via, to_way, only, problem)`` for relations tagged ``restriction``.

    ``only`` distinguishes a mandatory turn (``only_...``) from a banned one (``no_...``). ``problem`` is null if the
    router can enforce the relation. Otherwise it is the first that applies of ``unknown_rule``, ``wrong_members`` (not
    exactly a from way, a via node and a to way), ``via_not_on_from`` and ``via_not_on_to``.
    """

    def get_member_ref(member_type: str, role: str) -> Column:
        return F.get(
            F.filter(
                "members", lambda m: (m["_type"] == member_type) & (m["_role"] == role)
            ),
            0,
        )["_ref"]

    parsed = relations.filter(has_tag("restriction")).select(
        "relation_id",
        F.coalesce(first_tag("restriction"), F.lit("")).alias("rule"),
        array_length("members").alias("n_members"),
        get_member_ref("way", "from").alias("from_way"),
        get_member_ref("node", "via").alias("via"),
        get_member_ref("way", "to").alias("to_way"),
    )
    checked = parsed = materialize(parsed.distinct())
    way_refs = semi_join(
        explode_way_refs(ways).selectExpr("way_id", "id AS via", "true AS found"),
        parsed,
        "via",
    ).distinct()
    for role in ("from", "to"):
        checked = checked.join(
            way_refs.toDF(f"{role}_way", "via", f"on_{role}"),
            ["via", f"{role}_way"],
            "left",
        )
    problem = (
        F.when(~F.col("rule").rlike(r"\A(no|only)_"), "unknown_rule")
        .when(
            F.expr(
                "n_members != 3 OR from_way IS NULL OR via IS NULL OR to_way IS NULL"
            ),
            "wrong_members",
        )
        .when(F.isnull("on_from"), "via_not_on_from")
        .when(F.isnull("on_to"), "via_not_on_to")
    )
    is_mandatory = F.col("rule").startswith("only_").alias("only")
    return checked.select(
        "relation_id",
        "from_way",
        "via",
        "to_way",
        is_mandatory,
        problem.alias("problem"),
    ).distinct()


def get_valid_restrictions(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the restrictions that pass validation, as distinct ``(from_way, via, to_way, only)`` rows."""
    return (
        validate_restrictions(relations, ways)
        .filter("problem IS NULL")
        .drop("relation_id", "problem")
        .distinct()
    )


def find_restricted_routes(
    graph: Graph,
    requests: DataFrame,
    relations: DataFrame,
    ways: DataFrame,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the requests with ``status, hops, path``. A route may revisit a vertex or make a U-turn to avoid a ban."""
    restrictions = materialize(get_valid_restrictions(relations, ways))
    pairs = requests.select(*PAIR_KEYS)
    state_edges = build_state_edges(
        materialize(graph.edges.select(*PAIR_KEYS)), restrictions, ways
    )
    restricted_dst_pairs = semi_join(
        pairs, restrictions.selectExpr("via AS dst"), "dst"
    )
    targets = pairs.withColumn("block", F.lit(_ALL)).union(
        restricted_dst_pairs.withColumn("block", F.lit(_NONE))
    )
    state_pairs = targets.select(
        _state("src", F.lit(_ALL)), _state("dst", F.col("block"))
    )
    paths = Router(
        Graph(explode_endpoints(state_edges).distinct(), state_edges), max_hops
    ).search(state_pairs)

    best = paths.groupBy(
        F.col("src.id").alias("src"), F.col("dst.id").alias("dst")
    ).agg(F.min(F.struct("hops", F.col("path.id").alias("path"))).alias("best"))
    return add_route_status(requests, graph.vertices, best.select(*PAIR_KEYS, "best.*"))


def build_state_edges(
    edges: DataFrame, restrictions: DataFrame, ways: DataFrame
) -> DataFrame:
    """Build ``(src, dst)`` edges between ``(id, block)`` states, allowing exactly the paths the restrictions permit."""
    exits = _rank_exits(edges, restrictions)
    allowed = materialize(_find_allowed_exit_blocks(exits, restrictions, ways))
    blocks = _explode_levels(exits).select("via", "exit", _block_id("place"))
    outgoing = edges.select(*PAIR_KEYS, F.lit(_ALL).alias("block")).union(
        semi_join(blocks, allowed, ["via", "block"])
    )
    transitions = outgoing.join(
        allowed.toDF(*PAIR_KEYS, "next_block"), PAIR_KEYS, "left"
    )
    return transitions.select(
        _state("src", F.col("block")),
        _state("dst", F.coalesce("next_block", F.lit(_ALL))),
    )


def _rank_exits(edges: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Return ``(via, exit, rank, n_exits)`` for restricted junctions. Ranks are zero-based and ordered by exit id."""
    exits = materialize(
        semi_join(edges.selectExpr("src AS via", "dst AS exit"), restrictions, "via")
    )
    numbered = add_global_row_numbers(exits, ["via", "exit"], "number")
    junctions = numbered.groupBy("via").agg(
        F.min("number").alias("first"), F.count("*").alias("n_exits")
    )
    ranked = skew_aware_join(numbered, junctions, "via").selectExpr(
        "via", "exit", "number - first AS rank", "n_exits"
    )
    return materialize(ranked)


def _find_allowed_exit_blocks(
    exits: DataFrame, restrictions: DataFrame, ways: DataFrame
) -> DataFrame:
    """Return ``(entry, via, block)``: disjoint blocks covering the allowed exits of each restricted entry."""
    segments = symmetrize_links(
        explode_way_segments(ways).select("way_id", *PAIR_KEYS)
    ).selectExpr("way_id", "src AS via", "dst")
    segments = materialize(semi_join(segments, restrictions, "via").distinct())
    entry_restrictions = restrictions.join(
        segments.toDF("from_way", "via", "entry"), ["from_way", "via"]
    )
    rules = entry_restrictions.select(*_ENTRY_KEYS, "to_way", "only").distinct()
    entries = materialize(
        rules.groupBy(*_ENTRY_KEYS).agg(F.count_if("only").alias("n_prescribed"))
    )
    matched = materialize(
        rules.join(segments.toDF("to_way", "via", "exit"), ["to_way", "via"])
        .groupBy(*_ENTRY_KEYS, "exit")
        .agg(
            F.count_if("only").alias("n_met"), F.bool_or(~F.col("only")).alias("banned")
        )
        .join(exits, ["via", "exit"])
        .join(entries, _ENTRY_KEYS)
    )
    mandatory = matched.filter("n_met = n_prescribed AND NOT banned").select(
        *_ENTRY_KEYS, _block_id("rank", level="0")
    )

    # The sibling of each block containing a banned exit is allowed, unless it also contains a banned exit.
    bans = _explode_levels(matched.filter("n_prescribed = 0"))
    siblings = bans.filter("shiftleft(place ^ 1, level) < n_exits").select(
        *_ENTRY_KEYS, _block_id("place ^ 1")
    )
    allowed_siblings = siblings.subtract(bans.select(*_ENTRY_KEYS, _block_id("place")))
    restricted = (
        entries.filter("n_prescribed > 0")
        .select(*_ENTRY_KEYS)
        .union(matched.select(*_ENTRY_KEYS))
        .distinct()
    )
    return union_all(
        [mandatory, allowed_siblings, restricted.withColumn("block", F.lit(_NONE))]
    )


def _explode_levels(exits: DataFrame) -> DataFrame:
    """Return one row per exit and ``level``, with ``place`` as the index of its block among those of size 2^level."""
    levels = exits.withColumn(
        "level", F.expr("explode(sequence(0, length(bin(n_exits - 1)) - 1))")
    )
    return levels.withColumn("place", F.expr("shiftright(rank, level)"))


def _block_id(index_expr: str, level: str = "level") -> Column:
    """Encode a block as twice its midpoint, so disjoint blocks sort in exit order and tie-breaking is preserved."""
    return F.expr(f"shiftleft(2 * ({index_expr}) + 1, {level}) AS block")


def _state(vertex_col: str, block: Column) -> Column:
    return F.struct(
        F.col(vertex_col).alias("id"), block.cast("long").alias("block")
    ).alias(vertex_col)
