"""Tests for validating maps that need more shuffle partitions than the session default."""

import re

from tests.support.compare import assert_rows_equal, create_df
from waymark.operators.quality import find_rule_violations


def test_hash_partition_count_scales_with_map_size(spark, monkeypatch, capsys):
    monkeypatch.setattr("waymark.plans.layout.KEYS_PER_TASK", 10)
    nodes = create_df(
        spark,
        [*((n, 1.0, 2.0) for n in range(129)), (7, None, 2.0)],
        "id long, lat double, lon double",
    )
    ways = create_df(
        spark,
        [(1, [1, 1], []), (1, [2, 500], [])],
        "way_id long, refs array<long>, tag_keys array<string>",
    )
    violations = find_rule_violations(nodes, ways)

    violations.explain()
    assert re.search(r"hashpartitioning\(id#\d+L, 13\)", capsys.readouterr().out)
    node_violations = [
        (f"node_{rule}", 7) for rule in ("repeated", "conflict", "no_position")
    ]
    assert_rows_equal(
        violations,
        node_violations
        + [(f"way_{rule}", 1) for rule in ("repeated", "self_loop", "missing_node")],
    )
