import os

import pytest

from tests.support.compare import assert_rows_equal, create_df
from tests.support.graphs import create_graph
from waymark.operators.graph import Graph
from waymark.sources import store
from waymark.sources.store import Table

SCHEMA = "value string, id long"


def test_merges_apply_in_order_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGES_PER_COMPACTION", 3)
    table = Table(spark, tmp_path, ["id"]).replace(
        create_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA)
    )
    snapshot = table.read()
    table.merge(
        create_df(spark, [(None, 1), ("d", 4)], SCHEMA),
        create_df(spark, [(2,), (9,)], "id long"),
        batch=0,
    )
    table.merge(
        create_df(spark, [("back", 2)], SCHEMA),
        create_df(spark, [(4,)], "id long"),
        batch=1,
    )
    assert_rows_equal(table.read(), [(None, 1), ("back", 2), ("c", 3)])

    table.merge(create_df(spark, [("e", 3)], SCHEMA))
    assert_rows_equal(table.read(), [(None, 1), ("back", 2), ("e", 3)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert table.last_batch() == 1
    assert_rows_equal(snapshot, [("a", 1), ("b", 2), ("c", 3)])


def test_appends_are_compacted_and_retried_batch_overwrites_first_attempt(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "APPENDS_PER_FOLD", 2)
    table = Table(spark, tmp_path)
    assert not table.exists() and table.last_batch() == -1
    for batch_id, value in (
        (0, "a"),
        (1, "first try"),
        (1, "b"),
        (2, "first try"),
        (2, "c"),
    ):
        table.append(create_df(spark, [(value, batch_id)], SCHEMA), batch_id)
    assert_rows_equal(Table(spark, tmp_path).read(), [("a", 0), ("b", 1), ("c", 2)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, ["id"]).replace(create_df(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('made-up failure'), 'x') AS value", "id"
    )
    for write in (table.merge, table.replace):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Table(spark, tmp_path / "nowhere").read()


def test_lookups_and_compaction_prune_by_key_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_RANGE", 100)
    monkeypatch.setattr(store, "MERGES_PER_COMPACTION", 2)
    rows = {key: "old" for key in (-(2**63), *range(998), 2**63 - 1)}
    table = Table(spark, tmp_path, ["id"]).replace(
        create_df(spark, zip(rows.values(), rows), SCHEMA)
    )
    initial_files = set(table.read().inputFiles())
    lookup_keys = create_df(spark, [(500,), (501,), (5000,), (None,)], "id long")
    table.merge(create_df(spark, [("new", 5000), ("new", 990)], SCHEMA))
    assert_rows_equal(
        table.matching(lookup_keys, "id"), [("old", 500), ("old", 501), ("new", 5000)]
    )
    assert (
        len(initial_files) >= 10
        and len(
            initial_files.intersection(table.matching(lookup_keys, "id").inputFiles())
        )
        == 2
    )

    table.merge(
        create_df(spark, [("new", 500)], SCHEMA), create_df(spark, [(501,)], "id long")
    )
    rows |= dict.fromkeys((500, 990, 5000), "new")
    assert_rows_equal(
        table.read(), [(value, key) for key, value in rows.items() if key != 501]
    )
    assert len(initial_files.difference(table.read().inputFiles())) == 2


def test_expire_removes_only_superseded_dirs_from_current_run(spark, tmp_path):
    (tmp_path / "data-foreign").mkdir()
    table = Table(spark, tmp_path)
    for value in "abc":
        table.replace(create_df(spark, [(value, 1)], SCHEMA))
    table.expire()
    assert_rows_equal(table.read(), [("c", 1)])
    assert (
        sum(name.startswith("data-") for name in os.listdir(tmp_path)) == 2
        and (tmp_path / "data-foreign").exists()
    )


def test_failed_graph_save_preserves_previous_vertices_and_edges(spark, tmp_path):
    create_graph(spark, {(0, 1)}).save(str(tmp_path))
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS src", "id AS dst"
    )
    with pytest.raises(Exception, match="made-up failure"):
        Graph(spark.range(5, 7), failing_df).save(str(tmp_path))
    loaded_graph = Graph.load(spark, str(tmp_path))
    assert_rows_equal(loaded_graph.vertices, [(0,), (1,)])
    assert_rows_equal(loaded_graph.edges, [(0, 1)])
