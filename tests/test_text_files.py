import os

import pytest
from waymark.cli import main
from waymark.sources.files import SharedPath

LINES = [
    (number, f"line {number * 7919 % 1000} é" if number % 9 else "")
    for number in range(3000)
]


@pytest.fixture
def many_parts(spark):
    """Return an isolated session that splits even small data into many part files and input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "150")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_publish_parts_on_file_system_with_native_concat(spark, tmp_path):
    for name, content in (("b", "first\n"), ("empty", ""), ("a", "second\n")):
        (tmp_path / name).write_text(content)
    target = SharedPath(spark, tmp_path / "joined.txt")
    target._fs = target._raw_fs
    assert target._fs.hasPathCapability(target._path, "fs.capability.paths.concat")

    target.publish_parts(SharedPath(spark, tmp_path), ["b", "empty", "a"])
    assert (tmp_path / "joined.txt").read_text() == "first\nsecond\n"


def test_lines_are_counted_once_per_literal_search_term(spark, tmp_path, capsys):
    (tmp_path / "text.txt").write_text("aa b\nA\na.c\n\naa b\n")
    main(["count-lines", str(tmp_path), "a", ".", "z"], spark)
    assert capsys.readouterr().out == "a\t3\n.\t1\nz\t0\n"
