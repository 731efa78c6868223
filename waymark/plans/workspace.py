"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing Parquet. A materialized table survives executor loss
and gives Spark accurate size statistics, so a join side is broadcast only when it is known to be small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymark.sources.files import SharedPath

# Parquet options for ID tables: cardinality is too high for dictionary encoding, but IDs share most of their bytes.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = str(
            SharedPath(spark, checkpoint_dir).application_folder("waymark")
        )
    return f"{_scope_folder.get() or _application_folders[cache_key]}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit, keeping storage bounded for long-running jobs."""
    with SharedPath(spark, new_scratch_path(spark, "scope")).temporary_sibling(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(str(scope_dir))
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it on exit."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def write_table(
    df: DataFrame, path: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back, using ``spark`` if given or else its own session.

    The write's shuffle files are deleted immediately instead of at the next garbage collection.
    """
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.options(**options).parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def append_files(
    df: DataFrame, path: str, file_format: str, partition_by: list[str], **options: str
) -> None:
    """Append ``df`` to a partitioned directory. As in :func:`write_table`, shuffle files are deleted immediately."""
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.partitionBy(*partition_by).mode("append").format(file_format).options(
            **options
        ).save(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given or else its own session."""
    path = new_scratch_path(spark or df.sparkSession, "table")
    has_string_or_binary = any(
        type_name in dtype
        for _, dtype in df.dtypes
        for type_name in ("string", "binary")
    )
    materialized_df = write_table(
        df, path, spark, **({} if has_string_or_binary else COMPACT_PARQUET_OPTIONS)
    )
    _table_folders[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame | None) -> None:
    """Delete the given :func:`materialize` results, which must no longer be in use. Other inputs are ignored."""
    for df in dfs:
        if df is not None and (path := _table_folders.pop(df, None)):
            SharedPath(df.sparkSession, path).remove_own()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and an aggregate metric observed during the same write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count, counting only rows matching ``condition`` if given."""
    return materialize_with_metric(
        df, F.count("*" if condition is None else F.when(condition, 1))
    )
