"""Helpers for reading feeds as streams and running streaming jobs over them.

A job is a function that takes streams and an output directory and returns a :class:`DataStreamWriter`. Its
checkpoint is stored in that directory, so a restarted job resumes where it left off.

No job sets a watermark, so late data is never dropped. State is stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waymark.plans.layout import SHUFFLE_PARTITIONS, get_shuffle_partitions
from waymark.plans.workspace import materialize, new_scratch_path, scratch_scope
from waymark.sources.dataset import SCHEMAS, Dataset
from waymark.sources.store import Table

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every state store preallocates 4 MB of disk regardless of size. A join has four stores per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_feed(
    spark: SparkSession, path: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the named feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


def build_foreach_batch_writer(
    stream: DataFrame,
    path: str,
    batch_handler: Callable[[DataFrame, int], None],
    *tables: Table,
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its id to ``batch_handler``, which must be idempotent.

    The batch is materialized first, so stateful operators run only once however often it is read, and adaptive query
    execution, which stateful streams disable, applies to downstream joins. Data that a batch supersedes in ``tables``
    is expired at the start of the next batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in filter(Table.exists, tables):
            table.expire()
        with scratch_scope(spark):
            batch_handler(materialize(batch_df, spark), batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/checkpoint")
        .foreachBatch(process_batch)
    )


def start(spark: SparkSession, writer: DataStreamWriter, **trigger) -> StreamingQuery:
    """Start a job with the given trigger, such as ``processingTime="1 minute"``."""
    with _with_default_conf(
        spark,
        _STATE_DEFAULTS | {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))},
    ):
        return writer.trigger(**trigger).start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start or resume a job, process all available data, and stop."""
    start(spark, writer, availableNow=True).awaitTermination()


def replay_feed(dataset: Dataset, feed: str, n_slices: int = 3) -> Iterator[DataFrame]:
    """Replay a recorded feed into a new directory in arrival order, yielding its stream after each slice is written.

    A feed's first column is its arrival sequence number.
    """
    history = dataset.table(feed)
    landing_path = new_scratch_path(dataset.spark, feed)
    arrival_seq = F.col(history.columns[0])
    boundaries = history.agg(
        F.percentile_approx(arrival_seq, [i / n_slices for i in range(1, n_slices + 1)])
    ).first()[0]
    slice_index = sum(
        ((arrival_seq > boundary).cast("int") for boundary in (boundaries or [])[:-1]),
        F.lit(0),
    )
    for i in range(n_slices):
        history.filter(slice_index == i).write.mode("append").parquet(landing_path)
        yield read_feed(dataset.spark, landing_path, feed)


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
