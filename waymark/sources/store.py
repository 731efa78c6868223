"""Outputs with atomic, manifest-based commits.

Each write goes to a new subfolder, and a small manifest is then swapped to point to it. Readers see the state
before or after a write, never a partial write, and an interrupted job leaves the previous state readable.
Unreferenced subfolders are retained unless the run that wrote them calls :meth:`Table.expire`.
Each output supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from waymark.plans.joins import semi_join
from waymark.plans.layout import union_all
from waymark.plans.sequences import get_latest_per_key
from waymark.sources.files import SharedPath

MANIFEST = "_current.json"

# A table with more rows than this is range-partitioned by its first key, if that key is an integer.
ROWS_PER_RANGE = 1 << 20

# Compact the affected partitions after this many merges to keep reads cheap.
MERGES_PER_COMPACTION = 16

# Compact this many appended batches into one part, also to keep reads cheap.
APPENDS_PER_FOLD = 64

# Subfolders written by this process, keyed by table path.
_written: defaultdict[str, set[str]] = defaultdict(set)


def _read_manifest(spark: SparkSession, path: str) -> dict:
    manifest = SharedPath(spark, f"{path}/{MANIFEST}")
    if not manifest.is_file():
        raise FileNotFoundError(f"nothing is published at {path}")
    return json.loads(manifest.read_bytes())


def _write_manifest(spark: SparkSession, path: str, content: dict) -> None:
    SharedPath(spark, f"{path}/{MANIFEST}").publish_bytes(json.dumps(content).encode())


def _new_data_folder_name() -> str:
    return f"data-{uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new folder to write into. It replaces the output at ``path`` if the block succeeds."""
    name = _new_data_folder_name()
    yield f"{path}/{name}"
    _write_manifest(spark, path, {"folder": name})


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the folder written by the last successful :func:`publishing` block."""
    return f"{path}/{_read_manifest(spark, path)['folder']}"


class Table:
    """A Parquet table that supports overwrite, append, and merge on its non-null ``keys``.

    Appends and merges write only the new or changed rows. They can record a batch number, which lets a restarted
    job identify the batches it has already committed.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)

    def exists(self) -> bool:
        return SharedPath(self.spark, f"{self.path}/{MANIFEST}").is_file()

    def last_batch(self) -> int:
        """Return the last committed batch number, or -1 if there is none."""
        return self._state()["batch"] if self.exists() else -1

    def has_ranges(self) -> bool:
        """Return whether the table is range-partitioned, which only applies to large tables."""
        return bool(self._state().get("ranges"))

    def n_parts(self) -> int:
        """Return the number of range partitions or appended batches that make up the table."""
        return len(self._state()["parts"])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self._state()
        return self._rows(state, state["parts"])

    def matching(self, lookup_df: DataFrame, keys: str | list[str]) -> DataFrame:
        """Semi-join with ``lookup_df`` using partition pruning. ``keys`` must include the table's first key."""
        state = self._state()
        return semi_join(
            self._rows(state, self._touched(state, lookup_df)), lookup_df, keys
        )

    def replace(self, df: DataFrame, batch: int = -1) -> "Table":
        """Overwrite the table with ``df``."""
        return self._commit(self._laid_out(df) | {"batch": batch})

    def append(self, df: DataFrame, batch: int) -> "Table":
        """Append a batch of rows. Retrying the last batch overwrites the previous attempt."""
        state = self._state() if self.exists() else self._empty_state(df)
        parts = state["parts"] | {str(batch): self._write(df)}
        prior_batches = [name for name in parts if name.isdigit() and int(name) < batch]
        if len(prior_batches) >= APPENDS_PER_FOLD:
            compacted = self._scan(
                [parts.pop(name) for name in prior_batches],
                StructType.fromJson(state["schema"]),
            )
            parts[f"before-{batch}"] = self._write(compacted)
        return self._commit(state | {"parts": parts, "batch": batch})

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, batch: int = -1
    ) -> "Table":
        """Upsert full rows and delete others by key. Each key must appear at most once across both inputs."""
        state = self._state()
        batch = max(batch, state["batch"])
        changes = [upserts.withColumn("_removed", F.lit(False))]
        if deletes is not None:
            changes.append(deletes.select(*self.keys, F.lit(True).alias("_removed")))
        name = self._write(
            union_all(changes).withColumn("_merge", F.lit(len(state["merges"])))
        )
        merges = [*state["merges"], name]
        state |= {"merges": merges, "batch": batch}
        return self._commit(
            self._compacted(state) if len(merges) >= MERGES_PER_COMPACTION else state
        )

    def expire(self) -> None:
        """Delete unreferenced subfolders written by this process. This invalidates DataFrames from older snapshots."""
        state = self._state()
        referenced = {
            name.partition("/")[0]
            for name in (*state["parts"].values(), *state["merges"])
        }
        for name in _written[self.path] - referenced:
            SharedPath(self.spark, f"{self.path}/{name}").remove_own()
        _written[self.path] &= referenced

    def _rows(self, state: dict, parts: dict[str, str]) -> DataFrame:
        """Read the given parts and apply all pending merges (merge-on-read)."""
        base_df = self._scan(parts.values(), StructType.fromJson(state["schema"]))
        if not state["merges"]:
            return base_df
        changes = self._changes(state)
        latest_changes = (
            get_latest_per_key(changes, self.keys, "_merge")
            if len(state["merges"]) > 1
            else changes
        )
        unchanged = base_df.join(changes, self.keys, "left_anti").select(
            base_df.columns
        )
        return unchanged.union(
            latest_changes.filter(~F.col("_removed")).select(base_df.columns)
        )

    def _changes(self, state: dict) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add("_removed", "boolean")
            .add("_merge", "integer")
        )
        return self._scan(state["merges"], schema)

    def _touched(self, state: dict, lookup_df: DataFrame) -> dict[str, str]:
        """Return the parts that may contain the keys in ``lookup_df``. Only range ids are collected to the driver."""
        if not state.get("ranges"):
            return state["parts"]
        names = {
            f"_range={range_id}"
            for range_id, in lookup_df.select(self._range(state["ranges"]))
            .distinct()
            .collect()
        }
        return {
            name: folder for name, folder in state["parts"].items() if name in names
        }

    def _compacted(self, state: dict) -> dict:
        affected_parts = self._touched(state, self._changes(state))
        df = self._rows(state, affected_parts)
        if not state.get("ranges"):
            return self._laid_out(df) | {"batch": state["batch"]}
        unchanged_parts = {
            name: folder
            for name, folder in state["parts"].items()
            if name not in affected_parts
        }
        return state | {
            "parts": unchanged_parts | self._write_ranges(df, state["ranges"]),
            "merges": [],
        }

    def _laid_out(self, df: DataFrame) -> dict:
        state = self._empty_state(df)
        name = self._write(df)
        staged_df = self._scan([name], df.schema)
        key_type = self.keys and df.schema[self.keys[0]].dataType
        n_ranges = (
            ceil(staged_df.count() / ROWS_PER_RANGE)
            if isinstance(key_type, IntegralType)
            else 1
        )
        if n_ranges <= 1:
            return state | {"parts": {"base": name}}
        # Outlier keys go to the underflow and overflow buckets instead of widening every range.
        low, high = staged_df.approxQuantile(
            self.keys[0], [0.5 / n_ranges, 1 - 0.5 / n_ranges], 0.1 / n_ranges
        )
        ranges = [low, max(high, low + abs(low) * 1e-9 + 1), n_ranges]
        parts = self._write_ranges(staged_df, ranges)
        SharedPath(self.spark, f"{self.path}/{name}").remove_own()
        return state | {"parts": parts, "ranges": ranges}

    def _range(self, ranges: list) -> Column:
        return F.width_bucket(
            F.col(self.keys[0]).cast("double"), *map(F.lit, ranges)
        ).alias("_range")

    def _write_ranges(self, df: DataFrame, ranges: list) -> dict[str, str]:
        name = self._write(
            df.select("*", self._range(ranges)).hint("rebalance", "_range"), "_range"
        )
        folders = SharedPath(self.spark, f"{self.path}/{name}").names()
        return {
            folder: f"{name}/{folder}"
            for folder in folders
            if folder.startswith("_range=")
        }

    @staticmethod
    def _empty_state(df: DataFrame) -> dict:
        return {"schema": df.schema.jsonValue(), "parts": {}, "merges": [], "batch": -1}

    def _state(self) -> dict:
        return _read_manifest(self.spark, self.path)

    def _commit(self, state: dict) -> "Table":
        _write_manifest(self.spark, self.path, state)
        return self

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        name = _new_data_folder_name()
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        _written[self.path].add(name)
        return name

    def _scan(self, folders, schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )
