"""Ingest map XML into node and way tables, quarantining malformed elements."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.arrays import array_length
from waymark.plans.layout import get_shuffle_partitions, union_all
from waymark.plans.workspace import materialize, materialize_with_count
from waymark.sources.osm import scan_nodes, scan_ways, sound
from waymark.sources.store import Table
from waymark.sources.xml import ORIGIN, XmlFiles

_COUNTS = ("n_nodes", "n_ways", "n_refs", "n_damaged")

# Aggregating this many malformed elements per task takes only a few megabytes. Affects the plan, not the result.
FEW_DAMAGED = 1 << 14


class MalformedMapError(ValueError):
    """Raised when a strict load encounters a malformed element."""


@dataclass(frozen=True)
class IngestedMap:
    """Output tables of :func:`ingest_map`. ``files`` is the manifest of ingested files and their counts."""

    nodes: Table
    ways: Table
    quarantine: Table
    files: Table

    @staticmethod
    def at(spark: SparkSession, path: str) -> "IngestedMap":
        return IngestedMap(
            *[
                Table(spark, f"{path}/{name}")
                for name in ("nodes", "ways", "quarantine", "files")
            ]
        )


def ingest_map(
    spark: SparkSession, map_path: str, tables_path: str, strict: bool = False
) -> IngestedMap:
    """Incrementally ingest the new files under ``map_path``. Files are identified by path.

    With ``strict``, a malformed element raises :class:`MalformedMapError` and nothing is written. The file manifest
    is written last, so an interrupted load reruns under the same batch id without duplicating rows.
    """
    tables = IngestedMap.at(spark, tables_path)
    manifest = tables.files.read() if tables.files.exists() else None

    def filter_new_files(df: DataFrame) -> DataFrame:
        return (
            df
            if manifest is None
            else df.join(manifest, "source_file", "left_anti").select(df.columns)
        )

    source = XmlFiles(spark, map_path)
    is_malformed = F.col("damage").isNotNull()
    nodes, n_bad_nodes = materialize_with_count(
        filter_new_files(scan_nodes(spark, source)), is_malformed
    )
    ways, n_bad_ways = materialize_with_count(
        filter_new_files(scan_ways(spark, source)), is_malformed
    )
    counts = _build_element_counts(nodes, "node", F.lit(0)).union(
        _build_element_counts(ways, "way", array_length("nd"))
    )
    if 0 < n_bad_nodes + n_bad_ways <= FEW_DAMAGED * get_shuffle_partitions(spark):
        # Compute the quarantine and the counts in one pass: valid elements are aggregated by file, while
        # malformed elements keep their own rows.
        counts = materialize(_sum_counts(counts, "kind", "damage", *ORIGIN))
    quarantine = counts.filter(is_malformed).select("kind", "damage", *ORIGIN)
    if strict and n_bad_nodes + n_bad_ways:
        example = quarantine.first()
        raise MalformedMapError(
            f"{n_bad_nodes + n_bad_ways} damaged elements, "
            f"such as the {example.kind} {example.damage} in {example.source_file}"
        )

    batch_id = tables.files.last_batch() + 1
    tables.nodes.append(sound(nodes), batch_id)
    tables.ways.append(sound(ways), batch_id)
    tables.quarantine.append(quarantine, batch_id)
    new_files = filter_new_files(source.listing.select("source_file"))
    tables.files.append(_counts(new_files, counts), batch_id)
    return tables


def _build_element_counts(elements: DataFrame, kind: str, n_refs: Column) -> DataFrame:
    """Return per-element counts to sum by file. ``kind`` and ``element_no`` are set only for malformed elements."""
    is_valid = F.col("damage").isNull()
    return elements.select(
        F.when(~is_valid, kind).alias("kind"),
        "damage",
        "source_file",
        F.when(~is_valid, F.col("element_no")).alias("element_no"),
        (is_valid & F.lit(kind == "node")).cast("int").alias("n_nodes"),
        (is_valid & F.lit(kind == "way")).cast("int").alias("n_ways"),
        F.when(is_valid, n_refs).alias("n_refs"),
        (~is_valid).cast("int").alias("n_damaged"),
    )


def _counts(files: DataFrame, element_counts: DataFrame) -> DataFrame:
    return _sum_counts(union_all([files, element_counts]).fillna(0), "source_file")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNTS])
