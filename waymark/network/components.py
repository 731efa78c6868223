"""Connected components by iterative graph contraction.

Links are sorted into blocks of bounded size, and each block is contracted to one root per local component.
Vertices shared between blocks link their roots, producing a much smaller graph for the next iteration.
Roots are chosen by hash, so the graph shrinks geometrically regardless of its vertex ids and diameter.
"""

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.tags import first_tag
from waymark.network import kernels
from waymark.operators.ways import explode_way_refs
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import get_shuffle_partitions
from waymark.plans.workspace import materialize, materialize_with_count

# Maximum number of links a task holds in memory at once.
BLOCK_LINKS = 1 << 18

# Multiplying by an odd constant hashes 64-bit ids without collisions.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_component_roots(links: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Return ``(id, root)`` for each vertex in the ``(src, dst)`` links; ``root`` is its component's representative.

    The links are read twice, so pass a materialized DataFrame.
    """
    n_partitions = get_shuffle_partitions(links.sparkSession)
    levels, n_blocks = [], inf
    while n_blocks:
        block_roots = materialize(
            _contract_blocks(
                links, min(n_partitions, n_blocks), block_links, len(levels)
            )
        )
        if n_blocks == 1:
            levels.append(block_roots)
            break
        vertex_window = Window.partitionBy("id").orderBy("root")
        min_root_cols = {
            "least": F.first("root").over(vertex_window),
            "chosen": F.row_number().over(vertex_window) == 1,
        }
        block_roots = materialize(block_roots.withColumns(min_root_cols))
        levels.append(block_roots.filter("chosen").select("id", "root"))
        root_links = block_roots.filter("root != least").selectExpr(
            "root AS src", "least AS dst"
        )
        links, n_links = materialize_with_count(root_links.distinct())
        n_blocks = ceil(n_links / block_links)

    roots = levels.pop()
    for lower_roots in reversed(levels):
        roots = materialize(compose_roots(lower_roots, roots))
    return roots


def compose_roots(lower_roots: DataFrame, upper_roots: DataFrame) -> DataFrame:
    """Compose two ``(id, root)`` mappings, replacing each lower root with its upper root if it has one."""
    joined = lower_roots.join(upper_roots.toDF("root", "upper"), "root", "left")
    return joined.select("id", F.coalesce("upper", "root").alias("root"))


def _contract_blocks(
    links: DataFrame, n_partitions: int, block_links: int, level: int
) -> DataFrame:
    multiplier = np.uint64(pow(_HASH_MULTIPLIER, level + 1, 2**64))

    def find_block_roots(block: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([block["low"].to_numpy(), block["high"].to_numpy()])
        _, first_indices, vertex_indices = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        ids = endpoints[first_indices]
        roots = ids[
            kernels.label_connected_components(*np.split(vertex_indices, 2), len(ids))
        ]
        return pa.record_batch({"id": ids, "root": roots}).sort_by("id")

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while len(buffer) >= block_links:
                yield find_block_roots(buffer[:block_links])
                buffer = buffer[block_links:]
        if buffer:
            yield find_block_roots(buffer)

    canonical_links = links.select(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    )
    blocks = canonical_links.repartitionByRange(
        n_partitions, "low", "high"
    ).sortWithinPartitions("low")
    return blocks.mapInArrow(contract_partition, "id long, root long")


def label_components(roots: DataFrame) -> DataFrame:
    """Convert ``(id, root)`` to ``(id, component, n_vertices)``, labelling each component with its minimum id."""
    component_stats = roots.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("n_vertices")
    )
    return roots.join(materialize(component_stats), "root").drop("root")


def connected_components(links: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Return ``(id, component, n_vertices)`` for each vertex, treating the links as undirected."""
    return label_components(find_component_roots(materialize(links), block_links))


def assemble_streets(roads: DataFrame) -> DataFrame:
    """Group connected roads with the same name into streets, returning ``(way_id, name, street_id, n_ways)``.

    Roads that share a node are linked to the one with the lowest ``way_id`` rather than pairwise.
    """
    named_roads = materialize(
        roads.select("way_id", first_tag("name").alias("name"), "refs").filter(
            "name != ''"
        )
    )
    way_nodes = explode_way_refs(named_roads)
    way_id_ranges = way_nodes.groupBy("name", "id").agg(
        F.min("way_id").alias("dst"), F.max("way_id").alias("last")
    )
    adjacent_ways = skew_aware_join(
        way_nodes, way_id_ranges.filter("dst < last"), ["id", "name"]
    ).filter("way_id != dst")
    roots = find_component_roots(
        materialize(adjacent_ways.select(F.col("way_id").alias("src"), "dst"))
    )
    roads_with_roots = named_roads.withColumnRenamed("way_id", "id").join(
        roots, "id", "left"
    )
    streets = label_components(
        materialize(
            roads_with_roots.select(
                "id", "name", F.coalesce("root", "id").alias("root")
            )
        )
    )
    return streets.toDF("way_id", "name", "street_id", "n_ways")
