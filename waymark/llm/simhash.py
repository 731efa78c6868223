"""Group near-duplicate documents by searching their SimHash fingerprints in sharded BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints with a small Hamming distance agree on most blocks of
bits (Manku, Jain and Das Sarma, 2007), so each is indexed in one bucket per combination of blocks and only probes the
trees of those buckets. Buckets are hashed into shards, and an oversized shard is split into parts that all probe each
other. Each task reduces its matches to a spanning forest, which avoids emitting every pair in a dense group.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waymark.llm.bk_forest import Forest
from waymark.llm.rows import wrap_rows, document_key, unwrap_rows
from waymark.llm.sharing import configure_arrow_batch_size
from waymark.network.components import find_component_roots
from waymark.network.kernels import label_connected_components
from waymark.plans.layout import repartition_by_keys, get_shuffle_partitions
from waymark.plans.workspace import materialize, materialize_with_count

# A shard with more nodes than this is split into parts.
SHARD_NODES = 1 << 12

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
# Using more blocks gives smaller buckets, but more buckets per fingerprint.
_BUCKET_TARGET, _MOST_BUCKETS_EACH = 256, 128


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words joined by a space,
    and every occurrence counts. A shorter text forms a single shingle. A null text or one without words returns zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprint(raw_text: bytes) -> np.ndarray:
        words = raw_text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes))

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [compute_fingerprint(raw_text.as_py() or b"") for raw_text in texts],
                np.uint8,
            )
            .ravel()
            .view(np.int64)
        )

    return simhash_udf(text.cast("binary"))


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(<id_col>, fingerprint, component_id)`` per row, labeling each connected component by its smallest id.

    Documents are linked if their :func:`simhash` values differ in at most ``max_bits`` bits. Null and empty texts have
    fingerprint zero and are linked as usual. Duplicate rows are kept. A component's id is null only if all its ids are.
    """
    members = _assign_components(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")),
        shingle_words,
        max_bits,
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        F.col("doc").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first row by id (nulls first) of each :func:`simhash_groups` group, with all its columns.

    Full rows are joined only to keys that have rows to drop, and aggregated only if a group's first key is duplicated.
    """
    key = document_key(id_col, text_col)
    is_first = F.col("leads")
    members = _assign_components(
        docs.select(key.alias("doc"), F.col(text_col).alias("text")),
        shingle_words,
        max_bits,
    )
    groups = (
        members.groupBy("root")
        .agg(F.min("doc").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    by_key = members.join(materialize(groups), "root").groupBy(
        "doc", (F.col("doc") == F.col("first")).alias("leads")
    )
    duplicate_keys, n_duplicate_first_keys = materialize_with_count(
        by_key.count().filter("NOT leads OR count > 1").drop("count"), is_first
    )
    wrapped = wrap_rows(docs, doc=key)
    deduplicated = wrapped.join(duplicate_keys, "doc", "left_anti")
    if n_duplicate_first_keys:
        deduplicated = deduplicated.unionByName(
            wrapped.join(
                duplicate_keys.filter(is_first), "doc", "left_semi"
            ).dropDuplicates(["doc"])
        )
    return unwrap_rows(deduplicated)


def find_spanning_links(
    fingerprints: DataFrame, max_bits: int, shard_nodes: int = SHARD_NODES
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connectivity as all ``fingerprint`` pairs within ``max_bits``.

    The trees are materialized so that Spark knows their size. Below the broadcast threshold, it broadcasts them to
    the probe side. Above it, each shard's trees are shuffled only to the tasks that probe that shard.
    """
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must be from 0 to 63")
    distinct_fingerprints, n_distinct = materialize_with_count(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    trees = materialize(
        _build_shard_trees(distinct_fingerprints, n_distinct, max_bits, shard_nodes)
    )
    probes = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0).cast("long"), "part")).alias("part"),
        F.col("part").alias("probe_part"),
        F.col("buckets").alias("probe_buckets"),
        F.col("fingerprints").alias("probes"),
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                *forest_arrays, buckets, probe_values = (
                    column[row_idx].values.to_numpy() for column in batch.columns
                )
                yield _link_matches(
                    Forest(*forest_arrays), buckets, probe_values, max_bits
                )

    tiles = repartition_by_keys(
        probes.join(trees, ["shard", "part"]), "shard", "part", "probe_part"
    )
    return (
        tiles.select(*Forest._fields, "probe_buckets", "probes")
        .mapInArrow(search_tiles, "src long, dst long")
        .distinct()
    )


def build_block_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Build signed 64-bit masks such that any two fingerprints within ``max_bits`` are equal under at least one."""
    n_blocks = max_bits + 1
    while n_blocks < 64 and comb(n_blocks + 1, max_bits) <= _MOST_BUCKETS_EACH:
        if n_fingerprints <= _BUCKET_TARGET << (64 * (n_blocks - max_bits) // n_blocks):
            break
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_bits))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _assign_components(
    texts: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return ``(doc, fingerprint, root)``, where documents in the same connected component share a root."""
    configure_arrow_batch_size(texts.sparkSession)
    fingerprints = materialize(
        texts.select("doc", simhash(F.col("text"), shingle_words).alias("fingerprint"))
    )
    roots = find_component_roots(
        materialize(find_spanning_links(fingerprints, max_bits))
    )
    with_roots = fingerprints.join(
        materialize(roots.toDF("fingerprint", "root")), "fingerprint", "left"
    )
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _build_shard_trees(
    distinct_fingerprints: DataFrame, n_distinct: int, max_bits: int, shard_nodes: int
) -> DataFrame:
    """Build a :class:`Forest` per ``(shard, part)`` and return each as one row of arrays."""
    masks = build_block_masks(n_distinct, max_bits)
    n_shards = max(
        ceil(2 * n_distinct * len(masks) / shard_nodes),
        get_shuffle_partitions(distinct_fingerprints.sparkSession),
    )
    nodes = (
        distinct_fingerprints.withColumn(
            "mask", F.explode(F.lit(masks).cast("array<long>"))
        )
        .select(
            "fingerprint",
            F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
                "bucket"
            ),
        )
        .withColumn("shard", F.pmod("bucket", F.lit(n_shards)))
    )
    oversized_shards = (
        nodes.groupBy("shard")
        .agg(F.ceil(F.count("*") / shard_nodes).alias("n_parts"))
        .filter("n_parts > 1")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_parts", F.lit(1)))
    salted_nodes = nodes.join(materialize(oversized_shards), "shard", "left").select(
        *nodes.columns, part.alias("part")
    )

    def build_forest(group: pa.Table) -> pa.Table:
        forest = Forest.grow(
            group["bucket"].to_numpy(), group["fingerprint"].to_numpy()
        )
        arrays = {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in forest._asdict().items()
        }
        return pa.table(
            {"shard": group["shard"][:1], "part": group["part"][:1], **arrays}
        )

    schema = ", ".join(
        ["shard long", "part long", *(f"{name} array<long>" for name in Forest._fields)]
    )
    return (
        repartition_by_keys(salted_nodes, "shard", "part")
        .groupBy("shard", "part")
        .applyInArrow(build_forest, schema)
    )


def _link_matches(
    forest: Forest, buckets: np.ndarray, probes: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    """Link each matched fingerprint to the root of its connected component."""
    fingerprints, indices = np.unique(
        np.concatenate([probes, forest.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for probe_idx, node_idx in forest.within(buckets, probes, max_bits):
        src = roots[indices[probe_idx]]
        dst = roots[indices[len(probes) + node_idx]]
        roots = label_connected_components(
            src[src != dst], dst[src != dst], len(fingerprints)
        )[roots]
    non_root_mask = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"src": fingerprints[non_root_mask], "dst": fingerprints[roots[non_root_mask]]}
    )
