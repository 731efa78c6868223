"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and the corpus into shards, both of bounded size. Each (block, shard) pair is
a tile, processed with a matrix product and a partial selection. The per-tile top-k lists are then merged by tree
aggregation, so no task handles more than a few lists per query, and nothing is broadcast or collected.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from waymark.plans.layout import repartition_by_keys, get_shuffle_partitions
from waymark.plans.workspace import materialize_with_metric

# Number of vector components per side of a tile, and number of scores that a task holds in memory at a time.
TILE_VALUES = 1 << 22
_SCORES_PER_BATCH = 1 << 20
_LONG_MAX = 2**63 - 1


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``. Non-finite components become null, so searches skip the vector."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    tile_values: int = TILE_VALUES,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``(query_id, rank, <id_col>, score)``.

    Ids are integers, ranks start at 1 and ties go to the smaller id. If both tables hold integer vectors, scores are
    exact longs, clamped to the long range; otherwise they are doubles. Rows with a null id, a null vector, or a null
    or non-finite component are skipped. Shorter vectors are zero-padded. Duplicate ids are deduplicated by keeping
    the lexicographically greatest vector. The result is empty if either table is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "long" if is_integral else "double"
    size_metric = F.struct(
        F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")
    )
    queries, query_stats = materialize_with_metric(
        _get_valid_vectors(queries, id_col, vector_col, element_type), size_metric
    )
    corpus, corpus_stats = materialize_with_metric(
        _get_valid_vectors(corpus, id_col, vector_col, element_type), size_metric
    )

    width = max(query_stats.width or 1, corpus_stats.width or 1)
    rows_per_side = max(1, tile_values // width)
    n_blocks = max(1, ceil(query_stats.rows / rows_per_side))
    n_shards = max(
        ceil(corpus_stats.rows / rows_per_side),
        ceil(get_shuffle_partitions(corpus.sparkSession) / n_blocks),
    )
    top_k_lists = (
        _group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(_group_by_tile(corpus, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            partial(_search_tile, k=k, width=width, skip_own_id=skip_own_id),
            f"query_id long, shard long, best array<struct<cost {element_type}, id long>>",
        )
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        top_k_lists = top_k_lists.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged_top_k)
        n_shards = ceil(n_shards / fan_in)
    return top_k_lists.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias(id_col),
        (-F.col("hit.cost")).alias("score"),
    )


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))


def _get_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    vectors = vectors.filter(F.col("id").isNotNull() & F.forall("vector", _is_finite))
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _group_by_tile(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
):
    """Group rows by tile, hashing each row to one ``bucket_col`` value and replicating it across ``replica_col``."""
    bucketed = df.withColumn(bucket_col, F.pmod(F.xxhash64("id"), F.lit(n_buckets)))
    replicated = bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    )
    return repartition_by_keys(replicated, "block", "shard").groupBy("block", "shard")


def _search_tile(
    tile: tuple,
    block: pa.Table,
    shard: pa.Table,
    *,
    k: int,
    width: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return a row per query with its top ``k`` in the shard as ``(cost, id)``. Cost is -score, to sort ascending."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    corpus_ids = shard["id"].to_numpy()
    query_matrix = _to_matrix(block["vector"], width)
    corpus_matrix = _to_matrix(shard["vector"], width)
    score_type = corpus_matrix.dtype
    sentinel_score = -np.inf if score_type.kind == "f" else -_LONG_MAX - 1
    # Doubles are much faster, and exact for integers as long as no sum can exceed 2^53.
    compute_type = (
        object
        if score_type.kind == "i"
        and _max_abs(query_matrix) * _max_abs(corpus_matrix) * width >= 2**53
        else float
    )
    query_matrix = query_matrix.astype(compute_type)
    corpus_matrix = corpus_matrix.astype(compute_type)

    counts = np.zeros(len(block), np.int32)
    costs = [np.empty(0, score_type)]
    hit_ids = [corpus_ids[:0]]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(corpus_ids)))
    for start in range(0, len(block) if len(corpus_ids) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        scores = query_matrix[batch_slice] @ corpus_matrix.T
        scores = (
            scores.clip(-_LONG_MAX, _LONG_MAX) if compute_type is object else scores
        ).astype(score_type)
        if skip_own_id:
            scores[query_ids[batch_slice, None] == corpus_ids] = sentinel_score
        hit_mask = _top_k_mask(scores, min(k, len(corpus_ids))) & (
            scores != sentinel_score
        )
        counts[batch_slice] = hit_mask.sum(axis=1)
        costs.append(-scores[hit_mask])
        hit_ids.append(corpus_ids[np.nonzero(hit_mask)[1]])
    hits = pa.StructArray.from_arrays(
        [np.concatenate(costs), np.concatenate(hit_ids)], ["cost", "id"]
    )
    top_k_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), hits
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": np.full(len(block), tile[1].as_py()),
            "best": top_k_lists,
        }
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores, without sorting. Ties go to the lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
