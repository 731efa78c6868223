import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, create_df
from waymark.llm import queries
from waymark.llm.top_k import quantize, top_k_search

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in corpus_rows
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("scale", [1, 2**28 + 1])
def test_matches_brute_force_with_small_tiles_ties_and_skew(spark, scale):
    rng = random.Random(scale)
    rows = [
        (i, [scale * (2 if i % 3 == 0 else rng.randint(-2, 2)) for _ in range(3)])
        for i in range(-40, 80)
    ]
    vectors = create_df(spark, rows, INTEGER_VECTORS_SCHEMA)
    result = top_k_search(
        vectors.filter("vec_id % 4 = 0"), vectors, k=5, tile_values=30, fan_in=3
    )
    assert_rows_equal(result, brute_force_top_k(rows[::4], rows, 5))


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [nan, 1.0]),
        (4, [-inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(5, [0.5]), (5, [0.5]), (6, []), (7, [3e38, 0.0])]
    vectors = create_df(
        spark,
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<float>, score string",
    )
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), 256))
    result = top_k_search(vectors.filter("vec_id < 5"), vectors, k=5)
    assert_rows_equal(
        result, [(0, 1, 7, 2**63 - 1), (0, 2, 5, 256 * 128), (0, 3, 6, 0)]
    )


def test_float_vectors_produce_double_scores(spark):
    vectors = create_df(
        spark,
        [(1, [0.5, 1.0]), (2, [2.0, 0.25])],
        "vec_id long, embedding array<float>",
    )
    assert_rows_equal(
        top_k_search(vectors, vectors, k=1, skip_own_id=False),
        [(1, 1, 1, 1.25), (2, 1, 2, 4.0625)],
    )


def test_empty_queries_or_corpus(spark):
    empty_df = create_df(spark, [], INTEGER_VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], INTEGER_VECTORS_SCHEMA)
    assert (
        top_k_search(empty_df, single_row_df, k=3).count()
        == top_k_search(single_row_df, empty_df, k=3).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir, run_sql):
    assert_rows_equal(
        queries.top_inner_products(spark, sample_dir),
        run_sql(queries.TOP_INNER_PRODUCTS_SQL, sample_dir),
    )
