import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.support.compare import create_df, collect_rows
from waymark.plans.workspace import materialize

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, n_lines string"
)


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["th", "er", "on", "an", "ing", "ed"], k=3))
        for _ in range(n_words)
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_df(
        spark, [(1, make_random_text(99, 30))], "item_id long, text string"
    )
    pq.write_table(benchmark.toArrow(), tmp_path / "benchmark.parquet")
    return tmp_path


def test_each_stage_drops_expected_documents(spark, folder):
    texts = {
        1: f"{make_random_text(1, 200)}\nAll rights reserved.",
        2: None,
        3: "12 345 !!!",
        4: f"{make_random_text(1, 200)}\nAll rights reserved.",
        5: f"{make_random_text(5, 3000)}\nAll rights reserved!",
        6: f"{make_random_text(5, 3000)} thered",
        7: f"{make_random_text(7, 100)} {make_random_text(99, 30)}",
        8: f"{make_random_text(8, 1000)} {make_random_text(99, 13)}",
    }
    rows = [
        (i, text, None if i == 8 else "en", None, None, "own")
        for i, text in texts.items()
    ]
    docs, ids_by_stage = create_df(spark, [*rows, rows[0]], DOCS_SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, materialize(stage(spark, docs, str(folder)))
        assert name == "best_fit_packing" or docs.dtypes == stage_input.dtypes
        ids_by_stage.append(
            sorted(doc_id for doc_id, in collect_rows(docs.select("doc_id")))
        )
    assert ids_by_stage[:4] == [
        [1, 1, 4, 5, 6, 7, 8],
        [1, 1, 5, 6, 7, 8],
        [1, 5, 7, 8],
        [1, 5, 8],
    ]
    assert set(ids_by_stage[4]) == {1, 5, 8}
    assert collect_rows(stage_input.filter("doc_id = 5")) == [
        (
            5,
            make_random_text(5, 3000),
            "en",
            None,
            len(make_random_text(5, 3000)),
            "own",
        )
    ]


def test_empty_corpus_produces_empty_output(spark, folder):
    pq.write_table(
        create_df(spark, [], DOCS_SCHEMA).toArrow(), folder / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
