"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
The first stage drops null and empty texts; later stages handle them as documented by their operators.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.decontamination import decontaminate
from waymark.llm.language_id import filter_by_language, train_language_model
from waymark.llm.line_dedup import dedup_lines
from waymark.llm.queries import build_packing_plan, read_table
from waymark.llm.rows import unwrap_rows
from waymark.llm.simhash import drop_near_duplicates
from waymark.plans.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with a low confidence score.

    This also drops null texts and texts with no letters. Unlabelled documents are scored like any other; if no
    document has a label, the model has no languages and all documents are dropped.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Null or blank texts have no lines to remove and are kept.
    """
    row_struct = F.struct("*").withField("text", F.lit(""))
    deduped = dedup_lines(
        docs.select("doc_id", "text", row_struct.alias("row")), max_edits=1
    )
    filtered = deduped.filter("n_removed = 0 OR n_removed < n_lines")
    return unwrap_rows(
        filtered, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, deduplicating identical rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return decontaminate(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        "documents",
        window_words=13,
        min_percent=5,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
