"""Find and remove benchmark passages in training documents.

The benchmark's word n-grams are broadcast as a hash table. Documents are scanned within their partitions, every hash
match is verified against the n-gram's words, and only matches are shuffled. Every step is a built-in Spark function.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.rows import wrap_rows, document_key, unwrap_rows
from waymark.plans.layout import union_all
from waymark.plans.workspace import materialize, materialize_with_metric

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_DELIMITER_CHARACTERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_DELIMITER_CHARACTERS}]+"
_GAP = f"[{_DELIMITER_CHARACTERS}]*"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(<id_col>, n_words, n_hit, hit_words, items, contaminated)`` for each document.

    ``benchmark`` has columns ``(item_id, text)``. An n-gram is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. Matching ignores ASCII case. ``hit_words`` holds the zero-based positions of the words
    covered by a matching n-gram, and ``items`` holds the matched item ids as sorted strings (a null id becomes the
    empty string). A document is contaminated if it has matches and they cover at least ``min_percent`` of its words.

    Null or empty text has no words or n-grams, so an empty benchmark flags nothing. Rows with the same id and text
    count as one document. If the n-gram table exceeds ``broadcast_bytes``, it is split evenly across several scans.
    """
    report = _build_contamination_report(
        docs, benchmark, window_words, min_percent, id_col, text_col, broadcast_bytes
    )
    return report.select(F.col("doc.id").alias(id_col), *report.columns[1:])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = 13,
    min_percent: float = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contamination detected by :func:`find_contamination`, preserving all columns.

    ``remove="documents"`` drops contaminated documents and leaves the rest unchanged. ``remove="spans"`` keeps every
    row and removes each matched word with its trailing delimiters. Duplicate rows get the same result.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    report = _build_contamination_report(
        docs, benchmark, window_words, min_percent, id_col, text_col, broadcast_bytes
    )
    rows = wrap_rows(docs, doc=document_key(id_col, text_col))
    if remove == "documents":
        return unwrap_rows(
            rows.join(
                materialize(report.filter("contaminated").select("doc")),
                "doc",
                "left_anti",
            )
        )

    text = F.col("row")[text_col]
    hits = F.col("hit_words")
    segments = F.col("pieces")
    rows = rows.join(
        materialize(report.filter("n_hit > 0").select("doc", hits)), "doc", "left"
    )
    rows = rows.withColumn(
        "pieces",
        F.when(hits.isNotNull(), F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0)),
    )
    retained = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(segments) - 1), hits),
        lambda i: segments[i],
    )
    cleaned_text = F.concat(
        F.regexp_extract(text, f"^{_GAP}", 0), F.array_join(retained, "")
    )
    return unwrap_rows(
        rows, **{text_col: F.when(hits.isNull(), text).otherwise(cleaned_text)}
    )


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: float,
    id_col: str,
    text_col: str,
    broadcast_bytes: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    row_bytes = (
        F.octet_length(F.concat_ws(" ", "phrase", "items"))
        + 16 * F.size("items")
        + _ROW_OVERHEAD_BYTES
    )
    ngrams, n_bytes = materialize_with_metric(
        _build_benchmark_ngrams(benchmark, window_words), F.sum(row_bytes)
    )
    n_shards = ceil((n_bytes or 1) / broadcast_bytes)
    doc_words = docs.select(
        document_key(id_col, text_col).alias("doc"),
        _split_words(F.col(text_col)).alias("words"),
    )
    if n_shards == 1:
        hits = _scan(doc_words, ngrams)
    else:
        shards = (
            ngrams.filter(F.pmod("hash", F.lit(n_shards)) == shard_id)
            for shard_id in range(n_shards)
        )
        hits = union_all(materialize(_scan(doc_words, shard)) for shard in shards)

    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    union_aggs = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
        for c in ("hit_words", "items")
    ]
    return (
        hits.groupBy("doc")
        .agg(F.max("n_words").alias("n_words"), *union_aggs)
        .select(
            "doc",
            "n_words",
            n_hit.alias("n_hit"),
            "hit_words",
            "items",
            contaminated.alias("contaminated"),
        )
    )


def _split_words(text: Column) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(hash, opening, length, phrase, items)`` per distinct n-gram; ``opening`` is its first word's hash."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item"), _split_words(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    ngram = F.slice("words", F.col("start"), window_words)
    return (
        items.withColumn("start", F.explode(starts))
        .groupBy(
            F.xxhash64(ngram).alias("hash"),
            F.xxhash64(ngram[0]).alias("opening"),
            F.size(ngram).alias("length"),
            F.array_join(ngram, " ").alias("phrase"),
        )
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def _scan(doc_words: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return ``(doc, n_words, hit_words, items)`` for each verified match, with at least one row per document.

    Candidate n-gram lengths are looked up by first word, so most positions hash at most one n-gram.
    """
    position = F.col("position")
    length = F.col("length")
    items = F.col("items")
    lengths_by_first_word = ngrams.groupBy("opening").agg(
        F.collect_set(length).alias("lengths")
    )
    ngram = F.slice("words", position + 1, length)
    is_match = F.col("phrase").isNotNull() & (
        F.array_join(ngram, " ") == F.col("phrase")
    )
    return (
        doc_words.select(
            "doc", "words", F.posexplode_outer("words").alias("position", "word")
        )
        .join(
            F.broadcast(lengths_by_first_word),
            F.xxhash64("word") == F.col("opening"),
            "left",
        )
        .withColumn("length", F.explode_outer("lengths"))
        .join(
            F.broadcast(ngrams.select("hash", "phrase", items)),
            F.xxhash64(ngram) == F.col("hash"),
            "left",
        )
        .filter(is_match | (F.coalesce(position, F.lit(0)) == 0))
        .select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, F.sequence(position, position + F.size(ngram) - 1)).alias(
                "hit_words"
            ),
            F.when(is_match, items).alias("items"),
        )
    )
