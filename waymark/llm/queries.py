"""Queries that apply the corpus operators to a dataset directory, each a function of ``(spark, sf_dir)``.

Queries that can be expressed in SQL have a DuckDB reference query next to them, and the tests compare the two results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.archive import archive_pages, extract_page_id, read_archive
from waymark.llm.decontamination import find_contamination
from waymark.llm.language_id import identify_languages, train_language_model
from waymark.llm.line_dedup import dedup_lines
from waymark.llm.packing import tokenize_and_chunk, pack_pieces
from waymark.llm.pseudonyms import pseudonymize
from waymark.llm.simhash import simhash_groups
from waymark.llm.token_counts import COUNT_COLUMNS, count_tokens
from waymark.llm.tokenizer_files import read_vocabulary, tokenizer_path
from waymark.llm.top_k import quantize, top_k_search
from waymark.llm.warc import extract_header_field
from waymark.plans.workspace import new_scratch_path

# Spark config that holds the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_SECRET = "spark.waymark.pseudonym.secret"
# Fallback when the config is unset. This key is public, so anyone can reverse the pseudonyms generated with it.
_DEMO_KEY = "waymark demonstration key"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), max_edits=1
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/256 and return the top five other vectors for each id divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 256)
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and summarize the matched items."""
    report = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size,
           unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1 : i + size])) AS phrase
    FROM items WHERE size > 0
), passages AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1 : i + size])) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word_no FROM passages JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms. Set :data:`PSEUDONYM_SECRET` for any real use."""
    key = spark.conf.get(PSEUDONYM_SECRET, _DEMO_KEY).encode()
    return pseudonymize(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), key
    ).select(
        "doc_id",
        "text",
        F.size("pseudonyms").alias("n_pseudonyms"),
        F.array_join(F.sort_array(F.array_distinct("pseudonyms.kind")), ",").alias(
            "kinds"
        ),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :func:`build_packing_plan` to all documents."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_path("word_bpe_49k.json"), max_tokens=2048, end_id=0
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens=2048
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash of four-word shingles, and its group at a Hamming distance threshold of 4."""
    groups = simhash_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words, greedy WordPiece tokens and unknown words with a public 32,000-piece vocabulary."""
    vocabulary = read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id", *COUNT_COLUMNS
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(
        read_table(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    header = F.col("header")
    return read_archive(spark, archive_dir).select(
        extract_page_id(extract_header_field(header, "WARC-Record-ID"))
        .cast("long")
        .alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_page_id(extract_header_field(header, "WARC-Refers-To"))
        .cast("long")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH sized AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM sized
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
       first AS refers_to
FROM linked
"""
