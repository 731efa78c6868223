"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two strings are within k edits if and only if applying k deletions to each, of zero or one character apiece, gives the
same variant with the same deletion positions (based on Bocek, Hunt and Stiller, 2007). All lines that share a variant
are therefore near-duplicates, so each is verified only against the earliest, avoiding pairwise comparison.

A corpus has more variants than characters, and almost none of them match. For one edit, the join therefore prunes
candidates from coarse to fine: it deletes half a line, then progressively smaller blocks, and continues only where
the remainder matches that of another line. No matching variant is missed. Every step is a built-in Spark function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.rows import wrap_rows, document_key, unwrap_rows
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import materialize, materialize_with_count

# A span of a line is repeatedly split into this many blocks, until it is at most this many characters wide.
_NUM_BLOCKS = 16
_LINE_KEY = ["doc", "line_no"]


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (non-blank input lines) and ``n_removed``.

    A line is removed if any earlier line in the corpus, ordered by id and then position, is within ``max_edits``
    character insertions, deletions or substitutions. Lines are split on LF. Blank lines are always kept, so null and
    empty texts are unchanged. Null ids sort first, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and get the same result. Other columns pass through.

    For up to one edit, the cost is linear in the line length L. Above that, all (2L)^k / k! variants are generated,
    which is practical for short lines such as titles and menus, but not for paragraphs.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    doc_key = document_key(id_col, text_col)
    texts = docs.select(doc_key.alias("doc"), F.col(text_col).alias("text"))
    retained_lines = first_occurrences = materialize(_find_first_occurrences(texts))
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidate_spans(texts, first_occurrences, max_edits), max_edits
        )
        retained_lines = first_occurrences.join(
            materialize(near_duplicates), _LINE_KEY, "left_anti"
        )
    return _rebuild_documents(
        wrap_rows(docs, doc=doc_key).join(
            _collect_line_numbers(retained_lines), "doc", "left"
        ),
        text_col,
    )


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first ``(doc, line_no, halves)`` of each distinct line; ``halves`` holds its half-line hashes."""
    line, length = F.col("line"), F.col("length")
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    ).filter(_is_non_blank(line))
    half_hashes = [
        F.xxhash64(
            width, F.lit(side), substring_fn(line, F.shiftright(width + side, 1))
        )
        for width in (length, length - 1)
        for side, substring_fn in enumerate((F.left, F.right))
    ]
    occurrence = F.struct(*_LINE_KEY, F.array(*half_hashes).alias("halves"))
    by_content = lines.withColumn("length", F.length(line)).groupBy(_digest(line))
    return by_content.agg(F.min(occurrence).alias("first")).select("first.*")


def _find_candidate_spans(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``(doc, line_no, context, stretch)``: each span that may hold an edit, and a digest of its context."""
    if max_edits > 1:
        return _get_full_line_spans(texts, first_occurrences).withColumn(
            "context", F.lit(b"")
        )
    candidates = _keep_duplicate_keys(
        first_occurrences.select(*_LINE_KEY, F.explode("halves").alias("half")), "half"
    )
    # Block boundaries depend on ``width``, the length of the shorter of two lines, so both split at the same offsets.
    widths = F.explode(F.array(F.length("stretch"), F.length("stretch") - 1))
    spans = _get_full_line_spans(texts, candidates).withColumn("width", widths)
    spans = spans.withColumn("context", _digest(F.col("width").cast("string")))
    needs_split = F.col("width") > _NUM_BLOCKS
    final_spans = []
    while True:
        spans, n_to_split = materialize_with_count(spans, needs_split)
        final_spans.append(spans.filter(~needs_split))
        if not n_to_split:
            return union_all(final_spans).drop("width")
        spans = _keep_duplicate_keys(
            _split_into_blocks(spans.filter(needs_split)), "context"
        )


def _get_full_line_spans(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    matched_docs = texts.join(_collect_line_numbers(line_keys), "doc").withColumn(
        "lines", F.split("text", "\n")
    )
    exploded = matched_docs.select(
        "doc", "lines", F.explode("numbers").alias("line_no")
    )
    return exploded.select(*_LINE_KEY, F.get("lines", "line_no").alias("stretch"))


def _split_into_blocks(spans: DataFrame) -> DataFrame:
    """Explode each span into blocks. Each block becomes a span, with the surrounding text hashed into its context."""
    span = F.col("stretch")
    width = F.col("width")
    block = F.col("block")
    start, end = (
        F.floor(width.cast("long") * boundary / _NUM_BLOCKS).cast("int")
        for boundary in (block, block + 1)
    )
    context = F.concat_ws(
        " ", F.hex("context"), block, F.left(span, start), F.right(span, width - end)
    )
    return (
        repartition_by_keys(spans, *_LINE_KEY)
        .withColumn("block", F.explode(F.lit(list(range(_NUM_BLOCKS)))))
        .select(
            *_LINE_KEY,
            span.substr(start + 1, end - start + F.length(span) - width).alias(
                "stretch"
            ),
            (end - start).alias("width"),
            _digest(context).alias("context"),
        )
    )


def _find_near_duplicates(spans: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(doc, line_no)`` for lines that share a variant with an earlier line, verified by edit distance."""
    variant = F.col("variant")
    position = F.col("hole")
    n_deleted = F.col("taken")
    initial_columns = {
        "variant": F.col("stretch"),
        "hole": F.lit(0),
        "key": F.xxhash64("context"),
    }
    variants = repartition_by_keys(spans, *_LINE_KEY).withColumns(initial_columns)
    for _ in range(max_edits):
        variants = (
            variants.withColumn(
                "hole", F.explode(F.sequence(position, F.length(variant)))
            )
            .withColumn("taken", F.explode(F.lit([0, 1])))
            .filter(position + n_deleted <= F.length(variant))
            .withColumns(
                {
                    "variant": F.overlay(variant, F.lit(""), position + 1, n_deleted),
                    "key": F.xxhash64("key", position),
                }
            )
        )
    line = F.struct(F.struct(*_LINE_KEY).alias("place"), "context", "stretch")
    keyed = variants.select(F.xxhash64("key", variant).alias("key"), line.alias("line"))
    buckets = (
        keyed.groupBy("key")
        .agg(F.min("line").alias("earliest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        skew_aware_join(keyed, buckets, "key")
        .filter("earliest.place < line.place AND earliest.context = line.context")
        .filter(F.levenshtein("earliest.stretch", "line.stretch") <= max_edits)
        .select("line.place.*")
        .distinct()
    )


def _rebuild_documents(rows: DataFrame, text_col: str) -> DataFrame:
    lines = F.col("lines")
    blank_indices = F.col("blanks")
    retained_indices = F.coalesce("numbers", F.array().cast("array<int>"))
    rows = rows.withColumn("lines", F.split(F.col("row")[text_col], "\n"))
    rows = rows.withColumn(
        "blanks",
        F.array_compact(
            F.transform(lines, lambda line, i: F.when(~_is_non_blank(line), i))
        ),
    )
    text = F.array_join(
        F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)), lambda i: lines[i]
        ),
        "\n",
    )
    n_lines = F.coalesce(F.array_size(lines) - F.array_size(blank_indices), F.lit(0))
    return unwrap_rows(
        rows,
        **{text_col: text},
        n_lines=n_lines,
        n_removed=n_lines - F.size(retained_indices),
    )


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return materialize(
        line_keys.groupBy("doc").agg(F.collect_set("line_no").alias("numbers"))
    )


def _keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return skew_aware_join(
        df, df.groupBy(key).count().filter("count > 1").select(key), key, "left_semi"
    )


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r\f\v")) != ""


def _digest(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))
