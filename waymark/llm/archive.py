"""A content-addressed web archive that stores deduplicated payloads by SHA-256 and record headers verbatim.

An archive is a new directory with two Parquet tables, ``payloads(digest, payload)`` and ``headers(header, digest,
embedded, ...)``. ``embedded`` indicates whether the record contains the payload or only references it. The headers
table is written last, so its presence marks the archive as complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.rows import wrap_rows, unwrap_rows
from waymark.llm.warc import RECORD_END, build_capture_header
from waymark.plans.workspace import materialize, write_table

_PAGE_URN_PREFIX = "<urn:waymark:page:"


def archive_records(records: DataFrame, path: str) -> None:
    """Archive records with ``header`` and ``payload`` columns so :func:`read_archive` restores them byte for byte.

    Null headers and payloads are treated as empty. Duplicate records are preserved, and extra columns are stored in
    the headers table.
    """
    header, payload = (
        F.coalesce(F.col(name).cast("binary"), F.lit(b""))
        for name in ("header", "payload")
    )
    hashed_records = records.withColumns(
        {"header": header, "digest": _digest(payload), "embedded": F.lit(True)}
    )
    _write_archive(
        hashed_records.drop("payload"), records.select(payload.alias("payload")), path
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
) -> None:
    """Archive one WARC record per row, with the page's UTF-8 HTML as its payload. Null HTML is treated as empty.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest id becomes a response
    record and the rest become revisit records. Smaller payloads always produce response records. Null ids sort first,
    and rows with the same id, URL, time and HTML produce identical records. Empty input produces an empty archive.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    fetched_at = (F.col(time_col) if time_col else F.lit(None)).cast("timestamp")
    capture = F.struct(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), fetched_at.alias("at")
    )
    payload_size = F.octet_length(payload).alias("n_bytes")
    captures = materialize(
        pages.select(
            capture.alias("capture"), _digest(payload).alias("digest"), payload_size
        )
    )

    capture, original, digest, n_bytes = (
        F.col(name) for name in ("capture", "first", "digest", "n_bytes")
    )
    by_digest = captures.filter(n_bytes >= min_revisit_bytes).groupBy(digest)
    originals = (
        by_digest.agg(F.min(capture).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    refers_to = F.when(original != capture, _build_record_id(original, digest))
    header = build_capture_header(
        _build_record_id(capture, digest),
        capture.url,
        capture.at,
        digest,
        n_bytes,
        refers_to,
    )
    headers = captures.join(materialize(originals), "digest", "left")
    headers = headers.select(
        header.alias("header"), digest, refers_to.isNull().alias("embedded")
    )
    _write_archive(headers, pages.select(payload.alias("payload")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each header with its full ``payload`` (including for revisits) and the original bytes in ``record``.

    The read fails if a payload is missing or does not match its digest. Adaptive query execution handles the join
    skew from payloads shared by many records.
    """
    headers, payloads = (
        spark.read.parquet(f"{path}/{name}") for name in ("headers", "payloads")
    )
    digest = F.col("digest")
    payload = F.col("payload")
    joined = wrap_rows(headers, digest=digest).join(
        payloads.filter(_digest(payload) == digest), "digest", "left"
    )
    payload = F.coalesce(
        payload, F.raise_error(F.concat(F.lit("missing or damaged payload "), digest))
    )
    body = F.when(F.col("row.embedded"), payload).otherwise(F.lit(b""))
    return unwrap_rows(
        joined, payload=payload, record=F.concat("row.header", body, F.lit(RECORD_END))
    )


def extract_page_id(record_id: Column) -> Column:
    """Return the page id string from a record id generated by :func:`archive_pages`, or null if it has none."""
    return F.nullif(
        F.url_decode(F.regexp_extract(record_id, f"^{_PAGE_URN_PREFIX}([^:]*):", 1)),
        F.lit(""),
    )


def _build_record_id(capture: Column, digest: Column) -> Column:
    page_id = F.url_encode(F.coalesce(capture.id.cast("string"), F.lit("")))
    return F.concat(
        F.lit(_PAGE_URN_PREFIX),
        page_id,
        F.lit(":"),
        F.hex(F.xxhash64(capture, digest)),
        F.lit(">"),
    )


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables, deduplicating payloads by content rather than digest so hash collisions are detected."""
    unique_payloads = payloads.distinct().select(
        _digest(F.col("payload")).alias("digest"), "payload"
    )
    stored_payloads = write_table(
        unique_payloads, f"{path}/payloads", compression="zstd"
    )
    if not stored_payloads.groupBy("digest").count().filter("count > 1").isEmpty():
        raise ValueError("different payloads share a digest")
    write_table(headers, f"{path}/headers", compression="zstd")
