"""Read and write WARC records (ISO 28500) as rows of ``header`` and ``payload``.

``header`` holds a record's exact bytes up to its payload: the WARC fields and the HTTP headers, if any. A record
consists of its header, its payload and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 8 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)


def build_capture_header(
    record_id: Column,
    url: Column,
    fetched_at: Column,
    digest: Column,
    n_bytes: Column,
    refers_to: Column,
) -> Column:
    """Build an HTML page's header from its SHA-256 and size: a revisit if ``refers_to`` is set, otherwise a response.

    A null URL is written as ``about:blank`` and a null timestamp as the epoch. CR and LF in a URL are percent-encoded.
    """
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": n_bytes},
    )
    is_revisit = refers_to.isNotNull()
    # Adding seconds to a timestamp_ntz epoch gives UTC regardless of the session time zone.
    epoch_seconds = F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    utc_time = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    escaped_url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.concat(
            F.replace(utc_time.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
        ),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(n_bytes),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def extract_header_field(header: Column, name: str) -> Column:
    """Extract a WARC field by case-insensitive name, returning null if it is missing or empty."""
    warc_header = F.substring_index(header.cast("string"), RECORD_END.decode(), 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "none"
) -> None:
    """Write the complete records in the ``record`` column to a new directory, one WARC file per partition."""
    record = F.col("record")
    unterminated_record = F.substring(
        record, 1, F.octet_length(record) - len(RECORD_END)
    ).cast("string")
    records.select(unterminated_record).write.text(
        output_dir, compression=compression, lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each into ``(file, record_no, header, payload)`` rows.

    Each file is parsed by a single task, using the records' declared lengths. Malformed or truncated records raise.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                stream = (
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek().startswith(_GZIP_MAGIC)
                    else stream
                )
                for record_no, (header, payload) in enumerate(
                    _iter_records(stream, file_path)
                ):
                    rows.append(
                        dict(
                            zip(
                                _RECORDS_SCHEMA.names,
                                (file_path, record_no, header, payload),
                            )
                        )
                    )
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(_RECORDS_SCHEMA))


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, the non-null fields and a terminating blank line."""
    field_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *field_lines, F.lit("\r\n"))


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        lines = [line]
        while lines[0].startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{file_path} holds a malformed or cut-off WARC record")
        http_header, separator, _ = (
            block.partition(RECORD_END)
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else (b"", b"", b"")
        )
        yield warc_header + http_header + separator, block[
            len(http_header) + len(separator) :
        ]
