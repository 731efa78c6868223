import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, create_df
from waymark.llm import queries
from waymark.llm.archive import archive_pages, archive_records, read_archive
from waymark.llm.warc import extract_header_field, read_warc_files, write_warc_files

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    content_type = b"Content-Type: application/http\r\n"
    records = [
        make_warc_record(
            content_type, b"HTTP/1.1 200 OK\r\nX: %d\xff\r\n\r\n%b" % (n, body)
        )
        for n in (1, 2, 2)
    ]
    records += [
        make_warc_record(b"WARC-Type: resource\r\n", body),
        make_warc_record(b"WARC-Type: warcinfo\r\n", b""),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_dir = str(tmp_path / "archive")
    archive_records(read_warc_files(spark, str(tmp_path / "in.warc.gz")), archive_dir)
    assert sorted(pq.read_table(f"{archive_dir}/payloads")["payload"].to_pylist()) == [
        b"",
        body,
    ]
    restored = (
        read_archive(spark, archive_dir)
        .repartition(1)
        .sortWithinPartitions("record_no")
    )
    write_warc_files(restored, str(tmp_path / "out"))
    assert [part.read_bytes() for part in (tmp_path / "out").glob("part-*")] == [
        b"".join(records)
    ]


def test_truncated_file_raises(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"", b"some payload")[:-7])
    with pytest.raises(PySparkException, match="cut-off"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_edge_case_pages_produce_valid_warc_files(spark, tmp_path):
    html = "é" * 50
    fetched_at = datetime(2024, 5, 6, 12, 0, 1, tzinfo=UTC)
    rows = [
        (None, None, html, None),
        (2, "http://a.example/\r\nWARC-Type: x", html, fetched_at),
        *[(3, "u", None, fetched_at)] * 2,
    ]
    archive_pages(
        create_df(spark, rows, f"{PAGES_SCHEMA}, digest timestamp"),
        str(tmp_path / "archive"),
        time_col="digest",
    )
    write_warc_files(
        read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out"), "gzip"
    )
    fields = [
        extract_header_field(F.col("header"), name)
        for name in ("warc-type", "WARC-Date", "WARC-Target-URI")
    ]
    assert_rows_equal(
        read_warc_files(spark, str(tmp_path / "out")).select(*fields, "payload"),
        [
            ("response", "1970-01-01T00:00:00Z", "about:blank", html.encode()),
            (
                "revisit",
                "2024-05-06T12:00:01Z",
                "http://a.example/%0D%0AWARC-Type: x",
                b"",
            ),
            *[("response", "2024-05-06T12:00:01Z", "u", b"")] * 2,
        ],
    )


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    archive_pages(
        create_df(spark, [(1, "u", "sound")], PAGES_SCHEMA), str(tmp_path / "sound")
    )
    for name in ("headers", "payloads"):
        table = pq.read_table(tmp_path / "sound" / name)
        # Deliberately corrupted for the test.
        table = (
            table.set_column(1, "payload", pa.array([b"s0und"]))
            if name == "payloads"
            else table
        )
        pq.write_to_dataset(table, tmp_path / "damaged" / name)
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path / "damaged")).collect()


DUPLICATE_PAGES = [
    (i, f"u{i}", html)
    for i, html in enumerate(["é" * 50, "x" * 99, None, "", "<p>" * 500_000] * 3, -4)
]


@pytest.mark.parametrize("rows", [[], DUPLICATE_PAGES[::-1]], ids=["empty", "copies"])
def test_query_matches_reference_sql(spark, tmp_path, run_sql, rows):
    pq.write_table(
        create_df(spark, rows, PAGES_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    assert_rows_equal(
        queries.archived_pages(spark, str(tmp_path)),
        run_sql(queries.ARCHIVED_PAGES_SQL, str(tmp_path)),
    )
