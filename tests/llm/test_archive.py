"""Test WARC archive round trips and payload integrity checks. All records are synthetic."""

import base64
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import PAGE_SCHEMA, prose, table, with_conflicting_columns
from tests.support import assert_same_rows
from trefoil.llm import archive, jobs, warc

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 1\r\n\r\n"

EDGE_CASE_PAGES = [
    *[(n, f"http://copies.test/{n}", "<p>copied</p>") for n in range(40, 10, -1)],
    (1, None, None),
    (2, "http://ü.test/\r\nPage-ID: 9", ""),
    (3, "", WARC_LIKE_PAYLOAD),
    (4, "http://twin.test", "twin"),
    (4, "http://twin.test", "twin"),
    (None, "http://a.test", "twin"),
    (None, "http://a.test", "alone"),
    (-5, "http://long.test", prose(1, 400_000)),
]


def record(block, *fields):
    return b"\r\n".join(
        [b"WARC/1.0", *fields, b"content-length:  %d" % len(block), b"", block]
    )


def expected_page_summary(page_id, html, record_type, refers_to=None):
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    return (page_id, len(html.encode()), digest, record_type, refers_to)


def test_round_trips_edge_case_pages_with_payload_skew(spark, tiny_limits, tmp_path):
    with_conflicting_columns(table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        expected_page_summary(n, "<p>copied</p>", "revisit", 11) for n in range(12, 41)
    ]
    expected += [
        expected_page_summary(11, "<p>copied</p>", "response"),
        expected_page_summary(1, "", "response"),
        expected_page_summary(2, "", "revisit", 1),
        expected_page_summary(3, WARC_LIKE_PAYLOAD, "response"),
        expected_page_summary(4, "twin", "response"),
        expected_page_summary(4, "twin", "revisit", 4),
        expected_page_summary(None, "twin", "revisit", 4),
        expected_page_summary(None, "alone", "response"),
        expected_page_summary(-5, EDGE_CASE_PAGES[-1][2], "response"),
    ]
    assert_same_rows(
        jobs.warc_round_trip(spark, str(tmp_path), f"{tmp_path}/out"), expected
    )
    assert pq.read_table(tmp_path / "out" / "payloads").num_rows == 6


def test_writes_valid_records_and_respects_min_revisit_bytes(spark, tmp_path):
    archive.archive_pages(
        table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), f"{tmp_path}/a", min_revisit_bytes=5
    )
    headers = []
    for row in archive.read_records(spark, f"{tmp_path}/a").collect():
        header, block = bytes(row.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert header.startswith(b"WARC/1.1\r\n") and int(
            fields["Content-Length"]
        ) == len(block)
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        headers.append(fields)
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    revisits = [fields for fields in headers if fields["WARC-Type"] == "revisit"]
    assert len(headers_by_id) == len(EDGE_CASE_PAGES)
    assert [
        headers_by_id[fields["WARC-Refers-To"]]["Page-ID"] for fields in revisits
    ] == ["11"] * 29


def test_external_records_round_trip_losslessly(spark, tmp_path):
    binary_payload = bytes(range(256)) + b"\r\n\r\n"
    content_type = b"Content-Type: application/http"
    records = [
        record(
            b"HTTP/1.0 200 OK\r\nX-Odd: \xff\xe9\r\n\r\n" + binary_payload, content_type
        ),
        record(
            b"HTTP/1.1 200 OK\r\n\r\n" + binary_payload,
            "X-Name: Zoë".encode(),
            content_type,
        ),
        *[record(binary_payload, b"WARC-Type: resource")] * 2,
        record(b"GET / HTTP/1.1", content_type),
        record(b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in records[:2]))
    gzip_members = (gzip.compress(r + b"\r\n\r\n") for r in records[2:])
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(gzip_members))

    def read_warc(path):
        return warc.read_warc_files(
            spark.read.format("binaryFile").load(f"{tmp_path}/{path}")
        )

    archive.archive_records(read_warc("in"), f"{tmp_path}/archive")
    warc.write_warc_files(
        archive.read_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/out"
    )
    assert sorted(bytes(row.record) for row in read_warc("out").collect()) == sorted(
        records
    )
    payloads = pq.read_table(tmp_path / "archive" / "payloads")["payload"]
    assert sorted(payloads.to_pylist()) == [b"", binary_payload]

    (tmp_path / "cut.warc").write_bytes(records[0][:-9])
    with pytest.raises(Exception, match="cut.warc ends in the middle of a record"):
        read_warc("cut.warc").count()


def test_raises_on_corrupt_or_missing_payloads(spark, tmp_path):
    archive.archive_pages(
        table(spark, EDGE_CASE_PAGES[:3], PAGE_SCHEMA), f"{tmp_path}/sound"
    )
    headers_df, payloads_df = (
        spark.read.parquet(f"{tmp_path}/sound/{t}") for t in ("heads", "payloads")
    )
    # Deliberately invalid copies of the payload table.
    invalid_tables = {
        "Corrupt": payloads_df.withColumn("payload", lit(b"?")),
        "Missing": payloads_df.limit(0),
    }
    for error_type, invalid_df in invalid_tables.items():
        headers_df.write.parquet(f"{tmp_path}/{error_type}/heads")
        invalid_df.write.parquet(f"{tmp_path}/{error_type}/payloads")
        with pytest.raises(Exception, match=f"{error_type} payload"):
            archive.read_pages(spark, f"{tmp_path}/{error_type}").count()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive.archive_pages(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert archive.read_pages(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="already exists"):
        archive.archive_pages(table(spark, [], PAGE_SCHEMA), str(tmp_path))
