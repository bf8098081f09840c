"""Test writing and reading WARC archives. The pages and corrupt files are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from saleslens.llm.page_archive import read_archive_inventory, archive_pages
from saleslens.llm.warc import WarcReader, read_warc, write_warc
from saleslens.llm.warc_records import compress_record
from tests.compare import assert_rows

RECORD_SCHEMA = "record_type string, target_uri string, payload binary"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nNote: three\r\n"
    b"Content-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\npage\r\n\r\n",
]


def scan_warc(path, *filters, columns="record_type string, payload binary"):
    reader = WarcReader(str(path), StructType.fromDDL(columns))
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def record_type_filter(record_type):
    return datasource.EqualTo(("record_type",), record_type)


def test_records_round_trip_across_multiple_splits_of_one_file(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        ("resource", f"http://{n}.example/é", rng.randbytes(n * 40)) for n in range(50)
    ]
    rows += [("resource", None, b"\r\n\r\nWARC/1.1\r\n" * 100_000), rows[1]]
    path = tmp_path / "with blank"
    write_warc(
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1),
        str(path),
        split_bytes=10_000,
    )
    [file] = path.glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )
    (path / "lost-attempt.warc.gz").write_bytes(file.read_bytes()[:999])

    columns = ["record_type", "target_uri", "payload"]
    actual = read_warc(spark, str(path), columns=columns, split_bytes=10_000)
    assert actual.rdd.getNumPartitions() > 4
    assert_rows(actual, rows)


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "gzip per record", "gzip per file"],
)
def test_reads_third_party_archives(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    assert scan_warc(tmp_path) == [("warcinfo", b"info"), ("response", b"page")]
    assert scan_warc(tmp_path / "crawl.warc", record_type_filter("response")) == [
        ("response", b"page")
    ]
    other_fields = scan_warc(tmp_path, columns="other_fields map<string, string>")
    assert other_fields == [([("note", "one two, three")],), ([],)]


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER,
            b"2\r\npa\r\nA;note\r\nge\r\n0\r\n\r\n!\r\n0\r\n\r\n",
            b"page\r\n0\r\n\r\n!",
        ),
        (CHUNKED_RESPONSE_HEADER, b"0\r\nTrailer: x\r\n\r\n", b""),
        (CHUNKED_RESPONSE_HEADER, b"<p>joined by the crawler", None),
        (CHUNKED_RESPONSE_HEADER, b"FFFFFFFFFFFFFFFFFFFF\r\ncut off", None),
        (b"HTTP/1.1 200 OK\r\n\r\n", b"1\r\nx\r\n0\r\n\r\n", None),
        (b"HTTP/1.0 200 OK\nServer: old\n\n", b"one\r\n\r\ntwo", None),
        (b"HTTP/1.1 304 Not Modified\r\n", b"", None),
    ],
)
def test_decodes_valid_chunked_bodies_and_leaves_others_unchanged(
    spark, tmp_path, header, body, payload
):
    record = compress_record({"Content-Type": "application/http"}, header + body)
    (tmp_path / "a.warc.gz").write_bytes(record)
    actual = scan_warc(tmp_path, columns="http_header binary, payload binary")
    assert actual == [(header, body if payload is None else payload)]


def test_filtered_or_pruned_payload_is_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        compress_record({"WARC-Type": "request"}, random.randbytes(50_000))
    )
    corrupt_record[-1000] ^= 255
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + compress_record({"WARC-Type": "b"}, b"page")
    )
    assert scan_warc(tmp_path, record_type_filter("b")) == [("b", b"page")]
    assert scan_warc(tmp_path, columns="record_type string") == [("request",), ("b",)]
    assert read_warc(spark, str(tmp_path), col("content_length") < 9).count() == 1
    with pytest.raises(PythonException, match="incorrect data check"):
        read_warc(spark, str(tmp_path)).collect()


def test_truncated_record_raises_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_RECORDS[1][:-8])
    for filters in ([], [record_type_filter("other")]):
        with pytest.raises(ValueError, match="Content-Length"):
            scan_warc(tmp_path, *filters)


def test_filter_pushdown_matches_spark_and_does_not_leak_between_scans(spark, tmp_path):
    rows = [
        (record_type, uri, b"x")
        for record_type in ("a", "b", None)
        for uri in ("http://x/y", "ftp:", None)
    ]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    write_warc(records, str(tmp_path))
    for condition in (
        "record_type IN ('a', 'b') AND target_uri NOT LIKE 'http%'",
        "NOT (record_type <=> 'a') AND target_uri LIKE '%/%' AND length(payload) = 1",
        "record_type IS NULL AND target_uri > 'g'",
    ):
        actual = read_warc(spark, str(tmp_path), expr(condition), records.columns)
        assert_rows(actual, records.filter(condition).collect())
    actual = read_warc(spark, str(tmp_path))
    assert actual.filter("record_type = 'a'").union(actual).count() == 12


def test_large_duplicate_payloads_become_revisit_records_of_lowest_page_id(
    spark, tmp_path, at_scale
):
    large, small = "é" * 50, "x" * 99
    rows = [
        (7, "a\r\nWARC-Type: b", large),
        (3, None, large),
        (3, None, large),
        (None, "c", large),
    ]
    rows += [(4, "d", small), (5, "e", small), (6, "f", None), (8, "g", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive_pages(pages, str(tmp_path))

    def make_entry(page_id, html, refers_to=None):
        digest = hashlib.sha256(html.encode()).hexdigest()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    expected = [
        make_entry(7, large, 3),
        make_entry(3, large),
        make_entry(3, large),
        make_entry(None, large, 3),
    ]
    expected += [
        make_entry(4, small),
        make_entry(5, small),
        make_entry(6, ""),
        make_entry(8, ""),
    ]
    assert_rows(read_archive_inventory(spark, str(tmp_path)).drop("url"), expected)
    assert scan_warc(tmp_path, record_type_filter("revisit")) == [("revisit", b"")] * 2
