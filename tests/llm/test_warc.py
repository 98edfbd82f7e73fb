"""Archives written, normalised and read back."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from pluvio.llm import warc
from pluvio.llm.staging import Staging


def test_round_trip(spark):
    pages = [
        (1, "http://a.example/ x\n", "<p>Grüße\r\n\r\nWARC/1.1\r\n</p>"),
        (2, None, None),
        (3, "http://b.example/", ""),
        (4, "http://c.example/", "same"),
        (9, "http://d.example/", "same"),
        (6, "http://e.example/", "same"),
        (7, "http://f.example/", "long " * 500_000),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    staging = Staging(spark, "test")
    index = warc.normalise_archives(spark, warc.write_archives(df, staging), staging)
    found = {r.record_id: r for r in warc.read_records(index).collect()}
    last = {"same": 9, "": 3}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row, data = found[f"<urn:page:{page_id}>"], (html or "").encode()
        first = last.get(html or "", page_id)
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.record_type == ("response" if first == page_id else "revisit")
        assert row.refers_to == (None if first == page_id else f"<urn:page:{first}>")


def test_pages_without_an_id_or_with_a_repeated_one(spark):
    pages = [(None, "same", 0), (1, "same", 0), (1, "different", 0), (2, "same", 0), (2, "same", 0)]
    df = spark.createDataFrame(pages, "page_id long, html string, digest int").withColumn("url", F.lit(None))
    staging = Staging(spark, "test")
    index = warc.normalise_archives(spark, warc.write_archives(df, staging), staging)
    found = [(r.record_id, r.payload_bytes, r.refers_to or "") for r in warc.read_records(index).collect()]
    assert sorted(found) == [
        ("<urn:page:1>", 4, "<urn:page:2>"),
        ("<urn:page:1>", 9, ""),
        ("<urn:page:2>", 4, ""),
        ("<urn:page:2>", 4, ""),
        ("<urn:page:null>", 4, ""),
    ]


def test_every_record_is_a_member_of_its_own(spark, tmp_path):
    records = [
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
        f"Content-Length: {20 + i}\r\n\r\nHTTP/1.0 200 OK\r\n\r\n{'x' * (i + 1)}\r\n\r\n".encode()
        for i in range(5)
    ]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[:3])) + gzip.compress(records[3]))
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(records[4]))
    index = warc.normalise_archives(spark, str(tmp_path), Staging(spark, "test")).collect()
    assert len(index) == 5
    for row in index:
        with open(row.archive.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            member = gzip.decompress(file.read(row.length))
        assert member == records[int(row.record_id[10:-1])]


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    staging = Staging(spark, "test")
    index = warc.normalise_archives(spark, warc.write_archives(df, staging), staging)
    assert warc.read_records(index).collect() == []


def test_digest_is_base_32(spark):
    row = spark.range(1).select(warc._base32_sha1(F.lit("abc").cast("binary")).alias("d")).first()
    assert row.d == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
