"""Web archives: write pages as WARC records and give every record a gzip member of its own.

Archives are written as one gzip stream for a whole file, as Spark's text
writer makes them.  Such a file can only be read from its start.  The
normaliser inflates each stream once, rewrites every record as its own member
and notes its offset, so that any record can then be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.staging import Staging

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"  # after the header and after the content of a record
READ_BYTES = 1 << 20
TASK_BYTES = 16 << 20  # of archive that one task reads back

INDEX = "archive string, offset long, length long, record_type string, record_id string"
RECORDS = (
    "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
)


def _base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits are four characters."""
    digits = F.sha1(data)
    parts = []
    for i in range(8):
        number = F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            place = F.shiftright(number, shift).bitwiseAND(31) + 1
            parts.append(F.substring(F.lit(BASE32), place, F.lit(1)))
    return F.concat(*parts)


def write_archives(pages: DataFrame, staging: Staging, least_bytes: int = 0) -> str:
    """Write a WARC record for each page; returns the folder of the gzip files.

    ``pages`` has ``page_id``, ``url`` and ``html``.  The payload is ``html``
    in UTF-8; null is empty.  Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest id is a response and the others
    are revisits of it.  Pages without an id are responses; so are repeats of
    the one with the largest id.
    """
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    size, digest = F.octet_length(html), _base32_sha1(html.cast("binary"))
    digests = staging.write(
        pages.select("page_id", digest.alias("digest"), size.alias("size")),
        "digests",
    ).where(F.col("size") >= least_bytes)
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        digests.join(last.where("n > 1"), "digest")
        .where("page_id < refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    revisits = staging.write(revisits, "revisits")

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size
    )
    revisit = F.col("refers_to").isNotNull()
    content = F.concat(http, F.lit(END), F.when(revisit, "").otherwise(html))
    kind = F.when(revisit, "revisit").otherwise("response")
    # White space and control characters can't stand in an address or header.
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "refers_to"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(content).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), content)
    folder = f"{staging.folder}/streams"
    records = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")
    records.select(record.alias("record")).write.option("lineSep", END).option("compression", "gzip").text(folder)
    return folder


def _open(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def _records(stream) -> Iterator[bytes]:
    """The records of a gzip stream of one or more members, one in memory at a time."""
    inflate, held, size = zlib.decompressobj(wbits=31), bytearray(), None
    while data := stream.read(READ_BYTES):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(wbits=31)
        start = 0
        while True:
            if size is None:
                head = held.find(END.encode(), start)
                if head < 0:
                    break
                length = re.search(rb"(?im)^content-length:\s*(\d+)", held[start:head])
                size = head - start + 4 + int(length[1]) + 4
            if len(held) < start + size:
                break
            yield bytes(held[start : start + size])
            start, size = start + size, None
        del held[:start]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _fields(record: bytes) -> tuple[dict[str, str], bytes]:
    head, content = record.split(END.encode(), 1)
    lines = head.decode("utf-8").split("\r\n")[1:]
    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    return fields, content[:-4]


def normalise_archives(spark: SparkSession, archives: str, staging: Staging) -> DataFrame:
    """Rewrite gzip archives with a member for each record; returns their offset index.

    ``archives`` is a folder of WARC files, each compressed as a whole or in
    any other way.  The index has a row for each record: ``archive``,
    ``offset``, ``length``, ``record_type``, ``record_id``.  It is written
    beside the new archives and names only complete ones: what a failed
    attempt leaves behind has a name of its own.
    """
    target = f"{staging.folder}/archives"
    files = spark.read.format("binaryFile").load(archives).select("path", "length").where("length > 0")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            name = f"{target}/{uuid.uuid4().hex}.warc.gz"
            (source, read), (sink, write) = _open(path), _open(name)
            sink.create_dir(write.rpartition("/")[0], recursive=True)
            rows, offset = [], 0
            with source.open_input_stream(read, compression=None) as old:
                with sink.open_output_stream(write, compression=None) as new:
                    for record in _records(old):
                        fields, _ = _fields(record)
                        member = gzip.compress(record, 6, mtime=0)
                        new.write(member)
                        kind, key = fields["warc-type"], fields["warc-record-id"]
                        rows.append((name, offset, len(member), kind, key))
                        offset += len(member)
            if rows:
                names = ["archive", "offset", "length", "record_type", "record_id"]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    return staging.write(files.repartition(max(1, files.count())).mapInArrow(rewrite, INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """Read records by their offsets: RECORDS columns.

    Length and digest are those of the full payload: computed from the
    content of a response, and as the header states them for a revisit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    system, path = _open(name)
                    file = system.open_input_file(path)
                fields, content = _fields(gzip.decompress(file.read_at(row["length"], row["offset"])))
                http, payload = content.split(END.encode(), 1)
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if row["record_type"] == "revisit":
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                refers = fields.get("warc-refers-to")
                rows.append((row["record_id"], row["record_type"], refers, size, digest))
            names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    spread = index.repartitionByRange(size // TASK_BYTES + 1, "archive", "offset")
    return spread.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
