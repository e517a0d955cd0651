"""Write pages as compressed WARC archives and read archives in byte ranges.

Each record is a gzip member of its own.  A reading task scans its range for
the gzip magic, keeps a candidate only if it decodes to a WARC header, and owns
the records that start in its range, wherever they end; so one large archive
is read by many tasks.

Pages with equal payloads of some size are stored once: the page with the
largest id holds the payload and the others refer to it.  NULL pages have an
empty payload; records without a page id or address leave that header out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.llm.tables import ship_code
from sporeline.session import materialize, work_dir

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
_CHUNK = 1 << 18
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the page that holds the same payload, or NULL for pages that keep their own."""
    payload = F.coalesce("html", F.lit(""))
    marked = pages.withColumn("_digest", F.sha1(payload))
    holders = (marked.where(F.octet_length(payload) >= least_bytes).groupBy("_digest")
               .agg(F.max("page_id").alias("_holder"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies"))
    other = F.col("page_id").isNull() | (F.col("page_id") != F.col("_holder"))
    return marked.join(holders, "_digest", "left").withColumn("refers_to", F.when(other, F.col("_holder"))).drop("_digest", "_holder")


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _HTTP if refers_to is not None else _HTTP + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Payload-Length: {len(payload)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again writes another file; only files that a finished task returns are read.
        store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        records = size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                columns = (batch.column(c) for c in ("page_id", "url", "html", "refers_to"))
                for row in zip(*columns):
                    record = _record(*(value.as_py() for value in row), date)
                    out.write(record)
                    records, size = records + 1, size + len(record)
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{path.rsplit('/', 1)[1]}"], "records": [records], "bytes": [size]})
    return write


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in the shared folder: file, records, bytes.

    ``date`` is the capture date that every record states.
    """
    spark = pages.sparkSession
    ship_code(spark)
    rows = mark_revisits(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
    written = rows.select("page_id", "url", "html", "refers_to").mapInArrow(_writer(work_dir(spark, "archives"), date), "file string, records long, bytes long")
    return materialize(spark, written, "archive-list")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(said[name][10:-1]) if name in said else None
    payload = block[: int(said["Content-Length"])].partition(b"\r\n\r\n")[2]
    length = int(said.get("WARC-Payload-Length", len(payload)))
    digest = base64.b32decode(said["WARC-Payload-Digest"][5:])
    kind = said["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {said.get('WARC-Record-ID')} differs from its digest")
    return page("WARC-Record-ID"), said.get("WARC-Target-URI"), kind, length, digest.hex(), page("WARC-Refers-To"), payload.decode() if kind == "response" else None


def _members(source, start: int, end: int, size: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start in a range of a file."""
    held, base = source.read_at(min(end + 2, size) - start, start), start
    at = held.find(MAGIC)
    while 0 <= at and base + at < end:
        unpacker = zlib.decompressobj(31)
        parts, fed = [], at
        try:
            parts.append(unpacker.decompress(held[fed: fed + _CHUNK]))
            while sum(map(len, parts[:2])) < 5 or (parts[0] + b"".join(parts[1:2])).startswith(b"WARC/"):
                fed += _CHUNK
                if unpacker.eof:
                    break
                if fed >= len(held):
                    more = source.read_at(min(_CHUNK, size - base - len(held)), base + len(held))
                    if not more:
                        break
                    fed, held = len(held), held + more
                parts.append(unpacker.decompress(held[fed: fed + _CHUNK]))
        except zlib.error:
            parts = []
        record = b"".join(parts)
        if unpacker.eof and record.startswith(b"WARC/"):
            yield record
            at = min(fed, len(held)) - len(unpacker.unused_data)
            at = held.find(MAGIC, at)
        else:
            at = held.find(MAGIC, at + 1)


def _reader(payload: bool) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"][: 7 if payload else 6]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for file, start, end, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "end", "bytes"))):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    rows = []
                    for record in _members(source, start, end, size):
                        rows.append(_parse(record))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds[: len(names)])], names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds[: len(names)])], names)
    return read


def read_archives(files: DataFrame, payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of archives, ``files`` being rows of file and bytes; every range of a file is read by itself."""
    spark = files.sparkSession
    ship_code(spark)
    ranges = (files.where("bytes > 0").withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))))
              .select("file", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"), "bytes"))
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", html string" * payload
    return ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "start").mapInArrow(_reader(payload), schema)
