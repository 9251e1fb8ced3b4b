"""Web pages stored as WARC files, with an index of every record that comes first when reading.

Each task writes one file of records, each compressed by itself, and gives
their offsets, lengths, URLs and digests to the index table. Only files whose
task succeeded are in the index, so a repeated task does no harm. Readers take
records from the index, sort them by place and read neighbouring ones in one
go.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import files
from tidemark.sources import store

#: Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 100

INDEX = "file string, offset bigint, length bigint, url string, digest string, record_id string, record_type string"
RECORD = "record_type string, record_id string, url string, digest string, refers_to string, payload_bytes bigint, payload binary"
_ID = "urn:page:"
_DATE = "1970-01-01T00:00:00Z"


def _record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record; a revisit keeps the HTTP header, with the full payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_ID}{quote(page_id)}>", f"WARC-Date: {_DATE}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: quote(m[0]), url)}")
    head.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_ID}{quote(refers_to)}>")
        payload = b""
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _parsed(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    named = lambda key: unquote(fields[key][1 + len(_ID) : -1]) if key in fields else None
    return {
        "record_type": fields["WARC-Type"],
        "record_id": named("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": named("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    run_dir: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per page and return the stored index.

    Of equal payloads of ``MIN_REVISIT_BYTES`` or more, the page with the
    smallest id keeps the payload and the others refer to it; rows that repeat
    that id all keep it, and so do pages without an id if none of them has
    one. A null payload is empty, a null URL is left out.
    """
    run = store.new_run_dir(spark, "warc", run_dir)
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    same = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
    firsts = same.agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(firsts, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", "digest", refers.cast("string").alias("refers_to")
    )
    names = [c.split()[0] for c in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, offset = f"{run}/warc/{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                index = []
                for page, url, value, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None:
                        out = files.create(file)
                    gzip = zlib.compressobj(1, wbits=31)
                    data = gzip.compress(_record(page, url, value.encode(), digest, refers_to)) + gzip.flush()
                    out.write(data)
                    index.append((file, offset, len(data), url, digest, page, "revisit" if refers_to else "response"))
                    offset += len(data)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if any(x is not None for x in c) else pa.array(c, pa.string()) for c in zip(*index, strict=True)], names=names)
        finally:
            if out is not None:
                out.close()

    store.write_table(rows.mapInArrow(write, INDEX), f"{run}/index")
    return spark.read.schema(INDEX).parquet(f"{run}/index")


def read_records(selected: DataFrame) -> DataFrame:
    """The records of some rows of the index, with their payloads (null for revisits).

    Rows are dealt out by place, so each task reads a stretch of few files.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                stop = at
                while stop < len(rows) and rows[stop]["file"] == rows[at]["file"]:
                    stop += 1
                some: list[dict] = []
                for data in files.read_ranges(rows[at]["file"], [(r["offset"], r["length"]) for r in rows[at:stop]]):
                    some.append(_parsed(zlib.decompress(data, wbits=31)))
                    if len(some) == 500:
                        yield _batch(some)
                        some = []
                if some:
                    yield _batch(some)
                at = stop

    kinds = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    _batch = lambda some: pa.RecordBatch.from_pylist(some, schema=kinds)
    places = selected.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)
