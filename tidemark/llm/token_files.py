"""Token ids of all documents in binary files, in the order of their ids.

Ids are replaced by their rank among all tokens, most frequent first, and each
rank takes as few whole bytes as it needs. The lengths stand apart from the
data, four to a control byte, so a reader finds all values of a block at once
by looking the control bytes up in a table.

A file is a row of blocks. Each begins with three little-endian numbers of four
bytes: how many values, control bytes and data bytes follow. The index has one
row per block with the documents in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import bpe, files
from tidemark.sources import store

#: Values in one block; a longer document has a block of its own.
BLOCK_VALUES = 1 << 20

#: Byte lengths of the four values that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of unsigned numbers of up to four bytes."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < size[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(size) - size
    source = np.frombuffer(data + bytes(3), np.uint8)
    out = source[start].astype(np.uint32)
    for byte in (1, 2, 3):
        long = np.flatnonzero(size > byte)
        out[long] |= source[start[long] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


def _ranked(tokens: DataFrame, size: int, dtype: np.dtype) -> np.ndarray:
    """Token ids by falling frequency over all rows; a fixed number of counts per task meet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    counts = tokens.mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size, np.int64)
    total[counts["token"]] = counts["n"]
    return np.argsort(-total, kind="stable").astype(np.uint32)


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    path: str,
    end_id: int,
    run_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Encode all texts with the tokenizer file ``path``, each followed by ``end_id``, and write the files.

    Documents are stored in ascending order of their id, null first; rows that
    repeat an id are all stored. Returns the folder for ``read_tokens``.
    """
    run = store.new_run_dir(spark, "token_files", run_dir)
    codec = bpe.codec(path)
    dtype, end = codec.dtype, np.array([end_id], codec.dtype).tobytes()
    rows = docs.select(F.col(id_col).alias("id"), bpe.tokens(F.col(text_col), path).alias("tokens"))
    rows.write.option("compression", "zstd").parquet(f"{run}/ids")
    rows = spark.read.parquet(f"{run}/ids").select("id", F.concat("tokens", F.lit(end)).alias("tokens"))
    order = _ranked(rows.select("tokens"), codec.size, dtype)
    spark.createDataFrame([(order.tobytes(),)], "ranked binary").write.parquet(f"{run}/order")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    sent = spark.sparkContext.broadcast(rank)
    schema = f"part int, block int, file string, offset bigint, length bigint, ids array<{rows.schema['id'].dataType.simpleString()}>, sizes array<bigint>"
    names = ["part", "block", "file", "offset", "length", "ids", "sizes"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file = TaskContext.get().partitionId(), f"{run}/tokens/{uuid.uuid4().hex}.bin"
        out, offset, block = None, 0, 0
        try:
            for batch in batches:
                sizes = np.array([len(x) // dtype.itemsize for x in batch.column(1).to_pylist()], np.int64)
                cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_VALUES)) + 1
                for own in np.split(np.arange(len(sizes)), cuts):
                    if not len(own):
                        continue
                    if out is None:
                        out = files.create(file)
                    some = batch.slice(int(own[0]), len(own))
                    values = sent.value[np.frombuffer(b"".join(some.column(1).to_pylist()), dtype)]
                    control, data = pack(values)
                    written = np.array([len(values), len(control), len(data)], "<u4").tobytes() + control + data
                    out.write(written)
                    held = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), pa.concat_arrays([some.column(0)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([file]), pa.array([offset]), pa.array([len(written)]), held, pa.array([sizes[own].tolist()])],
                        names=names,
                    )
                    offset, block = offset + len(written), block + 1
        finally:
            if out is not None:
                out.close()

    # The second key deals out rows that repeat an id.
    ordered = rows.repartitionByRange("id", F.xxhash64("tokens")).sortWithinPartitions("id")
    store.write_table(ordered.mapInArrow(write, schema), f"{run}/index")
    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``id, start, tokens`` of every stored document: its ids as 4-byte numbers, and how many ids come before them."""
    index = spark.read.parquet(f"{folder}/index")
    order = np.frombuffer(spark.read.parquet(f"{folder}/order").first()[0], np.uint32)
    blocks = index.select("part", "block", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    # One number per file comes to the driver; places within a file are added up per file.
    base, starts = 0, {}
    for row in blocks.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").toLocalIterator():
        starts[row.part], base = base, base + row.n
    sent = spark.sparkContext.broadcast((order, starts))
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, first = sent.value
        for batch in batches:
            for at, row in enumerate(batch.select(["part", "file", "offset", "length", "before"]).to_pylist()):
                (data,) = files.read_ranges(row["file"], [(row["offset"], row["length"])])
                n, control, size = np.frombuffer(data[:12], "<u4").tolist()
                values = ranked[unpack(data[12 : 12 + control], data[12 + control : 12 + control + size], n)]
                sizes = np.array(batch.column("sizes")[at].as_py(), np.int64)
                ends = np.append(0, np.cumsum(sizes))
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * ends), pa.py_buffer(values.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at].values, pa.array(first[row["part"]] + row["before"] + ends[:-1]), held.cast(pa.binary())], names=["id", "start", "tokens"]
                )

    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    placed = index.withColumn("before", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    return placed.mapInArrow(read, f"id {kind}, start bigint, tokens binary")
