"""Stored tables that are brought up to date by rewriting only the partitions that change.

A table's folder holds partitions, each written once and never touched again,
and a list of which partitions make up each version of the table. A new
version counts once its list is stored, so readers see the table either before
or after a change, and an update that is cut short leaves no trace in it.
Replaced partitions stay for readers of older versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import store

_LIST = "version bigint, part string, folder string"


def _parts(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The latest version and the folder of each of its partitions."""
    if not store.exists(spark, f"{path}/versions"):
        return 0, {}
    listed = spark.read.schema(_LIST).parquet(f"{path}/versions")
    rows = listed.where(F.col("version") == listed.agg(F.max("version")).first()[0]).collect()
    return rows[0].version, {r.part: r.folder for r in rows if r.part is not None}


def read(spark: SparkSession, path: str, schema: str, parts: list[str] | None = None) -> DataFrame:
    """The table's latest version, or only some of its partitions."""
    held = _parts(spark, path)[1]
    folders = [f"{path}/{held[p]}" for p in sorted(held) if parts is None or p in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update(spark: SparkSession, path: str, rows: DataFrame, part: str, schema: str, among: list[str] | None = None) -> list[str]:
    """Make the table hold exactly ``rows`` and return the partitions that had to be written or dropped.

    ``part`` is an SQL expression that names the partition of a row, with
    letters, digits, ``-`` and ``_`` only; rows without one share a partition.
    With ``among``, ``rows`` are the new contents of those partitions only, and
    the others stay as they are. Rows may come in any order; columns are those
    of ``schema``. One writer at a time may update a table.
    """
    version, held = _parts(spark, path)
    columns = spark.createDataFrame([], schema).columns
    named = lambda df: df.select(*columns, F.coalesce(F.expr(part).cast("string"), F.lit("none")).alias("part"))
    digest = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))).alias("digest")
    sums = lambda df: {r.part: tuple(r.digest) for r in df.groupBy("part").agg(digest).collect()}
    new = named(rows).persist()
    before, after = sums(named(read(spark, path, schema, among))), sums(new)
    changed = sorted(p for p in {*before, *after} if before.get(p) != after.get(p))
    if version and not changed:
        new.unpersist()
        return []
    written = [p for p in changed if p in after]
    folder = f"rows-{uuid.uuid4().hex}"
    if written:
        store.write_table(new.where(F.col("part").isin(written)).repartition("part"), f"{path}/{folder}", ("part",))
    new.unpersist()
    held = {p: f for p, f in held.items() if p not in changed} | {p: f"{folder}/part={p}" for p in written}
    listed = [(version + 1, p, folder) for p, folder in held.items()] or [(version + 1, None, None)]
    store.write_table(spark.createDataFrame(listed, _LIST).coalesce(1), f"{path}/versions", mode="append")
    return changed
