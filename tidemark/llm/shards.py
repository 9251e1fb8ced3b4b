"""Shards of near equal size whose documents resemble each other, cut by a k-d tree over their metadata.

All documents start in one node. A node that is to fill several shards is
split along its widest metadata dimension, at the place that divides its bytes
by the number of shards on either side (the weighted median, for an even
number). Places are found exactly and for all nodes of a level at once: rows
are sorted over the cluster, the sums of the sorted parts show in which part a
node's cut lies, and only that part's rows are added up one by one. Rows with
equal metadata are told apart by their text and then by their other columns,
so a source with a third of all documents is cut like any other.

The tree has one cut per shard. It is applied to whole documents in a single
pass, which writes each shard's files.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import store

DIMENSIONS = ("lang", "source", "n_chars")

_PLACE = ("at", "mark", "row")


@dataclass
class Cut:
    """Rows up to ``(at, mark, row)`` along dimension ``axis`` go to the first ``left`` shards of the node."""

    axis: int
    left: int
    at: float
    mark: int
    row: int


def coordinate(name: str, kind: T.DataType) -> Column:
    """A metadata column as a number: numbers on a logarithmic scale, other values by their hash; null is 0."""
    column = F.col(f"`{name}`")
    if isinstance(kind, T.NumericType):
        value = column.cast("double")
        usable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
        return F.when(usable, F.signum(value) * F.log1p(F.abs(value))).otherwise(0.0)
    hashed = F.shiftrightunsigned(F.xxhash64(column.cast("string")), 11) / float(1 << 53)
    return F.when(column.isNull(), 0.0).otherwise(hashed)


def _places(docs: DataFrame, dimensions: tuple[str, ...], text_col: str) -> list[Column]:
    """What the tree looks at: the coordinates, the text's checksum and a hash of the whole row."""
    kinds = {f.name: f.dataType for f in docs.schema}
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    mark = F.crc32(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary"))
    return [*[coordinate(d, kinds[d]).alias(f"c{i}") for i, d in enumerate(dimensions)], mark.alias("mark"), whole.alias("row")]


def size(text: str | Column) -> Column:
    """Bytes of a text in UTF-8, and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def routed(tree, dimensions: int) -> Column:
    """The first shard of the node that a row has reached in the broadcast ``tree``."""

    @F.arrow_udf("int")
    def node(*columns: pa.Array) -> pa.Array:
        *axes, mark, row = (c.to_numpy(zero_copy_only=False) for c in columns)
        out = np.zeros(len(mark), np.int32)
        for level in tree.value:
            low = out.copy()
            for first, cut in level.items():
                own = np.flatnonzero(low == first)
                at, m = axes[cut.axis][own], mark[own]
                stays = (at < cut.at) | ((at == cut.at) & ((m < cut.mark) | ((m == cut.mark) & (row[own] <= cut.row))))
                out[own[~stays]] += cut.left
        return pa.array(out)

    return node(*[f"c{i}" for i in range(dimensions)], "mark", "row")


def _cuts(spark: SparkSession, points: DataFrame, goals: list[tuple], path: str) -> list:
    """The place of each node's cut; ``goals`` has the node, its axis and the bytes wanted before the cut."""
    # One row per node, and nodes are no more than shards.
    asked = F.broadcast(spark.createDataFrame(goals, "node int, axis int, goal double"))
    axes = F.array(*[c for c in points.columns if c[0] == "c"])
    along = points.join(asked, "node").select("node", axes[F.col("axis")].alias("at"), "mark", "row", "size")
    ordered = along.repartitionByRange("node", *_PLACE).withColumn("part", F.spark_partition_id())
    ordered = store.write_and_reread(spark, ordered, path)
    sums = ordered.groupBy("node", "part").agg(F.sum("size").alias("bytes"))
    upto = Window.partitionBy("node").orderBy("part")
    reached = sums.withColumn("upto", F.sum("bytes").over(upto)).join(asked, "node").where(F.col("upto") >= F.col("goal"))
    first = reached.groupBy("node").agg(F.min(F.struct("part", (F.col("upto") - F.col("bytes")).alias("before"), "goal")).alias("f"))
    first = F.broadcast(first.select("node", "f.*"))
    inside = ordered.join(first, ["node", "part"])
    running = F.col("before") + F.sum("size").over(Window.partitionBy("node").orderBy(*_PLACE))
    return inside.withColumn("upto", running).where(F.col("upto") >= F.col("goal")).groupBy("node").agg(F.min(F.struct(*_PLACE)).alias("p")).collect()


def build_tree(spark: SparkSession, points: DataFrame, dimensions: int, shards: int, run_dir: str) -> list[dict[int, Cut]]:
    """The cuts of each level by the first shard of the node; ``points`` has coordinates, ``mark``, ``row`` and ``size``."""
    tree: list[dict[int, Cut]] = []
    nodes, whole = {0: shards}, None
    while max(nodes.values()) > 1:
        reached = points.withColumn("node", routed(spark.sparkContext.broadcast(tree), dimensions))
        spans = [(F.max(f"c{i}") - F.min(f"c{i}")).alias(f"s{i}") for i in range(dimensions)]
        level: dict[int, Cut] = {}
        goals = []
        for r in reached.groupBy("node").agg(F.sum("size").alias("bytes"), *spans).collect():
            width = [r[f"s{i}"] for i in range(dimensions)]
            whole = whole or width
            if nodes[r.node] > 1:
                share = [w / a if a else 0.0 for w, a in zip(width, whole, strict=True)]
                goals.append((r.node, share.index(max(share)), r.bytes * (nodes[r.node] // 2) / nodes[r.node]))
        if not goals:
            break
        axis = {node: a for node, a, _ in goals}
        for node, p in _cuts(spark, reached, goals, f"{run_dir}/level-{len(tree)}"):
            level[node] = Cut(axis[node], nodes[node] // 2, p["at"], p["mark"], p["row"])
        tree.append(level)
        halves = [((first, own // 2), (first + own // 2, own - own // 2)) for first, own in nodes.items()]
        nodes = {first: own for pair in halves for first, own in pair if own}
    return tree


def write_shards(
    spark: SparkSession,
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    run_dir: str | None = None,
    dimensions: tuple[str, ...] = DIMENSIONS,
    text_col: str = "text",
) -> str:
    """Write ``docs`` in ``shards`` shards, or as many as ``target_bytes`` needs, and return the folder for ``read_shards``.

    Shards are numbered from 0 and differ in size by about one document. With
    fewer documents than shards, some stay empty. Null metadata and null texts
    are allowed. Rows that are equal in all columns always share a shard.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    run = store.new_run_dir(spark, "shards", run_dir)
    places = _places(docs, dimensions, text_col)
    points = store.write_and_reread(spark, docs.select(*places, size(F.col(f"`{text_col}`")).alias("size")), f"{run}/points")
    if shards is None:
        total = points.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    tree = spark.sparkContext.broadcast(build_tree(spark, points, len(dimensions), shards, run))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *places)
    held = held.select("doc", "row", routed(tree, len(dimensions)).alias("shard"))
    ordered = held.repartitionByRange("shard", "row").sortWithinPartitions("shard", "row")
    ordered = ordered.select("shard", F.monotonically_increasing_id().alias("place"), "doc")
    # Shards without files have no columns to read, so those are kept apart.
    store.write_table(spark.createDataFrame([], ordered.schema), f"{run}/columns")
    store.write_table(ordered, f"{run}/shards", ("shard",))
    return run


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``shard``, ``slot`` and ``doc`` (the whole row) of every document; slots count from 0 in each shard."""
    kept = spark.read.schema(spark.read.parquet(f"{folder}/columns").schema).parquet(f"{folder}/shards")
    # The rows of a shard that one task wrote have consecutive places.
    part = F.shiftright("place", 33)
    parts = kept.groupBy("shard", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # At most one row per writing task and one per shard.
    return kept.withColumn("part", part).join(F.broadcast(parts), ["shard", "part"]).select(
        "shard", (F.col("place") + F.col("shift")).alias("slot"), "doc"
    )
