"""Connected components of a link table, as repeated joins over stored tables.

Each pass points every vertex at the smallest neighbour it can see, first from
its larger neighbours and then among its smaller ones, until all links of a
component lead straight to its smallest vertex. The passes needed grow with
the logarithm of the longest chain. Each pass is written and read back, which
cuts the lineage and survives lost executors; only a count and a checksum come
to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import store


def components(spark: SparkSession, links: DataFrame, run_dir: str) -> DataFrame:
    """``vertex, root`` for every linked vertex but the roots themselves.

    ``links`` has two columns of one orderable type. Links of a vertex to
    itself and links with a null are ignored; repeated links do no harm.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("vertex"), F.least(a, b).alias("root")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    stars, seen = store.write_and_reread(spark, pairs.distinct(), f"{run_dir}/links-0"), None
    for step in range(1, 1000):
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("vertex", "root").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        stars = store.write_and_reread(spark, _small_star(_large_star(stars)), f"{run_dir}/links-{step}")
    return stars


def _large_star(stars: DataFrame) -> DataFrame:
    """Point the larger neighbours of each vertex at its smallest neighbour or itself."""
    both = stars.select(F.col("vertex").alias("at"), F.col("root").alias("to")).unionByName(
        stars.select(F.col("root").alias("at"), F.col("vertex").alias("to"))
    )
    least = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("low"))
    larger = both.where(F.col("to") > F.col("at"))
    return larger.join(least, "at").select(F.col("to").alias("vertex"), F.col("low").alias("root")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Point each vertex and its smaller neighbours at the smallest of them."""
    least = stars.groupBy("vertex").agg(F.min("root").alias("low"))
    moved = stars.join(least, "vertex").where(F.col("root") != F.col("low")).select(F.col("root").alias("vertex"), "low")
    return least.unionByName(moved).distinct().withColumnRenamed("low", "root")
