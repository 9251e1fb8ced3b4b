"""Shards of made-up documents: every row once, near equal sizes, gapless slots, and cuts at exact medians."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import shards


def documents(spark, n=900, seed=2):
    rng = random.Random(seed)
    # One source holds a third of the rows, with one text over and over.
    rows = [(i, "same text " * 3 if i % 3 == 0 else "é" * rng.randint(0, 300), rng.choice(["en", "de", None]), "big" if i % 3 == 0 else f"s{rng.randint(1, 9)}", float(i % 7)) for i in range(n)]
    rows += [(None, None, None, None, float("nan")), (5000, "x" * 9000, "en", "s1", float("inf"))]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, `shard` double").repartition(5)


@pytest.mark.parametrize("count", [1, 2, 7, 8])
def test_sizes_are_near_equal_and_slots_have_no_gaps(spark, scratch, count):
    docs = documents(spark)
    found = shards.read_shards(spark, shards.write_shards(spark, docs, count, run_dir=scratch, dimensions=("lang", "source", "shard")))
    assert sorted(map(str, found.select("doc.*").collect())) == sorted(map(str, docs.collect()))
    rows = found.select("shard", "slot", shards.size("doc.text").alias("size")).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(count)]
    assert max(sizes) - min(sizes) <= 2 * 9001
    for s in range(count):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_equal_documents_give_equal_shards(spark, scratch):
    docs = documents(spark, 1000).where("doc_id < 1000")
    found = shards.read_shards(spark, shards.write_shards(spark, docs, 8, run_dir=scratch, dimensions=("lang", "source", "shard")))
    sizes = [r[1] for r in found.groupBy("shard").agg(F.sum(shards.size("doc.text"))).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 3 * 601


def test_a_cut_is_the_weighted_median_of_the_widest_dimension(spark, scratch):
    rows = [(float(a), 0.5, i, i, w) for i, (a, w) in enumerate([(5, 1), (1, 10), (2, 4), (9, 3), (7, 2), (1, 1)])]
    points = spark.createDataFrame(rows, "c0 double, c1 double, mark bigint, row bigint, size bigint")
    (level,) = shards.build_tree(spark, points, 2, 2, scratch)
    # 21 bytes in the order 1, 1, 2, 5, 7, 9: the middle one lies in the second document with value 1.
    assert level == {0: shards.Cut(0, 1, 1.0, 5, 5)}


def test_target_bytes_small_and_empty_tables(spark, scratch):
    docs = documents(spark).select("doc_id", "text", "lang")
    total = docs.agg(F.sum(shards.size("text"))).first()[0]
    one = lambda d, name, **how: shards.read_shards(spark, shards.write_shards(spark, d, run_dir=f"{scratch}/{name}", dimensions=("lang",), **how))
    assert one(docs, "a", target_bytes=total // 3 - 1).select("shard").distinct().count() == 4
    few = one(docs.where("doc_id in (1, 2)"), "b", shards=8).collect()
    assert len(few) == 2 and all(0 <= r.shard < 8 for r in few)
    assert one(docs.limit(0), "c", shards=8).count() == 0
    with pytest.raises(ValueError):
        shards.write_shards(spark, docs)
