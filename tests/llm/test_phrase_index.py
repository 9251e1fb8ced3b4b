"""Benchmark phrases in made-up documents, against a plain search."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, phrase_index, text


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(doc, items):
    own, hit, found = words(doc), set(), set()
    for name, item in items:
        asked = words(item)
        for at in range(max(1, len(asked) - 9) if asked else 0):
            window = asked[at : at + 10]
            for start in range(len(own) - len(window) + 1):
                if own[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    some = lambda n: [rng.choice(("a", "b", "cé", "D9", "e")) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice((1, 3, 9, 10, 14))))) for i in range(12)] + [(12, None), (13, "!!"), (3, "zz top")]
    docs = []
    for i in range(40):
        body = some(rng.choice((0, 2, 30, 60)))
        if i % 3 == 0:
            body[5:5] = (rng.choice(items)[1] or "").split()
        docs.append((i, ", ".join(body)))
    return docs + [(7, None), (7, ""), (None, "zz Top"), (8, "zz"), (8, "top")], items


@pytest.mark.parametrize("query_bytes", [1 << 20, 400])
def test_matches_equal_a_plain_search(spark, scratch, query_bytes):
    docs, items = made_up(query_bytes)
    found = phrase_index.find_phrases(
        spark,
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"),
        scratch,
        query_bytes=query_bytes,
    ).select("doc_id", "n_words", phrase_index.covered("hits").alias("hit"), F.array_sort("items").alias("items"))
    order = lambda rows: sorted(rows, key=str)
    assert order([tuple(r) for r in found.collect()]) == order([(i, *plain(t, items)) for i, t in docs])


def test_proximity_matches_need_all_words_close_together(spark, scratch):
    item = "one two three four five six seven eight nine ten"
    moved = "ten nine eight seven six and one two three four five"
    far = "one two three four five " + "x " * 40 + "six seven eight nine ten"
    docs = spark.createDataFrame([(1, moved), (2, far), (3, item), (4, item.replace("ten", "tin"))], "doc_id int, text string")
    found = phrase_index.find_phrases(spark, docs, spark.createDataFrame([("q", item)], "item_id string, text string"), scratch)
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: ([], ["q"]), 2: ([], []), 3: (["q"], []), 4: ([], [])}


def test_filter_keeps_clean_rows_and_their_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "say: a b c!", "x"), (1, "clean", "x"), (1, "clean", "x"), (None, None, None)], "doc_id int, text string, hits string")
    items = spark.createDataFrame([(1, "A b c")], "item_id int, text string")
    kept = phrase_index.without_benchmark(spark, docs, items, scratch + "/a")
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean", "clean"]
    assert phrase_index.without_benchmark(spark, docs.limit(0), items, scratch + "/b").count() == 0
    assert phrase_index.without_benchmark(spark, docs, items.limit(0), scratch + "/c").count() == 4


def test_documents_without_benchmark_keep_columns_of_any_name(spark, scratch):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {passage}", 0), (2, "clean", 0), (2, "clean", 0), (3, None, 0)], "doc_id int, text string, `a.b` int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    kept = phrase_index.without_benchmark(spark, docs, benchmark, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]


def test_texts_stay_in_place_while_few_hold_a_passage(spark, scratch):
    spark.createDataFrame([(1, "say: a b c!"), (2, "clean")], "doc_id int, text string").write.parquet(scratch + "/docs")
    kept = phrase_index.without_benchmark(spark, spark.read.parquet(scratch + "/docs"), spark.createDataFrame([(1, "A b c")], "item_id int, text string"), scratch)
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and [r.doc_id for r in kept.collect()] == [2]


@pytest.mark.parametrize("block_bytes", [fingerprints.BLOCK_BYTES, phrase_index.INDEX_BYTES])
def test_words_of_a_large_batch_are_found_in_little_memory(block_bytes):
    texts = pa.array(["made up words " * 10_000] * 120)
    tracemalloc.start()
    found = sum(len(part.keys()) for part in text.blocks(texts, text.ALNUM, block_bytes=block_bytes))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 3 * 10_000 * 120 and peak < 64 << 20
