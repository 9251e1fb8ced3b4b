"""Ranked search against a plain rewrite of its scores. All texts are made up."""

import math
import random
import re
from collections import Counter

from tidemark.llm import ranked_search


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for name, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(name, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda x: x[:3])[:best])]
    return sorted(out, key=str)


def test_equals_a_plain_rewrite(spark, scratch):
    rng = random.Random(3)
    words = ["Alpha", "beta", "g4mma", "délta", "x-y", "ÉPS", "zeta", "eta", "the", "the", "THE"]
    made_up = lambda n: " ".join(rng.choice(words) for _ in range(rng.randint(0, n)))
    docs = [(i, made_up(12)) for i in range(400)] + [(7, "alpha alpha"), (None, "alpha alpha"), (401, None), (402, ""), (403, "... \x7f"), (404, "zeta " * 9000)]
    docs += [(i, "rare the beta") for i in range(500, 560)]
    items = [(1, "alpha beta beta"), (1, "alpha beta beta"), (2, "missing"), (3, None), (None, "The rare Délta"), (5, "zeta eps ÉPS x y")]
    rows = spark.createDataFrame([(i, t, 0, "k") for i, t in docs], "doc_id int, text string, score int, item string").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    expected = plain_search(docs, items, 20)
    for n, size in enumerate((8 << 20, 400)):
        found = ranked_search.search(spark, rows, asked, f"{scratch}/{n}", query_bytes=size)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.search(spark, docs.limit(0), items, scratch + "/a").count() == 0
    assert ranked_search.search(spark, docs, items.limit(0), scratch + "/b").count() == 0
