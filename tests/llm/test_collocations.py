"""Phrase mining against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import collocations


def plain_counts(docs, longest=4):
    found = defaultdict(Counter)
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    return found


def plain_collocations(docs, least, covered=80, best=2000):
    out = []
    for lang, f in plain_counts(docs).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if c >= least and len(p) > 1}
        rows = []
        for p, a in frequent.items():
            parts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(parts)
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and inside(q) and 100 * c >= covered * a for q, c in frequent.items()):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["New", "york", "the", "the", "of", "é", "ß-x", "a\x1cb", "City", "to", "be", "de", "en", "und"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ? "]
    docs = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 40)))) for _ in range(n)]
    return docs + [("en", None), ("en", ""), (None, " . "), ("und", "New York City")] + [("fr", "only in copies, to be sure")] * 9


@pytest.mark.parametrize(("least", "best"), [(8, 2000), (3, 7)])
def test_equals_a_plain_count(spark, scratch, least, best):
    docs = made_up(least, 250)
    rows = spark.createDataFrame([(lang, t, 1, "x") for lang, t in docs], "lang string, text string, n int, phrase string").repartition(4)
    found = collocations.collocations(spark, rows, scratch, least=least, best=best)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(docs, least, best=best)


def test_nothing_is_missed_without_proposals(spark, scratch):
    docs = made_up(1, 120)
    rows = spark.createDataFrame(docs, "lang string, text string")
    # A sample of next to nothing proposes no phrase, and a tiny bit table proposes nearly all.
    for n, (sample, size) in enumerate([(1e-9, 1 << 16), (0.5, 16)]):
        found = collocations.frequent_phrases(spark, rows, f"{scratch}/{n}", least=5, sample=sample, table_bytes=size)
        got = {(r.series, r.phrase): r.n for r in found.where("size > 0").collect()}
        assert found.where("size > 0").count() == len(got)
        assert got == {(lang, " ".join(p)): c for lang, f in plain_counts(docs).items() for p, c in f.items() if c >= 5}


def test_empty_table(spark, scratch):
    assert collocations.collocations(spark, spark.createDataFrame([], "lang string, text string"), scratch).count() == 0
