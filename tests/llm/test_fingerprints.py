"""Fingerprints against a plain rewrite, links against all pairs, and groups of odd rows. All texts are made up."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tidemark.llm import components, fingerprints

TEXTS = ["Hello  wörld 9x\n a b", "", None, "  a b\n", "zz", "A b c d e f\t\tg", "é é é é é é é", "word " * 3000]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, max_bits=4):
    root = {m: m for m in marks}
    def top(m):
        while root[m] != m:
            m = root[m]
        return m
    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {m: top(m) for m in marks}


def same_groups(found, expected):
    by = lambda groups: {frozenset(m for m in groups if groups[m] == r) for r in set(groups.values())}
    return by(found) == by(expected)


def test_fingerprints_equal_a_plain_rewrite():
    assert fingerprints.fingerprints(pa.array(TEXTS)).tolist() == [plain_fingerprint(t) for t in TEXTS]


def test_fuzzy_keys_meet_for_every_error_pattern():
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    for errors in range(5):
        other = marks.copy()
        for row in range(len(other)):
            for bit in rng.choice(64, errors, replace=False):
                other[row] ^= np.uint64(1 << int(bit))
        left = np.concatenate(fingerprints._keys(marks, True), axis=1)
        right = np.concatenate(fingerprints._keys(other, False), axis=1)
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(left, right, strict=True))


def test_near_fingerprints_share_an_open_piece_of_each_common_key():
    rng = np.random.default_rng(2)
    for _ in range(300):
        one = rng.integers(0, 2**64, 1, dtype=np.uint64)
        other = one ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
        left, right = np.concatenate(fingerprints._keys(one, True), axis=1)[0], np.concatenate(fingerprints._keys(other, False), axis=1)[0]
        for key in set(left[left >= 0]) & set(right):
            pieces = [set(fingerprints._open_pieces(x, np.array([key]))[0].tolist()) for x in (one, other)]
            assert len(pieces[0]) == 5 and pieces[0] & pieces[1]


@pytest.mark.parametrize(("crowd", "max_bits"), [(500, 4), (12, 4), (3, 4), (3, 3), (500, 2)])
def test_groups_equal_all_pairs(spark, scratch, crowd, max_bits):
    rng = np.random.default_rng(crowd + max_bits)
    marks = {0}
    for centre in rng.integers(0, 2**62, 6).tolist():
        for _ in range(12):
            marks.add(centre ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), replace=False)))
    rows = spark.createDataFrame([(m,) for m in marks], "mark bigint")
    linked = fingerprints.links(spark, rows, scratch, max_bits, crowd)
    assert all((a ^ b).bit_count() <= max_bits for a, b in linked.collect())
    stars = {r.vertex: r.root for r in components.components(spark, linked, scratch).collect()}
    assert same_groups({m: stars.get(m, m) for m in marks}, plain_groups(marks, max_bits))


def test_components_of_a_chain_a_star_and_repeated_links(spark, scratch):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] * 2 + [(7, 7), (None, 3)]
    found = components.components(spark, spark.createDataFrame(pairs, "a bigint, b bigint"), scratch)
    assert {(r.vertex, r.root) for r in found.collect()} == {(i, 1) for i in range(2, 41)} | {(i, 100) for i in range(101, 130)}


def documents(spark):
    body = " ".join(f"w{i}" for i in range(400))
    rows = [(5, body, "x"), (3, body + " end", "x"), (3, body + " end", "x"), (9, None, "y"), (8, "", "y"), (None, body, "z"), (1, "other words here now then", "z")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, mark string")


def test_near_copies_and_keep_one_on_odd_rows(spark, scratch):
    found = fingerprints.near_copies(spark, documents(spark), scratch + "/a").collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = fingerprints.keep_one(spark, documents(spark), scratch + "/b")
    assert kept.columns == ["doc_id", "text", "mark"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 8]


def test_empty_table(spark, scratch):
    empty = documents(spark).limit(0)
    assert fingerprints.near_copies(spark, empty, scratch + "/a").count() == 0
    assert fingerprints.keep_one(spark, empty, scratch + "/b").count() == 0


def test_keep_one_with_clashing_column_names(spark, scratch):
    rows = documents(spark).toDF("doc_id", "text", "row").selectExpr("*", "1 AS copies", "2 AS `a.b`", "3 AS mark", "4 AS id")
    kept = fingerprints.keep_one(spark, rows, scratch)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 8]


def test_texts_stay_in_place_while_few_are_copies(spark, scratch):
    body = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{i} " + " ".join(f"v{i * j}" for j in range(1, 40))) for i in range(3000)] + [(-1, body), (-2, body), (-2, body)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(scratch + "/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    try:
        kept = fingerprints.keep_one(spark, spark.read.parquet(scratch + "/docs"), scratch)
        plan = kept._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan and kept.count() == len({r.doc_id for r in kept.collect()}) == 3001
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
