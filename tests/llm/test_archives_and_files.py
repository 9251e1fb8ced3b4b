"""WARC archives, token files and URL rules: round trips and odd rows. All pages and texts are made up."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bpe, files, token_files, url_rules, warc


def test_archives_read_back_whole(spark, scratch):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/", long), (3, "http://b/ \r\nX: y", long), (9, None, long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", long), (8, "u", "a\r\n\r\nb\x00")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    index = warc.write_archives(spark, pages, scratch)
    found = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(rows) == index.count()
    for i, url, html in rows:
        data, r = (html or "").encode(), found[str(i if i is not None else "")]
        assert (r.payload_bytes, r.digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert r.refers_to == ("3" if html == long and i != 3 else None)
        assert r.payload is None if r.refers_to else bytes(r.payload) == data
    assert found["3"].url == "http://b/%20%0D%0AX:%20y" and found["9"].url is None
    assert [r.record_id for r in warc.read_records(index.where("record_id = '8'")).collect()] == ["8"]
    assert warc.read_records(warc.write_archives(spark, pages.limit(0), scratch + "/none")).count() == 0


def test_ranges_are_read_together(scratch):
    with files.create(f"file://{scratch}/x/y.bin") as out:
        out.write(bytes(range(200)))
    ranges = [(0, 3), (3, 4), (50, 2), (150, 50)]
    for gap, most in ((0, 4), (10, 1000), (1000, 1000)):
        assert [list(d) for d in files.read_ranges(f"{scratch}/x/y.bin", ranges, gap, most)] == [list(range(a, a + n)) for a, n in ranges]


@pytest.mark.parametrize("n", [0, 1, 3, 4, 1001])
def test_packed_numbers_come_back(n):
    values = (2 ** np.random.default_rng(n).uniform(0, 32, n)).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(values), n) == values).all()


def test_token_files_read_back_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, f"Some words {i} " * (i % 5)) for i in range(40, 0, -1)] + [(7, "again"), (7, "again"), (50, None), (51, "x " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = token_files.read_tokens(spark, token_files.write_tokens(spark, docs, path, 2, scratch)).orderBy("start").collect()
    own = bpe.Codec(path)
    plain = sorted((i, own.ids(own.whole(t or "")).tolist() + [2]) for i, t in rows)
    got = [(r.id, np.frombuffer(r.tokens, "<u4").tolist()) for r in found]
    assert sorted(got) == plain and [i for i, _ in got] == [i for i, _ in plain]
    assert [r.start for r in found] == np.cumsum([0] + [len(t) for _, t in got])[:-1].tolist()
    empty = token_files.write_tokens(spark, docs.limit(0), path, 2, scratch + "/none")
    assert token_files.read_tokens(spark, empty).count() == 0


def test_listed_and_mined_url_rules(spark):
    urls = [
        ("http://a.Example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://net/x", "net", "/x", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("https://example.com/de/?q=/fr/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("https://x.org/fr/a#b", "x.org", "/fr/a", "org/fr/", "allow"),
        ("x?u=http://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    known = [(f"http://s{i}.net/pills/{i}", None) for i in range(60)] + [(f"http://s{i}.org/fr/{i}", None) for i in range(60)]
    pages = spark.createDataFrame([(i, u[0], "extra") for i, u in enumerate(urls + known + [("http://other.com/pills/5",)])], "page_id int, url string, host string")
    found = {r.page_id: r for r in url_rules.judge(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        if rule or not host:
            assert found[i].verdict == verdict
    assert found[len(urls) + len(known)].verdict == "block" and len(found) == pages.count()
    assert url_rules.judge(pages.where(F.lit(False))).count() == 0
