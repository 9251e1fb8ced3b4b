"""Line rules on small texts made up for the test."""

from __future__ import annotations

from tidemark.llm import line_rules

GOOD = " ".join(f"word{i}" for i in range(60)) + "."
MENU = "Home | News | Sport | Contact"
COLUMNS = "doc_id bigint, text string, row string, n_chars bigint"


def test_failing_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    texts = {
        1: f"{MENU}\n{GOOD}\n\nAll rights reserved",
        2: "\n".join([MENU] * 3 + [f"{x} | {x}1 | {x}2 | {x}3" for x in "abcdefghijklmnopqrst"]),
        3: "too short",
        4: None,
        5: "",
        6: "the same three " * 40,
    }
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()] * 2, COLUMNS)
    kept = line_rules.clean(docs)
    want = f"{GOOD}\n"
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, want, "x", len(want))] * 2
    assert line_rules.clean(docs.limit(0)).collect() == []


def test_measures_count_whole_texts(spark):
    docs = spark.createDataFrame([(1, "a b c a b c\nx # é\nx # é\n \n ", "x", 0)], COLUMNS)
    (r,) = line_rules.judged(docs).collect()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (12, 12, 2, 1, 12)
