"""License phrases and template blocks against a plain comparison of word sets. All texts are made up."""

import re


from tidemark.llm import license_scan

TEXTS = [
    "Intro.\nReleased under the MIT License.\nEnd of it",
    "Licensed under\nthe Apache License,\nVersion 2.0.\n\nmore",
    "gnu general public license GNU General Public License apache",
    "license",
    "",
    None,
    "cc",
    "by the way",
    "A long line that only happens to say released and under and the and mit and license among very many other words " * 3,
    "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.",
    "A long line that has released " + "and other words " * 8 + "under " + "and other words " * 8 + "the mit " + "and other words " * 8 + "license",
    "some words before " * 40 + license_scan.TEMPLATES["bsd"] + " and some words after" * 40,
    "before it " * 50 + "\n" + license_scan.TEMPLATES["mit"].replace(" ", "\n") + "\n" + "after it " * 50,
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_blocks(text):
    found = set()
    lines = (text or "").split("\n")
    paragraphs = re.split(r"\n(?:[^0-9A-Za-z\x80-\U0010ffff]*\n)+", text or "")
    for label, template in license_scan.TEMPLATES.items():
        asked = set(words(template))
        for block in lines + paragraphs:
            own, width = words(block), 4 * len(asked)
            stretches = [own[at : at + width] for at in range(max(1, len(own) - width + 1))]
            most = max(len(asked & set(s)) for s in stretches)
            if most >= 0.8 * len(asked) - 1e-9:
                found.add((label.strip(), len(own), most / len(asked)))
    return found


def test_scan_equals_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(2)
    counts = license_scan.template_word_counts(docs, "text", license_scan.TEMPLATES)
    asked = {w for t in license_scan.TEMPLATES.values() for w in words(t)}
    assert sum(counts.values()) == sum(w in asked for t in TEXTS for w in words(t))
    rows = {r.doc_id: r.f for r in docs.select("doc_id", license_scan.scan("text", counts).alias("f")).collect()}
    for i, t in enumerate(TEXTS):
        own = words(t)
        places = sorted(
            (label, at)
            for phrase, label in license_scan.PHRASES.items()
            for at in range(len(own))
            if own[at : at + len(phrase.split())] == phrase.split()
        )
        assert rows[i].n_words == len(own)
        assert sorted((p.label, p.word) for p in rows[i].phrases) == places
        assert {(b.label, b.end - b.start, b.containment) for b in rows[i].blocks} == plain_blocks(t)
    assert rows[1].blocks and rows[8].blocks and not rows[10].blocks
    assert {b.label for b in rows[11].blocks} == {"bsd"} and {b.label for b in rows[12].blocks} == {"mit"}


def test_notice_in_one_long_line(spark):
    """A whole notice without its heading, written as a single line, is found by its opening words."""
    rest = " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software." * 4
    docs = spark.createDataFrame([(license_scan.TEMPLATES["mit"] + rest,)], "text string")
    found = docs.select(license_scan.scan("text", {}).alias("f")).first().f
    assert not found.phrases and [(b.label, b.start, b.end, b.containment) for b in found.blocks] == [("mit", 0, found.n_words, 1.0)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert not any(license_scan.template_word_counts(empty, "text", license_scan.TEMPLATES).values())
    assert empty.select(license_scan.scan("text", {})).count() == 0
