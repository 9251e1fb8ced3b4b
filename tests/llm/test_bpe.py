"""Remembered pieces and joined parts against the tokenizers library on whole made-up texts."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe

FILES = {n: os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}
ODD = ["", " ", "  ", "a", " a  b", "a \n b", "a\n \nb", "x  <|endoftext|> y", "it's  'quoted'!  ", "\t\ttab\r\n", "naïve ÇA Σ İ 漢字 🙂🙂", "a  b", "\x00 \x1c \x85 z", "é é ́x", "9 99 999,999", "a. b, it's, x', q.. é, ,a", "<|endoftext|>a, b,<|endoftext|>"]


WORDS = "straße ﬁn Ǆ İstanbul ª ʰx ᾳ zz Ⅷ 漢字かな word Words ĠaĠ ½ ไทย".split()


def made_up(seed, n=60):
    rng = random.Random(seed)
    signs = ["a", "the", "Q", " ", " ", "  ", "\n", "'s", "'", "!", "12", "é", "漢", "🙂", "ing", "zx", "<|endoftext|>", "\t"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("file", FILES)
def test_same_tokens_as_the_library(file):
    plain, own = Tokenizer.from_file(FILES[file]), bpe.Codec(FILES[file])
    plain.no_padding()
    plain.no_truncation()
    texts = [*ODD, *made_up(1, 400), " ".join(WORDS), *[f"a {w} b {w}" for w in WORDS]]
    for t, found in zip(texts, own.encode(texts), strict=True):
        ids = plain.encode(t, add_special_tokens=False).ids
        assert own.ids(found).tolist() == ids, t
        if own.spaces:
            assert own.decode(found) == plain.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("file", FILES)
def test_words_learned_together_and_digests(spark, file):
    own = bpe.Codec(FILES[file])
    for words in (["word", "Words", "straße", "x"], WORDS):
        assert own._words(words) == [own.whole(f" {w}") for w in words]
    if own.spaces:
        rows = spark.createDataFrame([("a b " * 90,), ("é",), (None,)], "text string")
        found = {(r.text, *r.found) for r in bpe.encode(rows, FILES[file], name="found", part_chars=100, finish=lambda t: bpe.digests(t, FILES[file])).collect()}
        ids = {t: own.ids(own.whole(t or "")).tolist() for (t,) in rows.collect()}
        sha = lambda x: sha256(x.encode()).hexdigest()
        assert found == {(t, len(x), sha(",".join(map(str, x))), sha(t or "")) for t, x in ids.items()}


def test_parts_join_to_the_tokens_of_the_whole():
    own, rng = bpe.Codec(FILES["byte_bpe_50k.json"]), random.Random(4)
    long = ["".join(made_up(s, 8)) for s in range(60)] + ["a" * 700, "ab" * 400, " " * 300 + "x" + "\n" * 300, "".join(rng.choice("abcdefgh") for _ in range(2000)), "漢字" * 300]
    for t in long:
        parts = own.encode(bpe.halves(t, rng.choice((7, 50, 200))))
        assert own.ids(own.join_all(parts)).tolist() == own.ids(own.whole(t)).tolist(), t[:80]


def test_encode_table(spark):
    path = FILES["byte_bpe_50k.json"]
    long = " ".join(made_up(9, 40))
    rows = [(1, long, "x"), (1, long, "x"), (2, "short", "y"), (None, None, None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string")
    found = bpe.encode(docs, path, part_chars=200)
    own = bpe.Codec(path)
    got = sorted((str(r.doc_id), str(r.key), own.ids(bytes(r.tokens)).tolist()) for r in found.collect())
    assert got == sorted((str(i), str(k), own.ids(own.whole(t or "")).tolist()) for i, t, k in rows)
    assert [r[0] for r in found.where("doc_id = 1").select(bpe.decoded("tokens", path)).collect()] == [long] * 2
    assert bpe.encode(docs.limit(0), path).count() == 0 and np.dtype("<u2") == own.dtype


@pytest.mark.parametrize("file", FILES)
def test_marks_at_the_end_of_a_word_are_looked_up_apart(file):
    own, encoded = bpe.Codec(FILES[file]), []
    packed = own._packed
    own._packed = lambda texts: encoded.extend(texts) or packed(texts)
    texts = ["a señor!! señor. señor$$$ señor,", "x Straße!! Straße?) it's. it's' 9!! !! e\u0301!! \u0301!"]
    found = own.encode(texts)
    assert not [x for x in encoded if x.strip() in ("señor!!", "señor.", "señor$$$", "señor,", "Straße!!")]
    plain = Tokenizer.from_file(FILES[file])
    assert [own.ids(x).tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("file", FILES)
def test_words_between_marks_are_encoded_once(file):
    own, encoded = bpe.Codec(FILES[file]), []
    packed = own._packed
    own._packed = lambda texts: encoded.extend(texts) or packed(texts)
    # Made-up texts: words joined by marks, a capital that ends in a mark once small, and a special token parted by two rows.
    texts = ["(alpha/beta) [beta-alpha]: alpha=beta;"] * 3 + ["xİ! xİ, x\u00a0 y", "alpha(<|endof", "text|>)beta", "", "alpha/<|endoftext|>/beta  <|endoftext|> 's"]
    found = own.encode(texts)
    pieces = [word for x in encoded for word in x.split()]
    assert pieces.count("alpha") <= 2 and not [x for x in pieces if "alpha" in x and x != "alpha"]
    plain = Tokenizer.from_file(FILES[file])
    assert [own.ids(x).tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
