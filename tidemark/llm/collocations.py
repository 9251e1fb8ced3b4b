"""Collocations: frequent phrases whose words belong together, mined with Toivonen's method.

A sample of the documents proposes frequent phrases. A pass over all documents
then counts exactly the proposed phrases and their negative border: every
phrase that isn't proposed although both its shorter parts (without the last
and without the first word) are. A phrase can't occur more often than its
parts, so if no border phrase turns out to be frequent, none was missed.
Otherwise the frequent ones join the proposals, and another pass counts the
phrases that they let in, until nothing new is found. Each phrase is counted
in one pass only.

The proposals reach the workers as a bit table of fixed size, however many
there are. Two phrases may share a bit; that lets some more phrases be
counted, and changes no result. For the same reason these passes count phrases
by 64-bit keys, which take less room than words: a shared key can only raise a
count. A last pass counts the frequent ones again by their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text
from tidemark.sources import store

LONGEST = 4
LEAST = 30
#: Share of a phrase's places that a longer phrase must cover to replace it, in percent.
COVERED = 80
BEST = 2000
#: Share of the documents that propose phrases, and how far below its share a phrase may stay there.
SAMPLE = 0.125
SLACK = 0.5
#: Size of the bit table of proposed phrases. Raise it with the number of frequent phrases.
TABLE_BYTES = 16 << 20

#: Bytes of text counted at a time. Larger blocks save few rows, as most phrases are rare, and take more memory.
BLOCK_BYTES = 1 << 20

#: Pieces end at ``.,;:!?`` and line breaks; words are runs without blanks and tabs.
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(10, 14)]] = True
_WORD = ~_PIECE_END
_WORD[[32, 9]] = False

_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> _SHIFT)) * _MIX
    return keys ^ (keys >> _SHIFT)


def _sent(spark: SparkSession, bits: np.ndarray):
    """The bit table for the workers; few proposals take little room."""
    return spark.sparkContext.broadcast(zlib.compress(bits, 1))


def _received(sent) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sent.value), np.uint64)


def _listed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each phrase is set."""
    return (bits[(keys >> np.uint64(6)) % np.uint64(len(bits))] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(part: text.Words, series: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per size, the key of the phrase that begins at each word, and whether it lies within one piece."""
    ends = np.append(0, np.cumsum(_PIECE_END[part.data]))
    joined = ends[part.start[1:]] == ends[part.end[:-1]]
    # The series is mixed once more, as its name may also be a word of another series.
    words = _mixed(part.keys() ^ _mixed(series)[part.row()])
    keys, whole = words, np.ones(len(words), bool)
    for size in range(1, longest + 1):
        yield size, keys, whole
        if len(words) <= size:
            return
        keys = _mixed(keys[:-1] * _MIX + words[size:])
        whole = whole[:-1] & joined[size - 1 :]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[text.Words, list[str], np.ndarray, np.ndarray]]:
    """Blocks of the columns ``series`` and ``text``: the words, the names of the series, and each row's name and salt."""
    for batch in batches:
        coded = pa.array(batch.column(0)).dictionary_encode()
        names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        salt = np.array([text.key_of(x) for x in names], np.uint64)
        for part in text.blocks(batch.column(1), _WORD, block_bytes=BLOCK_BYTES):
            own = code[part.low : part.high]
            yield part, names, own, salt[own]


def _count(docs: DataFrame, longest: int, bits, known) -> DataFrame:
    """``size, key, n`` of the phrases whose shorter parts are all in ``bits``, but not all in ``known``.

    Without ``known``, single words are counted too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, earlier = _received(bits), None if known is None else _received(known)
        for part, _, _, salt in _blocks(batches):
            inside, before = None, None
            for size, keys, whole in _phrases(part, salt, longest):
                if size > 1:
                    whole = whole & inside[:-1] & inside[1:]
                    if known is not None:
                        whole &= ~(before[:-1] & before[1:])
                if size > 1 or known is None:
                    found, n = np.unique(keys[whole], return_counts=True)
                    sizes = pa.array(np.full(len(found), size, np.int32))
                    yield pa.RecordBatch.from_arrays([sizes, pa.array(found.view(np.int64)), pa.array(n)], names=["size", "key", "n"])
                inside = _listed(now, keys)
                before = None if known is None else _listed(earlier, keys)

    return docs.mapInArrow(count, "size int, key bigint, n bigint").groupBy("size", "key").agg(F.sum("n").alias("n"))


def _name(docs: DataFrame, longest: int, bits) -> DataFrame:
    """``series, size, phrase, n`` of all phrases in ``bits``, and the number of all words in rows of size 0."""

    def rows(series: list, size: int, phrase: list, n: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(series, pa.string()), pa.array(np.full(len(n), size, np.int32)), pa.array(phrase, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n)], names=["series", "size", "phrase", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _received(bits)
        for part, names, own, salt in _blocks(batches):
            row, raw = part.row(), part.data.tobytes()
            yield rows(names, 0, [b""] * len(names), np.bincount(own[row], minlength=len(names)))
            for size, keys, whole in _phrases(part, salt, longest):
                at = np.flatnonzero(whole & _listed(frequent, keys))
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                first = at[first]
                spans = zip(part.start[first].tolist(), part.end[first + size - 1].tolist(), strict=True)
                phrases = [b" ".join(raw[a:b].split()) for a, b in spans] if size > 1 else [raw[a:b] for a, b in spans]
                yield rows([names[i] for i in own[row[first]].tolist()], size, phrases, n)

    named = docs.mapInArrow(name, "series string, size int, phrase string, n bigint")
    return named.groupBy("series", "size", "phrase").agg(F.sum("n").alias("n"))


def _with_bits(bits: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The bit table with the phrases' bits set as well; at most one row per 64 bits comes to the caller."""
    slot = F.expr(f"cast(shiftrightunsigned(key, 6) % {len(bits)} as bigint)")
    found = phrases.groupBy(slot.alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    out = bits.copy()
    out[found.column("slot").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
    return out


def _closed(
    spark: SparkSession, docs: DataFrame, least: int, longest: int, proposed: np.ndarray, path: str
) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of all phrases with at least ``least`` occurrences in ``docs``, and of the shorter ones with ``proposed``."""
    frequent, bits, known = np.zeros_like(proposed), proposed, None
    for step in range(2 * longest):
        sent = _sent(spark, bits)
        counted = _count(docs, longest, sent, known).where(F.col("n") >= least)
        counted = store.write_and_reread(spark, counted, f"{path}/pass-{step}")
        frequent = _with_bits(frequent, counted)
        # The longest phrases let no others in.
        grown = _with_bits(bits, counted.where(F.col("size") < longest))
        if (grown == bits).all():
            break
        bits, known = grown, sent
    return frequent, bits


def frequent_phrases(
    spark: SparkSession,
    docs: DataFrame,
    run_dir: str | None = None,
    series_col: str = "lang",
    text_col: str = "text",
    least: int = LEAST,
    longest: int = LONGEST,
    sample: float = SAMPLE,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """``series, size, phrase, n`` of every phrase of up to ``longest`` words with at least ``least`` occurrences.

    Occurrences are counted per value of ``series_col`` (null: ``und``), and
    overlapping ones all count. The row of size 0 holds the number of all
    words. A null text has no words. The result doesn't depend on the sample.
    """
    run = store.new_run_dir(spark, "frequent_phrases", run_dir)
    rows = docs.select(F.coalesce(F.col(series_col).cast("string"), F.lit("und")).alias("series"), F.col(text_col).alias("text"))
    nothing = np.zeros(table_bytes // 8, np.uint64)
    some = rows.sample(fraction=sample, seed=1)
    # A phrase that the sample holds only once says nothing.
    _, proposed = _closed(spark, some, max(2, int(SLACK * sample * least)), longest, nothing, f"{run}/sample")
    frequent, _ = _closed(spark, rows, least, longest, proposed, f"{run}/all")
    named = _name(rows, longest, _sent(spark, frequent)).where((F.col("n") >= least) | (F.col("size") == 0))
    return store.write_and_reread(spark, named, f"{run}/phrases")


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    run_dir: str | None = None,
    series_col: str = "lang",
    text_col: str = "text",
    least: int = LEAST,
    longest: int = LONGEST,
    covered: int = COVERED,
    best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of each series: ``rank``, ``phrase``, its occurrences ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of two or more words can be cut into two parts that occur ``l``
    and ``r`` times. Its score is ``2000000 * a / (l + r)``, rounded down, at
    the cut where that is lowest (ties: the first), so 1000000 means that the
    parts never occur apart. A phrase is left out if a longer one that holds it
    has at least ``covered`` percent of its occurrences. Equal scores are
    ranked by occurrences, then by the phrase's bytes. ``n`` counts all words
    of the series. An empty table or one without frequent phrases gives no rows.
    """
    run = store.new_run_dir(spark, "collocations", run_dir)
    found = frequent_phrases(spark, docs, run, series_col, text_col, least, longest)
    counts = found.where("size > 0").select("series", "phrase", "n")
    words = F.split("phrase", " ")
    phrases = found.where("size > 1").select("series", "size", "phrase", F.col("n").alias("a"), words.alias("words"))

    cuts = phrases.select("series", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "series",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, longest), " ").alias("tail"),
    )
    heads = counts.select("series", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("series", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 as decimal(18, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = cuts.join(heads, ["series", "head"]).join(tails, ["series", "tail"]).withColumn("score", score)
    worst = scored.groupBy("series", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))

    # Every shorter phrase inside a longer one, with the occurrences of the longer one.
    spots = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    inside = phrases.where("size > 2").select("series", F.explode(spots).alias("phrase"), "a")
    inside = inside.groupBy("series", "phrase").agg(F.max("a").alias("longer"))
    taken = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered
    kept = worst.join(inside, ["series", "phrase"], "left").where(~F.coalesce(taken, F.lit(False)))

    order = Window.partitionBy("series").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = found.where("size = 0").select("series", "n")
    return ranked.join(totals, "series").select(
        F.col("series").alias(series_col), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "w.l", "w.r", "n", "w.score"
    )
