"""64-bit SimHash fingerprints of whole texts and near-copy groups among them.

Two fingerprints link when they differ in at most four bits. Candidate pairs
come from fuzzy keys: a fingerprint is cut into two segments of 23 bits and
one of 18, and each segment is decoded with the binary Golay code (23, 12, 7).
The code is perfect, so a word lies within three bits of exactly one codeword,
and a word with one more error lies within four bits of that same codeword.
The indices of all codewords within four bits (one, or six) are therefore keys
that two segments with at most one differing bit are sure to share.

Four errors spread over three segments leave, by the pigeonhole principle, one
of these cases, and each has keys of its own:

* a 23-bit segment without errors: the segment itself;
* the 18-bit segment without errors, and at most two in one of the others:
  the short segment with each third of the others, one of which has none;
* two segments with one error each: both codeword indices.

Every pair that shares a key is compared on all 64 bits. Keys with very many
members are first split by the bits that they leave open.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import components, text
from tidemark.sources import store

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Bytes of text worked on together in a worker; finding its words takes some 20 times as much memory.
BLOCK_BYTES = 1 << 20

#: Members of one key beyond which they are told apart by more of their bits before they are compared.
CROWD = 500

#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
#: First bit and bits of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: For each kind of key, the first of the bits that it leaves open and their number, going round from bit 63 to 0.
_OPEN_BITS = [(23, 41), (46, 41), *[(0, 46)] * 6, (46, 18), (23, 23), (0, 23)]

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


# ---------------------------------------------------------------- fingerprints


def fingerprint(column: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text as a bigint.

    A-Z is lower-cased, words are runs without ASCII white space, and each
    shingle of ``shingle_words`` words, repeats included, is hashed with XXH64.
    A text with fewer words is one shingle; null and texts without words give 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))

    return simhash(column)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for part in text.blocks(texts, text.NOT_SPACE, block_bytes=BLOCK_BYTES):
        joined, start, end = _single_spaced(part)
        for row, (a, b) in enumerate(zip(part.first[:-1].tolist(), part.first[1:].tolist(), strict=True)):
            if a == b:
                continue
            last = max(a + 1, b - shingle_words + 1)
            ends = end[min(a + shingle_words, b) - 1 : b]
            hashes = np.array(
                [digest(joined[i:j], SEED) for i, j in zip(start[a:last].tolist(), ends.tolist(), strict=True)], "<u8"
            )
            places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
            counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
            out[part.low + row] = np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0]
    return out


def _single_spaced(part: text.Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The block's words with one space after each, and their new spans."""
    size = part.end - part.start
    end = np.cumsum(size + 1) - 1
    keep = np.zeros(len(part.data) + 1, np.int8)
    keep[part.start] = 1
    keep[part.end + 1] = -1
    # A word that begins right after another's single separator cancels that end mark.
    keep[part.start[1:][part.start[1:] == part.end[:-1] + 1]] = 0
    data = part.data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
    data[end] = 32
    return data.tobytes(), end - size, end


# ---------------------------------------------------------------- keys


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def _patterns(weight: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)


def _error_table() -> np.ndarray:
    """Per syndrome, the error patterns of at most four bits: one, or one of three bits and five of four."""
    table = np.full((2048, 6), -1, np.int64)
    for weight in range(4):
        found = _patterns(weight)
        table[_syndromes(found), 0] = found
    fours = _patterns(4)
    order = np.argsort(_syndromes(fours), kind="stable")
    table[np.unique(_syndromes(fours)), 1:] = fours[order].reshape(-1, 5)
    return table


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of each 23-bit word, nearest first, and which of the six exist."""
    errors = _ERRORS[_syndromes(words)]
    return (words[:, None] ^ np.maximum(errors, 0)) >> 11, errors >= 0


_ERRORS = _error_table()


def _keys(marks: np.ndarray, left: bool) -> list[np.ndarray]:
    """All keys of each fingerprint; those of a left and a right side meet."""
    parts = [((marks >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    kinds = [parts[0][:, None], parts[1][:, None]]
    kinds += [(parts[2] << 8 | (parts[i] >> at) & 255)[:, None] for i in (0, 1) for at in (0, 8, 16)]
    real = [np.ones((len(marks), 1), bool)] * len(kinds)
    near = [codeword_indices(x) for x in parts]
    for i, j in combinations(range(3), 2):
        # One side gives all indices of the first segment, the other side all of the second.
        (one, _), (many, there) = (near[i], near[j]) if left else (near[j], near[i])
        first, second = (one[:, :1], many) if left else (many, one[:, :1])
        kinds.append(first << 12 | second)
        real.append(there)
    return [np.where(ok, k << 4 | kind, -1) for kind, (k, ok) in enumerate(zip(kinds, real, strict=True))]


def fuzzy_keys(column: str | Column, left: bool) -> Column:
    """The keys of each fingerprint as an array."""

    @F.arrow_udf("array<bigint>")
    def keys(marks: pa.Array) -> pa.Array:
        found = np.concatenate(_keys(marks.to_numpy(zero_copy_only=False).view(np.uint64), left), axis=1)
        real = found >= 0
        ends = np.concatenate(([0], np.cumsum(real.sum(axis=1)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found[real]))

    return keys(column)


# ---------------------------------------------------------------- links and groups


def links(
    spark: SparkSession, marks: DataFrame, run_dir: str, max_bits: int = MAX_BITS, crowd: int = CROWD
) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints (column ``mark``) within ``max_bits`` bits.

    A key with at most ``crowd`` members gives its pairs. The members of a
    larger one are told apart by the bits that the key leaves open: these are
    cut into more pieces than there can be errors, so linked members still
    share a piece. What stays crowded then is a crowd of true near copies,
    which is connected over shared neighbours. So no key costs more than its
    members times a constant, and no link is lost.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    left, right = (marks.select("mark", F.explode(fuzzy_keys("mark", side)).alias("key")) for side in (True, False))
    pairs, full = _pairs(spark, left, right, ["key"], max_bits, crowd, f"{run_dir}/full-keys")
    if full is None:
        return pairs
    piece = F.explode(open_pieces("mark", "key")).alias("piece")
    left, right = (side.join(full, "key", "left_semi").select("mark", "key", piece) for side in (left, right))
    finer, full = _pairs(spark, left, right, ["key", "piece"], max_bits, crowd, f"{run_dir}/full-pieces")
    if full is None:
        return pairs.union(finer)
    crowded = left.union(right).join(full, ["key", "piece"], "left_semi").select("mark").distinct()
    return pairs.union(finer).union(_links_of_crowd(crowded, max_bits))


def _pairs(
    spark: SparkSession, left: DataFrame, right: DataFrame, by: list[str], max_bits: int, crowd: int, path: str
) -> tuple[DataFrame, DataFrame | None]:
    """Near pairs that agree in the columns ``by``, and the values with over ``crowd`` members, which give none."""
    full = right.groupBy(*by).count().where(F.col("count") > crowd).select(*by)
    # Stored, so that its true size is known: mostly there are no such values, and never many.
    full = store.write_and_reread(spark, full, path)
    some = not full.isEmpty()
    kept = left.join(full, by, "left_anti") if some else left
    a, b = F.col("l.mark"), F.col("r.mark")
    near = (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    # The planner takes exploded rows for as few as there were before, and would broadcast them.
    return kept.alias("l").join(right.alias("r").hint("merge"), by).where(near).select(a.alias("a"), b.alias("b")), full if some else None


def open_pieces(mark: str, key: str) -> Column:
    """Numbered pieces of the bits that a fuzzy key leaves open; near fingerprints with equal keys share one."""

    @F.arrow_udf("array<int>")
    def pieces(marks: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(list(_open_pieces(marks.to_numpy(zero_copy_only=False).view(np.uint64), keys.to_numpy(zero_copy_only=False))), pa.list_(pa.int32()))

    return pieces(mark, key)


def _open_pieces(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    first, bits = np.array(_OPEN_BITS, np.uint64)[keys & 15].T
    turned = marks >> first | np.where(first > 0, marks << (np.uint64(64) - np.maximum(first, 1)), 0).astype(np.uint64)
    ends = bits[:, None] * np.arange(MAX_BITS + 2, dtype=np.uint64) // np.uint64(MAX_BITS + 1)
    found = turned[:, None] >> ends[:, :-1] & ((np.uint64(1) << np.diff(ends)) - np.uint64(1))
    return (found | np.arange(MAX_BITS + 1, dtype=np.uint64) << np.uint64(16)).astype(np.int32)


def _links_of_crowd(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that share a neighbour: exact for any number of them.

    All fingerprints within two bits of one 64-bit word are within four bits of
    each other, so each links to the smallest of them.
    """

    def around(radius: int) -> DataFrame:
        flips = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
        signed = ",".join(str(x - (x >> 63 << 64)) for x in flips)
        masks = F.explode(F.split(F.lit(signed), ",").cast("array<bigint>"))
        return marks.select("mark", masks.alias("mask")).select("mark", F.col("mark").bitwiseXOR(F.col("mask")).alias("word"))

    # An odd limit needs one side a bit nearer: pairs (x, y) meet at a word within half of it of each.
    wide = around((max_bits + 1) // 2)
    if max_bits % 2 == 0:
        hubs = wide.groupBy("word").agg(F.min("mark").alias("hub"))
        return wide.join(hubs.hint("merge"), "word").where(F.col("mark") != F.col("hub")).select(F.col("hub"), "mark").distinct()
    tight = around(max_bits // 2).withColumnRenamed("mark", "hub")
    hubs = tight.groupBy("word").agg(F.min("hub").alias("hub"))
    met = wide.join(hubs.hint("merge"), "word").select(F.col("hub"), "mark")
    # Those near the word all link to its smallest; the farther ones link to it as well.
    return met.union(tight.join(hubs.withColumnRenamed("hub", "low").hint("merge"), "word").select("low", "hub")).where(
        F.col("hub") != F.col("mark")
    ).distinct()


def group_roots(spark: SparkSession, marks: DataFrame, run_dir: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``mark, root`` for each distinct non-null value of ``mark``; equal roots form a group."""
    distinct = store.write_and_reread(spark, marks.select("mark").distinct(), f"{run_dir}/marks")
    found = components.components(spark, links(spark, distinct, run_dir, max_bits), run_dir)
    return distinct.join(found, F.col("mark") == F.col("vertex"), "left").select(
        "mark", F.coalesce("root", "mark").alias("root")
    )


def near_copies(
    spark: SparkSession,
    docs: DataFrame,
    run_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its id, its ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; rows that repeat an id are kept. Null ids are never the
    smallest, and a group with no other id has a null component. Other columns
    are not read, so their names don't matter.
    """
    run = store.new_run_dir(spark, "near_copies", run_dir)
    rows = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("mark"))
    rows = store.write_and_reread(spark, rows, f"{run}/fingerprints")
    roots = group_roots(spark, rows, run, max_bits)
    ids = rows.groupBy("mark").agg(F.min("id").alias("low")).join(roots, "mark")
    lowest = ids.groupBy("root").agg(F.min("low").alias("component_id"))
    by_mark = roots.join(lowest, "root").select("mark", "component_id")
    return rows.join(by_mark, "mark").select(F.col("id").alias(id_col), F.col("mark").alias("fingerprint"), "component_id")


def keep_one(
    spark: SparkSession,
    docs: DataFrame,
    run_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest id stays.

    Ties go to the smaller hash of the whole row, and of rows equal in all
    columns one stays. Null ids come last.
    """
    run = store.new_run_dir(spark, "keep_one", run_dir)
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(F.col(id_col).alias("id"), whole.alias("row"), fingerprint(F.col(text_col), shingle_words).alias("mark"))
    rows = store.write_and_reread(spark, rows, f"{run}/fingerprints")
    roots = group_roots(spark, rows, run, max_bits)
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    best = rows.groupBy("mark").agg(F.min(first).alias("best")).join(roots, "mark").groupBy("root").agg(F.min("best").alias("best"))
    copies, name = rows.groupBy("row").agg(F.count(F.lit(1)).alias("copies")), text.free_name(docs.columns)
    kept = copies.join(best.select(F.col("best.row").alias("row"), F.lit(True).alias("kept")).distinct(), "row", "left")
    # Most rows stay and have no equals. Only the others are listed: while these lists are small, they are sent to the
    # texts, which then stay where they are.
    others = store.write_and_reread(spark, kept.where("kept is null or copies > 1").select("row", "kept"), f"{run}/others")
    among = lambda found, how: docs.join(found.select(F.col("row").alias(name)), whole == F.col(name), how)
    return among(others, "left_anti").unionByName(among(others.where("kept"), "left_semi").dropDuplicates())
