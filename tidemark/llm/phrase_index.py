"""A positional inverted index over training texts, and benchmark phrases looked up in it.

The index is a stored table with one row per block of documents. Each row
holds the block's terms in order, and for each term the positions of all its
words. Blocks are bounded in size, so no term is ever gathered in one place,
however common it is. Phrases are searched in every block: starting from a
phrase's rarest term there, each further term's positions, shifted by its
place in the phrase, are intersected with what is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import text
from tidemark.sources import store

WINDOW_WORDS = 10
#: Words to either side of a phrase's rarest word within which all its words make a proximity match.
NEAR_WORDS = 15
#: Bytes of text in one index row; a longer document has a row of its own. A worker needs about 20 times as much memory.
INDEX_BYTES = 2 << 20
#: Bytes of benchmark text sent to the workers at a time; more is searched in several passes.
QUERY_BYTES = 8 << 20
#: Candidate places looked at together in a worker.
CANDIDATES = 1 << 20

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


# ---------------------------------------------------------------- index


def build_index(docs: DataFrame, keys: list[str], text_col: str, path: str, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Write the index of every word of ``text_col`` to ``path`` and return it.

    A-Z is lower-cased; words are runs of letters, digits and non-ASCII
    characters. The columns ``keys`` are kept for each document, so results
    can name it; null texts have no words.
    """
    source = docs.select(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)], F.col(text_col).cast("string").alias("text"))
    lists = [T.StructField(f"k{i}", T.ArrayType(source.schema[i].dataType)) for i in range(len(keys))]
    binary = [T.StructField(n, T.BinaryType()) for n in ("first", "terms", "begin", "positions")]
    schema = T.StructType([T.StructField("block", T.StringType()), *lists, *binary])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.blocks(batch.column("text"), text.ALNUM, block_bytes=index_bytes):
                words = part.keys()
                order = np.argsort(words, kind="stable")
                terms, begin = np.unique(words[order], return_index=True)
                numbers = (part.first.astype("<i8"), terms.astype("<u8"), np.append(begin, len(words)).astype("<u4"), order.astype("<u4"))
                held = [pa.array([batch.column(i).slice(part.low, part.high - part.low).to_pylist()], pa.list_(batch.column(i).type)) for i in range(len(keys))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), *held, *(pa.array([x.tobytes()]) for x in numbers)], names=schema.names
                )

    store.write_table(source.mapInArrow(index, schema), path)
    return docs.sparkSession.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- phrases


@dataclass
class Phrases:
    """Distinct windows of benchmark words: term numbers, padded with -1, and the items that have them."""

    terms: np.ndarray
    windows: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, names: list[str], texts: pa.Array, window: int) -> Phrases:
        found: dict[bytes, set[str]] = {}
        for part in text.blocks(texts, text.ALNUM):
            words = part.keys()
            for row in range(part.high - part.low):
                own = words[part.first[row] : part.first[row + 1]]
                for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                    found.setdefault(own[at : at + window].tobytes(), set()).add(names[part.low + row])
        terms = np.unique(np.frombuffer(b"".join(found), np.uint64))
        windows = np.full((len(found), window), -1, np.int64)
        for row, words in enumerate(found):
            own = np.searchsorted(terms, np.frombuffer(words, np.uint64))
            windows[row, : len(own)] = own
        return cls(terms, windows, [sorted(x) for x in found.values()])


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``begin`` and have ``size`` members."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)


class _Block:
    """One row of the index, with the lists of the phrases' terms."""

    def __init__(self, row: dict[str, bytes], phrases: Phrases):
        self.first = np.frombuffer(row["first"], "<i8")
        terms, begin = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["begin"], "<u4").astype(np.int64)
        self.positions = np.frombuffer(row["positions"], "<u4")
        at = np.searchsorted(terms, phrases.terms)
        there = at < len(terms)
        there[there] = terms[at[there]] == phrases.terms[there]
        at[~there] = 0
        self.begin = np.where(there, begin[at], 0)
        self.size = np.where(there, begin[at + 1] - begin[at], 0) if len(terms) else np.zeros(len(at), np.int64)
        self.phrases = phrases
        # The last entry stands for the padding of short phrases, which is never missing and never the rarest.
        size = np.append(self.size, np.iinfo(np.int64).max)[phrases.windows]
        self.live = np.flatnonzero((size > 0).all(axis=1)) if len(terms) else np.zeros(0, np.int64)
        self.order = np.argsort(size[self.live], axis=1, kind="stable")
        used = np.unique(phrases.windows[self.live])
        used = used[used >= 0]
        places = self.positions[_ranges(self.begin[used], self.size[used])]
        named = np.repeat(used, self.size[used])
        #: The phrase term at each position, and all (term, position) pairs in order.
        self.at = np.full(len(self.positions), -1, np.int64)
        self.at[places] = named
        self.pairs = named * len(self.positions) + places

    def starts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``live`` with the positions of their rarest term, some at a time."""
        rarest = self.phrases.windows[self.live, self.order[:, 0]]
        parts = np.cumsum(self.size[rarest]) // CANDIDATES
        for rows in np.split(np.arange(len(self.live)), np.flatnonzero(np.diff(parts)) + 1):
            terms = rarest[rows]
            if len(rows):
                yield np.repeat(rows, self.size[terms]), self.positions[_ranges(self.begin[terms], self.size[terms])].astype(np.int64)

    def exact(self, rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows, starts and ends of the phrases around ``places``."""
        start = places - self.order[rows, 0]
        end = start + (self.phrases.windows[self.live[rows]] >= 0).sum(axis=1)
        doc = np.searchsorted(self.first, places, "right") - 1
        keep = (start >= self.first[doc]) & (end <= self.first[doc + 1])
        rows, start, end = rows[keep], start[keep], end[keep]
        for nth in range(1, self.order.shape[1]):
            offset = self.order[rows, nth]
            term = self.phrases.windows[self.live[rows], offset]
            keep = (term < 0) | (self.at[np.minimum(start + offset, len(self.at) - 1)] == term)
            rows, start, end = rows[keep], start[keep], end[keep]
        return self.live[rows], start, end

    def near(self, rows: np.ndarray, places: np.ndarray, near_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and positions where all words of the phrase lie around its rarest one."""
        doc = np.searchsorted(self.first, places, "right") - 1
        low = np.maximum(places - near_words, self.first[doc])
        high = np.minimum(places + near_words, self.first[doc + 1] - 1)
        for nth in range(1, self.order.shape[1]):
            term = self.phrases.windows[self.live[rows], self.order[rows, nth]]
            base = np.maximum(term, 0) * len(self.positions)
            at = np.minimum(np.searchsorted(self.pairs, base + low), len(self.pairs) - 1)
            found = self.pairs[at]
            keep = (term < 0) | ((found >= base + low) & (found <= base + high))
            rows, places, low, high = rows[keep], places[keep], low[keep], high[keep]
        return self.live[rows], places

    def search(self, near_words: int) -> tuple[list, list, list]:
        """Per document: spans of words in exact matches, items with one, and items with only a proximity match."""
        docs = len(self.first) - 1
        edge = np.zeros(len(self.positions) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(docs)]
        close: list[set[str]] = [set() for _ in range(docs)]

        def note(to: list[set[str]], windows: np.ndarray, at: np.ndarray) -> None:
            doc = np.searchsorted(self.first, at, "right") - 1
            for d, w in np.unique(np.stack([doc, windows]), axis=1).T.tolist():
                to[d].update(self.phrases.items[w])

        for rows, places in self.starts():
            windows, start, end = self.exact(rows, places)
            np.add.at(edge, start, 1)
            np.add.at(edge, end, -1)
            note(items, windows, start)
            if near_words:
                note(close, *self.near(rows, places, near_words))
        hit = np.cumsum(edge[:-1]) > 0
        cut = np.zeros(len(hit) + 1, bool)
        cut[self.first] = True
        begins = np.flatnonzero(hit & (cut[:-1] | ~np.append(False, hit[:-1]))) if len(hit) else np.zeros(0, np.int64)
        ends = np.flatnonzero(hit & (cut[1:] | ~np.append(hit[1:], False))) + 1 if len(hit) else begins
        spans: list[list] = [[] for _ in range(docs)]
        for d, a, b in zip((np.searchsorted(self.first, begins, "right") - 1).tolist(), begins.tolist(), ends.tolist(), strict=True):
            spans[d].append({"start": a - int(self.first[d]), "end": b - int(self.first[d])})
        return spans, [sorted(x) for x in items], [sorted(x - y) for x, y in zip(close, items, strict=True)]


def _search(index: DataFrame, phrases: Phrases, near_words: int) -> DataFrame:
    keys = [f for f in index.schema if f.name.startswith("k")]
    schema = T.StructType(
        [T.StructField("block", T.StringType()), T.StructField("row", T.LongType())]
        + [T.StructField(f.name, f.dataType.elementType) for f in keys]
        + [T.StructField("n_words", T.LongType()), T.StructField("hits", _SPANS)]
        + [T.StructField(n, T.ArrayType(T.StringType())) for n in ("items", "near_items")]
    )
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {n: batch.column(n)[at].as_py() for n in ("block", "first", "terms", "begin", "positions")}
                words = np.diff(np.frombuffer(row["first"], "<i8"))
                spans, items, near = _Block(row, sent.value).search(near_words)
                texts = pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(words)), pa.array(range(len(words)), pa.int64())]
                    + [batch.column(f.name)[at].values for f in keys]
                    + [pa.array(words), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
                    + [pa.array(items, texts), pa.array(near, texts)],
                    names=schema.names,
                )

    return index.mapInArrow(search, schema)


def covered(spans: str | Column) -> Column:
    """How many words an array of (start, end) spans covers; overlaps count once."""
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reach"))

    def add(done: Column, span: Column) -> Column:
        return F.struct(
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["reach"]))).alias("words"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["words"])


def find_phrases(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    run_dir: str | None = None,
    keys: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    near_words: int = NEAR_WORDS,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Where the benchmark's windows of ``window_words`` words occur in each document.

    An item of fewer words is one window; items without words match nothing.
    Returns the columns ``keys``, ``n_words``, ``hits`` (spans of words inside
    exact matches, words counted from 0), ``items`` (ids, as text, of items
    with an exact match) and ``near_items`` (of those that only have all words
    of a window within ``near_words`` of its rarest). One row per document,
    repeated rows included; a null item id counts as the empty text.
    """
    run = store.new_run_dir(spark, "find_phrases", run_dir)
    index = build_index(docs, list(keys), text_col, f"{run}/index")
    questions = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = questions.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    passes = 1 + size // query_bytes
    found = None
    for at in range(passes):
        asked = questions.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == at).toArrow()
        phrases = Phrases.of(asked.column("item").to_pylist(), asked.column("text"), window_words)
        part = _search(index, phrases, near_words)
        found = part if found is None else found.union(part)
    if passes > 1:
        gathered = [F.any_value(f"k{i}").alias(f"k{i}") for i in range(len(keys))]
        merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
        found = found.groupBy("block", "row").agg(*gathered, F.max("n_words").alias("n_words"), *merged)
        found = found.withColumn("near_items", F.array_except("near_items", "items"))
    return found.select(*[F.col(f"k{i}").alias(k) for i, k in enumerate(keys)], "n_words", "hits", "items", "near_items")


def without_benchmark(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, run_dir: str | None = None, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns.

    Null and empty texts stay, and so do all copies of a row.
    """
    run, name = store.new_run_dir(spark, "without_benchmark", run_dir), text.free_name(docs.columns)
    keyed = docs.withColumn(name, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    found = find_phrases(spark, keyed, benchmark, run, keys=(name,), text_col=text_col, near_words=0)
    # Once stored, the size of this list is known: while it is small, it is sent to the texts, which then stay where they are.
    hit = store.write_and_reread(spark, found.where(F.size("hits") > 0).select(name).distinct(), f"{run}/hit")
    return keyed.join(hit, name, "left_anti").drop(name)
