"""The highest-ranked documents of each search item, found by streaming documents through an index of the items.

The items are few and the documents are many, so the inverted index is built
over the items' terms and sent to the workers. One pass over the texts keeps,
per document, only its length and the counts of terms that some item has.
Those counts then stream through the index: every worker holds one heap per
item with the best documents it has seen, and the heaps are merged at the end.

A term's weight in an item is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
with N the documents that hold any term and df those that hold this one. Its
count tf in a document of n terms adds ``weight * (1000000000 * tf div (1000 *
tf + 12 * m))`` with ``m = 75 + 25 * n * N div L``, L being the terms of all
documents. A term that an item repeats adds as often. Scores are integers, so
they don't depend on the order of additions.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text
from tidemark.sources import store

BEST = 20
#: Bytes of item text whose index is sent to the workers at a time; more is searched in several passes.
QUERY_BYTES = 8 << 20
#: Scores (documents times items) that a worker holds at a time.
SCORES = 1 << 21

_LAST_ID = 2**63 - 1


@dataclass
class ItemIndex:
    """The distinct terms of some items; those of term ``t`` are ``items[begin[t]:begin[t + 1]]``, each ``times`` over."""

    terms: np.ndarray
    begin: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: pa.Array) -> ItemIndex:
        keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text.blocks(texts, text.ALNUM):
            keys.append(part.keys())
            rows.append(part.row() + part.low)
        terms, number = np.unique(np.concatenate(keys), return_inverse=True)
        pairs, times = np.unique(number * len(texts) + np.concatenate(rows), return_counts=True)
        number, items = np.divmod(pairs, max(len(texts), 1))
        return cls(terms, np.searchsorted(number, np.arange(len(terms) + 1)), items, times, len(texts))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each term, or -1."""
        if not len(self.terms):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.terms, keys), len(self.terms) - 1)
        return np.where(self.terms[at] == keys, at, -1)

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """The score of each of ``docs`` documents for each item, from the value of each term in a document."""
        found = np.zeros(docs * self.n_items, np.int64)
        size = self.begin[term + 1] - self.begin[term]
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // SCORES)) + 1
        for some in np.split(np.arange(len(term)), cuts):
            n = size[some]
            ends = np.cumsum(n)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin[term[some]] - (ends - n), n)
            np.add.at(found, np.repeat(doc[some] * self.n_items, n) + self.items[at], np.repeat(value[some], n) * self.times[at])
        return found.reshape(docs, self.n_items)


def _term_counts(docs: DataFrame, index) -> DataFrame:
    """``id, n, terms, counts`` of every document with a term: its length, and its terms that an item has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.blocks(batch.column(1), text.ALNUM):
                number, n = index.value.numbers(part.keys()), np.diff(part.first)
                held = number >= 0
                width = max(len(index.value.terms), 1)
                pairs, counts = np.unique(part.row()[held] * width + number[held], return_counts=True)
                row, term = np.divmod(pairs, width)
                ends = np.searchsorted(row, np.arange(len(n) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (term.astype(np.int32), counts.astype(np.int32))]
                ids = batch.column(0).slice(part.low, part.high - part.low)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), *lists], names=["id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.mapInArrow(count, "id bigint, n bigint, terms array<int>, counts array<int>")


def _holders(counts: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    found = counts.select("terms").mapInArrow(held, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_terms, np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return total


def _best_of_each_worker(counts: DataFrame, index, weights, best: int) -> DataFrame:
    """``item, id, score`` of the documents left in each worker's heaps; ``counts`` has the length measure ``m``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: ItemIndex = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(own.n_items)]
        # The lowest score in each full heap and the id that it belongs to: what a document must beat.
        least, least_id = np.zeros(own.n_items, np.int64), np.full(own.n_items, -1)
        step = max(1, SCORES // max(own.n_items, 1))
        for whole in batches:
            for low in range(0, len(whole), step):
                batch = whole.slice(low, step)
                ids = batch.column("id").fill_null(_LAST_ID).to_numpy()
                terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                share = 1_000_000_000 * tf // (1000 * tf + 12 * batch.column("m").to_numpy()[doc])
                scores = own.scores(doc, terms, weights.value[terms] * share, len(batch))
                better = (scores > least) | ((scores == least) & (ids[:, None] < least_id))
                if len(batch) > best:
                    better &= scores >= np.partition(scores, len(batch) - best, axis=0)[len(batch) - best]
                for row, item in np.argwhere(better & (scores > 0)).tolist():
                    entry, heap = (int(scores[row, item]), -int(ids[row])), heaps[item]
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[item], least_id[item] = heap[0][0], -heap[0][1]
        found = [(item, -low, score) for item, heap in enumerate(heaps) for score, low in heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["item", "id", "score"])

    return counts.mapInArrow(search, "item bigint, id bigint, score bigint")


def search(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    run_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    best: int = BEST,
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. Only scores above 0 count, so null texts and items without a
    known term find nothing. Equal scores are ranked by ascending id, null ids
    last. ``id_col`` must be an integer; every row is a document of its own, as
    every row of ``items`` is an item, whether or not it repeats an id. Other
    columns are not read.
    """
    run = store.new_run_dir(spark, "ranked_search", run_dir)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id).alias("name"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    passes = 1 + asked.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0] // query_bytes
    found = None
    for at in range(passes):
        some = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == at).toArrow()
        own = ItemIndex.of(some.column("text"))
        index = spark.sparkContext.broadcast(own)
        counts = store.write_and_reread(spark, _term_counts(docs, index), f"{run}/counts-{at}")
        n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = _holders(counts, len(own.terms)).tolist()
        weights = spark.sparkContext.broadcast(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders], np.int64))
        # Decimals, as the product of both lengths may exceed 64 bits.
        length = F.expr(f"75 + (25 * cast(n as decimal(20, 0)) * cast({n_docs} as decimal(18, 0))) div cast({max(n_terms, 1)} as decimal(20, 0))")
        left = _best_of_each_worker(counts.select("id", length.alias("m"), "terms", "counts"), index, weights, best)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(some)), pa.int64()), "name": some.column("name")}))
        part = ranked.join(names, "item").select(
            F.col("name").alias(item_id), "rank", F.nullif("id", F.lit(_LAST_ID)).alias(id_col), "score"
        )
        found = part if found is None else found.unionByName(part)
    return found
