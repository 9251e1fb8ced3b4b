"""Document quality from text statistics: kernel ridge regression with calibrated scores.

Statistics of each whole text go through random Fourier features, whose dot
products approximate a Gaussian kernel. The normal equations of a ridge
regression are sums over rows, so every partition adds up its own part and
only matrices of a fixed size meet. Scores are then calibrated by isotonic
regression on counts per score bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text

FEATURES = 256
#: Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1.0
BINS = 1000
SEED = 7

STATISTICS = (
    "log_words",
    "log_bytes",
    "word_bytes",
    "word_bytes_spread",
    "distinct_words",
    "repeated_neighbours",
    "repeated_triples",
    "upper",
    "digits",
    "punctuation",
    "marks",
    "exclamation",
    "bars",
    "non_ascii",
    "line_words",
    "repeated_lines",
    "sentence_ends",
)

_CLASSES = {
    "upper": range(65, 91),
    "digits": range(48, 58),
    "punctuation": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)],
    "marks": b"#*$%&<>",
    "exclamation": b"!",
    "bars": b"|",
    "non_ascii": range(128, 256),
    "lines": b"\n",
    "sentence_ends": b".?",
}
_TABLE = np.zeros((256, len(_CLASSES)), bool)
for _n, _members in enumerate(_CLASSES.values()):
    _TABLE[list(_members), _n] = True


def _distinct(rows: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each row has."""
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return np.bincount(rows[new], minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each whole text; null counts as empty."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for part in text.blocks(texts, text.NOT_SPACE, lower=False):
        n, row, keys = part.high - part.low, part.row(), part.keys()
        size, words = part.end - part.start, np.diff(part.first)
        some, bytes_ = np.maximum(words, 1), np.bincount(row, part.end - part.start, n)
        counts = np.bincount(part.data[: part.begin[-1]].astype(np.int64) + 256 * np.repeat(np.arange(n), np.diff(part.begin)), minlength=256 * n)
        kinds = dict(zip(_CLASSES, (counts.reshape(n, 256) @ _TABLE).T, strict=True))
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (row[1:] == row[:-1]))
        triples = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
        three = keys[triples] * np.uint64(3) + keys[triples + 1] * np.uint64(5) + keys[triples + 2] * np.uint64(7) if len(triples) else keys[:0]
        feeds = np.flatnonzero(part.data[: part.begin[-1]] == 10)
        cut = np.unique(np.append(0, np.searchsorted(part.start, feeds)))
        lines = np.add.reduceat(keys * (np.arange(len(keys)) - np.repeat(cut[:-1], np.diff(cut)) + 1).astype(np.uint64), cut[:-1]) if len(keys) else keys
        line_row = row[cut[:-1]] if len(keys) else row
        n_lines, chars = np.bincount(line_row, minlength=n), np.maximum(bytes_, 1)
        mean = bytes_ / some
        n_triples = np.bincount(row[triples], minlength=n)
        out[part.low : part.high] = np.stack(
            [
                np.log1p(words),
                np.log1p(bytes_),
                mean,
                np.sqrt(np.maximum(np.bincount(row, size.astype(float) ** 2, n) / some - mean**2, 0)),
                _distinct(row, keys, n) / np.sqrt(some),
                np.bincount(row[same], minlength=n) / some,
                1 - _distinct(row[triples], three, n) / np.maximum(n_triples, 1),
                *(kinds[k] / chars for k in ("upper", "digits", "punctuation", "marks", "exclamation", "bars", "non_ascii")),
                np.log1p(words / np.maximum(n_lines, 1)),
                1 - _distinct(line_row, lines, n) / np.maximum(n_lines, 1),
                kinds["sentence_ends"] / some,
            ],
            axis=1,
        )
    return out


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier((stats - self.mean) / self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.edges, self.levels)


def fourier(x: np.ndarray, features: int = FEATURES) -> np.ndarray:
    """Random Fourier features of standardized statistics, with a constant and the statistics themselves."""
    rng = np.random.default_rng(SEED)
    angle = np.clip(x, -8, 8) @ rng.normal(0, 1 / WIDTH, (x.shape[1], features)) + rng.uniform(0, 2 * np.pi, features)
    return np.concatenate([np.cos(angle) * np.sqrt(2 / features), np.ones((len(x), 1)), np.clip(x, -8, 8)], axis=1)


def _summed(rows: DataFrame, add) -> np.ndarray:
    """The sum over all partitions of ``add(statistics, labels)``, an array of one fixed size."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                got = add(_unpacked(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False).astype(float))
                total = got if total is None else total + got
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], names=["at", "v"])

    sums = rows.mapInArrow(part, "at bigint, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    return sums.sort_values("at")["v"].to_numpy()


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, len(STATISTICS))


def packed_statistics(column: str | Column) -> Column:
    """The statistics of each text as little-endian doubles."""

    @F.arrow_udf("binary")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in statistics(texts).astype("<f8")], pa.binary())

    return measured(column)


def fit(rows: DataFrame, ridge: float = RIDGE, bins: int = BINS) -> Model:
    """Fit on ``rows`` with the columns ``stats`` (packed) and ``label`` (0 or 1).

    Without rows, or with one class only, every score is that class's share,
    or 0.5.
    """
    rows, k = rows.select("stats", F.col("label").cast("double")), len(STATISTICS)
    sums = _summed(rows, lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(axis=0), (x**2).sum(axis=0)]))
    if not len(sums) or sums[1] in (0, sums[0]):
        share = sums[1] / sums[0] if len(sums) else 0.5
        return Model(np.zeros(k), np.ones(k), np.zeros(FEATURES + 1 + k), np.zeros(1), np.array([share]))
    mean = sums[2 : 2 + k] / sums[0]
    scale = np.sqrt(np.maximum(sums[2 + k :] / sums[0] - mean**2, 1e-9))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = fourier((x - mean) / scale)
        return np.concatenate([z.T @ z, (z.T @ y)[:, None]], axis=1)

    both = _summed(rows, equations).reshape(-1, FEATURES + 2 + k)
    weights = np.linalg.solve(both[:, :-1] + ridge * np.eye(len(both)), both[:, -1])
    model = Model(mean, scale, weights, np.zeros(1), np.zeros(1))

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.raw(x) + 0.5) / 2 * bins, 0, bins - 1).astype(int)
        return np.stack([np.bincount(at, minlength=bins), np.bincount(at, y, bins)])

    n, ones = _summed(rows, binned).reshape(2, bins)
    used = np.flatnonzero(n)
    model.edges = (used + 0.5) * 2 / bins - 0.5
    model.levels = isotonic(ones[used] / n[used], n[used])
    return model


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing values, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def score(stats: str | Column, model: Model) -> Column:
    """The model's score, 0 to 1, of packed statistics."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.score(_unpacked(rows)), 0, 1)) if len(rows) else pa.array([], pa.float64())

    return scored(stats)
