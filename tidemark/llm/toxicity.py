"""Toxic texts found by a bidirectional gated recurrent network, written and trained in numpy.

Each word enters as two kinds of evidence, learned from labelled texts: that
of the word itself and that of its characters (n-grams with word boundaries,
so inflected and invented forms are seen as well). The network reads windows
of words in both directions and pools its states with attention. All
overlapping windows of the whole text are scored and the strongest decides,
so a single insult in a very long text counts as much as in a short one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm import text

#: Labelled texts of each class, and the longest text, that the network is trained on.
MAX_PER_CLASS = 3000
MAX_CHARS = 20_000

WINDOW = 24
STRIDE = 12
HIDDEN = 8
BUCKETS = 1 << 20
GRAMS = (3, 5, 8)
#: Texts that an unseen word or n-gram counts as, shared out like the classes.
PRIOR = 10.0
BATCH = 8192
#: Windows in a training step, and the least steps between two choices of windows.
STEP_WINDOWS = 256
MIN_STEPS = 80
SEED = 11

#: Bits of a 64-bit hash that are dropped to number a bucket.
_TO_BUCKET = np.uint64(65 - BUCKETS.bit_length())


# ---------------------------------------------------------------- inputs


@dataclass
class Evidence:
    """How much more often each word and n-gram bucket occurs in toxic texts (log ratio)."""

    word: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(cls, texts: list[Vocabulary], toxic: np.ndarray) -> Evidence:
        both = []
        for name in ("word", "gram"):
            seen = np.zeros((2, BUCKETS))
            for own, label in zip(texts, toxic.tolist(), strict=True):
                seen[label, np.unique(getattr(own, f"{name}_bucket"))] += 1
            share = np.array([np.sum(toxic == 0), np.sum(toxic == 1)]) / max(len(toxic), 1)
            rate = (seen + PRIOR * share[:, None]) / np.maximum(share * (len(toxic) + PRIOR), 1e-9)[:, None]
            both.append(np.log(np.maximum(rate[1], 1e-9) / np.maximum(rate[0], 1e-9)).astype(np.float32))
        return cls(*both)


class Vocabulary:
    """The distinct words of a block with their buckets and those of their n-grams."""

    def __init__(self, part: text.Words):
        _, first, self.number = np.unique(part.keys(), return_index=True, return_inverse=True)
        start, size = part.start[first], part.end[first] - part.start[first]
        self.word_bucket = (text.word_keys(part.data, start, start + size) >> _TO_BUCKET).astype(np.int32)
        # Each word with a mark before and after it, one after the other.
        stop = np.cumsum(size + 2)
        begin = stop - size - 2
        letters = np.ones(stop[-1] if len(stop) else 0, np.uint64)
        inner = np.ones(len(letters), bool)
        inner[begin] = inner[stop - 1] = False
        source = np.repeat(start - begin - 1, size + 2) + np.arange(len(letters))
        letters[inner] = part.data[source[inner]]
        word = np.repeat(np.arange(len(size)), size + 2)
        buckets, owners, run = [], [], letters.copy()
        for n in range(2, GRAMS[-1] + 1):
            if len(run) < 2:
                break
            run = run[:-1] * np.uint64(0x100000001B3) ^ letters[n - 1 :]
            if n in GRAMS:
                own = np.flatnonzero(word[: len(run)] == word[n - 1 :])
                buckets.append((run[own] * np.uint64(0x9E3779B97F4A7C15) >> _TO_BUCKET).astype(np.int32))
                owners.append(own)
        at = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(at, kind="stable")
        self.gram_bucket = (np.concatenate(buckets) if buckets else at.astype(np.int32))[order]
        #: The first n-gram of each word; every word has one, as its marks make it three bytes or more.
        self.gram_first = np.searchsorted(at[order], begin)
        self.size = size

    def inputs(self, evidence: Evidence) -> np.ndarray:
        """One row for each distinct word."""
        if not len(self.size):
            return np.zeros((0, INPUTS), np.float32)
        grams = evidence.gram[self.gram_bucket]
        n = np.diff(np.append(self.gram_first, len(grams)))
        columns = [
            evidence.word[self.word_bucket],
            np.maximum.reduceat(grams, self.gram_first),
            np.add.reduceat(grams, self.gram_first) / n,
            np.minimum.reduceat(grams, self.gram_first),
            np.minimum(self.size, 16) / 16,
        ]
        return np.stack(columns, axis=1).astype(np.float32)


INPUTS = 5


def windows(number: np.ndarray, first: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows, padded with ``none``, and the row of each window."""
    words = np.diff(first)
    count = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(words)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = (first[row] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < first[row + 1][:, None], np.append(number, none)[np.minimum(at, len(number))], none), row


# ---------------------------------------------------------------- network


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name: inputs ``x``, states ``h`` and offsets ``b`` of both directions, attention ``a``, output ``o``."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, rng: np.random.Generator) -> Network:
        w = {}
        for way in "fb":
            w[f"x{way}"] = rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
            w[f"h{way}"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            w[f"b{way}"] = np.zeros(3 * HIDDEN)
        w |= {"a": rng.normal(0, 0.3, 2 * HIDDEN), "o": rng.normal(0, 0.3, 2 * HIDDEN), "c": np.zeros(1)}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def forward(self, inputs: np.ndarray, seen: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows; ``inputs`` has a last row for padding, ``seen`` the row of each step."""
        w, (n, steps) = self.weights, seen.shape
        real = seen < len(inputs) - 1
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        tape: dict[str, list] = {"f": [], "b": []}
        for way, half in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            given = inputs @ w[f"x{way}"] + w[f"b{way}"]
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                x, u, live = given[seen[:, t]], h @ w[f"h{way}"], real[:, t, None]
                gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
                if keep:
                    tape[way].append((t, h, z, r, new, u[:, 2 * HIDDEN :]))
                h = np.where(live, new + z * (h - new), h)
                states[t, :, half] = h
        heed = np.where(real.T, states @ w["a"], -1e9)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", heed, states)
        return pooled @ w["o"] + w["c"], (tape, states, heed, pooled, real)

    def gradients(self, inputs: np.ndarray, seen: np.ndarray, error: np.ndarray, held: tuple) -> dict[str, np.ndarray]:
        """Gradients for ``error``, that of the logits, from what ``forward`` kept."""
        w, (tape, states, heed, pooled, real) = self.weights, held
        out = {"o": pooled.T @ error, "c": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["o"]
        to_heed = heed * (np.einsum("nh,tnh->tn", to_pooled, states) - (to_pooled * pooled).sum(axis=1))
        out["a"] = np.einsum("tn,tnh->h", to_heed, states)
        to_states = heed[:, :, None] * to_pooled + to_heed[:, :, None] * w["a"]
        for way, half in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            back = np.zeros((len(error), HIDDEN), np.float32)
            gx, gh, gb = (np.zeros_like(w[f"{k}{way}"]) for k in "xhb")
            for t, h, z, r, new, u in reversed(tape[way]):
                back = back + to_states[t, :, half]
                live = real[:, t, None]
                step = back * live
                to_new = step * (1 - z) * (1 - new**2)
                to_gates = [step * (h - new) * z * (1 - z), to_new * u * r * (1 - r)]
                given = np.concatenate([*to_gates, to_new], axis=1)
                fed = np.concatenate([*to_gates, to_new * r], axis=1)
                gx += inputs[seen[:, t]].T @ given
                gb += given.sum(axis=0)
                gh += h.T @ fed
                back = np.where(live, step * z + fed @ w[f"h{way}"].T, back)
            out |= {f"x{way}": gx, f"h{way}": gh, f"b{way}": gb}
        return out


@dataclass
class Model:
    evidence: Evidence
    network: Network
    #: Offset and slope that turn a text's strongest logit into a score.
    scale: tuple[float, float] = (0.0, 1.0)

    def logits(self, own: Vocabulary, first: np.ndarray, evidence: Evidence | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Logit and row of every window."""
        inputs = np.concatenate([own.inputs(evidence or self.evidence), np.zeros((1, INPUTS), np.float32)])
        seen, row = windows(own.number, first, len(inputs) - 1)
        parts = [self.network.forward(inputs, seen[at : at + BATCH])[0] for at in range(0, len(seen), BATCH)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32), row

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score, 0 to 1, for each whole text; 0 for null and texts without words."""
        out = np.zeros(len(texts))
        for part in text.blocks(texts, text.ALNUM):
            logits, row = self.logits(Vocabulary(part), part.first)
            best = np.full(part.high - part.low, -np.inf)
            np.maximum.at(best, row, logits)
            out[part.low : part.high] = np.where(np.isinf(best), 0, _sigmoid(self.scale[0] + self.scale[1] * best))
        return out


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    rounds: int = 3,
    epochs: int = 2,
    rate: float = 0.02,
    stands_for: tuple[float, float] = (1.0, 1.0),
) -> Model:
    """Train on whole texts with labels 0 and 1.

    ``stands_for`` says how many labelled texts each clean and each toxic one
    stands for, so that scores follow the classes' true shares.

    Only some windows of a toxic text are toxic. Each round trains on the
    strongest window of every toxic text and on the strongest and other
    windows of the rest, then picks the strongest anew. Evidence for a text
    comes from the other half of the texts, so that rare words are not
    trusted more in training than later on.
    """
    rng = np.random.default_rng(SEED)
    parts = [p for p in text.blocks(texts, text.ALNUM, block_bytes=1)]
    words = [Vocabulary(p) for p in parts]
    toxic = toxic.astype(int)
    model = Model(Evidence.of(words, toxic), Network.new(rng))
    if len(set(toxic.tolist())) < 2:
        model.scale = (30.0 if toxic.any() else -30.0, 0.0)
        return model
    fold = np.arange(len(toxic)) % 2
    others = [Evidence.of([w for w, f in zip(words, fold, strict=True) if f != k], toxic[fold != k]) for k in (0, 1)]
    rows, seen, owner, base = [], [], [], 0
    for i, (own, part) in enumerate(zip(words, parts, strict=True)):
        rows.append(own.inputs(others[fold[i]]))
        got = windows(own.number, part.first, len(own.size))[0]
        seen.append(np.where(got == len(own.size), -1, got + base).astype(np.int32))
        owner.append(np.full(len(got), i, np.int32))
        base += len(own.size)
    del words, parts, others, own, part
    inputs = np.concatenate([*rows, np.zeros((1, INPUTS), np.float32)])
    every, owner = np.concatenate(seen), np.concatenate(owner)
    del rows, seen
    every[every < 0] = len(inputs) - 1
    strength = np.where(every < len(inputs) - 1, (inputs[:, 0] + inputs[:, 1])[every], -99).max(axis=1)
    moments: dict[str, list] = {k: [0.0, 0.0] for k in model.network.weights}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-strength, owner))
        best = order[np.unique(owner[order], return_index=True)[1]]
        clean = np.flatnonzero(toxic[owner] == 0)
        chosen = np.concatenate([best, best[toxic[owner[best]] == 1], rng.choice(clean, min(len(clean), len(best)), replace=False)])
        parts = max(1, len(chosen) // STEP_WINDOWS)
        for _ in range(max(epochs, -(-MIN_STEPS // parts))):
            for at in np.array_split(rng.permutation(chosen), parts):
                some, local = _used(inputs, every[at])
                logit, held = model.network.forward(some, local, keep=True)
                error = (_sigmoid(logit) - toxic[owner[at]]) / len(at)
                grads = model.network.gradients(some, local, error.astype(np.float32), held)
                step += 1
                for k, g in grads.items():
                    m, v = moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g**2]
                    change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                    model.network.weights[k] = (model.network.weights[k] - change).astype(np.float32)
        parts = [_used(inputs, every[at : at + BATCH]) for at in range(0, len(every), BATCH)]
        strength = np.concatenate([model.network.forward(*part)[0] for part in parts])
    top = np.full(len(toxic), -np.inf)
    np.maximum.at(top, owner, strength)
    usable = np.isfinite(top)
    model.scale = _calibrated(top[usable], toxic[usable], stands_for)
    return model


def _used(inputs: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the inputs that some windows hold, with the last one for padding, and the windows in their numbers."""
    used, local = np.unique(np.append(seen, len(inputs) - 1), return_inverse=True)
    return inputs[used], local[:-1].reshape(seen.shape)


def _calibrated(x: np.ndarray, y: np.ndarray, stands_for: tuple[float, float]) -> tuple[float, float]:
    """Offset and slope of a weighted logistic regression, by Newton steps.

    They are lightly pulled towards the slope 1 and the offset by which the
    classes' true shares differ from those of the sample.
    """
    weight = np.array(stands_for)[y]
    weight = weight * len(weight) / max(weight.sum(), 1e-9)
    pull = np.array([np.log(stands_for[1] / stands_for[0]), 1.0])
    z, w = np.stack([np.ones(len(x)), x], axis=1), pull
    for _ in range(30):
        p = _sigmoid(z @ w)
        slope = (z * (weight * p * (1 - p))[:, None]).T @ z + np.eye(2)
        w = w - np.linalg.solve(slope, z.T @ (weight * (p - y)) + (w - pull))
    return float(w[0]), float(max(w[1], 0.01))


# ---------------------------------------------------------------- Spark


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_per_class: int = MAX_PER_CLASS,
    max_chars: int = MAX_CHARS,
) -> Model:
    """Train on a bounded sample: up to ``max_per_class`` labelled texts of each class.

    Texts of over ``max_chars`` characters are left out of training, never of
    scoring. The sample is taken by a hash of the id, so it is the same each
    time; null ids and labels are not used. Scores are weighted by the number
    of all labels of each class, so a score of 0.5 means the same however many
    labels there are.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    counts = {r["label"]: r["n"] for r in known.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(max_per_class) for k in (0, 1)]
    # At most twice max_per_class rows of an id and a label.
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.where(F.char_length(text_col) <= max_chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(sample, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    stands_for = tuple(max(1.0, counts.get(k, 0) / max_per_class) for k in (0, 1))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.Table.from_batches(batches, empty).sort_by([("id", "ascending"), ("label", "ascending")])
        model = fit(known.column("text"), known.column("label").to_numpy(), stands_for=stands_for)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    # One task holds the bounded sample; only the model comes back.
    empty = to_arrow_schema(rows.schema)
    found = rows.repartition(1).mapInArrow(fitted, "model binary").first()
    return pickle.loads(found["model"]) if found else fit(pa.array([], pa.string()), np.zeros(0))


def score(column: str | Column, model: Model) -> Column:
    """The toxicity of each whole text, 0 to 1; null and texts without words get 0."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return scored(column)


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows scored under ``threshold``, with all their columns."""
    return docs.where(score(F.col(text_col), model) < threshold)
