"""The recurrent network: gradients, windows, and accuracy on made-up texts held out."""

import random

import numpy as np
import pyarrow as pa

from tidemark.llm import text, toxicity


def made_up(n, seed):
    """Invented texts; every third holds one or two made-up slurs, inflected at random."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(("ba", "ne", "ti", "ro", "lu")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(8, 120))]
        if i % 3 == 0:
            for _ in range(rng.randint(1, 2)):
                words[rng.randrange(len(words))] = "grzx" + rng.choice(("ba", "ne", "ti", "", "rolu"))
        rows.append(" ".join(words))
    return rows, (np.arange(n) % 3 == 0).astype(int)


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    net = toxicity.Network({k: v.astype(np.float64) for k, v in toxicity.Network.new(rng).weights.items()})
    inputs = np.concatenate([rng.normal(size=(9, toxicity.INPUTS)), np.zeros((1, toxicity.INPUTS))])
    seen = rng.integers(0, 9, (4, 6))
    seen[1, 3:] = 9
    pull = rng.normal(size=4)
    loss = lambda: float(net.forward(inputs, seen)[0] @ pull)
    found = net.gradients(inputs, seen, pull, net.forward(inputs, seen, keep=True)[1])
    for name, weights in net.weights.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        kept = weights[at]
        weights[at] = kept + 1e-2
        high = loss()
        weights[at] = kept - 1e-2
        low = loss()
        weights[at] = kept
        assert np.isclose((high - low) / 2e-2, found[name][at], rtol=0.02, atol=2e-3), name


def test_windows_cover_every_word():
    for n in (0, 1, 23, 24, 25, 36, 37, 100):
        seen, row = toxicity.windows(np.arange(n), np.array([0, n]), -1)
        assert set(seen.ravel()) - {-1} == set(range(n)) and len(row) == len(seen)


def test_held_out_accuracy(spark):
    texts, toxic = made_up(900, 1)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "x"), (5000, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic)] + [(7, None), (None, 1)], "doc_id int, toxic int")
    model = toxicity.train(docs, labels)
    fresh, expected = made_up(600, 2)
    found = model.scores(pa.array(fresh))
    assert np.mean((found >= 0.5) == expected) > 0.97
    far = pa.array([" ".join(fresh[1:400:3]) + " " + fresh[0], None, "", "?!"])
    assert model.scores(far)[0] >= 0.5 and model.scores(far)[1:].tolist() == [0, 0, 0]
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and 560 < kept.count() < 640
    assert (toxicity.train(docs, labels.limit(0)).scores(pa.array(fresh[:3])) < 0.5).all()


def test_one_class_and_no_labels():
    words = pa.array(["a b c", "d e f"])
    assert (toxicity.fit(words, np.array([0, 0])).scores(words) < 0.5).all()
    assert (toxicity.fit(words, np.array([1, 1])).scores(words) > 0.5).all()
    assert (toxicity.fit(pa.array([], pa.string()), np.array([])).scores(words) < 0.5).all()
    assert len(list(text.blocks(pa.array([], pa.string()), text.ALNUM))) == 0


def test_bounded_sample_keeps_the_threshold(spark):
    """A word found mostly in clean texts stays clean when the sample holds as many toxic as clean ones; all texts are made up."""
    texts = [("odd", 0)] * 320 + [("fine", 0)] * 1280 + [("odd", 1)] * 100 + [("vile", 1)] * 100
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id int, toxic int")
    for most in (2000, 200):
        odd, fine, vile = toxicity.train(docs, labels, max_per_class=most).scores(pa.array(["odd", "fine", "vile"]))
        assert fine < odd < 0.5 < vile
