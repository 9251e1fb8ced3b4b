"""Quality scores on made-up texts: statistics, calibration and accuracy on texts held out."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import quality


def test_statistics_do_not_depend_on_neighbouring_rows():
    texts = ["One two two now.\nOne two two now.\n\nEnd!", "", None, "x", "é " * 50, "a b c a b c", "\n\n"]
    together = quality.statistics(pa.array(texts))
    alone = np.concatenate([quality.statistics(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone)
    row = dict(zip(quality.STATISTICS, together[0], strict=True))
    assert np.isclose(row["repeated_neighbours"], 2 / 9) and np.isclose(row["repeated_lines"], 1 / 3)


def test_isotonic_pools_neighbours_out_of_order():
    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1, 3, 1])).round(3).tolist() == [0.1, 0.35, 0.35, 0.9]


def test_held_out_accuracy_and_odd_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = [rng.choice(("stone", "river", "of", "the", "light", "a")) + rng.choice(("", "s", ".")) for _ in range(rng.randint(5, 80))]
        rows.append((i, " ".join(w + "###" * (i % 3 == 0) for w in words), int(i % 3 != 0)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", None)], "id int, text string, label int")
    docs = docs.select("id", "label", quality.packed_statistics("text").alias("stats"))
    model = quality.fit(docs.where("label is not null and id % 2 = 0"))
    found = docs.select("id", "label", quality.score("stats", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.label is not None and r.id % 2]
    assert np.mean([(r.score >= 0.5) == r.label for r in held_out]) > 0.98
    one_class = quality.fit(docs.where("label = 1"))
    assert {r[0] for r in docs.select(quality.score("stats", one_class)).collect()} == {1.0}
    nothing = quality.fit(docs.where(F.lit(False)))
    assert {r[0] for r in docs.select(quality.score("stats", nothing)).collect()} == {0.5}
