"""The random forest: its splits against a plain search, and what a fitted one must keep to."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import modeling as m
from loanlens.operators.forest import best_splits


def credits(spark, n: int):
    """Made-up credits whose risk falls with the internal score, and with nothing else."""
    rows = spark.range(n).withColumn("credito_id", F.concat(F.lit("C"), "id"))
    draw = lambda name: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1000))
    rows = rows.select("credito_id", *[draw(c).cast("double").alias(c) for c in m.NUMERIC_INPUTS], *[(draw(c) % 4).cast("string").alias(c) for c in m.CATEGORICAL_INPUTS])
    return rows.withColumn(m.LABEL, (F.col("score_interno_originacion") < 300).cast("int"))


def test_splits_are_the_best_ones():
    rng = np.random.default_rng(1)
    n_bins, inputs, weights = np.array([5, 1, 9, 2]), np.array([[0, 2], [3, 1], [2, 3]], dtype=np.uint8), np.array([0.7, 2.5])
    rows = [(rng.integers(0, n_bins, (200, 4)), rng.integers(0, 2, 200)) for _ in inputs]
    counts = np.concatenate([[[((x[:, i] == b) & (y == c)).sum() for c in (0, 1)] for b in range(n_bins[i])] for (x, y), own in zip(rows, inputs) for i in own])
    found = best_splits(counts, inputs, n_bins, weights, 15)

    def impurity(y):
        w = np.bincount(y, minlength=2) * weights
        return w.sum() * (1 - ((w / w.sum()) ** 2).sum())

    for node, ((x, y), own) in enumerate(zip(rows, inputs)):
        sides = {(i, b): x[:, i] <= b for i in own for b in range(n_bins[i])}
        gains = {at: impurity(y) - impurity(y[s]) - impurity(y[~s]) for at, s in sides.items() if min(s.sum(), (~s).sum()) >= 15}
        best = max(gains, key=gains.get)
        assert (found["input"][node], found["bin"][node]) == best and found["gain"][node] == pytest.approx(gains[best])
        assert found["left"][node].tolist() == np.bincount(y[sides[best]], minlength=2).tolist()


def test_forest_does_not_depend_on_partitions(spark):
    rows = credits(spark, 1500)
    codes, medians = m.collect_codes(m.label_encoding(rows)), dict.fromkeys(m.NUMERIC_INPUTS, 0.0)
    first, second = (m.fit_forest(rows.repartition(n, "credito_id"), codes, medians, num_trees=20, max_depth=4) for n in (2, 5))
    a, b = ({r["credito_id"]: r["p"] for r in m.predict_probability(f, rows).collect()} for f in (first, second))
    assert len(a) == 1500 and a == b
    assert m.forest_importances(first) == m.forest_importances(second)


def test_forest_finds_the_input_that_matters(spark):
    rows = credits(spark, 3000)
    train, test = rows.where("pmod(xxhash64(credito_id), 5) > 0"), rows.where("pmod(xxhash64(credito_id), 5) = 0")
    forest = m.fit_forest(train, m.collect_codes(m.label_encoding(rows)), dict.fromkeys(m.NUMERIC_INPUTS, 0.0), num_trees=60)
    top = m.forest_importances(forest, len(m.MODEL_INPUTS))
    assert top[0][1] == "score_interno_originacion" and top[0][2] > 5 * top[1][2]
    assert sum(v for *_, v in top) == pytest.approx(1)
    assert m.test_auc(forest, test).first()["auc"] > 0.95


def test_forest_of_one_class(spark):
    rows = credits(spark, 60).withColumn(m.LABEL, F.lit(0))
    forest = m.fit_forest(rows, m.collect_codes(m.label_encoding(rows)), dict.fromkeys(m.NUMERIC_INPUTS, 0.0), num_trees=3)
    assert {r["p"] for r in m.predict_probability(forest, rows).collect()} == {0.0}
