"""Calibration, drift and validation on later credits against plain recomputation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators import modeling as m
from loanlens.operators.monitoring import calibrated, first_part, quality_by_period, quantile_edges, stability_index
from loanlens.plans import model


def pooled(p: np.ndarray, y: np.ndarray) -> dict[float, float]:
    """Least-squares non-decreasing fit: neighbouring blocks join while a mean falls."""
    blocks = []
    for value, own in pd.Series(y, dtype=float).groupby(p):
        blocks.append([own.mean(), len(own), [value]])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, n, values = blocks.pop()
            last = blocks[-1]
            last[:] = [(last[0] * last[1] + mean * n) / (last[1] + n), last[1] + n, last[2] + values]
    return {v: mean for mean, _, values in blocks for v in values}


def test_calibration_is_the_closest_rising_function(spark):
    rng = np.random.default_rng(5)
    p = rng.integers(0, 60, 800) / 60
    y = (rng.random(800) < p * 0.5).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"p": p, m.LABEL: y})).repartition(6)
    got = calibrated(rows, "p", "c").toPandas()
    want = pooled(p, y)
    np.testing.assert_allclose(got["c"], [want[v] for v in got["p"]], atol=1e-12)
    assert got["c"].mean() == pytest.approx(y.mean())


def test_stability_of_equal_shifted_and_empty_tables(spark):
    base = spark.createDataFrame([(float(i), "a" if i % 2 else None) for i in range(100)], "x double, c string")
    assert quantile_edges(base, ["x"]) == {"x": [float(k * 10 - 1) for k in range(1, 10)]}
    assert [r["psi"] for r in stability_index(base, base, ["x"], ["c"]).collect()] == [0.0, 0.0]
    high = base.where("x >= 50")
    got = {r["variable"]: r["psi"] for r in stability_index(base, high, ["x"], ["c"]).collect()}
    # Five bins double their share, five lose it.
    assert got["x"] == pytest.approx(5 * 0.1 * np.log(2) + 5 * (0.0001 - 0.1) * np.log(0.0001 / 0.1)) and got["c"] == 0
    assert {r["psi"] for r in stability_index(base, base.limit(0), ["x"], ["c"]).collect()} == {None}


def test_first_part_cuts_inside_a_tie(spark):
    rows = spark.createDataFrame([(i // 7, 100 - i) for i in range(50)], "day long, id long")
    for share in (0.0, 0.13, 0.5, 0.81, 1.0):
        got = {(r["day"], r["id"]) for r in rows.where(first_part(rows, "day", "id", share)).collect()}
        assert got == set(sorted((i // 7, 100 - i) for i in range(50))[: int(50 * share + 0.5)])


def test_quality_by_period_counts_ties_half(spark):
    rng = np.random.default_rng(1)
    data = pd.DataFrame({"month": rng.integers(1, 4, 300).astype(str), "p": rng.integers(0, 9, 300) / 9, m.LABEL: rng.integers(0, 2, 300)})
    data = pd.concat([data, pd.DataFrame({"month": ["9"], "p": [0.5], m.LABEL: [1]})])
    got = quality_by_period(spark.createDataFrame(data), F.col("month")).toPandas().set_index("periodo")
    for name, rows in [*data.groupby("month"), ("total", data)]:
        late, good = rows[rows[m.LABEL] == 1]["p"].to_numpy(), rows[rows[m.LABEL] == 0]["p"].to_numpy()
        assert got.loc[name, "n"] == len(rows) and got.loc[name, "tasa_mora"] == pytest.approx(rows[m.LABEL].mean())
        if len(good):
            assert got.loc[name, "auc"] == pytest.approx(((late[:, None] > good) + (late[:, None] == good) / 2).mean())
        else:
            assert np.isnan(got.loc[name, "auc"])


def test_jobs_on_the_loan_book(spark, sf001):
    ds = model.stored_dataset(spark, sf001)
    scored = model.calibrated_probabilities(spark, sf001).toPandas()
    assert len(scored) == ds.count() and scored["credito_id"].is_unique
    want = pooled(scored["prob_bruta"].to_numpy(), scored["mora_30"].to_numpy())
    np.testing.assert_allclose(scored["prob_calibrada"], [want[p] for p in scored["prob_bruta"]], atol=1e-9)
    drift = model.model_drift(spark, sf001).toPandas()
    assert sorted(drift["variable"]) == sorted(m.MODEL_INPUTS) and (drift["psi"] >= 0).all() and drift["psi_modelo"].nunique() == 1
    later = model.out_of_time_validation(spark, sf001).toPandas().set_index("periodo")
    months, total = later.drop("total"), later.loc["total"]
    assert months["n"].sum() == total["n"] == ds.count() - int(0.8 * ds.count() + 0.5)
    assert (months["n"] * months["prob_media"]).sum() == pytest.approx(total["n"] * total["prob_media"])


def test_drift_reads_stored_probabilities(spark, sf001):
    # Otherwise each pass over the probabilities would score all credits again.
    files = model.model_drift(spark, sf001).inputFiles()
    assert any("/prob_conocidos-" in f for f in files)
