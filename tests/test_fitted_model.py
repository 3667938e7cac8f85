"""The fitted logistic model: its coefficients against a Newton solution, and what the reports on it must satisfy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import modeling as m
from loanlens.operators.cleaning import clean_creditos
from loanlens.operators.dashboard import band_summary
from loanlens.plans import model
from loanlens.sources.tables import read_table


@pytest.fixture(scope="module")
def dataset(spark, sf001):
    return model.stored_dataset(spark, sf001)


@pytest.fixture(scope="module")
def fitted(spark, sf001, dataset):
    return model.fitted_model(spark, sf001)


def test_coefficients_solve_the_penalised_problem(dataset):
    pipeline = m.fit_logistic(dataset, m.collect_codes(m.label_encoding(dataset)))
    rows = pipeline.transform(dataset).select("features", m.LABEL).collect()
    x = np.array([[*r["features"].toArray(), 1.0] for r in rows])
    y = np.array([r[m.LABEL] for r in rows], dtype=float)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - y)) + penalty @ w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, slope)
    got = [*pipeline.stages[-1].coefficients.toArray(), pipeline.stages[-1].intercept]
    np.testing.assert_allclose(got, w, atol=1e-4)


def test_report_counts_the_test_credits(fitted):
    rows = fitted.test_probabilities.toPandas()
    report = m.classification_report(fitted.test_probabilities).toPandas().set_index("clase")
    late, flagged = rows[m.LABEL] == 1, rows["p"] >= 0.5
    assert report.loc["1", "soporte"] == late.sum() and report.loc["accuracy", "soporte"] == len(rows)
    assert report.loc["1", "recall"] == pytest.approx((late & flagged).sum() / late.sum())
    assert report.loc["macro avg", "recall"] > 0.5


def test_drivers_add_up_to_the_log_odds(fitted, dataset):
    drivers = m.score_drivers(fitted.model, dataset).toPandas()
    credits = drivers.groupby("credito_id").agg(total=("contribucion", "sum"), p=("prob_mora", "first"), n=("rango", "max"))
    assert (credits["n"] == len(m.MODEL_INPUTS)).all() and len(credits) == dataset.count()
    rest = np.log(credits["p"] / (1 - credits["p"])) - credits["total"]
    assert rest.max() - rest.min() < 1e-9
    ranked = drivers.sort_values(["credito_id", "rango"])
    assert (ranked.groupby("credito_id")["contribucion"].apply(lambda c: (c.abs().diff().dropna() <= 0).all())).all()


def test_every_credit_is_scored_once(spark, sf001, dataset):
    new = model.score_new_credits(spark, sf001)
    assert new.join(dataset, "credito_id").isEmpty()
    assert new.count() + dataset.count() == clean_creditos(read_table(spark, sf001, "creditos")).count()
    assert new.where("prob_mora is null or prob_mora not between 0 and 1").isEmpty()


def test_groups_cover_all_credits(spark):
    rows = [(0, "Muy alto", "F", 1), (1, "Muy alto", "F", 2), (0, "Bajo", None, 2), (0, "Bajo", "F", None)]
    scored = spark.createDataFrame(rows, "mora_30 int, banda_riesgo string, genero string, estrato int")
    groups = {(r["atributo"], r["grupo"]): r for r in m.group_fairness(scored).collect()}
    assert set(groups) == {("genero", "F"), ("genero", None), ("estrato", "1"), ("estrato", "2"), ("estrato", None)}
    women = groups["genero", "F"]
    assert (women["n"], women["rechazo_sin_mora"], women["rechazo_con_mora"]) == (3, 0.5, 1.0)
    assert groups["genero", None]["rechazo_con_mora"] is None


def test_band_summary_covers_the_scored_dataset(spark, sf001):
    scored = model.scored_dataset(spark, sf001)
    bands = band_summary(scored).toPandas()
    assert bands["n_creditos"].sum() == scored.count() and list(bands["banda_riesgo"]) == sorted(bands["banda_riesgo"])


def test_fits_read_one_file_for_each_core(spark):
    rows = spark.range(1000).select(F.col("id").alias("credito_id"), (F.col("id") % 4 == 0).cast("int").alias(m.LABEL)).coalesce(1)
    train, test = model._split_rows(spark, "split-of-few-rows", rows)
    folds = model._fold_rows(spark, "folds-of-few-rows", rows)
    assert train.rdd.getNumPartitions() == folds.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert (train.count(), test.count(), folds.count()) == (800, 200, 1000)
