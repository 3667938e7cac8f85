"""Hand-made rows whose expected figures are worked out in the comments."""

from __future__ import annotations

import datetime as dt

from loanlens.operators import modeling, reports
from loanlens.operators.histogram import equal_width_histogram
from loanlens.plans import preparation


def test_shares_round_half_away_from_zero(spark):
    # 23 of 80 payments on time are 28.75 percent exactly.
    rows = [(1, 1, "Pagado" if i < 23 else "Pagado con mora", 0, dt.date(2025, 1, 1)) for i in range(80)]
    pagos = spark.createDataFrame(rows, "cliente_id long, credito_id long, estado_pago string, dias_mora int, fecha_pago date")
    assert reports.payment_behaviour_segments(pagos).first()["pct_puntuales"] == 28.8


def test_value_on_an_edge_opens_its_bin(spark):
    # With lo 0 and width 0.02, bin 29 begins at 0.58, which a division puts into bin 28.
    df = spark.createDataFrame([(x,) for x in (0.0, 0.58, 0.6)], "x double")
    counts = {r["bin"]: r["n"] for r in equal_width_histogram(df, "x", 30).collect() if r["n"]}
    assert counts == {0: 1, 29: 2}


def test_missing_probability_counts_as_class_0(spark):
    scored = spark.createDataFrame([(0.9, 1), (None, 1), (None, 0), (0.1, 0)], "p double, mora_30 int")
    report = {r["clase"]: r for r in modeling.classification_report(scored).collect()}
    assert report["1"]["soporte"] == 2 and report["1"]["recall"] == 0.5 and report["accuracy"]["precision"] == 0.75


def test_written_dataset_outlives_the_next_run(spark, sf0001):
    first = preparation.build_analytic_dataset(spark, sf0001)
    n = first.count()
    preparation.build_analytic_dataset(spark, sf0001)
    assert len(first.collect()) == n
