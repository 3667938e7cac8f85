"""Arriving credits get the scores of the saved model, once each; settings of boosted trees are compared fairly."""

from __future__ import annotations

import os

import pytest

from loanlens.operators import modeling as m
from loanlens.operators.cleaning import clean_clientes
from loanlens.operators.events import event_features
from loanlens.operators.scoring import load_scorer
from loanlens.plans import model, streams
from loanlens.sources.tables import read_table
from loanlens.streaming import jobs


def by_credit(df) -> dict:
    rows = df.collect()
    found = {r["credito_id"]: tuple(r[c] for c in ("prob_mora", "banda_riesgo", "score_riesgo", "accion_recomendada", "campos_imputados")) for r in rows}
    assert len(found) == len(rows)
    return found


def test_scores_survive_a_restart_and_equal_the_batch_job(spark, sf0001, tmp_path, monkeypatch):
    want = by_credit(model.score_new_credits(spark, sf0001))
    base = model.saved_scorer(spark, sf0001)
    monkeypatch.setattr(m, "fit_logistic", lambda *a, **k: pytest.fail("the stream fitted a model"))
    got = by_credit(streams.credit_scoring_stream(spark, sf0001))
    creditos = read_table(spark, sf0001, "creditos")
    assert got.keys() == {r["credito_id"] for r in creditos.select("credito_id").collect()}
    assert want and want.items() <= got.items()
    assert by_credit(streams.credit_scoring_stream(spark, sf0001)) == got

    staged, source = f"{tmp_path}/staged", f"{tmp_path}/source"
    creditos.repartition(3).write.parquet(staged)
    os.makedirs(source)
    scorer = load_scorer(spark, base)
    borrowers = clean_clientes(read_table(spark, sf0001, "clientes"), medians=scorer.repairs)
    features = event_features(read_table(spark, sf0001, "eventos_app"))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for arriving in (files[:1], files[1:], []):
        for f in arriving:
            os.link(f"{staged}/{f}", f"{source}/{f}")
        jobs.credit_scoring_stream(spark, source, scorer, borrowers, features, f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    assert by_credit(spark.read.parquet(f"{tmp_path}/out")) == got


def test_one_boosted_candidate_is_chosen_by_its_cross_validated_auc(spark, sf0001):
    rows = model.tune_boosted_model(spark, sf0001, depths=(1, 2), learning_rates=(0.1, 0.3), k=2).collect()
    assert [(r["candidato"], r["profundidad"], r["tasa_aprendizaje"]) for r in rows] == [(1, 1, 0.1), (2, 1, 0.3), (3, 2, 0.1), (4, 2, 0.3)]
    chosen = [r for r in rows if r["elegido"]]
    assert len(chosen) == 1 and chosen[0]["auc_cv"] == max(r["auc_cv"] for r in rows)
    assert [r["auc_test"] is not None for r in rows] == [r["elegido"] for r in rows]
