"""Stored datasets and models are reused while their inputs stay the same."""

from __future__ import annotations

import os

import pytest

from loanlens.operators import modeling as m
from loanlens.plans import model, preparation, versions
from loanlens.plans.common import maintained_dir
from loanlens.sources.tables import TABLE_NAMES


@pytest.fixture
def book(spark, sf0001, tmp_path):
    for name in TABLE_NAMES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_scoring_twice_fits_once_and_new_inputs_fit_again(spark, book, monkeypatch):
    fits, fit = [], m.fit_logistic
    monkeypatch.setattr(m, "fit_logistic", lambda *a, **k: fits.append(1) or fit(*a, **k))
    scored = model.score_portfolio(spark, book)
    before = scored.count()
    assert model.score_portfolio(spark, book).count() == before and model.model_facts(spark, book).count() == 1
    assert len(fits) == 1
    creditos = spark.read.parquet(f"{book}/creditos.parquet").limit(60)
    creditos.write.mode("append").parquet(f"{book}/creditos.parquet")
    model.fit_risk_model(spark, book).collect()
    assert len(fits) == 2
    # A frame of the version before can still be read.
    assert scored.count() == before


def test_a_failed_version_leaves_nothing(spark, book):
    def fail(path):
        spark.range(3).write.parquet(path)
        raise ValueError("stopped on purpose")

    with pytest.raises(ValueError, match="on purpose"):
        versions.published(spark, book, "broken", fail)
    assert versions.current(spark, book, "broken") is None
    assert os.listdir(maintained_dir(spark, book, "broken").removeprefix("file:")) == []
    assert preparation.stored_dataset(spark, book, "credito_id").columns == ["credito_id"]
