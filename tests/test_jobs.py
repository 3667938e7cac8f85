"""Queries whose result no single SQL statement states: checked by exact
invariants, brute-force recomputation in pandas, round trips through the
written tables, and held-out model quality."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens.operators import modeling as m
from loanlens.plans import dashboard, insights, model, preparation, quality, reports, streams
from loanlens.plans.common import dataset
from loanlens.sources.tables import SCHEMAS, TABLE_NAMES, read_table
from loanlens.streaming import jobs
from tests.conftest import data_dir


def _pdf(df):
    return df.toPandas()


# ------------------------------------------------------------- split, folds, weights


def test_stratified_split_exact_per_class(spark, sf001):
    ds = dataset(spark, sf001)
    split = _pdf(model.stratified_split(spark, sf001))
    assert split["credito_id"].is_unique
    assert set(split["credito_id"]) == {r[0] for r in ds.select("credito_id").collect()}
    for _, g in split.groupby("mora_30"):
        n = len(g)
        assert (g["conjunto"] == "train").sum() == math.floor(0.8 * n + 0.5)


def test_split_and_folds_ignore_row_order_and_partitioning(spark, sf001):
    ds = dataset(spark, sf001)
    shuffled = ds.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    for op in (m.stratified_split, m.stratified_folds):
        a = _pdf(op(ds, seed=42)).sort_values("credito_id").reset_index(drop=True)
        b = _pdf(op(shuffled, seed=42)).sort_values("credito_id").reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b)
    other_seed = _pdf(m.stratified_split(ds, seed=7)).sort_values("credito_id").reset_index(drop=True)
    first = _pdf(m.stratified_split(ds, seed=42)).sort_values("credito_id").reset_index(drop=True)
    assert (other_seed["conjunto"] != first["conjunto"]).any()


def test_stratified_folds_balanced(spark, sf001):
    folds = _pdf(model.stratified_folds(spark, sf001))
    assert folds["credito_id"].is_unique
    assert set(folds["fold"]) == {0, 1, 2, 3, 4}
    for _, g in folds.groupby("mora_30"):
        sizes = g["fold"].value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_class_weights_brute_force(spark, sf001):
    got = _pdf(model.class_weights(spark, sf001))
    split = _pdf(model.stratified_split(spark, sf001))
    train = split[split["conjunto"] == "train"]
    n = len(train)
    counts = train["mora_30"].value_counts()
    want = train.assign(peso=[n / (2.0 * counts[y]) for y in train["mora_30"]])
    merged = want.merge(got, on="credito_id", suffixes=("", "_got"))
    assert len(merged) == len(got) == n
    np.testing.assert_allclose(merged["peso"], merged["peso_got"], rtol=1e-12)


def test_standardized_features_brute_force(spark, sf001):
    got = _pdf(model.standardized_features(spark, sf001))
    ds = _pdf(dataset(spark, sf001).select("credito_id", *m.NUMERIC_INPUTS))
    split = _pdf(model.stratified_split(spark, sf001))
    train_ids = set(split.loc[split["conjunto"] == "train", "credito_id"])
    train = ds[ds["credito_id"].isin(train_ids)]
    wide = got.pivot(index="credito_id", columns="variable", values="z")
    for c in m.NUMERIC_INPUTS:
        col = train[c].astype("float64")
        med = col.median() if col.notna().any() else 0.0
        filled = col.fillna(med)
        mean, std = filled.mean(), filled.std(ddof=0)
        std = std if std else 1.0
        want = (ds.set_index("credito_id")[c].astype("float64").fillna(med) - mean) / std
        np.testing.assert_allclose(wide.loc[want.index, c].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


# ------------------------------------------------------------- medians, coding


def test_approx_medians_within_rank_error(spark, sf001):
    got = _pdf(model.approx_feature_medians(spark, sf001)).set_index("variable")
    ds = _pdf(dataset(spark, sf001).select(*m.NUMERIC_INPUTS))
    assert set(got.index) == set(m.NUMERIC_INPUTS)
    for c in m.NUMERIC_INPUTS:
        values = np.sort(ds[c].dropna().astype("float64").to_numpy())
        med = got.loc[c, "mediana"]
        if len(values) == 0:
            assert med is None or pd.isna(med)
            continue
        assert med in set(values)
        lo = np.searchsorted(values, med, "left")
        hi = np.searchsorted(values, med, "right")
        n = len(values)
        # Some rank of the value (ties span lo..hi) is within 1 % of n from n / 2.
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_encode_scoring_inputs_brute_force(spark, sf001):
    got = _pdf(model.encode_scoring_inputs(spark, sf001))
    ds_df = model.stored_dataset(spark, sf001)
    ds = _pdf(ds_df.select("credito_id", *m.MODEL_INPUTS))
    codes = m.collect_codes(m.label_encoding(ds_df))
    medians = m.collect_medians(m.input_medians(ds_df, m.NUMERIC_INPUTS))
    assert len(got) == len(ds) * len(m.MODEL_INPUTS)
    assert got["valor"].notna().all()
    got = got.set_index(["credito_id", "variable"])
    for c in m.MODEL_INPUTS:
        col = ds.set_index("credito_id")[c]
        values = got.xs(c, level="variable").loc[col.index]
        assert (values["imputado"].to_numpy() == col.isna().to_numpy()).all()
        if c in m.NUMERIC_INPUTS:
            med = medians.get(c)
            want = col.astype("float64").fillna(0.0 if med is None else med)
        else:
            def text(v):
                if v is None or (isinstance(v, float) and math.isnan(v)):
                    return m.MISSING_CATEGORY
                if isinstance(v, (bool, np.bool_)):
                    return "True" if v else "False"
                return str(v)

            places = {t: i for i, t in enumerate(codes[c])}
            want = col.map(lambda v: float(places.get(text(v), 0)))
        np.testing.assert_allclose(values["valor"].to_numpy(dtype="float64"), want.to_numpy(dtype="float64"))


def test_encode_scoring_inputs_unseen_category_is_zero(spark, sf001):
    ds = model.stored_dataset(spark, sf001)
    codes = m.collect_codes(m.label_encoding(ds))
    medians = m.collect_medians(m.input_medians(ds, m.NUMERIC_INPUTS))
    request = ds.limit(1).withColumn("canal_originacion", F.lit("canal nunca visto"))
    out = _pdf(m.encode_scoring_inputs(request, codes, medians)).set_index("variable")
    assert out.loc["canal_originacion", "valor"] == 0.0
    assert not out.loc["canal_originacion", "imputado"]


# ------------------------------------------------------------- factor tests


def _mann_whitney_p(x0: np.ndarray, x1: np.ndarray) -> float:
    both = np.concatenate([x0, x1])
    ranks = pd.Series(both).rank(method="average").to_numpy()
    n0, n1, n = len(x0), len(x1), len(both)
    u1 = ranks[n0:].sum() - n1 * (n1 + 1) / 2.0
    _, t = np.unique(both, return_counts=True)
    tie = (t.astype("float64") ** 3 - t).sum()
    sigma = math.sqrt(n0 * n1 / 12.0 * ((n + 1) - tie / (n * (n - 1))))
    mu = n0 * n1 / 2.0
    u = max(u1, n0 * n1 - u1)
    z = (u - mu - 0.5) / sigma
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_factor_significance_brute_force(spark, folder):
    tables_dir = os.path.join(data_dir(), folder)
    got = _pdf(insights.factor_significance(spark, tables_dir)).set_index("variable")
    ds = _pdf(dataset(spark, tables_dir))
    for c in got.index:
        x0 = ds.loc[ds["mora_30"] == 0, c].dropna().astype("float64").to_numpy()
        x1 = ds.loc[ds["mora_30"] == 1, c].dropna().astype("float64").to_numpy()
        assert got.loc[c, "media_sin_mora"] == pytest.approx(x0.mean(), rel=1e-9)
        assert got.loc[c, "media_con_mora"] == pytest.approx(x1.mean(), rel=1e-9)
        p = _mann_whitney_p(x0, x1)
        assert got.loc[c, "p_valor"] == pytest.approx(p, rel=1e-6, abs=1e-12)
        assert bool(got.loc[c, "significativo"]) == (p < 0.05)
    diffs = got["diferencia_pct"].abs().to_numpy()
    assert (diffs[:-1] >= diffs[1:]).all()


# ------------------------------------------------------------- schemas and batch jobs


def test_column_types_are_the_declared_schemas(spark, sf001):
    got = _pdf(quality.column_types(spark, sf001))
    for name in TABLE_NAMES:
        listed = got[got["tabla"] == name].sort_values("posicion")
        assert list(listed["columna"]) == SCHEMAS[name].fieldNames()
        assert list(listed["tipo"]) == [f.dataType.simpleString() for f in SCHEMAS[name].fields]


def test_ingest_raw_tables_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-ingest-")
    counts = {r[0]: r[1] for r in preparation.ingest_raw_tables(spark, sf001, out_dir=out).collect()}
    for name in TABLE_NAMES:
        raw = read_table(spark, sf001, name)
        back = spark.read.parquet(f"{out}/{name}")
        assert back.schema == raw.schema
        assert counts[name] == raw.count()
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


@pytest.mark.parametrize(
    "job, members",
    [
        (quality.data_quality_audit, quality.AUDIT_CHECKS),
        (reports.portfolio_sql_reports, reports.PORTFOLIO_REPORTS),
    ],
)
def test_batch_jobs_publish_each_table(spark, sf001, job, members):
    published = job(spark, sf001).collect()
    assert {r[0] for r in published} == set(members)
    for name, rows, path in published:
        direct = members[name](spark, sf001)
        back = spark.read.parquet(path)
        assert rows == direct.count()
        assert back.exceptAll(direct).count() == 0


def test_business_insights_and_dashboard_refresh(spark, sf001):
    for job in (insights.business_insights_report, dashboard.dashboard_tables_refresh):
        published = job(spark, sf001).collect()
        assert len(published) >= 5
        for _, rows, path in published:
            assert spark.read.parquet(path).count() == rows


# ------------------------------------------------------------- model


def test_fit_and_score_portfolio(spark, sf001):
    facts = model.fit_risk_model(spark, sf001).collect()[0]
    n = model.stored_dataset(spark, sf001).count()
    assert facts["n_train"] + facts["n_test"] == n
    assert facts["n_variables"] == len(m.MODEL_INPUTS)
    # Held-out quality: the label carries signal the inputs can find.
    assert 0.55 < facts["auc_test"] <= 1.0
    scored = _pdf(model.score_portfolio(spark, sf001))
    assert len(scored) == n and scored["credito_id"].is_unique
    p = scored["prob_mora"]
    assert p.between(0, 1).all()
    band = np.select([p <= 0.15, p <= 0.35, p <= 0.60], ["Bajo", "Medio", "Alto"], "Muy alto")
    # Bands follow the unrounded probability; only rows at a rounded edge may differ.
    edge = np.isin(p.round(2), [0.15, 0.35, 0.60])
    assert (band[~edge] == scored["banda_riesgo"].to_numpy()[~edge]).all()
    facts_row = model.model_facts(spark, sf001).collect()[0]
    assert facts_row["features"] == len(m.MODEL_INPUTS)
    assert facts_row["auc_roc_test"] == pytest.approx(round(facts["auc_test"], 4))


def test_cross_validated_auc(spark, sf001):
    rows = _pdf(model.cross_validated_auc(spark, sf001))
    assert sorted(rows["fold"]) == [0, 1, 2, 3, 4]
    assert rows["auc"].between(0.5, 1, inclusive="right").all() and rows["auc"].std(ddof=0) < 0.1


def test_forest_importance_and_comparison(spark, sf0001):
    top = _pdf(model.feature_importance(spark, sf0001))
    assert 1 <= len(top) <= 10
    assert list(top["rango"]) == list(range(1, len(top) + 1))
    assert set(top["variable"]) <= set(m.MODEL_INPUTS)
    assert (top["importancia"].diff().dropna() <= 1e-12).all()
    # At the smallest size a fold tests under 30 credits, too few to bound its AUC.
    comparison = _pdf(model.compare_risk_models(spark, sf0001)).set_index("modelo")
    assert set(comparison.index) == {m.LOGISTIC_NAME, m.FOREST_NAME}
    assert comparison["auc_test"].between(0, 1).all() and comparison["cv_std"].ge(0).all()


# ------------------------------------------------------------- streams


def _split_into_files(src: str, dest: str, parts: int, seed: int) -> list[str]:
    """Write the rows of ``src`` in a shuffled order as ``parts`` parquet files."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    files = []
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.take(chunk), path)
        files.append(path)
    return files


def _same_rows(a, b):
    """Same rows in both frames; whole-number columns exactly, doubles to 1e-9.

    Floating-point sums merged across micro-batches add in another order
    than one batch pass, so doubles may differ in the last bits.
    """
    assert sorted(a.columns) == sorted(b.columns)
    b = b.select(*a.columns)
    assert a.count() == b.count()
    exact = [f.name for f in a.schema.fields if f.dataType.typeName() not in ("double", "float")]
    assert a.select(*exact).exceptAll(b.select(*exact)).count() == 0
    assert b.select(*exact).exceptAll(a.select(*exact)).count() == 0
    pa_, pb_ = (_pdf(x).sort_values(a.columns).reset_index(drop=True) for x in (a, b))
    pd.testing.assert_frame_equal(pa_, pb_, check_exact=False, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_features_stream_restarts_without_loss(spark, folder):
    tables_dir = os.path.join(data_dir(), folder)
    run = tempfile.mkdtemp(prefix="run-stream-")
    staged, source = os.path.join(run, "staged"), os.path.join(run, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_into_files(f"{tables_dir}/eventos_app.parquet", staged, 4, seed=11)
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    # Two files arrive, the query stops, two more arrive, it restarts from the checkpoint.
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, os.path.join(source, os.path.basename(f)))
        jobs.event_features_stream(spark, source, out, ckpt)
    jobs.event_features_stream(spark, source, out, ckpt)
    _same_rows(preparation.event_features(spark, tables_dir), spark.read.parquet(out))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delinquency_label_stream_restarts_without_loss(spark, folder):
    tables_dir = os.path.join(data_dir(), folder)
    run = tempfile.mkdtemp(prefix="run-stream-")
    staged, source = os.path.join(run, "staged"), os.path.join(run, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_into_files(f"{tables_dir}/pagos.parquet", staged, 3, seed=5)
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.link(f, os.path.join(source, os.path.basename(f)))
        jobs.delinquency_label_stream(spark, source, out, ckpt)
    _same_rows(preparation.build_target(spark, tables_dir), spark.read.parquet(out))


def test_registered_stream_queries_equal_batch(spark, sf0001):
    _same_rows(preparation.event_features(spark, sf0001), streams.event_features_stream(spark, sf0001))
    _same_rows(preparation.build_target(spark, sf0001), streams.delinquency_label_stream(spark, sf0001))
