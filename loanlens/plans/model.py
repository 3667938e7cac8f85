"""Model jobs: coding, split, fitting, cross-validation, scoring.

The fits pass over the analytic dataset many times, so it is read from a written
copy, which also cuts the lineage back to the raw tables.  The dataset, the fitted
scorer and the scored dataset are stored, and later jobs reuse them until the tables
change.
"""

from __future__ import annotations

import functools
import itertools
import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import modeling as m
from loanlens.operators import monitoring
from loanlens.operators.dashboard import band_summary as _band_summary, baseline_probability, risk_bands as _risk_bands
from loanlens.operators.dataset import build_unlabelled_credits
from loanlens.operators.events import FEATURE_COLUMNS, event_features_asof as _event_features_asof
from loanlens.operators.ranks import auc_by_rank as _auc_by_rank
from loanlens.operators.scoring import save_repairs
from loanlens.plans.common import dataset, intermediate, output_dir, spread, tables, written
from loanlens.plans.preparation import stored_dataset
from loanlens.plans.versions import published
from loanlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

SEED = 42


# ------------------------------------------------------------- deterministic parts


def label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.label_encoding(dataset(spark, tables_dir))


def feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.feature_medians(stored_dataset(spark, tables_dir, *m.MODEL_INPUTS))


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.approx_feature_medians(dataset(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stratified_split(stored_dataset(spark, tables_dir, "credito_id", "mora_30"), seed=SEED)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stratified_folds(stored_dataset(spark, tables_dir, "credito_id", "mora_30"), seed=SEED)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = m.stratified_split(stored_dataset(spark, tables_dir, "credito_id", "mora_30"), seed=SEED)
    return m.class_weights(split.where(F.col("conjunto") == "train").select("credito_id", "mora_30"))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = stored_dataset(spark, tables_dir)
    return m.standardized_features(ds, m.stratified_split(ds, seed=SEED))


def imputed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.imputed_fields(dataset(spark, tables_dir))


def encode_scoring_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = stored_dataset(spark, tables_dir)
    codes = m.collect_codes(m.label_encoding(ds))
    medians = m.collect_medians(m.input_medians(ds, m.NUMERIC_INPUTS))
    return m.encode_scoring_inputs(ds, codes, medians)


def _baseline(ds: DataFrame) -> DataFrame:
    return ds.withColumn("p", baseline_probability())


def auc_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the baseline (score-based) probability against the label."""
    return _auc_by_rank(_baseline(stored_dataset(spark, tables_dir, "score_interno_originacion", "mora_30")), "p", "mora_30")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of the baseline probability at threshold 0.5."""
    return m.classification_report(_baseline(dataset(spark, tables_dir)), "p", "mora_30", 0.5)


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bands and 0-1000 scores of the baseline probability."""
    return _risk_bands(_baseline(dataset(spark, tables_dir)), "p")


# ------------------------------------------------------------- fitted model


def _split_rows(spark: SparkSession, tables_dir: str, ds: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, tagged once and read back from a written table.

    A fit passes over its rows many times (weights, medians, moments, the
    solver, scoring); the written table spares recomputing the seeded split
    each time and cuts the lineage.
    """
    split = m.stratified_split(ds, seed=seed).select("credito_id", "conjunto")
    tagged = spread(ds.join(split, "credito_id", "inner"), tables_dir, "particion")
    return tagged.where(F.col("conjunto") == "train").drop("conjunto"), tagged.where(F.col("conjunto") == "test").drop("conjunto")


def _fold_rows(spark: SparkSession, tables_dir: str, ds: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """The dataset with its stratified fold, written once: every fold's fits read it."""
    folds = m.stratified_folds(ds, k=k, seed=seed).select("credito_id", "fold")
    return spread(ds.join(folds, "credito_id", "inner"), tables_dir, "pliegues")


@dataclass(frozen=True)
class FittedRiskModel:
    """The model, its row of facts, its probabilities of the test credits, and the medians of all labelled credits."""

    model: PipelineModel
    facts: DataFrame
    test_probabilities: DataFrame
    medians: DataFrame


def _write_fitted(spark: SparkSession, tables_dir: str, base: str) -> None:
    ds = stored_dataset(spark, tables_dir)
    codes_df = m.label_encoding(ds)
    train, test = _split_rows(spark, tables_dir, ds)
    model = m.fit_logistic(train, m.collect_codes(codes_df))
    model.write().save(f"{base}/pipeline")
    write_table(codes_df, f"{base}/codigos")
    write_table(m.feature_medians(ds), f"{base}/medianas")
    write_table(m.predict_probability(model, test).select("credito_id", "mora_30", "p"), f"{base}/prob_test")
    facts = _auc_by_rank(written(spark, f"{base}/prob_test"), "p", "mora_30").select(
        F.lit(m.LOGISTIC_NAME).alias("modelo"),
        F.col("auc").alias("auc_test"),
        F.lit(len(m.MODEL_INPUTS)).alias("n_variables"),
        F.lit(train.count()).cast("long").alias("n_train"),
        (F.col("n_pos") + F.col("n_neg")).alias("n_test"),
        F.lit("mora_30").alias("target"),
    )
    write_table(facts, f"{base}/hechos")
    save_repairs(*(read_table(spark, tables_dir, t) for t in ("clientes", "creditos")), base)


def saved_scorer(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stored logistic scorer of the tables as they are now; it is fitted only where there is none."""
    return published(spark, tables_dir, "modelo_riesgo", lambda path: _write_fitted(spark, tables_dir, path))


def fitted_model(spark: SparkSession, tables_dir: str) -> FittedRiskModel:
    """The stored logistic scorer with its facts."""
    base = saved_scorer(spark, tables_dir)
    facts, probabilities, medians = (written(spark, f"{base}/{part}") for part in ("hechos", "prob_test", "medianas"))
    return FittedRiskModel(PipelineModel.load(f"{base}/pipeline"), facts, probabilities, medians)


def fit_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the logistic regression and report its test AUC."""
    return fitted_model(spark, tables_dir).facts.select("modelo", "auc_test", "n_variables", "n_train", "n_test", "target")


def model_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitted_model(spark, tables_dir).facts.select(
        F.round("auc_test", 4).alias("auc_roc_test"),
        F.col("modelo"),
        F.col("n_variables").cast("int").alias("features"),
        F.lit(m.TARGET_TEXT).alias("target"),
    )


def scored_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic dataset with the probabilities and bands of the stored model, as a stored table."""

    def build(path: str) -> None:
        fitted = fitted_model(spark, tables_dir)
        scored = m.predict_probability(fitted.model, stored_dataset(spark, tables_dir))
        write_table(m.score_columns(scored, fitted.facts.first()["auc_test"]), path)

    return written(spark, published(spark, tables_dir, "dataset_con_scores", build))


def score_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit of the analytic dataset with its score by the stored model, from the stored scored dataset."""
    return scored_dataset(spark, tables_dir).select(
        "credito_id", "prob_mora", "prob_mora_pct", "banda_riesgo", "score_riesgo", "accion_recomendada", "modelo_auc"
    )


def logistic_classification_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Classification report of the fitted logistic regression on its test credits."""
    return m.classification_report(fitted_model(spark, tables_dir).test_probabilities, threshold=threshold)


def random_forest_classification_report(spark: SparkSession, tables_dir: str, threshold: float = 0.4) -> DataFrame:
    """Classification report of a random forest on the test credits; missing inputs take training medians."""
    ds = stored_dataset(spark, tables_dir)
    train, test = _split_rows(spark, tables_dir, ds)
    medians = m.collect_medians(m.input_medians(train, m.NUMERIC_INPUTS))
    forest = m.fit_forest(train, m.collect_codes(m.label_encoding(ds)), medians, seed=SEED)
    return m.classification_report(m.predict_probability(forest, test), threshold=threshold)


def scored_dataset_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits, delinquency, amount and internal score per risk band of the fitted model."""
    return _band_summary(scored_dataset(spark, tables_dir))


def group_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections by the fitted model, and delinquency, per gender and per stratum."""
    return m.group_fairness(scored_dataset(spark, tables_dir))


def score_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every input raised or lowered the risk of each labelled credit."""
    return m.score_drivers(fitted_model(spark, tables_dir).model, stored_dataset(spark, tables_dir))


def score_new_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the credits that have no outcome yet, and name the inputs that had to be filled in."""
    fitted = fitted_model(spark, tables_dir)
    new, scored = _scored_new(spark, tables_dir, fitted)
    scored = m.score_columns(scored, fitted.facts.first()["auc_test"])
    return scored.select(
        "credito_id", "prob_mora", "prob_mora_pct", "banda_riesgo", "score_riesgo", "accion_recomendada", "modelo_auc"
    ).join(m.imputed_fields(new), "credito_id")


# ------------------------------------------------------------- comparison, CV


def _side_by_side[Result](jobs: Sequence[Callable[[], Result]], at_once: int = 5) -> list[Result]:
    """The results of independent fits in order, ``at_once`` of which share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(SparkSession.active())(job)) for job in jobs]]


def _per_fold(tagged: DataFrame, fit: Callable[[DataFrame], PipelineModel], k: int = 5) -> list[DataFrame]:
    """The credits of each fold with their probability by a model of the other folds."""

    def scored(fold: int) -> DataFrame:
        return m.predict_probability(fit(tagged.where(F.col("fold") != fold).drop("fold")), tagged.where(F.col("fold") == fold))

    return _side_by_side([functools.partial(scored, fold) for fold in range(k)])


def _aucs(scored: Sequence[DataFrame]) -> list[float]:
    return _side_by_side([lambda rows=rows: _auc_by_rank(rows, "p", m.LABEL).first()["auc"] for rows in scored])


def cross_validated_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the logistic pipeline on each of five stratified folds."""
    ds = stored_dataset(spark, tables_dir)
    codes = m.collect_codes(m.label_encoding(ds))
    aucs = _aucs(_per_fold(_fold_rows(spark, tables_dir, ds), lambda train: m.fit_logistic(train, codes)))
    return spark.createDataFrame([(i, float(a)) for i, a in enumerate(aucs)], "fold int, auc double")


def calibrated_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled credit's probability by a model that has not seen it, and the same brought in line with observed delinquency."""
    ds = stored_dataset(spark, tables_dir)
    codes = m.collect_codes(m.label_encoding(ds))
    scored = reduce(DataFrame.unionAll, _per_fold(_fold_rows(spark, tables_dir, ds), lambda train: m.fit_logistic(train, codes)))
    rows = intermediate(scored.select("credito_id", "mora_30", F.col("p").alias("prob_bruta")), tables_dir, "prob_pliegues")
    return monitoring.calibrated(rows, "prob_bruta", "prob_calibrada")


def _scored_new(spark: SparkSession, tables_dir: str, fitted: FittedRiskModel) -> tuple[DataFrame, DataFrame]:
    """The credits without an outcome yet as they are, and with missing inputs filled and their probability ``p``."""
    new = intermediate(build_unlabelled_credits(tables(spark, tables_dir)), tables_dir, "creditos_nuevos")
    return new, m.predict_probability(fitted.model, m.supplied_inputs(new, m.collect_medians(fitted.medians)))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stability index of every model input, and of the stored model's score, between labelled and new credits."""
    ds, fitted = stored_dataset(spark, tables_dir), fitted_model(spark, tables_dir)
    new, scored = _scored_new(spark, tables_dir, fitted)
    inputs = monitoring.stability_index(ds, new, m.NUMERIC_INPUTS, m.CATEGORICAL_INPUTS)
    # Bins and shares are separate passes over the probabilities.
    known = intermediate(m.predict_probability(fitted.model, ds).select("p"), tables_dir, "prob_conocidos")
    score = monitoring.stability_index(known, scored.select("p"), ["p"], [])
    # One row.
    return inputs.crossJoin(F.broadcast(score.select(F.col("psi").alias("psi_modelo"))))


def out_of_time_validation(spark: SparkSession, tables_dir: str, train_share: float = 0.8) -> DataFrame:
    """Quality by month on the latest credits of a model that learned from the earlier ones.

    Event features are those known at disbursement.
    """
    known = _event_features_asof(*(read_table(spark, tables_dir, t) for t in ("creditos", "eventos_app"))).select("credito_id", *FEATURE_COLUMNS)
    ds = stored_dataset(spark, tables_dir).drop(*FEATURE_COLUMNS).join(known, "credito_id", "left").fillna(0, subset=FEATURE_COLUMNS)
    ds = spread(ds.withColumn("_instant", F.expr("unix_micros(CAST(fecha_desembolso AS TIMESTAMP))")), tables_dir, "en_el_tiempo")
    early = monitoring.first_part(ds, "_instant", "credito_id", train_share)
    train, test = ds.where(early), ds.where(~early)
    model = m.fit_logistic(train, m.collect_codes(m.label_encoding(train)))
    scored = intermediate(m.predict_probability(model, test).select("fecha_desembolso", m.LABEL, "p"), tables_dir, "prob_posteriores")
    return monitoring.quality_by_period(scored, F.date_format("fecha_desembolso", "yyyy-MM"))


def _forest(spark: SparkSession, tables_dir: str):
    ds = stored_dataset(spark, tables_dir)
    codes = m.collect_codes(m.label_encoding(ds))
    full_medians = m.collect_medians(m.input_medians(ds, m.NUMERIC_INPUTS))
    train, test = _split_rows(spark, tables_dir, ds)
    return ds, codes, full_medians, train, test, m.fit_forest(train, codes, full_medians, seed=SEED)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten inputs by the random forest's normalised impurity importance."""
    *_, forest = _forest(spark, tables_dir)
    rows = m.forest_importances(forest, 10)
    return spark.createDataFrame(rows, "rango int, variable string, importancia double")


def tune_boosted_model(
    spark: SparkSession, tables_dir: str, depths: Sequence[int] = (3, 5), learning_rates: Sequence[float] = (0.1, 0.3), k: int = 5
) -> DataFrame:
    """Cross-validated AUC of boosted trees under every pair of settings, and the test AUC of the best pair.

    Medians that fill missing inputs come from the credits that a model learns from, so
    neither a held-out fold nor the test credits take part in choosing.
    """
    ds = stored_dataset(spark, tables_dir)
    codes = m.collect_codes(m.label_encoding(ds))
    train, test = _split_rows(spark, tables_dir, ds)
    tagged = _fold_rows(spark, tables_dir, train, k)
    learning = [tagged.where(F.col("fold") != fold).drop("fold") for fold in range(k)]
    medians = _side_by_side([lambda rows=rows: m.collect_medians(m.input_medians(rows, m.NUMERIC_INPUTS)) for rows in [*learning, train]])
    settings = list(itertools.product(depths, learning_rates))

    def fold_auc(fold: int, depth: int, rate: float) -> float:
        model = m.fit_boosted(learning[fold], codes, medians[fold], depth, rate, seed=SEED)
        return m.test_auc(model, tagged.where(F.col("fold") == fold)).first()["auc"]

    aucs = _side_by_side([functools.partial(fold_auc, fold, *setting) for setting in settings for fold in range(k)])
    # A fold without credits of both classes has no AUC.
    known = [[auc for auc in aucs[i * k : (i + 1) * k] if auc is not None] for i in range(len(settings))]
    means = [sum(values) / len(values) if values else None for values in known]
    best = max(range(len(settings)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    auc_test = m.test_auc(m.fit_boosted(train, codes, medians[k], *settings[best], seed=SEED), test).first()["auc"]
    rows = [(i + 1, *setting, means[i], i == best, auc_test if i == best else None) for i, setting in enumerate(settings)]
    return spark.createDataFrame(rows, "candidato int, profundidad int, tasa_aprendizaje double, auc_cv double, elegido boolean, auc_test double")


def compare_risk_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression vs random forest: test AUC, 5-fold CV mean and std; writes the metrics record."""
    ds, codes, full_medians, train, test, forest = _forest(spark, tables_dir)
    folds = _fold_rows(spark, tables_dir, ds)
    fits = {
        m.LOGISTIC_NAME: lambda rows: m.fit_logistic(rows, codes),
        m.FOREST_NAME: lambda rows: m.fit_forest(rows, codes, full_medians, seed=SEED),
    }
    auc_lr, auc_rf = _aucs([m.predict_probability(model, test) for model in (fits[m.LOGISTIC_NAME](train), forest)])
    cv = {name: _aucs(_per_fold(folds, fit)) for name, fit in fits.items()}
    top = m.forest_importances(forest, 10)

    def mean_std(xs: list[float]) -> tuple[float, float]:
        mu = sum(xs) / len(xs)
        return mu, (sum((x - mu) ** 2 for x in xs) / len(xs)) ** 0.5

    rows = []
    for name, auc in ((m.LOGISTIC_NAME, auc_lr), (m.FOREST_NAME, auc_rf)):
        mu, sd = mean_std(cv[name])
        rows.append((name, round(auc, 4), round(mu, 4), round(sd, 4)))
    base = output_dir(spark, tables_dir, "metricas_modelo")
    record = {
        "auc_lr_test": rows[0][1],
        "auc_rf_test": rows[1][1],
        "auc_lr_cv_mean": rows[0][2],
        "auc_lr_cv_std": rows[0][3],
        "auc_rf_cv_mean": rows[1][2],
        "auc_rf_cv_std": rows[1][3],
        "top_features": [name for _, name, _ in top[:5]],
    }
    spark.createDataFrame([(json.dumps(record, ensure_ascii=False),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{base}/record")
    spark.createDataFrame(top, "rango int, variable string, importancia double").write.mode("overwrite").parquet(
        f"{base}/importancias"
    )
    result = spark.createDataFrame(rows, "modelo string, auc_test double, cv_mean double, cv_std double")
    write_table(result, f"{base}/comparacion")
    return written(spark, f"{base}/comparacion")
