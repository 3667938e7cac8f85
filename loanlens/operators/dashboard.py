"""Tables behind the four dashboard pages (executive, segments, risk, payments)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import clip, risk_band, risk_score
from loanlens.operators.cleaning import clean_pagos
from loanlens.operators.target import LABEL_INPUTS


def baseline_probability(score: str | Column = "score_interno_originacion") -> Column:
    """Model-free delinquency probability from the internal origination score.

    p = clip((950 - score) / 250, 0, 1): a monotone stand-in used to run the
    band, report and threshold operators before (or without) a fitted model.
    """
    s = F.col(score) if isinstance(score, str) else score
    return clip((F.lit(950.0) - s) / F.lit(250.0), 0.0, 1.0)


def risk_bands(scored: DataFrame, prob_col: str = "p") -> DataFrame:
    """Band and 0-1000 score per credit from a probability column."""
    return scored.select(
        "credito_id",
        F.col(prob_col).alias("p"),
        risk_band(F.col(prob_col)).alias("banda_riesgo"),
        risk_score(F.col(prob_col)).alias("score_riesgo"),
    )


def with_baseline_bands(dataset: DataFrame) -> DataFrame:
    """Analytic dataset plus ``p`` (baseline) and ``banda_riesgo``."""
    p = baseline_probability()
    return dataset.withColumn("p", p).withColumn("banda_riesgo", risk_band(F.col("p")))


def dashboard_summary(dataset: DataFrame) -> DataFrame:
    return dataset.agg(
        F.count(F.lit(1)).alias("total_creditos"),
        F.avg("mora_30").alias("tasa_mora"),
        F.sum("monto_credito").alias("monto_total"),
        F.avg("score_interno_originacion").alias("score_promedio"),
    )


def delinquency_by_channel_and_product(dataset: DataFrame) -> DataFrame:
    """Rate and count by channel and, separately, by product: one grouping-sets pass."""
    g = dataset.groupingSets(
        [["canal_originacion"], ["producto_credito"]], "canal_originacion", "producto_credito"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mora_30").alias("tasa_mora"),
        F.grouping("canal_originacion").alias("_g_canal"),
    )
    by_channel = F.col("_g_canal") == 0
    return g.select(
        F.when(by_channel, F.lit("canal_originacion")).otherwise(F.lit("producto_credito")).alias("dimension"),
        F.when(by_channel, F.col("canal_originacion")).otherwise(F.col("producto_credito")).alias("valor"),
        "n",
        "tasa_mora",
    )


def monthly_delinquency_trend(dataset: DataFrame) -> DataFrame:
    out = dataset.groupBy(F.trunc(F.to_date("fecha_desembolso"), "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mora_30").alias("tasa_mora"),
        F.sum("monto_credito").alias("monto"),
    )
    return out.orderBy("mes")


def exposure_by_risk_band(banded: DataFrame) -> DataFrame:
    """Exposure, credits, label rate and share of exposure per band."""
    per_band = banded.groupBy("banda_riesgo").agg(
        F.sum("monto_credito").alias("exposicion"),
        F.count(F.lit(1)).alias("n"),
        F.avg("mora_30").alias("tasa_mora"),
    )
    # At most four band rows: the total over them needs no partitioning.
    total = F.sum("exposicion").over(Window.partitionBy(F.lit(1)))
    return per_band.withColumn("pct_exposicion", F.lit(100.0) * F.col("exposicion") / total)


def band_summary(banded: DataFrame) -> DataFrame:
    out = banded.groupBy("banda_riesgo").agg(
        F.count(F.lit(1)).alias("n_creditos"),
        F.avg("mora_30").alias("tasa_real"),
        F.avg("monto_credito").alias("monto_promedio"),
        F.avg("score_interno_originacion").alias("score_promedio"),
    )
    return out.orderBy("banda_riesgo")


def late_days_by_installment(pagos: DataFrame) -> DataFrame:
    rows = clean_pagos(pagos.select(*LABEL_INPUTS)).where(F.col("numero_cuota").isNotNull())
    out = rows.groupBy("numero_cuota").agg(
        F.avg("dias_mora").alias("dias_mora_promedio"), F.count(F.lit(1)).alias("n")
    )
    return out.orderBy("numero_cuota")


def payment_state_distribution(pagos: DataFrame) -> DataFrame:
    per_state = pagos.groupBy("estado_pago").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct state text: a handful of rows.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return per_state.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def client_detail_filter(
    banded: DataFrame,
    canal: Iterable[str] | None = None,
    banda: Iterable[str] | None = None,
    producto: Iterable[str] | None = None,
) -> DataFrame:
    """Credit-level detail, filtered by optional sets of channels, bands and products."""
    out = banded
    for col, values in (("canal_originacion", canal), ("banda_riesgo", banda), ("producto_credito", producto)):
        if values is not None:
            out = out.where(F.col(col).isin(*list(values)))
    return out.select(
        "credito_id",
        "cliente_id",
        "canal_originacion",
        "producto_credito",
        "banda_riesgo",
        "p",
        "monto_credito",
        "score_interno_originacion",
        "mora_30",
    )
