"""Business insights over the analytic dataset.

Factor tests, group gaps, policy cuts, segment rankings, installment
evolution and digital behaviour by label.  All are aggregations; the
Mann-Whitney ranks come from ``operators.ranks`` (no single-task sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, share_if
from loanlens.operators.cleaning import clean_pagos
from loanlens.operators.target import LABEL_INPUTS
from loanlens.operators.ranks import long_form, mann_whitney

FACTOR_VARIABLES = [
    "score_interno_originacion",
    "score_externo",
    "relacion_cuota_ingreso",
    "ingreso_mensual_estimado",
    "tasa_interes_mensual",
    "monto_credito",
    "edad",
]

DIGITAL_VARIABLES = ["total_eventos", "logins", "pagos_fallidos", "pct_exitosos", "tasa_conversion_pago"]


def _means_by_label(dataset: DataFrame, variables: list[str], label: str = "mora_30") -> DataFrame:
    long = long_form(dataset, variables, [label])
    return long.groupBy("variable").agg(
        F.avg(F.when(F.col(label) == 0, F.col("value"))).alias("sin_mora"),
        F.avg(F.when(F.col(label) == 1, F.col("value"))).alias("con_mora"),
    )


def factor_significance(dataset: DataFrame, variables: list[str] = FACTOR_VARIABLES) -> DataFrame:
    """Means by label, relative difference and two-sided Mann-Whitney p per factor."""
    means = _means_by_label(dataset, variables)
    tests = mann_whitney(dataset, "mora_30", variables).select("variable", "p_valor")
    out = means.join(tests, "variable", "left").select(
        "variable",
        F.col("sin_mora").alias("media_sin_mora"),
        F.col("con_mora").alias("media_con_mora"),
        (F.try_divide(F.col("con_mora") - F.col("sin_mora"), F.col("sin_mora")) * 100.0).alias("diferencia_pct"),
        "p_valor",
        (F.col("p_valor") < 0.05).alias("significativo"),
    )
    return out.orderBy(F.abs("diferencia_pct").desc_nulls_last(), "variable")


def group_gap_findings(dataset: DataFrame) -> DataFrame:
    """Gaps between non-delinquent (0) and delinquent (1) credits in score, ratio and income."""

    def mean_for(col: str, label: int):
        return F.avg(F.when(F.col("mora_30") == label, F.col(col)))

    m = dataset.agg(
        mean_for("score_interno_originacion", 0).alias("s0"),
        mean_for("score_interno_originacion", 1).alias("s1"),
        mean_for("relacion_cuota_ingreso", 0).alias("r0"),
        mean_for("relacion_cuota_ingreso", 1).alias("r1"),
        mean_for("ingreso_mensual_estimado", 0).alias("i0"),
        mean_for("ingreso_mensual_estimado", 1).alias("i1"),
    )
    s0, s1, r0, r1, i0, i1 = (F.col(c) for c in ("s0", "s1", "r0", "r1", "i0", "i1"))
    return m.select(
        s0.alias("score_sin_mora"),
        s1.alias("score_con_mora"),
        (s0 - s1).alias("brecha_score"),
        F.try_divide(s0 - s1, s0).alias("brecha_score_rel"),
        r0.alias("rci_sin_mora"),
        r1.alias("rci_con_mora"),
        F.try_divide(r1 - r0, r0).alias("brecha_rci_rel"),
        i0.alias("ingreso_sin_mora"),
        i1.alias("ingreso_con_mora"),
        F.try_divide(i0 - i1, i0).alias("brecha_ingreso_rel"),
    )


def policy_cut_rates(dataset: DataFrame, score_cut: float = 790, rci_cut: float = 0.35) -> DataFrame:
    """Label rate on each side of the score and installment-to-income cuts."""
    score = F.col("score_interno_originacion")
    rci = F.col("relacion_cuota_ingreso")
    label = F.col("mora_30")
    return dataset.agg(
        F.avg(F.when(score < score_cut, label)).alias("tasa_score_bajo"),
        F.avg(F.when(score >= score_cut, label)).alias("tasa_score_alto"),
        F.avg(F.when(rci > rci_cut, label)).alias("tasa_rci_alta"),
        F.avg(F.when(rci <= rci_cut, label)).alias("tasa_rci_baja"),
    )


def rate_by(dataset: DataFrame, key: str) -> DataFrame:
    """Label rate and credits per non-null value of ``key``, highest rate first."""
    out = (
        dataset.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg("mora_30").alias("tasa_mora"), F.count(F.lit(1)).alias("n"))
    )
    return out.orderBy(F.col("tasa_mora").desc(), F.col(key))


def top_risk_segments(dataset: DataFrame, min_n: int = 20, top: int = 10) -> DataFrame:
    """The ``top`` channel × product segments by label rate among those with ``min_n`` credits."""
    seg = (
        dataset.where(F.col("canal_originacion").isNotNull() & F.col("producto_credito").isNotNull())
        .groupBy("canal_originacion", "producto_credito")
        .agg(F.avg("mora_30").alias("tasa_mora"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_n)
    )
    order = [F.col("tasa_mora").desc(), F.col("canal_originacion"), F.col("producto_credito")]
    best = seg.orderBy(*order).limit(top)
    # At most ``top`` rows remain, so numbering them in one partition is free.
    ranked = best.withColumn("rango", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rango", "canal_originacion", "producto_credito", "tasa_mora", "n").orderBy("rango")


def critical_segment_rate(dataset: DataFrame, canal: str = "Aliado", producto: str = "Microcrédito") -> DataFrame:
    seg = dataset.where((F.col("canal_originacion") == canal) & (F.col("producto_credito") == producto))
    return seg.agg(F.avg("mora_30").alias("tasa_mora"), F.count(F.lit(1)).alias("n"))


def installment_evolution(pagos: DataFrame, max_installment: int = 12) -> DataFrame:
    """Behaviour per installment number over deduplicated installments."""
    rows = clean_pagos(pagos.select(*LABEL_INPUTS)).where(F.col("numero_cuota") <= max_installment)
    out = rows.groupBy("numero_cuota").agg(
        share_if(F.col("dias_mora") > 30).alias("pct_mora_30"),
        share_if(F.col("estado_pago") == "Pagado").alias("pct_pagado"),
        share_if(F.col("estado_pago") == "Parcial").alias("pct_parcial"),
        F.avg("dias_mora").alias("dias_mora_promedio"),
        F.count("pago_id").alias("n"),
    )
    return out.orderBy("numero_cuota")


def evolution_summary(evolution: DataFrame) -> DataFrame:
    """Scalars over an installment evolution table (each installment number weighs the same)."""
    return evolution.agg(
        F.max(F.when(F.col("numero_cuota") == 1, F.col("dias_mora_promedio"))).alias("dias_mora_cuota_1"),
        F.avg("pct_pagado").alias("pct_pagado_medio"),
        F.avg("pct_parcial").alias("pct_parcial_medio"),
    )


def digital_behaviour_by_label(dataset: DataFrame, variables: list[str] = DIGITAL_VARIABLES) -> DataFrame:
    """Mean of each digital feature for non-delinquent vs delinquent credits, one row per feature."""
    return _means_by_label(dataset, variables).select("variable", "sin_mora", "con_mora")


__all__ = [
    "FACTOR_VARIABLES",
    "DIGITAL_VARIABLES",
    "factor_significance",
    "group_gap_findings",
    "policy_cut_rates",
    "rate_by",
    "top_risk_segments",
    "critical_segment_rate",
    "installment_evolution",
    "evolution_summary",
    "digital_behaviour_by_label",
    "count_if",
]
