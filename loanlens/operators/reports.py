"""Portfolio reports over the raw tables (the SQL report set).

These use the *raw* label (``raw_delinquency_label``) and raw borrower and
credit attributes, as the reports always have.  Rounding is half away from
zero (``F.round``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if
from loanlens.operators.target import raw_delinquency_label

ARREARS_STATES = ("Mora moderada", "Mora severa")


def portfolio_kpis(clientes: DataFrame, creditos: DataFrame) -> DataFrame:
    """Headline figures of the book: borrowers, credits, amounts, arrears share."""
    joined = clientes.select("cliente_id").join(
        creditos.select(
            "cliente_id",
            "credito_id",
            "monto_credito",
            "plazo_meses",
            "tasa_interes_mensual",
            "estado_credito_operativo",
        ),
        "cliente_id",
        "left",
    )
    in_arrears = F.col("estado_credito_operativo").isin(*ARREARS_STATES)
    agg = joined.agg(
        F.countDistinct("cliente_id").alias("total_clientes"),
        F.countDistinct("credito_id").alias("total_creditos"),
        F.sum("monto_credito").alias("monto_total_desembolsado"),
        F.avg("monto_credito").alias("monto_promedio"),
        F.avg("plazo_meses").alias("plazo_promedio_meses"),
        F.avg("tasa_interes_mensual").alias("tasa_promedio_mensual"),
        F.countDistinct(F.when(in_arrears, F.col("credito_id"))).alias("creditos_en_mora"),
    )
    return agg.withColumn(
        "pct_en_mora",
        F.round(F.try_divide(F.col("creditos_en_mora") * 100.0, F.col("total_creditos")), 2),
    )


def payment_summary(pagos: DataFrame) -> DataFrame:
    """Whole-history payment summary per credit (every raw record counted)."""
    return pagos.groupBy("credito_id").agg(
        F.count(F.lit(1)).alias("total_cuotas"),
        F.sum("valor_pagado").alias("total_pagado"),
        count_if(F.col("dias_mora") > 0).alias("cuotas_con_mora"),
    )


def modelling_base(clientes: DataFrame, creditos: DataFrame, pagos: DataFrame) -> DataFrame:
    """Raw modelling base: borrower + credit + payment summary + raw label, per credit."""
    label = raw_delinquency_label(pagos)
    base = (
        creditos.join(label, "credito_id", "inner")
        .join(payment_summary(pagos), "credito_id", "inner")
        .join(clientes, "cliente_id", "inner")
    )
    return base.select(
        "cliente_id",
        "edad",
        "genero",
        "estrato",
        "nivel_educativo",
        "ocupacion",
        "ingreso_mensual_estimado",
        "canal_adquisicion",
        "score_externo",
        "tiene_producto_ahorro",
        "numero_dependientes",
        "credito_id",
        "fecha_desembolso",
        "producto_credito",
        "monto_credito",
        "plazo_meses",
        "tasa_interes_mensual",
        "valor_cuota_pactada",
        "canal_originacion",
        "score_interno_originacion",
        "relacion_cuota_ingreso",
        "politica_aprobacion",
        "estado_credito_operativo",
        "total_cuotas",
        "total_pagado",
        "cuotas_con_mora",
        "max_dias_mora_6m",
        "pct_pagadas_a_tiempo",
        "mora_30",
    )


def delinquency_by_channel(creditos: DataFrame, pagos: DataFrame) -> DataFrame:
    """Raw-label delinquency, volume, mean amount and mean score per origination channel."""
    joined = creditos.join(raw_delinquency_label(pagos).select("credito_id", "mora_30"), "credito_id", "inner")
    out = joined.groupBy("canal_originacion").agg(
        F.count(F.lit(1)).alias("n_creditos"),
        F.sum("mora_30").cast("long").alias("en_mora"),
        F.round(F.sum("mora_30") * 100.0 / F.count("mora_30"), 2).alias("pct_mora"),
        F.round(F.avg("monto_credito"), 0).alias("monto_promedio"),
        F.round(F.avg("score_interno_originacion"), 1).alias("score_promedio"),
    )
    return out.orderBy(F.col("pct_mora").desc_nulls_first(), F.col("canal_originacion").asc_nulls_first())


def delinquency_by_product_stratum(clientes: DataFrame, creditos: DataFrame, pagos: DataFrame) -> DataFrame:
    """Raw-label delinquency per (product, stratum) for borrowers with a known stratum."""
    joined = (
        creditos.join(raw_delinquency_label(pagos).select("credito_id", "mora_30"), "credito_id", "inner")
        .join(
            clientes.where(F.col("estrato").isNotNull()).select("cliente_id", "estrato", "ingreso_mensual_estimado"),
            "cliente_id",
            "inner",
        )
    )
    out = joined.groupBy("producto_credito", "estrato").agg(
        F.count(F.lit(1)).alias("n_creditos"),
        F.round(F.sum("mora_30") * 100.0 / F.count("mora_30"), 2).alias("pct_mora"),
        F.round(F.avg("monto_credito"), 0).alias("monto_promedio"),
        F.round(F.avg("ingreso_mensual_estimado"), 0).alias("ingreso_promedio"),
    )
    return out.orderBy(F.col("producto_credito").asc_nulls_last(), F.col("estrato").asc_nulls_last())


def installment_running_history(pagos: DataFrame) -> DataFrame:
    """Each record with running delay totals inside its credit.

    One window spec serves the three running aggregates, so the plan has a
    single exchange on ``credito_id`` and a single sort.
    """
    w = (
        Window.partitionBy("credito_id")
        .orderBy("numero_cuota", "pago_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return pagos.select(
        "pago_id",
        "credito_id",
        "numero_cuota",
        "fecha_vencimiento",
        "fecha_pago",
        "dias_mora",
        "estado_pago",
        "valor_cuota",
        "valor_pagado",
        F.sum("dias_mora").over(w).cast("long").alias("mora_acumulada"),
        F.max("dias_mora").over(w).alias("max_mora_hasta_cuota"),
        F.count(F.when(F.col("dias_mora") > 0, F.lit(1))).over(w).alias("cuotas_con_mora_acumuladas"),
    )


def high_risk_client_profile(clientes: DataFrame, creditos: DataFrame, pagos: DataFrame) -> DataFrame:
    """Profile of borrowers with any installment more than 30 days late.

    ``exposicion_total`` counts a credit's amount once per payment record, as
    the borrower × credit × payment join of the report does;
    ``exposicion_unica`` counts it once.  Instead of materialising that
    join, payments are first summarised per credit (count, worst delay, late
    count) and the amount is weighted by the record count: same numbers,
    no fan-out.
    """
    risky = pagos.where(F.col("dias_mora") > 30).select("cliente_id").distinct()
    per_credit = pagos.groupBy("credito_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("dias_mora").alias("_max"),
        count_if(F.col("dias_mora") > 30).alias("_late30"),
    )
    credit_rows = creditos.select("credito_id", "cliente_id", "monto_credito").join(per_credit, "credito_id", "inner")
    per_client = credit_rows.groupBy("cliente_id").agg(
        F.countDistinct("credito_id").alias("num_creditos"),
        F.sum(F.col("monto_credito") * F.col("_rows")).alias("exposicion_total"),
        F.sum("monto_credito").alias("exposicion_unica"),
        F.max("_max").alias("max_dias_mora"),
        F.sum("_late30").cast("long").alias("cuotas_en_mora_30"),
    )
    borrowers = clientes.join(risky, "cliente_id", "left_semi").select(
        "cliente_id", "edad", "genero", "estrato", "ocupacion", "ingreso_mensual_estimado", "score_externo"
    )
    out = borrowers.join(per_client, "cliente_id", "inner")
    return out.orderBy(
        F.col("max_dias_mora").desc_nulls_first(),
        F.col("exposicion_total").desc_nulls_first(),
        F.col("cliente_id"),
    )


def monthly_disbursement_cohorts(creditos: DataFrame) -> DataFrame:
    """Per disbursement month: credits, amount, mean score, operational-arrears share."""
    in_arrears = F.col("estado_credito_operativo").isin(*ARREARS_STATES)
    out = creditos.groupBy(F.trunc(F.to_date("fecha_desembolso"), "month").alias("mes_desembolso")).agg(
        F.count(F.lit(1)).alias("creditos_desembolsados"),
        F.sum("monto_credito").alias("monto_desembolsado"),
        F.avg("score_interno_originacion").alias("score_promedio"),
        count_if(in_arrears).alias("en_mora"),
    )
    out = out.withColumn(
        "pct_mora_operativa", F.round(F.col("en_mora") * 100.0 / F.col("creditos_desembolsados"), 2)
    )
    return out.orderBy(F.col("mes_desembolso").asc_nulls_last())


def payment_behaviour_segments(pagos: DataFrame) -> DataFrame:
    """Segment each paying borrower by the worst delay on installments with a pay date."""
    paid = pagos.where(F.col("fecha_pago").isNotNull())
    c = paid.groupBy("cliente_id").agg(
        F.max("fecha_pago").alias("ultimo_pago"),
        F.countDistinct("credito_id").alias("num_creditos"),
        F.avg("dias_mora").alias("_avg"),
        F.max("dias_mora").alias("max_dias_mora"),
        (count_if(F.col("estado_pago") == "Pagado") * 100.0 / F.count(F.lit(1))).alias("_on_time"),
    )
    m = F.col("max_dias_mora")
    segment = (
        F.when(m == 0, "Excelente")
        .when(m.between(1, 15), "Bueno")
        .when(m.between(16, 30), "Regular")
        .when(m.between(31, 60), "En riesgo")
        .otherwise("Crítico")
    )
    out = c.select(
        "cliente_id",
        "ultimo_pago",
        "num_creditos",
        F.round("_avg", 1).alias("promedio_dias_mora"),
        "max_dias_mora",
        F.round("_on_time", 1).alias("pct_puntuales"),
        segment.alias("segmento_comportamiento"),
    )
    return out.orderBy(F.col("max_dias_mora").desc_nulls_first(), F.col("cliente_id"))
