"""How credits repay over their life: moves between payment states, cohorts by installment, time to first delinquency.

An installment is mature once it has been due for more than ``LATE_DAYS`` days at the
cut date.  Younger ones cannot be that late yet, so they count neither as late nor as good.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import share_if
from loanlens.operators.cleaning import UNKNOWN_PRODUCT, clean_pagos
from loanlens.operators.events import CUT_DATE

LATE_DAYS = 30


def roll_rates(pagos: DataFrame) -> DataFrame:
    """Transitions between the payment states of consecutive installments of a credit.

    Installments on both sides of a gap in the numbering make no transition.  States
    are compared exactly as stored.
    """
    installments = clean_pagos(pagos.select("credito_id", "numero_cuota", "estado_pago", "valor_pagado", "pago_id"))
    # A credit has as many rows as installments.
    following = Window.partitionBy("credito_id").orderBy("numero_cuota")
    moves = installments.where("credito_id is not null").select(
        F.col("estado_pago").alias("estado_desde"),
        F.lead("estado_pago").over(following).alias("estado_hacia"),
        (F.lead("numero_cuota").over(following) - F.col("numero_cuota")).alias("_step"),
    )
    counts = moves.where("_step = 1").groupBy("estado_desde", "estado_hacia").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", F.col("n") / F.sum("n").over(Window.partitionBy("estado_desde")))


def mature_installments(pagos: DataFrame, cut: dt.datetime = CUT_DATE, late_days: int = LATE_DAYS) -> DataFrame:
    """``credito_id``, ``numero_cuota`` and whether it is ``late`` of every deduplicated mature installment."""
    installments = clean_pagos(pagos.select("credito_id", "numero_cuota", "fecha_vencimiento", "dias_mora", "valor_pagado", "pago_id"))
    due = F.date_add("fecha_vencimiento", late_days) < F.lit(cut.date())
    return installments.where(due & F.col("credito_id").isNotNull()).select(
        "credito_id", "numero_cuota", F.coalesce(F.col("dias_mora") > late_days, F.lit(False)).alias("late")
    )


def vintage_curves(creditos: DataFrame, pagos: DataFrame, cut: dt.datetime = CUT_DATE) -> DataFrame:
    """Per disbursement month and installment number, the share of credits late at it and late so far."""
    month = F.trunc("fecha_desembolso", "month").alias("mes_desembolso")
    credits = creditos.select("credito_id", month)
    so_far = Window.partitionBy("credito_id").orderBy("numero_cuota").rowsBetween(Window.unboundedPreceding, 0)
    installments = mature_installments(pagos, cut).withColumn("ever", F.max("late").over(so_far))
    curves = installments.join(credits, "credito_id").groupBy("mes_desembolso", "numero_cuota").agg(
        F.count(F.lit(1)).alias("n"), share_if(F.col("late")).alias("pct_mora"), share_if(F.col("ever")).alias("pct_mora_acumulada")
    )
    sizes = credits.groupBy("mes_desembolso").agg(F.count(F.lit(1)).alias("creditos_mes"))
    return curves.join(sizes, "mes_desembolso").select("mes_desembolso", "numero_cuota", "creditos_mes", "n", "pct_mora", "pct_mora_acumulada")


def first_delinquency_survival(creditos: DataFrame, pagos: DataFrame, cut: dt.datetime = CUT_DATE) -> DataFrame:
    """Per product, the estimated share of credits not yet late after each installment number.

    A credit leaves at its first late installment, or unharmed at its last mature one
    (the Kaplan-Meier estimate).
    """
    exits = mature_installments(pagos, cut).groupBy("credito_id").agg(
        F.min(F.when(F.col("late"), F.col("numero_cuota"))).alias("first_late"), F.max("numero_cuota").alias("last")
    )
    product = creditos.select("credito_id", F.coalesce("producto_credito", F.lit(UNKNOWN_PRODUCT)).alias("producto_credito"))
    leaving = exits.join(product, "credito_id").groupBy("producto_credito", F.coalesce("first_late", "last").alias("numero_cuota"))
    counts = leaving.agg(F.count(F.lit(1)).alias("out"), F.count("first_late").alias("n_mora"))
    # One row per product and installment number.
    of_product = Window.partitionBy("producto_credito").orderBy("numero_cuota")
    at_risk = F.sum("out").over(of_product.rowsBetween(0, Window.unboundedFollowing))
    table = counts.withColumn("n_riesgo", at_risk)
    stay = F.product(1 - F.col("n_mora") / F.col("n_riesgo")).over(of_product.rowsBetween(Window.unboundedPreceding, 0))
    return table.select("producto_credito", "numero_cuota", "n_riesgo", "n_mora", stay.alias("supervivencia"))
