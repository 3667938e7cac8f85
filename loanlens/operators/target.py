"""Early-delinquency label per credit.

Two definitions exist on purpose and must not be mixed:

* ``build_target`` labels from *deduplicated* installments (one record per
  credit and installment number) and feeds the analytic dataset and model;
* ``raw_delinquency_label`` labels from the *raw* installment records, every
  copy counted, as the portfolio SQL reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if, share_if
from loanlens.operators.cleaning import clean_pagos

HORIZON = 6
MIN_OBSERVED = 3
LATE_DAYS = 30
#: What deduplication and label need of an installment record.
LABEL_INPUTS = ["credito_id", "numero_cuota", "pago_id", "valor_pagado", "dias_mora", "estado_pago"]


def build_target(
    pagos_clean: DataFrame,
    horizon: int = HORIZON,
    min_observed: int = MIN_OBSERVED,
    late_days: int = LATE_DAYS,
) -> DataFrame:
    """Label credits from their first ``horizon`` deduplicated installments.

    ``mora_30`` is 1 when the worst delay exceeds ``late_days``; credits with
    fewer than ``min_observed`` installments observed are not labelled.
    """
    first = pagos_clean.where((F.col("numero_cuota") <= horizon) & F.col("credito_id").isNotNull())
    agg = first.groupBy("credito_id").agg(
        F.max("dias_mora").alias("max_dias_mora_6m"),
        F.count("numero_cuota").alias("cuotas_observadas"),
        share_if(F.col("estado_pago") == "Pagado").alias("pct_pagadas_tiempo"),
        count_if(F.col("dias_mora") > 0).alias("n_cuotas_con_mora"),
    )
    return agg.where(F.col("cuotas_observadas") >= min_observed).withColumn(
        "mora_30", F.when(F.col("max_dias_mora_6m") > late_days, F.lit(1)).otherwise(F.lit(0))
    )


def label_credits(pagos: DataFrame) -> DataFrame:
    """``build_target`` on raw installment records, of which only the columns it needs are read."""
    return build_target(clean_pagos(pagos.select(*LABEL_INPUTS)))


def raw_delinquency_label(
    pagos: DataFrame,
    horizon: int = HORIZON,
    min_observed: int = MIN_OBSERVED,
    late_days: int = LATE_DAYS,
) -> DataFrame:
    """Label credits from their raw first installment records (copies counted).

    A null ``credito_id`` forms its own group, as a SQL ``GROUP BY`` does.
    """
    agg = (
        pagos.where(F.col("numero_cuota") <= horizon)
        .groupBy("credito_id")
        .agg(
            F.max("dias_mora").alias("max_dias_mora_6m"),
            F.count(F.lit(1)).alias("cuotas_observadas"),
            count_if(F.col("estado_pago") == "Pagado").alias("_a_tiempo"),
        )
        .where(F.col("cuotas_observadas") >= min_observed)
    )
    return agg.select(
        "credito_id",
        "max_dias_mora_6m",
        "cuotas_observadas",
        F.round(F.col("_a_tiempo") / F.col("cuotas_observadas"), 4).alias("pct_pagadas_a_tiempo"),
        F.when(F.col("max_dias_mora_6m") > late_days, F.lit(1)).otherwise(F.lit(0)).alias("mora_30"),
    )
