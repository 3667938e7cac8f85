"""Cleaning of the raw tables: city typos, median imputation, flags, dedup.

All medians are exact (mean of the two middle values for an even count).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.ranks import exact_medians, group_statistics, long_form

# Whole-value corrections of known city misspellings (stored text -> fixed text).
CITY_FIXES = {
    "Bogot": "Bogotá",
    "Barranquila": "Barranquilla",
    "Medellin ": "Medellín",
}

AGE_MIN = 18
AGE_MAX = 80
RATE_OUTLIER = 0.10
UNKNOWN_PRODUCT = "Desconocido"

def fix_city(c: Column) -> Column:
    expr = None
    for wrong, right in CITY_FIXES.items():
        expr = F.when(c == wrong, F.lit(right)) if expr is None else expr.when(c == wrong, F.lit(right))
    return expr.otherwise(c)


def _lit(x: float | None) -> Column:
    return F.lit(x).cast("double")


def _with_income(clientes: DataFrame, by_occupation: DataFrame) -> DataFrame:
    """Borrowers with their own income, or the median of their occupation, as ``_ingreso``."""
    income = F.coalesce(F.col("ingreso_mensual_estimado").cast("double"), F.col("mediana"))
    return clientes.join(by_occupation, "ocupacion", "left").withColumn("_ingreso", F.when(F.col("ocupacion").isNotNull(), income))


@dataclass(frozen=True)
class RepairMedians:
    """What repairs borrower records: a median income per occupation, and medians of whole columns."""

    by_occupation: DataFrame
    columns: dict[str, float | None]


def borrower_medians(clientes: DataFrame) -> RepairMedians:
    by_occupation = group_statistics(exact_medians(clientes, "ingreso_mensual_estimado", ["ocupacion"]))
    columns = exact_medians(long_form(_with_income(clientes, by_occupation), ["_ingreso", "score_externo"]), "value", ["variable"])
    return RepairMedians(by_occupation, {r["variable"]: r["mediana"] for r in columns.collect()})


def ratio_median(creditos: DataFrame) -> float | None:
    """Median of the installment-to-income ratios that are not negative."""
    fitted = exact_medians(creditos.where("relacion_cuota_ingreso >= 0"), "relacion_cuota_ingreso").first()
    return fitted["mediana"] if fitted else None


def clean_clientes(
    clientes: DataFrame, age_min: int = AGE_MIN, age_max: int = AGE_MAX, medians: RepairMedians | None = None
) -> DataFrame:
    """Repair borrower rows.

    * ``ciudad``: the three known misspellings are replaced as whole values.
    * income: a borrower with a null ``ocupacion`` gets null (group-wise
      imputation has no group for it), otherwise own income or the median
      income of its occupation; remaining nulls take the median of that
      filled column.
    * ``score_externo_nulo`` flags a missing external score, which then takes
      the median of the known scores.
    * ``edad_sospechosa`` flags ages outside ``[age_min, age_max]``.

    The occupation medians are joined as a table.  The medians of the two
    columns are fitted first, unless they are given, and applied as constants.
    """
    fitted = medians or borrower_medians(clientes)
    return _with_income(clientes, fitted.by_occupation).select(
        "cliente_id",
        "email_hash",
        "fecha_registro",
        fix_city(F.col("ciudad")).alias("ciudad"),
        "edad",
        "genero",
        "estrato",
        "nivel_educativo",
        "ocupacion",
        F.coalesce("_ingreso", _lit(fitted.columns.get("_ingreso"))).alias("ingreso_mensual_estimado"),
        "canal_adquisicion",
        F.coalesce(F.col("score_externo").cast("double"), _lit(fitted.columns.get("score_externo"))).alias("score_externo"),
        "tiene_producto_ahorro",
        "numero_dependientes",
        "dispositivo_principal",
        F.col("score_externo").isNull().cast("int").alias("score_externo_nulo"),
        F.when((F.col("edad") < age_min) | (F.col("edad") > age_max), F.lit(1))
        .otherwise(F.lit(0))
        .alias("edad_sospechosa"),
    )


def clean_creditos(creditos: DataFrame, rate_outlier: float = RATE_OUTLIER) -> DataFrame:
    """Repair credit rows by the median of their own non-negative ratios, which is fitted first."""
    return repair_creditos(creditos, ratio_median(creditos), rate_outlier)


def repair_creditos(creditos: DataFrame, rci_median: float | None, rate_outlier: float = RATE_OUTLIER) -> DataFrame:
    """Repair credit rows: unknown product, negative installment-to-income ratio, rate flag.

    Looks at one row at a time, so it takes streams as well.
    """
    rci = F.col("relacion_cuota_ingreso")
    columns = [
        F.coalesce(F.col("producto_credito"), F.lit(UNKNOWN_PRODUCT)).alias("producto_credito")
        if c == "producto_credito"
        else F.when(rci < 0, _lit(rci_median)).otherwise(rci).alias(c)
        if c == "relacion_cuota_ingreso"
        else F.col(c)
        for c in creditos.columns
    ]
    return creditos.select(
        *columns,
        F.when(F.col("tasa_interes_mensual") > rate_outlier, F.lit(1)).otherwise(F.lit(0)).alias("tasa_outlier"),
    )


def clean_pagos(pagos: DataFrame) -> DataFrame:
    """One record per (credito_id, numero_cuota): the one with the largest amount paid.

    A null ``valor_pagado`` ranks below every amount; among equal candidates
    the smallest ``pago_id`` wins.  Written as a max over an ordering struct
    instead of ``row_number``: the hash aggregate combines duplicates and
    exact copies map-side before the shuffle, so a storm of copies of one
    record never lands in a single task.
    """
    others = [c for c in pagos.columns if c not in ("credito_id", "numero_cuota")]
    order = F.struct(
        F.col("valor_pagado").isNotNull().alias("_has_paid"),
        F.coalesce(F.col("valor_pagado"), F.lit(0)).alias("_paid"),
        F.bitwise_not(F.col("pago_id")).alias("_lower_id_first"),
        *[F.col(c) for c in others],
    )
    best = pagos.groupBy("credito_id", "numero_cuota").agg(F.max(order).alias("_best"))
    return best.select(
        *[F.col(c) if c in ("credito_id", "numero_cuota") else F.col(f"_best.{c}").alias(c) for c in pagos.columns]
    )


def dedup_counts(pagos: DataFrame) -> DataFrame:
    """Installment rows before and after deduplication, in one pass over ``pagos``."""
    pairs = pagos.groupBy("credito_id", "numero_cuota").agg(F.count(F.lit(1)).alias("n"))
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("antes"),
        F.count(F.lit(1)).alias("despues"),
    ).select("antes", "despues", (F.col("antes") - F.col("despues")).alias("eliminados"))
