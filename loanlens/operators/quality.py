"""Data-quality audit of the raw tables.

Each check is one aggregation pass over its table.  Group-membership checks
(shared e-mail hashes, repeated installments) count per key with map-side
combining and join the counts back instead of a window over the key, so a
key shared by a large share of rows does not end in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import count_if

# Substrings that reveal a misspelled city value (stored text, case-sensitive).
CITY_TYPO_PATTERNS = ("Bogot", "Barranquila", "Medellin ")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns holding nulls, per table: null count and percentage of rows."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        long = counts.unpivot(["_rows"], list(df.columns), "columna", "nulos")
        parts.append(long.select(F.lit(name).alias("tabla"), "columna", "nulos", "_rows"))
    out = reduce(DataFrame.unionByName, parts).where(F.col("nulos") > 0)
    return out.select(
        "tabla", "columna", "nulos", F.round(F.lit(100.0) * F.col("nulos") / F.col("_rows"), 2).alias("pct")
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, rows beyond the first copy of an identical row (nulls equal nulls)."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicados")).select(
                F.lit(name).alias("tabla"), "duplicados"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _members_of_repeated(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Rows whose key (nulls equal) occurs at least twice, with the key's row count."""
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .select(*[F.col(k).alias(f"_key_{k}") for k in keys], count_name)
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return df.join(repeated, cond, "inner").select(*df.columns, count_name)


def shared_email_clients(clientes: DataFrame) -> DataFrame:
    """Every borrower whose e-mail hash is held by two or more borrower rows."""
    members = _members_of_repeated(clientes, ["email_hash"], "n_compartido")
    return members.select("cliente_id", "email_hash", "fecha_registro", "n_compartido")


def repeated_installments(pagos: DataFrame) -> DataFrame:
    """Every installment record whose (credit, installment number) occurs more than once."""
    return _members_of_repeated(pagos, ["credito_id", "numero_cuota"], "n_registros")


def city_typo_counts(clientes: DataFrame, patterns: tuple[str, ...] = CITY_TYPO_PATTERNS) -> DataFrame:
    """Borrowers per city value containing one of the misspelling patterns."""
    cond = reduce(lambda a, b: a | b, [F.col("ciudad").contains(p) for p in patterns])
    return clientes.where(cond).groupBy("ciudad").agg(F.count(F.lit(1)).alias("n"))


def age_range_check(clientes: DataFrame, age_min: int = 18, age_max: int = 80) -> DataFrame:
    return clientes.agg(
        count_if(F.col("edad") < age_min).alias("n_menores"),
        count_if(F.col("edad") > age_max).alias("n_mayores"),
    )


def underage_borrowers(clientes: DataFrame, age_min: int = 18) -> DataFrame:
    """Borrowers younger than ``age_min``, with age and occupation as recorded."""
    return clientes.where(F.col("edad") < age_min).select("cliente_id", "edad", "ocupacion")


def installment_income_ratio_check(creditos: DataFrame) -> DataFrame:
    rci = F.col("relacion_cuota_ingreso")
    return creditos.agg(
        count_if(rci > 1).alias("n_mayor_1"),
        count_if(rci > 0.5).alias("n_mayor_05"),
        count_if(rci < 0).alias("n_negativo"),
    )


def payment_ratio(paid: Column, due: Column) -> Column:
    """paid / due; a zero due amount gives +inf or -inf by the sign of paid, 0/0 gives null."""
    inf = float("inf")
    return (
        F.when(due != 0, paid.cast("double") / due)
        .when(paid > 0, F.lit(inf))
        .when(paid < 0, F.lit(-inf))
    )


def payment_ratio_classes(pagos: DataFrame) -> DataFrame:
    """Installment records by paid-to-due ratio; the classes overlap by design."""
    r = payment_ratio(F.col("valor_pagado"), F.col("valor_cuota"))
    return pagos.select(r.alias("r"), "valor_pagado").agg(
        count_if((F.col("r") >= 0.95) & (F.col("r") <= 1.05)).alias("n_completo"),
        count_if(F.col("r") < 0.95).alias("n_parcial"),
        count_if(F.col("r") > 1.05).alias("n_sobrepago"),
        count_if(F.col("valor_pagado") == 0).alias("n_sin_pago"),
    )


def rate_outlier_count(creditos: DataFrame, threshold: float = 0.10) -> DataFrame:
    return creditos.agg(count_if(F.col("tasa_interes_mensual") > threshold).alias("n_outlier"))


def key_field_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in the four fields the audit singles out."""
    cl = tables["clientes"].agg(
        count_if(F.col("ingreso_mensual_estimado").isNull()).alias("ingreso_mensual_estimado"),
        count_if(F.col("score_externo").isNull()).alias("score_externo"),
    )
    cr = tables["creditos"].agg(count_if(F.col("producto_credito").isNull()).alias("producto_credito"))
    pa = tables["pagos"].agg(count_if(F.col("medio_pago").isNull()).alias("medio_pago"))
    parts = [
        cl.unpivot([], ["ingreso_mensual_estimado", "score_externo"], "campo", "n"),
        cr.unpivot([], ["producto_credito"], "campo", "n"),
        pa.unpivot([], ["medio_pago"], "campo", "n"),
    ]
    return reduce(DataFrame.unionByName, parts)


def column_types(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of each table with its 1-based position and Spark SQL type name."""
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "tabla string, posicion int, columna string, tipo string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows and nulls of every column, with one pass over each table."""
    parts = []
    for name, df in tables.items():
        nulls = df.agg(F.count(F.lit(1)).alias("filas"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        columns = F.array(
            *[F.struct(F.lit(c).alias("columna"), F.lit(t).alias("tipo"), "filas", F.col(c).alias("nulos")) for c, t in df.dtypes]
        )
        parts.append(nulls.select(F.lit(name).alias("tabla"), F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), "filas", F.lit(len(df.columns)).alias("columnas")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def first_rows(tables: dict[str, DataFrame], rows: int = 2) -> DataFrame:
    """The first ``rows`` rows of every table by its first column, one line per column with the stored value as text."""

    def text(name: str, kind: str) -> Column:
        value = F.col(name).cast("string")
        # Large and small numbers come with an exponent.
        plain = F.regexp_replace(F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
        return F.when(value.contains("E"), F.coalesce(plain, value)).otherwise(value) if kind in ("double", "float") else value

    def shown(table: str, df: DataFrame) -> DataFrame:
        few = df.orderBy(df.columns[0]).limit(rows)
        numbered = few.select(F.row_number().over(Window.orderBy(df.columns[0])).alias("fila"), *[text(c, kind).alias(c) for c, kind in df.dtypes])
        return numbered.unpivot(["fila"], df.columns, "columna", "valor").select(F.lit(table).alias("tabla"), "fila", "columna", "valor")

    return reduce(DataFrame.unionAll, [shown(name, df) for name, df in tables.items()])
