"""Declared schemas and readers for the four raw loan-book tables.

Schemas are declared, never inferred: inference costs an extra pass over the
data and drifts when a file happens to hold only nulls in a column.  Dates are
``date`` and event/disbursement instants are ``timestamp_ntz`` (the sources
carry no zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ("clientes", "creditos", "pagos", "eventos_app")

SCHEMAS: dict[str, T.StructType] = {
    "clientes": T.StructType(
        [
            T.StructField("cliente_id", T.LongType()),
            T.StructField("email_hash", T.StringType()),
            T.StructField("fecha_registro", T.DateType()),
            T.StructField("ciudad", T.StringType()),
            T.StructField("edad", T.IntegerType()),
            T.StructField("genero", T.StringType()),
            T.StructField("estrato", T.IntegerType()),
            T.StructField("nivel_educativo", T.StringType()),
            T.StructField("ocupacion", T.StringType()),
            T.StructField("ingreso_mensual_estimado", T.LongType()),
            T.StructField("canal_adquisicion", T.StringType()),
            T.StructField("score_externo", T.IntegerType()),
            T.StructField("tiene_producto_ahorro", T.BooleanType()),
            T.StructField("numero_dependientes", T.IntegerType()),
            T.StructField("dispositivo_principal", T.StringType()),
        ]
    ),
    "creditos": T.StructType(
        [
            T.StructField("credito_id", T.LongType()),
            T.StructField("cliente_id", T.LongType()),
            T.StructField("fecha_desembolso", T.TimestampNTZType()),
            T.StructField("producto_credito", T.StringType()),
            T.StructField("monto_credito", T.LongType()),
            T.StructField("plazo_meses", T.IntegerType()),
            T.StructField("tasa_interes_mensual", T.DoubleType()),
            T.StructField("valor_cuota_pactada", T.LongType()),
            T.StructField("canal_originacion", T.StringType()),
            T.StructField("score_interno_originacion", T.IntegerType()),
            T.StructField("relacion_cuota_ingreso", T.DoubleType()),
            T.StructField("politica_aprobacion", T.StringType()),
            T.StructField("estado_credito_operativo", T.StringType()),
        ]
    ),
    "pagos": T.StructType(
        [
            T.StructField("pago_id", T.LongType()),
            T.StructField("credito_id", T.LongType()),
            T.StructField("cliente_id", T.LongType()),
            T.StructField("numero_cuota", T.IntegerType()),
            T.StructField("fecha_vencimiento", T.DateType()),
            T.StructField("fecha_pago", T.DateType()),
            T.StructField("dias_mora", T.IntegerType()),
            T.StructField("estado_pago", T.StringType()),
            T.StructField("valor_cuota", T.LongType()),
            T.StructField("valor_pagado", T.LongType()),
            T.StructField("medio_pago", T.StringType()),
        ]
    ),
    "eventos_app": T.StructType(
        [
            T.StructField("evento_id", T.LongType()),
            T.StructField("cliente_id", T.LongType()),
            T.StructField("fecha_evento", T.TimestampNTZType()),
            T.StructField("tipo_evento", T.StringType()),
            T.StructField("resultado_evento", T.StringType()),
            T.StructField("duracion_sesion_seg", T.DoubleType()),
            T.StructField("fecha_recepcion", T.TimestampNTZType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<dir>/<name>.<fmt>``)."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema.

    Passing the schema keeps the column order and types fixed and lets the
    reader skip footer-based inference; Parquet still prunes columns and
    pushes filters into the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All four raw tables keyed by name."""
    return {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}


#: Comma-separated text with a header: inner quotes are doubled, a backslash is an
#: ordinary character, quoted fields may hold line breaks.  An empty field is null and
#: a quoted empty field is empty text, so the null mark is a character no text holds.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "nullValue": "\u0000",
    "emptyValue": "",
    "maxCharsPerColumn": -1,
}

#: How each type is spelt.  Whole numbers may end in '.0', as pandas writes a column that has nulls.
CSV_SPELLINGS = {
    "bigint": r"[+-]?[0-9]+(\.0+)?",
    "int": r"[+-]?[0-9]+(\.0+)?",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": r"(?i)true|false",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def _typed(field: T.StructField) -> Column:
    """A text column as its declared type; a value that does not read as one fails the job."""
    text, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
    if kind == "string":
        return text
    number = F.regexp_replace(text, r"\.0+$", "") if kind in ("bigint", "int") else text
    value = F.when(text.rlike(rf"\A({CSV_SPELLINGS[kind]})\z"), number.try_cast(field.dataType))
    problem = F.concat(F.lit(f"{field.name} is no {kind}: "), text)
    return F.when(text.isNull(), F.lit(None)).otherwise(F.coalesce(value, F.raise_error(problem).cast(field.dataType))).alias(field.name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of table ``name``; columns are found by their header names.

    A missing column raises ``ValueError``, columns of other names are left out.
    """
    texts = spark.read.options(**CSV_DIALECT).csv(path)
    missing = [c for c in SCHEMAS[name].fieldNames() if c not in texts.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return texts.select(*[_typed(field) for field in SCHEMAS[name].fields])


#: Most rows of one CSV file.  Quoted fields may hold line breaks, so a file is read by one task from its start.
CSV_FILE_ROWS = 500_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what a previous run of the same job wrote."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        writer.options(header=True, escape='"', nullValue="", emptyValue='""', maxRecordsPerFile=CSV_FILE_ROWS, **exact).csv(path)
    else:
        writer.format(fmt).save(path)
