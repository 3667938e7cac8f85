"""Data-quality audit jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import clip
from loanlens.operators import quality
from loanlens.operators.histogram import equal_width_histogram
from loanlens.operators.target import label_credits
from loanlens.plans.common import output_dir, tables, written
from loanlens.plans.preparation import ingest_raw_tables
from loanlens.sources.tables import TABLE_NAMES, read_table, write_table


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(tables(spark, tables_dir))


def first_rows(spark: SparkSession, tables_dir: str, rows: int = 2) -> DataFrame:
    """The first rows of each raw table, so that a reader sees what its columns hold."""
    return quality.first_rows(tables(spark, tables_dir), rows)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(tables(spark, tables_dir))


def shared_email_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_email_clients(read_table(spark, tables_dir, "clientes"))


def repeated_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_installments(read_table(spark, tables_dir, "pagos"))


def city_typo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.city_typo_counts(read_table(spark, tables_dir, "clientes"))


def age_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.age_range_check(read_table(spark, tables_dir, "clientes"))


def underage_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.underage_borrowers(read_table(spark, tables_dir, "clientes"))


def installment_income_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.installment_income_ratio_check(read_table(spark, tables_dir, "creditos"))


def payment_ratio_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payment_ratio_classes(read_table(spark, tables_dir, "pagos"))


def rate_outlier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rate_outlier_count(read_table(spark, tables_dir, "creditos"))


def key_field_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_field_nulls(tables(spark, tables_dir))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the raw tables as their typed copies hold them."""
    base = output_dir(spark, tables_dir, "raw")
    ingest_raw_tables(spark, tables_dir, out_dir=base)
    return quality.column_types(spark, {name: written(spark, f"{base}/{name}") for name in TABLE_NAMES})


def rci_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installment-to-income ratios clipped to [0, 0.6] in 30 equal bins."""
    creditos = read_table(spark, tables_dir, "creditos")
    return equal_width_histogram(creditos, clip("relacion_cuota_ingreso", 0.0, 0.6), 30)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits per label value and their share of all labelled credits."""
    label = label_credits(read_table(spark, tables_dir, "pagos"))
    per_class = label.groupBy("mora_30").agg(F.count(F.lit(1)).alias("n"))
    total = label.agg(F.count(F.lit(1)).alias("_total"))
    return per_class.crossJoin(F.broadcast(total)).select(
        "mora_30", "n", F.round(F.lit(100.0) * F.col("n") / F.col("_total"), 2).alias("pct")
    )


def late_days_histogram_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst delay in the first six installments, 25 bins per label class."""
    label = label_credits(read_table(spark, tables_dir, "pagos"))
    return equal_width_histogram(label, "max_dias_mora_6m", 25, ["mora_30"])


AUDIT_CHECKS = {
    "null_profile": null_profile,
    "exact_duplicate_rows": exact_duplicate_rows,
    "shared_email_clients": shared_email_clients,
    "repeated_installments": repeated_installments,
    "city_typo_counts": city_typo_counts,
    "age_range_check": age_range_check,
    "installment_income_ratio_check": installment_income_ratio_check,
    "payment_ratio_classes": payment_ratio_classes,
    "rate_outlier_count": rate_outlier_count,
    "key_field_nulls": key_field_nulls,
    "column_types": column_types,
    "rci_histogram": rci_histogram,
    "label_distribution": label_distribution,
    "late_days_histogram_by_class": late_days_histogram_by_class,
}


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every audit check, write each finding table, return ``(chequeo, filas, ruta)``."""
    base = output_dir(spark, tables_dir, "auditoria_calidad")
    parts = []
    for name, check in AUDIT_CHECKS.items():
        path = f"{base}/{name}"
        write_table(check(spark, tables_dir), path)
        parts.append(
            written(spark, path).agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("chequeo"), "filas", F.lit(path).alias("ruta")
            )
        )
    return reduce(DataFrame.unionByName, parts)
