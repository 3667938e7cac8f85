"""Dashboard jobs.

The single-table queries band credits with the model-free baseline
probability so they run without a fitted model; ``dashboard_tables_refresh``
publishes every page table from the model-scored dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import dashboard as d
from loanlens.plans.common import dataset, output_dir, written
from loanlens.sources.tables import read_table, write_table


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.dashboard_summary(dataset(spark, tables_dir))


def delinquency_by_channel_and_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.delinquency_by_channel_and_product(dataset(spark, tables_dir))


def monthly_delinquency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.monthly_delinquency_trend(dataset(spark, tables_dir))


def exposure_by_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.exposure_by_risk_band(d.with_baseline_bands(dataset(spark, tables_dir)))


def band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.band_summary(d.with_baseline_bands(dataset(spark, tables_dir)))


def late_days_by_installment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.late_days_by_installment(read_table(spark, tables_dir, "pagos"))


def payment_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.payment_state_distribution(read_table(spark, tables_dir, "pagos"))


def client_detail_filter(
    spark: SparkSession,
    tables_dir: str,
    canal: list[str] | None = None,
    banda: list[str] | None = None,
    producto: list[str] | None = None,
) -> DataFrame:
    banded = d.with_baseline_bands(dataset(spark, tables_dir))
    return d.client_detail_filter(banded, canal, banda, producto)


def dashboard_tables_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables of the four dashboard pages from the scored dataset and payments."""
    from loanlens.plans.model import scored_dataset

    scored = scored_dataset(spark, tables_dir).withColumn("p", F.col("prob_mora"))
    pagos = read_table(spark, tables_dir, "pagos")
    pages = {
        "resumen_ejecutivo": d.dashboard_summary(scored),
        "mora_por_canal_y_producto": d.delinquency_by_channel_and_product(scored),
        "tendencia_mensual": d.monthly_delinquency_trend(scored),
        "exposicion_por_banda": d.exposure_by_risk_band(scored),
        "resumen_por_banda": d.band_summary(scored),
        "mora_por_cuota": d.late_days_by_installment(pagos),
        "estados_de_pago": d.payment_state_distribution(pagos),
        "detalle_clientes": d.client_detail_filter(scored),
    }
    base = output_dir(spark, tables_dir, "tablero")
    parts = []
    for name, table in pages.items():
        path = f"{base}/{name}"
        write_table(table, path)
        parts.append(
            written(spark, path).agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("tabla"), "filas", F.lit(path).alias("ruta")
            )
        )
    return reduce(DataFrame.unionByName, parts)
