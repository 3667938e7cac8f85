"""Portfolio report jobs (raw tables, raw label)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import reports, target
from loanlens.plans.common import output_dir, written
from loanlens.sources.tables import read_table, write_table


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_kpis(read_table(spark, tables_dir, "clientes"), read_table(spark, tables_dir, "creditos"))


def modelling_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.modelling_base(
        read_table(spark, tables_dir, "clientes"),
        read_table(spark, tables_dir, "creditos"),
        read_table(spark, tables_dir, "pagos"),
    )


def delinquency_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delinquency_by_channel(read_table(spark, tables_dir, "creditos"), read_table(spark, tables_dir, "pagos"))


def delinquency_by_product_stratum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delinquency_by_product_stratum(
        read_table(spark, tables_dir, "clientes"),
        read_table(spark, tables_dir, "creditos"),
        read_table(spark, tables_dir, "pagos"),
    )


def installment_running_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.installment_running_history(read_table(spark, tables_dir, "pagos"))


def high_risk_client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_risk_client_profile(
        read_table(spark, tables_dir, "clientes"),
        read_table(spark, tables_dir, "creditos"),
        read_table(spark, tables_dir, "pagos"),
    )


def monthly_disbursement_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_disbursement_cohorts(read_table(spark, tables_dir, "creditos"))


def payment_behaviour_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_behaviour_segments(read_table(spark, tables_dir, "pagos"))


def raw_delinquency_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target.raw_delinquency_label(read_table(spark, tables_dir, "pagos"))


PORTFOLIO_REPORTS = {
    "portfolio_kpis": portfolio_kpis,
    "raw_delinquency_label": raw_delinquency_label,
    "modelling_base": modelling_base,
    "delinquency_by_channel": delinquency_by_channel,
    "delinquency_by_product_stratum": delinquency_by_product_stratum,
    "installment_running_history": installment_running_history,
    "high_risk_client_profile": high_risk_client_profile,
    "monthly_disbursement_cohorts": monthly_disbursement_cohorts,
    "payment_behaviour_segments": payment_behaviour_segments,
}


def portfolio_sql_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nine portfolio reports, write each table, return ``(reporte, filas, ruta)``."""
    base = output_dir(spark, tables_dir, "reportes_portafolio")
    parts = []
    for name, report in PORTFOLIO_REPORTS.items():
        path = f"{base}/{name}"
        write_table(report(spark, tables_dir), path)
        parts.append(
            written(spark, path).agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("reporte"), "filas", F.lit(path).alias("ruta")
            )
        )
    return reduce(DataFrame.unionByName, parts)
