"""Business-insight jobs over the analytic dataset and payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import insights
from loanlens.plans.common import dataset, output_dir, written
from loanlens.plans.preparation import stored_dataset
from loanlens.sources.tables import read_table, write_table


def factor_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.factor_significance(stored_dataset(spark, tables_dir, *insights.FACTOR_VARIABLES, "mora_30"))


def group_gap_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.group_gap_findings(dataset(spark, tables_dir))


def policy_cut_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.policy_cut_rates(dataset(spark, tables_dir))


def top_risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.top_risk_segments(dataset(spark, tables_dir))


def delinquency_by_stratum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rate_by(dataset(spark, tables_dir), "estrato").select("estrato", "tasa_mora", "n")


def delinquency_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rate_by(dataset(spark, tables_dir), "ocupacion").select("ocupacion", "tasa_mora", "n")


def critical_segment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.critical_segment_rate(dataset(spark, tables_dir))


def installment_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.installment_evolution(read_table(spark, tables_dir, "pagos"))


def evolution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.evolution_summary(insights.installment_evolution(read_table(spark, tables_dir, "pagos")))


def digital_behaviour_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.digital_behaviour_by_label(dataset(spark, tables_dir))


INSIGHT_TABLES = {
    "factor_significance": lambda ds, pagos: insights.factor_significance(ds),
    "group_gap_findings": lambda ds, pagos: insights.group_gap_findings(ds),
    "policy_cut_rates": lambda ds, pagos: insights.policy_cut_rates(ds),
    "top_risk_segments": lambda ds, pagos: insights.top_risk_segments(ds),
    "delinquency_by_stratum": lambda ds, pagos: insights.rate_by(ds, "estrato"),
    "delinquency_by_occupation": lambda ds, pagos: insights.rate_by(ds, "ocupacion"),
    "critical_segment_rate": lambda ds, pagos: insights.critical_segment_rate(ds),
    "installment_evolution": lambda ds, pagos: insights.installment_evolution(pagos),
    "evolution_summary": lambda ds, pagos: insights.evolution_summary(insights.installment_evolution(pagos)),
    "digital_behaviour_by_label": lambda ds, pagos: insights.digital_behaviour_by_label(ds),
}


def business_insights_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the analytic dataset once, then every insight table; return ``(tabla, filas, ruta)``."""
    ds = stored_dataset(spark, tables_dir)
    pagos = read_table(spark, tables_dir, "pagos")
    base = output_dir(spark, tables_dir, "insights_negocio")
    parts = []
    for name, job in INSIGHT_TABLES.items():
        path = f"{base}/{name}"
        write_table(job(ds, pagos), path)
        parts.append(
            written(spark, path).agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("tabla"), "filas", F.lit(path).alias("ruta")
            )
        )
    return reduce(DataFrame.unionByName, parts)
