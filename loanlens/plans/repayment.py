"""Jobs on how credits repay over their life."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import repayment
from loanlens.sources.tables import read_table


def roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How installments move between payment states."""
    return repayment.roll_rates(read_table(spark, tables_dir, "pagos"))


def vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late credits by installment number for every disbursement month."""
    return repayment.vintage_curves(read_table(spark, tables_dir, "creditos"), read_table(spark, tables_dir, "pagos"))


def first_delinquency_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the credits of each product go before they are first late."""
    return repayment.first_delinquency_survival(read_table(spark, tables_dir, "creditos"), read_table(spark, tables_dir, "pagos"))
