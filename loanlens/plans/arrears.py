"""Jobs on arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import arrears
from loanlens.sources.tables import read_table


def arrears_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open credits and those in arrears at every past month end."""
    return arrears.arrears_by_month_end(*(read_table(spark, tables_dir, t) for t in ("creditos", "pagos")))


def collections_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits with overdue money, for the collections team."""
    return arrears.collections_worklist(*(read_table(spark, tables_dir, t) for t in ("creditos", "pagos", "eventos_app")))
