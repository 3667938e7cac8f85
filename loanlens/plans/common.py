"""Shared loading and output-location helpers for the jobs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.dataset import build_analytic_dataset
from loanlens.session import checkpoint_root, output_root
from loanlens.sources.tables import read_tables, write_table

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir)


def dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic dataset, built lazily from the raw tables."""
    return build_analytic_dataset(read_tables(spark, tables_dir))


def _tag(tables_dir: str) -> str:
    """A folder name for the tables: their last path part and a hash of the whole path."""
    path = tables_dir.rstrip("/")
    return f"{os.path.basename(path) or 'tables'}-{hashlib.sha1(path.encode()).hexdigest()[:12]}"


def output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new folder for one run of job ``name``.

    No run writes where another one, or a frame it has returned, still reads.
    """
    return f"{output_root(spark)}/{_tag(tables_dir)}/{name}-{uuid.uuid4().hex}"


def maintained_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The lasting folder of a table that job ``name`` keeps up to date."""
    return f"{output_root(spark)}/{_tag(tables_dir)}/{name}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Has Spark's file system remove a folder that this session made when the session's application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def intermediate(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """``df`` written once and read back; the table goes when the application ends."""
    path = output_dir(df.sparkSession, tables_dir, name)
    write_table(df, path)
    delete_at_exit(df.sparkSession, path)
    return written(df.sparkSession, path)


def spread(df: DataFrame, tables_dir: str, name: str, key: str = "credito_id") -> DataFrame:
    """``df`` written and read back like ``intermediate``, dealt by ``key`` into one file for each core.

    A fit computes much on every row, and a table of few bytes in few files would keep most cores idle.
    """
    return intermediate(df.repartition(df.sparkSession.sparkContext.defaultParallelism, key), tables_dir, name)


def checkpoint_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{checkpoint_root(spark)}/{_tag(tables_dir)}/{name}"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named like the tables.

    A file whose first line is ``-- uses: _dataset`` continues the shared
    definitions (deduplicated installments, labels, cleaned tables, event
    features, analytic dataset) kept in ``sql/_dataset.sql``.
    """
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        part = first.split(":", 1)[1].strip()
        with open(os.path.join(SQL_DIR, f"{part}.sql"), encoding="utf-8") as f:
            return f.read().rstrip() + "\n" + rest
    return text


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql") and not n.startswith("_"))


def written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
