"""Preparation jobs: ingest, clean, label, features, analytic dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import cleaning, events, target
from loanlens.operators.dataset import dataset_summary as _dataset_summary
from loanlens.operators.quality import column_profile, row_counts
from loanlens.plans.common import dataset, intermediate, output_dir, written
from loanlens.plans.versions import current, published
from loanlens.sources.tables import TABLE_NAMES, read_csv_table, read_table, table_path, write_table

log = logging.getLogger(__name__)

DATASET = "dataset_analitico"


def ingest_raw_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the four raw inputs with declared schemas and write them as typed Parquet tables.

    Nothing is dropped or repaired.  Returns ``(tabla, filas, columnas)`` of the written tables.
    """
    base = out_dir or output_dir(spark, tables_dir, "raw")
    for name in TABLE_NAMES:
        write_table(read_table(spark, tables_dir, name), f"{base}/{name}")
    return row_counts({name: written(spark, f"{base}/{name}") for name in TABLE_NAMES})


def ingest_csv_exports(spark: SparkSession, exports_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read ``<table>.csv`` exports of the four inputs and write them as typed Parquet tables.

    Returns type, rows and nulls of every column of the written tables.
    """
    base = out_dir or output_dir(spark, exports_dir, "raw_csv")
    for name in TABLE_NAMES:
        write_table(read_csv_table(spark, table_path(exports_dir, name, "csv"), name), f"{base}/{name}")
    return column_profile({name: written(spark, f"{base}/{name}") for name in TABLE_NAMES})


def clean_clientes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_clientes(read_table(spark, tables_dir, "clientes"))


def clean_creditos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_creditos(read_table(spark, tables_dir, "creditos"))


def clean_pagos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_pagos(read_table(spark, tables_dir, "pagos"))


def dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_counts(read_table(spark, tables_dir, "pagos"))


def build_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target.label_credits(read_table(spark, tables_dir, "pagos"))


def raw_delinquency_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target.raw_delinquency_label(read_table(spark, tables_dir, "pagos"))


def event_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_features(read_table(spark, tables_dir, "eventos_app"))


def event_features_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_features_asof(read_table(spark, tables_dir, "creditos"), read_table(spark, tables_dir, "eventos_app"))


def write_analytic_dataset(spark: SparkSession, tables_dir: str) -> str:
    """The path of the written analytic dataset; it is built only if its inputs have changed.

    Writing it once also cuts the lineage for the model jobs, which read the
    table many times.
    """

    def build(path: str) -> None:
        write_table(dataset(spark, tables_dir), path)
        row = _dataset_summary(written(spark, path)).first()
        log.info(
            "analytic dataset: %s rows x %s columns, label rate %.4f, %s null cells",
            row["filas"], row["columnas"], row["tasa_mora"] or 0.0, row["nulos_restantes"],
        )

    return published(spark, tables_dir, DATASET, build)


def stored_dataset(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The analytic dataset (or some columns) of the tables as they are now, read from a written copy.

    Where no copy exists, one with only the wanted columns is enough for a caller that names them.
    """
    if columns and not current(spark, tables_dir, DATASET):
        return intermediate(dataset(spark, tables_dir).select(*columns), tables_dir, DATASET)
    return written(spark, write_analytic_dataset(spark, tables_dir)).select(*(columns or "*"))


def build_analytic_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, label, build features, join per credit, write; returns the written rows."""
    return stored_dataset(spark, tables_dir)


def analytic_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic dataset as a lazy plan (not written)."""
    return dataset(spark, tables_dir)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dataset_summary(dataset(spark, tables_dir))


__all__ = [
    "ingest_raw_tables",
    "ingest_csv_exports",
    "clean_clientes",
    "clean_creditos",
    "clean_pagos",
    "dedup_counts",
    "build_target",
    "raw_delinquency_label",
    "event_features",
    "event_features_asof",
    "build_analytic_dataset",
    "analytic_dataset",
    "dataset_summary",
]
