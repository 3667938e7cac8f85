"""Assembly of the analytic dataset: one row per labelled credit.

clean credits ⋈ label (inner) ⟕ clean borrower attributes ⟕ event features,
with every null event feature set to 0.  The label is the most selective
input, so it is joined first; the borrower and event sides are one row per
borrower and are joined on ``cliente_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.cleaning import clean_clientes, clean_creditos
from loanlens.operators.events import CUT_DATE, FEATURE_COLUMNS, event_features
from loanlens.operators.target import label_credits

TARGET_COLUMNS = ["mora_30", "max_dias_mora_6m", "pct_pagadas_tiempo", "n_cuotas_con_mora"]
CLIENT_COLUMNS = [
    "edad",
    "genero",
    "estrato",
    "nivel_educativo",
    "ocupacion",
    "ingreso_mensual_estimado",
    "score_externo",
    "canal_adquisicion",
    "tiene_producto_ahorro",
    "numero_dependientes",
    "dispositivo_principal",
    "score_externo_nulo",
    "edad_sospechosa",
]


def with_borrower_columns(creditos: DataFrame, clientes_clean: DataFrame, features: DataFrame) -> DataFrame:
    """Credits with the attributes and event features of their borrower; missing features are 0."""
    with_client = creditos.join(clientes_clean.select("cliente_id", *CLIENT_COLUMNS), "cliente_id", "left")
    filled = with_client.join(features, "cliente_id", "left").fillna(0, subset=FEATURE_COLUMNS)
    rest = [c for c in creditos.columns if c not in ("credito_id", "cliente_id")]
    return filled.select("credito_id", "cliente_id", *rest, *CLIENT_COLUMNS, *FEATURE_COLUMNS)


def build_unlabelled_credits(tables: dict[str, DataFrame], cut: dt.datetime = CUT_DATE) -> DataFrame:
    """Credits without an outcome yet, with the columns of the analytic dataset but the label's."""
    labelled = label_credits(tables["pagos"]).select("credito_id")
    return with_borrower_columns(
        clean_creditos(tables["creditos"]).join(labelled, "credito_id", "left_anti"),
        clean_clientes(tables["clientes"]),
        event_features(tables["eventos_app"], cut),
    )


def build_analytic_dataset(tables: dict[str, DataFrame], cut: dt.datetime = CUT_DATE) -> DataFrame:
    """Clean the four raw tables, label credits, build features and join them."""
    label = label_credits(tables["pagos"]).select("credito_id", *TARGET_COLUMNS)
    return with_borrower_columns(
        clean_creditos(tables["creditos"]).join(label, "credito_id", "inner"),
        clean_clientes(tables["clientes"]),
        event_features(tables["eventos_app"], cut),
    )


def dataset_summary(dataset: DataFrame) -> DataFrame:
    """Rows, columns, label rate and remaining null cells of a dataset, in one pass."""
    nulls = sum((F.count(F.when(F.col(c).isNull(), F.lit(1))) for c in dataset.columns), F.lit(0))
    return dataset.agg(
        F.count(F.lit(1)).alias("filas"),
        F.avg("mora_30").alias("tasa_mora"),
        nulls.cast("long").alias("nulos_restantes"),
    ).select("filas", F.lit(len(dataset.columns)).alias("columnas"), "tasa_mora", "nulos_restantes")
