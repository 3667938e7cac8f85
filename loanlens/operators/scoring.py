"""Scoring of incoming credits by a saved scorer, which is loaded and never fitted again.

A saved scorer is a folder: the fitted pipeline with its category codes, the medians
that fill missing inputs, and those that repair raw borrower and credit records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import modeling as m
from loanlens.operators.cleaning import RepairMedians, borrower_medians, ratio_median, repair_creditos
from loanlens.operators.dataset import with_borrower_columns
from loanlens.operators.ranks import group_statistics
from loanlens.sources.tables import write_table

SCORES = ["credito_id", "prob_mora", "banda_riesgo", "score_riesgo", "accion_recomendada", "campos_imputados"]


@dataclass(frozen=True)
class SavedScorer:
    """The model, what fills missing inputs, and what repairs raw records."""

    model: PipelineModel
    fill: dict[str, float | None]
    repairs: RepairMedians


def save_repairs(clientes: DataFrame, creditos: DataFrame, base: str) -> None:
    """Writes the medians that repair raw records into the scorer's folder."""
    fitted = borrower_medians(clientes)
    columns = fitted.columns | {"relacion_cuota_ingreso": ratio_median(creditos)}
    write_table(fitted.by_occupation, f"{base}/medianas_por_ocupacion")
    write_table(clientes.sparkSession.createDataFrame(list(columns.items()), "variable string, mediana double"), f"{base}/medianas_de_columnas")


def load_scorer(spark: SparkSession, base: str) -> SavedScorer:
    fill, columns = (m.collect_medians(spark.read.parquet(f"{base}/{part}")) for part in ("medianas", "medianas_de_columnas"))
    by_occupation = group_statistics(spark.read.parquet(f"{base}/medianas_por_ocupacion"))
    return SavedScorer(PipelineModel.load(f"{base}/pipeline"), fill, RepairMedians(by_occupation, columns))


def score_credits(scorer: SavedScorer, creditos: DataFrame, borrowers: DataFrame, features: DataFrame) -> DataFrame:
    """Scores of raw credit records, a table or a stream, given repaired borrowers and their event features."""
    repaired = repair_creditos(creditos, scorer.repairs.columns.get("relacion_cuota_ingreso"))
    requests = with_borrower_columns(repaired, borrowers, features).withColumn("campos_imputados", m.missing_inputs())
    scored = m.predict_probability(scorer.model, m.supplied_inputs(requests, scorer.fill))
    return m.score_columns(scored, None).select(*SCORES)
