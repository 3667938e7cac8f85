"""Streaming jobs over a tables folder: run to completion, return the published table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.cleaning import clean_clientes
from loanlens.operators.events import event_features
from loanlens.operators.scoring import load_scorer
from loanlens.plans.common import checkpoint_dir, intermediate, maintained_dir, written
from loanlens.plans.model import saved_scorer
from loanlens.sources.tables import read_table
from loanlens.streaming import jobs


def _paired_checkpoint(spark: SparkSession, tables_dir: str, name: str, out: str) -> str:
    """Checkpoint folder tied to the output folder.

    The checkpoint records which input files are already folded into the
    published table; pairing it with the output location means a new output
    location starts from an empty state instead of from a state whose
    publications live elsewhere.
    """
    digest = hashlib.sha1(out.encode("utf-8")).hexdigest()[:16]
    return checkpoint_dir(spark, tables_dir, f"{name}-{digest}")


def event_features_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-borrower features maintained from the event stream (all available input processed)."""
    out = maintained_dir(spark, tables_dir, "features_eventos_stream")
    jobs.event_features_stream(
        spark,
        jobs.stream_source_path(tables_dir, "eventos_app"),
        out,
        _paired_checkpoint(spark, tables_dir, "features_eventos_stream", out),
    )
    return written(spark, out)


def delinquency_label_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-credit label maintained from the installment stream (all available input processed)."""
    out = maintained_dir(spark, tables_dir, "target_stream")
    jobs.delinquency_label_stream(
        spark,
        jobs.stream_source_path(tables_dir, "pagos"),
        out,
        _paired_checkpoint(spark, tables_dir, "target_stream", out),
    )
    return written(spark, out)


def credit_scoring_stream(spark: SparkSession, tables_dir: str, scorer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Scores of all credits that have arrived, by a saved scorer (all available input processed).

    Without ``scorer_dir`` the stored scorer of the tables is used.  Every scorer has
    a table of its own, so that equal credits in one table have equal scores.
    """
    base = scorer_dir or saved_scorer(spark, tables_dir)
    scorer = load_scorer(spark, base)
    out = out_dir or maintained_dir(spark, tables_dir, f"creditos_puntuados/{base.rstrip('/').rpartition('/')[2]}")
    jobs.credit_scoring_stream(
        spark,
        jobs.stream_source_path(tables_dir, "creditos"),
        scorer,
        intermediate(clean_clientes(read_table(spark, tables_dir, "clientes"), medians=scorer.repairs), tables_dir, "clientes_reparados"),
        intermediate(event_features(read_table(spark, tables_dir, "eventos_app")), tables_dir, "features_eventos"),
        out,
        _paired_checkpoint(spark, tables_dir, "creditos_puntuados", out),
    )
    return written(spark, out)
