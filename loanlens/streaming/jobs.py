"""Incremental maintenance of per-borrower features and per-credit labels, and scoring of arriving credits.

The first two jobs read a table folder as a file stream, keep their aggregation state
in the checkpoint, and publish the full result table after every micro-batch
(complete output mode, written by ``foreachBatch`` with overwrite).  Because
every publication is a whole, idempotent overwrite computed from the
checkpointed state, a stop at any point followed by a restart from the same
checkpoint neither loses nor double-counts an input row: files already
committed in the checkpoint are not read again, and a batch interrupted
before its commit is replayed from the same state.

Arrival order does not matter: the state holds sums, minima, maxima and
"best record" maxima, which are order-independent, and late rows still
count because no watermark ever drops state.

Scores need no state.  They are appended by Spark's file sink, whose log names
the files of every finished micro-batch, so a repeated batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlens.operators.events import CUT_DATE, FEATURE_COLUMNS, _finish, _indicators, _MEASURES
from loanlens.operators.scoring import SavedScorer, score_credits
from loanlens.operators.target import HORIZON, LATE_DAYS, MIN_OBSERVED, build_target
from loanlens.sources.tables import SCHEMAS


def stream_source_path(tables_dir: str, name: str) -> str:
    """Glob matching the files of table ``name`` in a folder of one-file-per-table exports."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _read_stream(spark: SparkSession, source: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(query_df: DataFrame, publish, checkpoint: str, available_now: bool, timeout_s: float | None):
    return _start(query_df.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now, timeout_s)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool, timeout_s: float | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
            raise TimeoutError(f"input was left after {timeout_s} s; a restart from the checkpoint goes on with it")
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.start()


def event_features_stream(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    cut: dt.datetime = CUT_DATE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Maintain the 13 event features per borrower from the app-event stream.

    With ``available_now`` the call processes everything present and returns
    the finished query; otherwise it returns the running query.
    """
    events = _read_stream(spark, source, "eventos_app", max_files_per_trigger)
    ev = events.where(
        (F.col("fecha_evento") <= F.lit(cut).cast("timestamp_ntz")) & F.col("cliente_id").isNotNull()
    )
    state = ev.select("cliente_id", "fecha_evento", *_indicators(ev)).groupBy("cliente_id").agg(
        *[F.sum(m).alias(m) for m in _MEASURES],
        F.min("fecha_evento").alias("_first"),
        F.max("fecha_evento").alias("_last"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        features = _finish(batch, "cliente_id", "_first", "_last")
        features.select(*FEATURE_COLUMNS, "cliente_id").write.mode("overwrite").parquet(output_path)

    return _run(state, publish, checkpoint, available_now, timeout_s)


def delinquency_label_stream(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    horizon: int = HORIZON,
    min_observed: int = MIN_OBSERVED,
    late_days: int = LATE_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Maintain the early-delinquency label per credit as installment records arrive.

    The state keeps, per (credit, installment number) within the horizon, the
    record the deduplication rule would keep (largest amount paid, a null
    amount lowest, then the smallest ``pago_id``), so a later record replaces
    the kept one exactly when the rule prefers it.  Each publication labels
    the kept records.
    """
    pagos = _read_stream(spark, source, "pagos", max_files_per_trigger)
    first = pagos.where(F.col("numero_cuota") <= horizon)
    order = F.struct(
        F.col("valor_pagado").isNotNull().alias("_has_paid"),
        F.coalesce(F.col("valor_pagado"), F.lit(0)).alias("_paid"),
        F.bitwise_not(F.col("pago_id")).alias("_lower_id_first"),
        "dias_mora",
        "estado_pago",
    )
    state = first.groupBy("credito_id", "numero_cuota").agg(F.max(order).alias("_best"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select("credito_id", "numero_cuota", "_best.dias_mora", "_best.estado_pago")
        label = build_target(kept, horizon=horizon, min_observed=min_observed, late_days=late_days)
        label.write.mode("overwrite").parquet(output_path)

    return _run(state, publish, checkpoint, available_now, timeout_s)


def credit_scoring_stream(
    spark: SparkSession,
    source: str,
    scorer: SavedScorer,
    borrowers: DataFrame,
    features: DataFrame,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Score every credit as it arrives, with a scorer fitted earlier, and append it to the table at ``output_path``.

    ``borrowers`` are repaired records and ``features`` their event features, both read
    anew for every micro-batch: pass written tables.
    """
    scores = score_credits(scorer, _read_stream(spark, source, "creditos", max_files_per_trigger), borrowers, features)
    writer = scores.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return _start(writer, checkpoint, available_now, timeout_s)
