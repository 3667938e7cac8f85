"""Digital-behaviour features from the app-event table.

``event_features`` summarises each borrower's events up to a cut instant in
one ``groupBy`` (partial aggregation makes the shared service account, which
holds a large share of all events, cheap).  ``event_features_asof`` gives the
same features per credit, using only the borrower's events up to that
credit's disbursement, without pairing every credit with every event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUT_DATE = dt.datetime(2026, 4, 30, 0, 0, 0)

# Event types counted as features: output column -> stored tipo_evento text.
EVENT_TYPES = {
    "logins": "login",
    "pagos_iniciados": "pago_iniciado",
    "pagos_exitosos": "pago_exitoso",
    "pagos_fallidos": "pago_fallido",
    "consultas_saldo": "consulta_saldo",
    "simulaciones_credito": "simulacion_credito",
    "solicitudes_soporte": "solicitud_soporte",
}

FEATURE_COLUMNS = [
    "total_eventos",
    "dias_activo",
    *EVENT_TYPES,
    "pct_exitosos",
    "pct_abandonados",
    "sesion_promedio_seg",
    "tasa_conversion_pago",
]

# Additive per-event indicators; every feature is a ratio or sum of these.
_MEASURES = ["_rows", "total_eventos", *EVENT_TYPES, "_exitosos", "_abandonados", "_dur_sum", "_dur_n"]


def _indicators(eventos: DataFrame) -> list[Column]:
    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")

    tipo = F.col("tipo_evento")
    resultado = F.col("resultado_evento")
    dur = F.col("duracion_sesion_seg")
    return [
        F.lit(1).cast("long").alias("_rows"),
        flag(F.col("evento_id").isNotNull()).alias("total_eventos"),
        *[flag(tipo == text).alias(name) for name, text in EVENT_TYPES.items()],
        flag(resultado == "exitoso").alias("_exitosos"),
        flag(resultado == "abandonado").alias("_abandonados"),
        F.coalesce(dur, F.lit(0.0)).alias("_dur_sum"),
        flag(dur.isNotNull()).alias("_dur_n"),
    ]


def _finish(df: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """Turn summed indicators plus first/last instants into the 13 features."""
    return df.select(
        key,
        F.col("total_eventos").cast("long").alias("total_eventos"),
        (F.timestamp_diff("DAY", F.col(first), F.col(last)) + 1).cast("long").alias("dias_activo"),
        *[F.col(name).cast("long").alias(name) for name in EVENT_TYPES],
        (F.col("_exitosos") / F.col("_rows")).alias("pct_exitosos"),
        (F.col("_abandonados") / F.col("_rows")).alias("pct_abandonados"),
        F.try_divide(F.col("_dur_sum"), F.col("_dur_n")).alias("sesion_promedio_seg"),
        F.coalesce(
            F.try_divide(F.col("pagos_exitosos").cast("double"), F.col("pagos_iniciados")), F.lit(0.0)
        ).alias("tasa_conversion_pago"),
    )


def event_features(eventos: DataFrame, cut: dt.datetime = CUT_DATE) -> DataFrame:
    """13 behaviour features per borrower over events at or before ``cut``.

    Every row counts, repeated deliveries too.  The cut filter reaches the
    Parquet scan as a pushed filter.
    """
    ev = eventos.where((F.col("fecha_evento") <= F.lit(cut).cast("timestamp_ntz")) & F.col("cliente_id").isNotNull())
    agg = ev.select("cliente_id", "fecha_evento", *_indicators(ev)).groupBy("cliente_id").agg(
        *[F.sum(m).alias(m) for m in _MEASURES],
        F.min("fecha_evento").alias("_first"),
        F.max("fecha_evento").alias("_last"),
    )
    return _finish(agg, "cliente_id", "_first", "_last")


def event_features_asof(creditos: DataFrame, eventos: DataFrame) -> DataFrame:
    """The 13 features per credit over the borrower's events up to its disbursement.

    An as-of computation in two levels so that no borrower's events are ever
    paired with all of its credits:

    * day level: events are summed per (borrower, day).  Per borrower, a
      running sum over its days (the span of days is fixed, so this window is
      bounded) gives every credit the totals of all days *before* its
      disbursement day;
    * same day: on the disbursement day itself, the day's events and the
      credits are ordered by instant inside a (borrower, day) window; an
      event at exactly the disbursement instant counts.
    """
    credits = creditos.where(F.col("cliente_id").isNotNull() & F.col("fecha_desembolso").isNotNull()).select(
        "credito_id",
        "cliente_id",
        F.col("fecha_desembolso").alias("_ts"),
        F.to_date("fecha_desembolso").alias("_day"),
    )
    ev = eventos.where(F.col("cliente_id").isNotNull() & F.col("fecha_evento").isNotNull())
    ev = ev.select(
        "cliente_id",
        F.col("fecha_evento").alias("_ts"),
        F.to_date("fecha_evento").alias("_day"),
        *_indicators(ev),
    )

    # Day level: totals of the days strictly before the disbursement day.
    daily = ev.groupBy("cliente_id", "_day").agg(
        *[F.sum(m).alias(m) for m in _MEASURES],
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
    )
    marks = credits.select("credito_id", "cliente_id", "_day")
    stacked = daily.withColumn("_kind", F.lit(1)).unionByName(
        marks.withColumn("_kind", F.lit(0)), allowMissingColumns=True
    )
    w_days = Window.partitionBy("cliente_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    before = stacked.select(
        "credito_id",
        "_kind",
        *[F.coalesce(F.sum(m).over(w_days), F.lit(0)).alias(f"b{m}") for m in _MEASURES],
        F.min("_first").over(w_days).alias("b_first"),
        F.max("_last").over(w_days).alias("b_last"),
    ).where(F.col("_kind") == 0).drop("_kind")

    # Same day: events of the disbursement day at or before the instant.
    credit_days = credits.select("cliente_id", "_day").distinct()
    same_day_ev = ev.join(credit_days, ["cliente_id", "_day"], "left_semi")
    stacked_day = same_day_ev.withColumn("_kind", F.lit(0)).unionByName(
        credits.withColumn("_kind", F.lit(1)), allowMissingColumns=True
    )
    w_day = Window.partitionBy("cliente_id", "_day").orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    same = stacked_day.select(
        "credito_id",
        "_kind",
        *[F.coalesce(F.sum(m).over(w_day), F.lit(0)).alias(f"s{m}") for m in _MEASURES],
        F.min(F.when(F.col("_kind") == 0, F.col("_ts"))).over(w_day).alias("s_first"),
        F.max(F.when(F.col("_kind") == 0, F.col("_ts"))).over(w_day).alias("s_last"),
    ).where(F.col("_kind") == 1).drop("_kind")

    both = before.join(same, "credito_id", "inner")
    combined = both.select(
        "credito_id",
        *[(F.col(f"b{m}") + F.col(f"s{m}")).alias(m) for m in _MEASURES],
        F.coalesce("b_first", "s_first").alias("_first"),
        F.coalesce("s_last", "b_last").alias("_last"),
    ).where(F.col("_rows") > 0)
    return _finish(combined, "credito_id", "_first", "_last")
