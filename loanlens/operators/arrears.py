"""Arrears for finance and collections: the loan book at past month ends, and the credits to call today."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.cleaning import clean_pagos
from loanlens.operators.events import CUT_DATE
from loanlens.operators.repayment import LATE_DAYS

#: Stands for a day that has not come: an installment nobody has paid, a credit still open.
NEVER = dt.date(9999, 12, 31)
#: An installment is owed while less than this percentage of it is paid.
PAID_PER_CENT = 95


def unpaid_periods(pagos: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per credit its payment days in order and the periods in which an installment is late and unpaid.

    A period runs from its first day up to, not including, its last.  Periods of one
    credit do not overlap, so each day of arrears lies in one of them.
    """
    rows = clean_pagos(pagos.select("credito_id", "numero_cuota", "fecha_vencimiento", "fecha_pago", "valor_pagado", "pago_id"))
    since, until = F.date_add("fecha_vencimiento", late_days + 1), F.coalesce("fecha_pago", F.lit(NEVER))
    # A credit has as many rows as installments.
    before = Window.partitionBy("credito_id").orderBy("since", "until", "numero_cuota").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("credito_id", "numero_cuota", "fecha_pago", since.alias("since"), until.alias("until"))
    rows = rows.withColumn("since", F.greatest("since", F.max("until").over(before)))
    return rows.groupBy("credito_id").agg(
        F.sort_array(F.collect_list("fecha_pago")).alias("payments"),
        F.collect_list(F.when(F.col("since") < F.col("until"), F.struct("since", "until"))).alias("periods"),
    )


def arrears_by_month_end(creditos: DataFrame, pagos: DataFrame, cut: dt.datetime = CUT_DATE, late_days: int = LATE_DAYS) -> DataFrame:
    """Open credits and those with an installment more than ``late_days`` days late, at every month end up to ``cut``.

    A credit is open from its disbursement until as many installments are paid as it
    has months.  Every credit enters and leaves the two groups on certain days; the
    month ends add up these moves, so no credit is repeated for every month of its life.
    """
    opened, none = F.to_date("fecha_desembolso"), F.array().cast("array<date>")
    closed = F.when(F.col("plazo_meses") <= 0, opened).otherwise(
        F.coalesce(F.get(F.coalesce("payments", none), F.col("plazo_meses") - 1), F.lit(NEVER))
    )
    credits = creditos.join(unpaid_periods(pagos, late_days), "credito_id", "left").select(
        "monto_credito", "periods", opened.alias("opened"), closed.alias("closed")
    )

    def moves(since: Column, until: Column, late: bool) -> Column:
        """In on one day and out on another; both cancel out where the period is empty."""
        until = F.greatest(since, until)
        return F.array(*[F.struct(F.last_day(day).alias("fecha"), F.lit(sign).alias("sign"), F.lit(late).alias("late")) for day, sign in ((since, 1), (until, -1))])

    in_arrears = F.transform(
        F.coalesce("periods", F.array().cast("array<struct<since:date,until:date>>")),
        lambda p: moves(F.greatest(p["since"], F.col("opened")), F.least(p["until"], F.col("closed")), True),
    )
    every = F.concat(moves(F.col("opened"), F.col("closed"), False), F.flatten(in_arrears))
    amount = F.col("sign") * F.col("monto_credito")
    by_month = credits.select("monto_credito", F.inline(every)).groupBy("fecha").agg(
        F.sum(F.when(~F.col("late"), F.col("sign"))).alias("creditos_vigentes"),
        F.sum(F.when(~F.col("late"), amount)).alias("exposicion"),
        F.sum(F.when(F.col("late"), F.col("sign"))).alias("creditos_mora_30"),
        F.sum(F.when(F.col("late"), amount)).alias("exposicion_mora_30"),
    )
    # One row per month from here on.
    first = creditos.agg(F.trunc(F.min("fecha_desembolso"), "month").alias("first")).where(F.col("first") <= F.lit(cut.date()))
    months = first.select(F.explode(F.sequence("first", F.lit(cut.date()), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ends = months.select(F.last_day("month").alias("fecha")).where(F.col("fecha") <= F.lit(cut.date()))
    so_far = Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in by_month.columns if c != "fecha"]
    table = ends.join(by_month, "fecha", "left").select("fecha", *totals)
    return table.withColumn("pct_mora_30", F.try_divide(F.col("exposicion_mora_30").cast("double"), F.col("exposicion")))


def collections_worklist(creditos: DataFrame, pagos: DataFrame, eventos: DataFrame, cut: dt.datetime = CUT_DATE) -> DataFrame:
    """Every credit with overdue money at ``cut``, and how often its borrower's app payments failed since it fell due.

    An installment whose amount paid is unknown is not owed.  A failed payment that was
    delivered twice counts once.
    """
    rows = clean_pagos(pagos.select("credito_id", "numero_cuota", "fecha_vencimiento", "valor_cuota", "valor_pagado", "pago_id"))
    instant = F.lit(cut).cast("timestamp_ntz")
    owed = rows.where((F.col("fecha_vencimiento") < instant) & (F.col("valor_pagado") * 100 < F.col("valor_cuota") * PAID_PER_CENT))
    overdue = owed.groupBy("credito_id").agg(
        F.count(F.lit(1)).alias("cuotas_vencidas"),
        F.sum(F.col("valor_cuota") - F.col("valor_pagado")).alias("valor_vencido"),
        F.min("fecha_vencimiento").alias("vencida_desde"),
    )
    failed = eventos.where((F.col("tipo_evento") == "pago_fallido") & (F.col("fecha_evento") <= instant))
    by_day = failed.groupBy("cliente_id", F.to_date("fecha_evento").alias("day")).agg(F.count_distinct("evento_id").alias("n"))
    # A borrower has one entry per day at most, however many events.
    by_borrower = by_day.groupBy("cliente_id").agg(F.collect_list(F.struct("day", "n")).alias("days"))
    since = F.aggregate("days", F.lit(0).cast("long"), lambda total, d: total + F.when(d["day"] >= F.col("vencida_desde"), d["n"]).otherwise(0))
    return (
        creditos.select("credito_id", "cliente_id")
        .join(overdue, "credito_id")
        .join(by_borrower, "cliente_id", "left")
        .select(
            "credito_id", "cliente_id", "cuotas_vencidas", "valor_vencido", "vencida_desde",
            F.date_diff(F.lit(cut.date()), "vencida_desde").alias("dias_vencida"),
            F.coalesce(since, F.lit(0)).alias("pagos_fallidos"),
        )
    )
