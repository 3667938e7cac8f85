"""Arrears of a hand-made loan book."""

from __future__ import annotations

import datetime as dt

from loanlens.operators.arrears import arrears_by_month_end, collections_worklist

CUT = dt.datetime(2024, 6, 30)


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def book(spark, paid: dict[tuple[int, int], str | None]):
    """Credit 1 over three months, credit 2 over one; 3 has no installments and 4 no months."""
    credits = [(1, 10, "2024-01-15", 100, 3), (2, 10, "2024-03-31", 50, 1), (3, 11, "2024-05-02", 7, 2), (4, 11, "2024-01-20", 1000, 0)]
    due = {(1, 1): "2024-02-01", (1, 2): "2024-03-01", (1, 3): "2024-04-01", (2, 1): "2024-05-31"}
    creditos = spark.createDataFrame(
        [(c, b, dt.datetime.fromisoformat(d), amount, months) for c, b, d, amount, months in credits],
        "credito_id long, cliente_id long, fecha_desembolso timestamp_ntz, monto_credito long, plazo_meses int",
    )
    pagos = spark.createDataFrame(
        [(n, *key, day(due[key]), day(paid[key]), 100, 94 if paid[key] is None else 95) for n, key in enumerate(due)],
        "pago_id long, credito_id long, numero_cuota int, fecha_vencimiento date, fecha_pago date, valor_cuota long, valor_pagado long",
    )
    return creditos, pagos


def test_overlapping_delays_count_once_and_paid_credits_leave(spark):
    # The delays of both first installments overlap in April; the last one was paid early.
    creditos, pagos = book(spark, {(1, 1): "2024-04-30", (1, 2): "2024-05-31", (1, 3): "2024-03-05", (2, 1): None})
    got = [tuple(r) for r in arrears_by_month_end(creditos, pagos, CUT).orderBy("fecha").collect()]
    assert got == [
        (day("2024-01-31"), 1, 100, 0, 0, 0.0),
        (day("2024-02-29"), 1, 100, 0, 0, 0.0),
        (day("2024-03-31"), 2, 150, 1, 100, 100 / 150),
        (day("2024-04-30"), 2, 150, 1, 100, 100 / 150),
        (day("2024-05-31"), 2, 57, 0, 0, 0.0),
        # Thirty days after it fell due the installment of credit 2 is not yet in arrears.
        (day("2024-06-30"), 2, 57, 0, 0, 0.0),
    ]
    assert arrears_by_month_end(creditos.limit(0), pagos, CUT).collect() == []


def test_worklist_counts_failed_payments_since_the_debt_fell_due(spark):
    creditos, pagos = book(spark, {(1, 1): None, (1, 2): "2024-05-31", (1, 3): None, (2, 1): None})
    events = [(1, "2024-01-31T23:59:59"), (2, "2024-02-01T00:00:00"), (2, "2024-02-01T00:00:00"), (3, "2024-06-30T00:00:00"), (4, "2024-06-30T00:00:01")]
    eventos = spark.createDataFrame(
        [(i, 10, "pago_fallido", dt.datetime.fromisoformat(t)) for i, t in events], "evento_id long, cliente_id long, tipo_evento string, fecha_evento timestamp_ntz"
    )
    got = {tuple(r) for r in collections_worklist(creditos, pagos, eventos, CUT).collect()}
    assert got == {(1, 10, 2, 12, day("2024-02-01"), 150, 2), (2, 10, 1, 6, day("2024-05-31"), 30, 1)}
