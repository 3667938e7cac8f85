"""The first rows of the tables as text."""

from __future__ import annotations

import datetime as dt

from loanlens.operators.quality import first_rows


def test_values_are_shown_as_stored(spark):
    schema = "id long, rate double, text string, day date, at timestamp_ntz, flag boolean"
    day = dt.date(2025, 3, 1)
    rows = [(3, 1.0, "z", day, None, True), (2, 1.5e10, " a ", None, dt.datetime(2025, 3, 1, 7, 0, 0, 120000), False), (1, 0.00025, None, day, dt.datetime(2025, 3, 1), None)]
    got = {(r["tabla"], r["fila"], r["columna"]): r["valor"] for r in first_rows({"t": spark.createDataFrame(rows, schema), "none": spark.createDataFrame([], "a int")}).collect()}
    names = ("id", "rate", "text", "day", "at", "flag")
    want = [("1", "0.00025", None, "2025-03-01", "2025-03-01 00:00:00", None), ("2", "15000000000.0", " a ", None, "2025-03-01 07:00:00.12", "false")]
    assert got == {("t", i, c): v for i, values in enumerate(want, 1) for c, v in zip(names, values)}
