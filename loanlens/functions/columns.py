"""Reusable column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands of the scorer: (name, lower bound, upper bound), both bounds
# inclusive, the first matching band wins, anything else is the last band.
RISK_BANDS = (
    ("Bajo", 0.0, 0.15),
    ("Medio", 0.15, 0.35),
    ("Alto", 0.35, 0.60),
)
FALLBACK_BAND = "Muy alto"

# Recommended action per risk band (text shown to credit analysts).
ACTIONS = {
    "Bajo": "APROBAR — riesgo dentro del apetito estándar.",
    "Medio": "APROBAR CON SEGUIMIENTO — monitorear primeras cuotas.",
    "Alto": "REVISAR MANUALMENTE — requiere garantías adicionales o condiciones más restrictivas.",
    "Muy alto": "RECHAZAR O ESCALAR — supera el umbral de riesgo aceptable.",
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false), as BIGINT."""
    return F.count(F.when(cond, F.lit(1)))


def share_if(cond: Column) -> Column:
    """Share of rows where ``cond`` is true; a null condition counts as false."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """``c`` limited to ``[lo, hi]``; null stays null."""
    x = col_(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def risk_band(p: str | Column) -> Column:
    """Band of a probability: inclusive ranges, first match wins, else 'Muy alto'."""
    x = col_(p)
    expr = None
    for name, lo, hi in RISK_BANDS:
        cond = (x >= F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_BAND))


def risk_score(p: str | Column) -> Column:
    """0-1000 score, higher is safer: round((1 - p) * 1000), ties to even."""
    return F.bround((F.lit(1.0) - col_(p)) * F.lit(1000.0), 0).cast("int")


def recommended_action(band: str | Column) -> Column:
    b = col_(band)
    expr = None
    for name, text in ACTIONS.items():
        expr = F.when(b == name, F.lit(text)) if expr is None else expr.when(b == name, F.lit(text))
    return expr


def erfc(x: str | Column) -> Column:
    """Complementary error function, which gives the tail of the normal distribution.

    Below 2 it is one minus the series of erf whose terms are all positive,
    from 2 on Laplace's continued fraction, evaluated from its 100th level up.
    """
    z = F.abs(col_(x)).cast("double")
    bell = F.exp(-z * z) / F.lit(math.sqrt(math.pi))

    def add_term(sums: Column, n: Column) -> Column:
        term = sums["term"] * 2 * z * z / (2 * n + 1)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    first = F.struct(z.alias("term"), z.alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(60)), first, add_term)["total"]
    fraction = F.aggregate(F.sequence(F.lit(100), F.lit(1)), z, lambda below, level: z + level / 2 / below)
    tail = F.when(z < 2, 1 - 2 * bell * series).otherwise(bell / fraction)
    return F.when(col_(x) >= 0, tail).otherwise(2 - tail)
