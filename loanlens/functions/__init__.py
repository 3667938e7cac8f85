"""Column expressions shared by the operators (all built-in Spark SQL)."""

from loanlens.functions.columns import (
    ACTIONS,
    RISK_BANDS,
    clip,
    count_if,
    erfc,
    risk_band,
    risk_score,
    recommended_action,
    share_if,
)

__all__ = [
    "ACTIONS",
    "RISK_BANDS",
    "clip",
    "count_if",
    "erfc",
    "risk_band",
    "risk_score",
    "recommended_action",
    "share_if",
]
