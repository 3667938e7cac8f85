"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.stored import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every node in ``links`` (columns ``a`` and ``b``).

    Each pass gives a node the smallest label among its neighbours and then the label
    of that label, so the number of passes grows with the logarithm of the longest path.
    """
    edges = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        around = edges.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = stored(labels.join(around, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("before")), "labels")
        roots = lower.select(F.col("id").alias("component"), F.col("component").alias("root"))
        jumped = lower.join(roots, "component").select("id", F.least("component", "root").alias("component"), "before")
        jumped = stored(jumped, "labels")
        discard(labels, lower)
        labels = jumped
        if jumped.where("component != before").isEmpty():
            components = stored(labels.select("id", "component"), "components")
            discard(labels, edges)
            return components
