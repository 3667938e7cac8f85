"""Watching a fitted model: calibration, drift of its inputs and score, and quality on later credits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.modeling import LABEL
from loanlens.operators.ranks import long_form, value_ranks

#: What a bin's share counts as where one side has none of it.
EMPTY_SHARE = 0.0001


def calibrated(scored: DataFrame, prob: str, out: str, label: str = LABEL) -> DataFrame:
    """Adds the non-decreasing function of ``prob`` that is closest to ``label`` by squared differences."""
    rows = VectorAssembler(inputCols=[prob], outputCol="_features").transform(scored.withColumn("_label", F.col(label).cast("double")))
    fitted = IsotonicRegression(featuresCol="_features", labelCol="_label", predictionCol=out, isotonic=True).fit(rows)
    return fitted.transform(rows).select(*scored.columns, out)


def quantile_edges(df: DataFrame, columns: Sequence[str], bins: int = 10) -> dict[str, list[float]]:
    """The distinct edges of each column: the smallest values with k of ``bins`` parts of all values at or below them."""
    ranks = value_ranks(long_form(df, columns), "value", ["variable"])
    reached = (F.col("below") + F.col("n")) * bins
    edges = [F.min(F.when(reached >= F.col("total") * k, F.col("v"))) for k in range(1, bins)]
    found = ranks.groupBy("variable").agg(F.array_sort(F.array_distinct(F.array(*edges))).alias("edges"))
    return {r["variable"]: r["edges"] for r in found.collect()}


def stability_index(base: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Population stability index ``psi`` of every column between two tables: ``(variable, psi)``.

    Numbers fall into ten bins of equal size in ``base``, each text is a bin, and nulls
    are one.  With an empty table on either side the index is null.
    """
    edges = quantile_edges(base, numeric)

    def bin_of(c: str) -> Column:
        value = F.col(c).cast("double")
        number = sum(((value > e).cast("int") for e in edges.get(c, [])), F.lit(0))
        return F.when(value.isNotNull(), number.cast("string"))

    columns = [*numeric, *categorical]
    binned = lambda df, side: df.select(*(bin_of(c).alias(c) for c in numeric), *(F.col(c).cast("string").alias(c) for c in categorical)).unpivot([], columns, "variable", "bin").withColumn("side", F.lit(side))
    sides = binned(base, 0).unionAll(binned(new, 1)).groupBy("variable", "bin").agg(F.count_if(F.col("side") == 0).alias("b"), F.count_if(F.col("side") == 1).alias("a"))
    totals = sides.groupBy("variable").agg(F.sum("b").alias("all_b"), F.sum("a").alias("all_a"))
    share = lambda n, total: F.when(F.col(n) == 0, F.lit(EMPTY_SHARE)).otherwise(F.col(n) / F.nullif(F.col(total), F.lit(0)))
    # One row per column.
    terms = sides.join(F.broadcast(totals), "variable").withColumn("_a", share("a", "all_a")).withColumn("_b", share("b", "all_b"))
    psi = F.sum((F.col("_a") - F.col("_b")) * F.log(F.col("_a") / F.col("_b")))
    both = (F.max("all_a") > 0) & (F.max("all_b") > 0)
    names = base.sparkSession.createDataFrame([(c,) for c in columns], "variable string")
    return names.join(F.broadcast(terms.groupBy("variable").agg(F.when(both, psi).alias("psi"))), "variable", "left")


def first_part(df: DataFrame, order: str, key: str, share: float) -> Column:
    """Condition that holds for the first ``share`` of the rows (rounded half up) by ``order``, then ``key``.

    Both columns hold whole numbers and no nulls.  The cut is found from counts per
    value, so no task sorts the whole table.
    """
    ranks = value_ranks(df, order)
    wanted = F.floor(F.col("total") * share + 0.5)
    at = ranks.where((F.col("below") < wanted) & (wanted <= F.col("below") + F.col("n"))).select("v", (wanted - F.col("below")).alias("left")).first()
    if at is None:
        return F.lit(False)
    last = value_ranks(df.where(F.col(order) == at["v"]), key).where((F.col("below") < at["left"]) & (F.col("below") + F.col("n") >= at["left"])).first()
    return (F.col(order) < at["v"]) | ((F.col(order) == at["v"]) & (F.col(key) <= last["v"]))


def quality_by_period(scored: DataFrame, period: Column, prob: str = "p", label: str = LABEL) -> DataFrame:
    """``(periodo, n, tasa_mora, prob_media, auc)`` for every period and for ``total``; ties count half in ``auc``."""
    rows = scored.select(F.explode(F.array(period, F.lit("total"))).alias("periodo"), F.col(prob).alias("p"), F.col(label).alias("y"))
    ranks = value_ranks(rows, "p", ["periodo"], counts={"late": F.col("y") == 1})
    late, good = F.sum("late").cast("double"), (F.sum("n") - F.sum("late")).cast("double")
    placed = F.sum(F.col("late") * (F.col("below") + (F.col("n") + 1) / 2.0))
    auc = ranks.groupBy("periodo").agg(F.when((late > 0) & (good > 0), (placed - late * (late + 1) / 2) / (late * good)).alias("auc"))
    means = rows.groupBy("periodo").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("tasa_mora"), F.avg("p").alias("prob_media"))
    # One row per period.
    return means.join(F.broadcast(auc), "periodo", "left").select("periodo", "n", "tasa_mora", "prob_media", "auc")
