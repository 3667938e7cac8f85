"""Rank statistics without a single-task global sort.

Mid-ranks for the Mann-Whitney test and the ROC AUC need the position of a
value among the sorted values of its group.
A window ``partitionBy(group).orderBy(value)`` would put a whole group (for a
global statistic: the whole table) into one task.  Instead ``value_ranks``

1. collapses the input to distinct ``(group, value)`` rows with counts
   (map-side combined, so a value repeated by a third of all rows costs one
   row after the partial aggregate);
2. cuts each group's value range into ``buckets`` slices at approximate
   quantiles (a bounded array per group);
3. adds the exclusive prefix count of each bucket (a tiny table, windowed)
   to the prefix count inside the bucket (a window per group *and* bucket).

The buckets only spread the work: the ranks are exact whatever the quality of
the approximate quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import erfc

#: ``exact_medians`` looks for the median between two approximate quantiles
#: this far below and above one half, five times their guaranteed error.
SKETCH_ACCURACY = 20_000
HALF_WIDTH = 5 / SKETCH_ACCURACY


#: Most groups whose statistics are sent to all tasks; they are counted first.
FEW_GROUPS = 10_000


def group_statistics(statistics: DataFrame) -> DataFrame:
    """One row per group, ready to be joined to the groups' rows.

    Few groups, such as the inputs of a model or the occupations, come back for a
    broadcast, so that the rows of a large group stay where they are.
    """
    first = statistics.limit(FEW_GROUPS + 1).collect()
    if len(first) > FEW_GROUPS:
        return statistics
    return F.broadcast(statistics.sparkSession.createDataFrame(first, statistics.schema))


def value_ranks(
    df: DataFrame,
    value: str | Column,
    group_cols: Sequence[str] = (),
    counts: dict[str, Column] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Distinct non-null values per group with their count and rank start.

    Returns ``(*group_cols, v, n, below, total, *counts)`` where ``n`` is the number of
    input rows holding ``v`` in the group, ``below`` the number of rows with
    smaller values and ``total`` the group's count.  ``counts`` names conditions
    whose rows are counted per value in the same pass.  A group is cut into as many
    buckets as the session has shuffle partitions, unless ``buckets`` is given.
    """
    group_cols, counts = list(group_cols), counts or {}
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*group_cols, v.alias("v"), *[c.cast("int").alias(name) for name, c in counts.items()])
    values = values.where(F.col("v").isNotNull())
    per_value = values.groupBy(*group_cols, "v").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    )

    # Bucket bounds at approximate quantiles of the distinct values: a
    # bounded array per group that spreads the prefix-count work evenly.
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    bound = F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), max(1000, 4 * buckets)).alias("bounds")
    if group_cols:
        placed = per_value.join(group_statistics(per_value.groupBy(*group_cols).agg(bound)), group_cols, "left")
    else:
        # One row of at most ``buckets`` bounds: a broadcast of fixed size.
        placed = per_value.crossJoin(F.broadcast(per_value.agg(bound)))
    placed = placed.withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("v")))).drop("bounds")

    per_bucket = placed.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("bucket_n"))
    w_bucket = Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    offsets = per_bucket.select(
        *group_cols,
        "bucket",
        F.coalesce(F.sum("bucket_n").over(w_bucket), F.lit(0)).alias("offset"),
        F.sum("bucket_n").over(w_all).alias("total"),
    )

    w_inside = Window.partitionBy(*group_cols, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("inside", F.coalesce(F.sum("n").over(w_inside), F.lit(0)))
    ranked = ranked.join(offsets, [*group_cols, "bucket"], "inner")
    return ranked.select(
        *group_cols, "v", "n", (F.col("offset") + F.col("inside")).alias("below"), "total", *counts
    )


def exact_medians(df: DataFrame, value: str | Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact median of the non-null values per group (mean of the two middle ones).

    Returns ``(*group_cols, mediana)``; groups without values are absent, and a row
    whose group key has a null part belongs to no group.

    Two approximate quantiles bracket the median of each group.  A second pass
    counts the rows below the bracket and the distinct values inside it, and only
    those few values are sorted.
    """
    group_cols = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*group_cols, v.cast("double").alias("v")).where(F.col("v").isNotNull())
    around = F.array(F.lit(0.5 - HALF_WIDTH), F.lit(0.5 + HALF_WIDTH))
    brackets = values.groupBy(*group_cols).agg(
        F.percentile_approx("v", around, SKETCH_ACCURACY).alias("bracket"), F.count(F.lit(1)).alias("total")
    )
    # Without groups the brackets are a single row.
    placed = values.join(group_statistics(brackets), group_cols) if group_cols else values.crossJoin(F.broadcast(brackets))
    low, high = F.col("bracket")[0], F.col("bracket")[1]
    # All values below the bracket count as one, null, which sorts first.
    per_value = (
        placed.where(F.col("v") <= high)
        .groupBy(*group_cols, "total", F.when(F.col("v") >= low, F.col("v")).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    upto = Window.partitionBy(*group_cols, "total").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    return _middle_value(per_value.withColumn("upto", F.sum("n").over(upto)), group_cols)


def _middle_value(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Median per group from values ``v`` with count ``n``, running count ``upto`` and group count ``total``."""

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") <= position) & (position < F.col("upto")), F.col("v")))

    first, second = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    medians = ranked.groupBy(*group_cols).agg(((at(first) + at(second)) / 2.0).alias("mediana"), F.count(F.lit(1)).alias("values"))
    missed = F.raise_error(F.lit("the median lies outside its bracket")).cast("double")
    return medians.where("values > 0").select(*group_cols, F.coalesce("mediana", missed).alias("mediana"))


def counted_medians(counts: DataFrame, value: str, count: str, group_cols: Sequence[str]) -> DataFrame:
    """``exact_medians`` of a table that holds each distinct value once, with its number of rows."""
    group = Window.partitionBy(*group_cols)
    ranked = counts.select(
        *group_cols,
        F.col(value).cast("double").alias("v"),
        F.col(count).alias("n"),
        F.sum(count).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum(count).over(group).alias("total"),
    )
    return _middle_value(ranked, group_cols)


def long_form(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(*id_cols, variable, value DOUBLE)`` rows."""
    casted = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(list(id_cols), list(columns), "variable", "value")


def mann_whitney(
    df: DataFrame,
    label_col: str,
    columns: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Two-sided Mann-Whitney test of each column between label 0 and label 1.

    Mid-ranks for ties, normal approximation with tie correction and a 0.5
    continuity correction.  Returns ``(variable, n0, n1, u0, u1, p_valor)``
    with ``u1`` the statistic of the label-1 sample.
    """
    long = long_form(df.where(F.col(label_col).isin(0, 1)), columns, [label_col])
    ranks = value_ranks(
        long,
        "value",
        ["variable"],
        counts={"n1": F.col(label_col) == 1},
        buckets=buckets,
    )
    mid = F.col("below") + (F.col("n") + 1) / 2.0
    stats = ranks.groupBy("variable").agg(
        F.sum("n").alias("n_all"),
        F.sum("n1").alias("n1"),
        F.sum(F.col("n1") * mid).alias("r1"),
        F.sum(F.col("n").cast("double") ** 3 - F.col("n")).alias("ties"),
    )
    n1 = F.col("n1").cast("double")
    n0 = (F.col("n_all") - F.col("n1")).cast("double")
    u1 = F.col("r1") - n1 * (n1 + 1) / 2.0
    stats = stats.select(
        "variable",
        n0.alias("n0"),
        n1.alias("n1"),
        (n0 * n1 - u1).alias("u0"),
        u1.alias("u1"),
        F.col("ties"),
        F.col("n_all").cast("double").alias("nn"),
    )
    mu = F.col("n0") * F.col("n1") / 2.0
    nn = F.col("nn")
    sigma = F.sqrt(
        F.col("n0") * F.col("n1") / 12.0 * ((nn + 1) - F.col("ties") / (nn * (nn - 1)))
    )
    z = (F.greatest("u0", "u1") - mu - 0.5) / sigma
    p = F.least(F.lit(1.0), normal_two_sided_p_signed(z))
    return stats.select(
        "variable",
        F.col("n0").cast("long").alias("n0"),
        F.col("n1").cast("long").alias("n1"),
        "u0",
        "u1",
        F.when((F.col("n0") > 0) & (F.col("n1") > 0) & (sigma > 0), p).alias("p_valor"),
    )


def normal_two_sided_p_signed(z: Column) -> Column:
    """2 * P(Z > z) for a signed z (exceeds 1 when z < 0; callers clip)."""
    return erfc(z / F.lit(2.0**0.5))


def auc_by_rank(df: DataFrame, score_col: str, label_col: str, buckets: int | None = None) -> DataFrame:
    """ROC AUC of ``score_col`` against a 0/1 label, ties counted one half.

    AUC = U / (n_pos n_neg) with U the Mann-Whitney statistic of the
    positives from mid-ranks.  Returns one row ``(auc, n_pos, n_neg)``.
    """
    data = df.where(F.col(label_col).isin(0, 1) & F.col(score_col).isNotNull())
    ranks = value_ranks(
        data,
        F.col(score_col).cast("double"),
        counts={"n1": F.col(label_col) == 1},
        buckets=buckets,
    )
    mid = F.col("below") + (F.col("n") + 1) / 2.0
    stats = ranks.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_all"),
        F.coalesce(F.sum("n1"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum(F.col("n1") * mid), F.lit(0.0)).alias("r1"),
    )
    n_pos = F.col("n_pos").cast("double")
    n_neg = (F.col("n_all") - F.col("n_pos")).cast("double")
    u = F.col("r1") - n_pos * (n_pos + 1) / 2.0
    return stats.select(
        F.when((n_pos > 0) & (n_neg > 0), u / (n_pos * n_neg)).alias("auc"),
        F.col("n_pos").cast("long").alias("n_pos"),
        (F.col("n_all") - F.col("n_pos")).cast("long").alias("n_neg"),
    )


__all__ = [
    "value_ranks",
    "exact_medians",
    "counted_medians",
    "long_form",
    "mann_whitney",
    "auc_by_rank",
]
