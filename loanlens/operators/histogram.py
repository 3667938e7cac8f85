"""Equal-width histograms with empty bins kept.

The range comes from a one-row min/max aggregate per class; every value is
mapped to its bin with arithmetic, and a generated bin index (a range of
``bins`` rows per class) is left-joined so that empty bins report 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame,
    value: str | Column,
    bins: int,
    class_cols: Sequence[str] = (),
) -> DataFrame:
    """Histogram of the non-null values per class over the class's own [min, max].

    Bin b covers [lo + b w, lo + (b+1) w), the last bin also holds the
    maximum; when all values are equal every value falls in bin 0.
    Returns ``(*class_cols, bin, desde, hasta, n)``.
    """
    class_cols = list(class_cols)
    v = F.col(value) if isinstance(value, str) else value
    data = df.select(*class_cols, v.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    ranges = data.groupBy(*class_cols).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    if class_cols:
        # One row per class.
        placed = data.join(F.broadcast(ranges), class_cols, "inner")
    else:
        placed = data.crossJoin(F.broadcast(ranges))
    # The division can miss an edge by its rounding, so the edges themselves decide.
    near = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w"))
    begin = lambda b: F.col("_lo") + b * F.col("_w")
    exact = F.when(F.col("_x") < begin(near), near - 1).when(F.col("_x") >= begin(near + 1), near + 1).otherwise(near)
    bin_of = F.when(F.col("_w") == 0, F.lit(0)).otherwise(F.least(exact, F.lit(bins - 1))).cast("int")
    counts = placed.groupBy(*class_cols, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))

    index = F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    all_bins = ranges.select(*class_cols, "_lo", "_w", index)
    out = all_bins.join(counts, [*class_cols, "bin"], "left")
    return out.select(
        *class_cols,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("desde"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hasta"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
