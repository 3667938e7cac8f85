"""Exact medians agree with pandas; like there, a null group key forms no group."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.functions.columns import erfc
from loanlens.operators import ranks

# Even and odd counts, ties, nulls, a group with only nulls, a null group key and negative values.
ROWS = [
    ("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0),
    ("b", 5.0), ("b", 5.0), ("b", 1.0),
    ("c", None), ("c", None),
    (None, -2.5), (None, 7.0),
    ("d", 0.1), ("d", 0.2), ("d", 0.2), ("d", None), ("d", 10.0),
]


def test_medians_per_group(spark):
    df = spark.createDataFrame(ROWS, "g string, x double")
    got = {r["g"]: r["mediana"] for r in ranks.exact_medians(df, "x", ["g"]).collect()}
    assert got == pytest.approx({"a": 2.5, "b": 5.0, "d": 0.2})


def test_median_of_all_rows(spark):
    df = spark.createDataFrame(ROWS, "g string, x double")
    assert ranks.exact_medians(df, "x").first()["mediana"] == pd.Series([x for _, x in ROWS]).median()
    assert ranks.exact_medians(df.where("x is null"), "x").collect() == []


def test_median_lies_inside_a_narrow_bracket(spark):
    # 300,000 distinct values, most of them outside the bracket, and as many rows again with one value.
    df = spark.range(300_000).select(((F.col("id") * 7919) % 300_007).cast("double").alias("x"))
    assert ranks.exact_medians(df, "x").first()["mediana"] == df.toPandas()["x"].median()
    tied = df.unionAll(spark.range(300_000).select(F.lit(12.5).alias("x")))
    assert ranks.exact_medians(tied, "x").first()["mediana"] == tied.toPandas()["x"].median()


def test_counted_medians(spark):
    counts = spark.createDataFrame([("v", 0, 3), ("v", 1, 1), ("v", 2, 2), ("w", 4, 1)], "g string, x int, n long")
    got = {r["g"]: r["mediana"] for r in ranks.counted_medians(counts, "x", "n", ["g"]).collect()}
    assert got == {"v": 0.5, "w": 4.0}


def test_erfc(spark):
    xs = [-3.0, -0.5, 0.0, 0.3, 1.0, 1.999, 2.0, 2.5, 5.0, 10.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert [r["e"] for r in df.select(erfc("x").alias("e")).collect()] == pytest.approx([math.erfc(x) for x in xs], rel=1e-10)
