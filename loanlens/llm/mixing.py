"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words.  Its documents are put in a random but
repeatable order by a hash of their id, and the budget is cut from that order at
the exact word; a budget beyond the source's size takes the source more than once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Adds the word budget ``target`` to one row per source with its ``source_size``.

    The sources, by code point and null last, weigh ``weights`` in turn and share
    ``share`` of all words.  A target stops at ``repeats`` times the source's size
    and what it leaves goes to the others by weight, until no target is above.

    With a level of words per unit of weight, a target is the smaller of its limit
    and level times weight.  Going through the sources by limit per weight, the level
    that the sources not yet passed would share rises while limits bind and falls
    afterwards, so the final level is the highest one met.  The windows without a
    partition hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats))
    everything = Window.partitionBy()
    passed = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(passed), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(passed), F.lit(0.0)))
    return limited.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def mixed_sources(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2, seed: int = 17
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every document.

    ``taken`` adds up to the whole words of the target in every source.  One document
    of a source is cut inside; the others are taken the same number of times, or once
    more.  Null texts have size 0 and take nothing; null sources form one source;
    repeated rows count each.  An empty table gives an empty one.

    The order within a source is cut into ranges of the hash, about as many as a range
    has documents, so that neither the sums within a range nor those over the ranges
    of a source grow beyond the square root of the corpus.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "sizes")
    ranges = max(1, math.isqrt(sized.count()))
    # The upper 31 bits of the hash, scaled to the number of ranges.
    part = F.shiftright(F.shiftrightunsigned("key", 33) * ranges, 31)
    # A null source gets a key of its own, so that plain equality joins it.
    sized = sized.withColumn("part", part).withColumn("named", F.col("source").isNotNull()).withColumn("name", F.coalesce("source", F.lit("")))

    parts = sized.groupBy("named", "name", "part").agg(F.sum("size").alias("part_size"))
    sources = sized.groupBy("named", "name").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, repeats).select(
        F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target"
    )
    earlier = Window.partitionBy("named", "name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).join(targets, ["named", "name"]).drop("part_size")

    before = Window.partitionBy("named", "name", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    budget = F.floor("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size")
    once_more = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("begin")))
    return (
        sized.join(starts, ["named", "name", "part"])
        .withColumn("begin", begin)
        .select("doc_id", "size", "source_size", "target", (whole * F.col("size") + once_more).cast("long").alias("taken"), "source")
    )


def mix_documents(documents: DataFrame, **settings: object) -> DataFrame:
    """The mixed corpus: documents with their columns, once per ``pass`` that takes words of them.

    The document at the cut of its source keeps its first ``taken`` words, joined by
    one space; all other texts are unchanged.  Ids must be unique.  Documents without words
    are not in the mix, and an empty table gives an empty one.  Columns ``pass`` and
    ``taken`` of the input are replaced; all others are returned as they are.
    """
    plan = mixed_sources(documents, **settings).select("doc_id", "size", "taken").where("taken > 0")
    passes = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    takes = plan.select("doc_id", "size", "taken", passes.alias("pass")).select(
        "doc_id", "pass", F.least(F.col("size"), F.col("taken") - (F.col("pass") - 1) * F.col("size")).alias("taken"), "size"
    )
    taken = F.col("takes.taken")
    first_words = F.array_join(F.slice(F.regexp_extract_all("documents.text", F.lit(WORD), F.lit(0)), F.lit(1), taken.cast("int")), " ")
    text = F.when(taken == F.col("takes.size"), F.col("documents.text")).otherwise(first_words)
    columns = [(text if c == "text" else F.col(f"documents.`{c}`")).alias(c) for c in documents.columns if c not in ("pass", "taken")]
    mixed = documents.alias("documents").join(takes.alias("takes"), F.col("documents.doc_id") == F.col("takes.doc_id"))
    return mixed.select(*columns, "takes.pass", "takes.taken")


def mixed_corpus_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mixed_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
