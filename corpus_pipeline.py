"""Preparing a text corpus for training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps.
``run`` writes each result below the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.decontamination import without_benchmark
from loanlens.llm.mixing import mix_documents
from loanlens.llm.near_duplicates import one_of_each_group
from loanlens.llm.personal_data import mask_personal_data
from loanlens.llm.stored import stored
from loanlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources mixed to their weights; a document comes once per ``pass`` that takes it."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
