"""Drawing the documents of a corpus that look most like a target text collection.

Words and pairs of words are counted in hashed buckets, over the corpus and over the
target.  A document's weight is the mean gain of its buckets: how much likelier the
target uses them.  Adding Gumbel noise and taking the highest scores draws without
replacement in proportion to the weights.

The scores are ranked by regular sampling.  Every task sorts its own rows and names
some of them at regular distances; these split the whole order into segments of about
equal size.  Each segment is sorted by itself, and the sizes of the segments before it
make its ranks exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.stored import stored

#: Bytes of words by themselves, with A-Z as a-z, and all others as a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Text bytes whose words are held at once.
BLOCK = 1 << 20
#: Most segments that the order is cut into, and samples taken for each.
SEGMENTS, SAMPLES = 50_000, 8


def features(text: bytes | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the bucket of every word and pair of neighbouring words, block by block."""
    text, start, before = (text or b"").translate(WORD_BYTES), 0, None
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        if words:
            single = [crc32(w) for w in words]
            # The checksum of a pair goes on from that of its first word.
            pairs = [crc32(b" " + w, first) for w, first in zip(words if before is not None else words[1:], single if before is None else [before, *single])]
            before = single[-1]
            yield len(words), np.array(single + pairs, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words and pairs of all ``texts`` fall in each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in features(text.as_py(), buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for r in texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    every, wanted, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (every + n) / ((s + 1) * (wanted + n)))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def scored(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), dtype=np.int64)
            for i, text in enumerate(batch.column(1)):
                for words, found in features(text.as_py(), len(gains)):
                    sums[:, i] += words, len(found), gains[found].sum()
            weight = sums[2] // np.maximum(sums[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (sums[0], sums[1], weight))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")
    return weighed.withColumn("score", F.col("weight") + noise)


def ranked(rows: DataFrame, total: int) -> DataFrame:
    """Adds ``rank``, 1 for the highest ``score``; ties go to the smaller ``doc_id``, rows without an id last."""
    keyed = rows.withColumn("falling", -F.col("score")).withColumn("tie", F.coalesce("doc_id", F.lit(2**63 - 1)))
    segments = min(SEGMENTS, max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // 1_000_000))
    distance = max(1, total // (segments * SAMPLES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            if batch.num_rows:
                # A run begins anywhere in the distance, so short runs count by their size.
                place = crc32(str(batch.column(1)[0]).encode()) % distance if place is None else place
                chosen = np.arange(place, batch.num_rows, distance)
                place += len(chosen) * distance - batch.num_rows
                yield batch.take(pa.array(chosen))

    runs = keyed.select("falling", "tie").sortWithinPartitions("falling", "tie")
    samples = sorted((r.falling, r.tie) for r in runs.mapInArrow(sample, "falling bigint, tie bigint").collect())
    splitters = np.array(samples[SAMPLES - 1 :: SAMPLES], dtype=[("falling", np.int64), ("tie", np.int64)])

    @F.pandas_udf("int")
    def segment(falling: pd.Series, tie: pd.Series) -> pd.Series:
        own = np.empty(len(falling), dtype=splitters.dtype)
        own["falling"], own["tie"] = falling, tie
        return pd.Series(np.searchsorted(splitters, own))

    dealt = stored(keyed.withColumn("segment", segment("falling", "tie")), "segments")
    # One row for each segment.
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("segment").agg(F.count("*").alias("n")).select("segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("segment").orderBy("falling", "tie"))
    return dealt.withColumn("inside", inside).join(F.broadcast(starts), "segment").select(*rows.columns, (F.col("start") + F.col("inside")).alias("rank"))


def importance_draw(documents: DataFrame, target: DataFrame, share: float = 0.25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    The ``share`` of the documents with at least ``least_words`` words that scores highest
    is drawn and has a rank.  Words are runs of ASCII letters, digits and all characters
    beyond ASCII, with A-Z as a-z.  A null text has no words, and a text without words
    has weight 0.  Repeated rows count each.  An empty table gives an empty one, and an
    empty target prefers what the corpus rarely says.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    rows = stored(scored(documents, gains, seed), "scores")
    long = F.col("n_words") >= least_words
    total = rows.where(long).count()
    drawn = math.floor(round(share * 100) * total / 100)
    order = ranked(rows.where(long), total).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return order.unionByName(rows.where(~long).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(documents: DataFrame, target: DataFrame, **settings: object) -> DataFrame:
    """The drawn documents with all their columns; ids must be unique."""
    drawn = importance_draw(documents, target, **settings).where("rank is not null").select("doc_id")
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents that is drawn to resemble the benchmark texts."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return importance_draw(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
