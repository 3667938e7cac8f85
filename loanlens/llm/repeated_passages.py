"""Removal of passages that occur more than once in a corpus.

Every window of ``size`` consecutive words has a Rabin-Karp hash; windows whose
hash occurs again anywhere are repeated, and overlapping ones merge into maximal
removal intervals.

Most windows are unique, and one cheap step spares counting them.  The smallest
hash among the short windows inside a window is its mark.  Equal windows have equal
marks, neighbouring windows mostly share one, and a mark found only once in the
corpus proves all its windows unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.stored import stored
from loanlens.llm.words import Words, in_one_row, pieces, span_hashes, split_words, window_hashes


def sliding(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    wide = 1
    while 2 * wide <= size:
        values, wide = pick(values[:-wide], values[wide:]), 2 * wide
    return pick(values[: len(values) - (size - wide)], values[size - wide :]) if size > wide else values


def window_marks(texts: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their hashes, which windows lie in one text, each window's mark (0 for the others), and the short windows' hashes."""
    w = split_words(texts)
    hashes = span_hashes(w.data, w.start, w.end)
    inside = in_one_row(w, size)
    short = window_hashes(hashes, max(1, size // 3)) | np.uint64(1)
    marks = sliding(np.minimum, short, size - max(1, size // 3) + 1) * inside if len(inside) else np.zeros(0, np.uint64)
    return w, hashes, inside, marks, short


def scanned(documents: DataFrame, size: int) -> DataFrame:
    """Number of words, hash of the whole text and the marks of every document, one for each place of a mark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            w, _, inside, marks, short = window_marks(part.column(2), size)
            chosen = np.zeros(0, np.int64)
            if len(marks):
                around = size - max(1, size // 3)
                # A short window is a mark if it is the smallest of some window around it.
                highest = sliding(np.maximum, np.r_[np.zeros(around, np.uint64), marks, np.zeros(around, np.uint64)], around + 1)
                chosen = np.flatnonzero(highest == short)
            offsets = np.searchsorted(chosen, w.first).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, short[chosen].view(np.int64))
            whole = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(w.counts.astype(np.int64)), pa.array(whole), lists], ["key", "doc_id", "n_words", "whole", "marks"])

    return documents.select("key", "doc_id", "text").mapInArrow(scan, "key bigint, doc_id bigint, n_words bigint, whole string, marks array<bigint>")


def candidate_windows(texts: DataFrame, size: int) -> DataFrame:
    """(window, key, start) of the windows whose mark is among the ``marks`` of their row."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            w, hashes, _, marks, _ = window_marks(part.column(1), size)
            at = np.flatnonzero(np.isin(marks, part.column(2).flatten().to_numpy(zero_copy_only=False).view(np.uint64)))
            row = w.row[at]
            keys = part.column(0).to_numpy(zero_copy_only=False)[row]
            yield pa.RecordBatch.from_arrays([pa.array(window_hashes(hashes, size)[at].view(np.int64)), pa.array(keys), pa.array((at - w.first[row]).astype(np.int32))], ["window", "key", "start"])

    return texts.select("key", "text", "marks").mapInArrow(windows, "window bigint, key bigint, start int")


def cut_texts(texts: DataFrame, size: int) -> DataFrame:
    """The words left of every text without the windows that begin at ``starts``, joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                left, removed = [], []
                for text, starts in zip(part.column(1).to_pylist(), part.column(2), strict=True):
                    words = text.encode().split()
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    begin = np.unique(starts.values.to_numpy())
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + size, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    left.append(b" ".join(compress(words, keep)).decode())
                    removed.append(len(words) - int(keep.sum()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(removed, pa.int64()), pa.array(left, pa.string())], ["key", "n_removed", "left"])

    return texts.select("key", "text", "starts").mapInArrow(cut, "key bigint, n_removed bigint, left string")


def repeated_passages(documents: DataFrame, size: int = 35) -> tuple[DataFrame, DataFrame]:
    """Two tables: (key, doc_id, n_words, whole) of every row, and (key, n_removed, left) of those that lose words.

    ``left`` is the text without its repeated passages; ``whole`` is the SHA-256 of
    all words joined by one space.  Null texts have no words.  Rows that repeat an id
    and text are further occurrences of their passages.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")
    scan = stored(scanned(keyed, size), "scan")
    marks = scan.select("key", F.explode("marks").alias("mark"))
    twice = stored(marks.groupBy("mark").count().where("count > 1").select("mark"), "marks")
    wanted = marks.distinct().join(twice, "mark").groupBy("key").agg(F.collect_list("mark").alias("marks"))
    texts = stored(keyed.select("key", "text").join(wanted, "key"), "texts")

    windows = candidate_windows(texts, size)
    repeated = stored(windows.groupBy("window").count().where("count > 1").select("window"), "windows")
    starts = windows.join(repeated, "window").groupBy("key").agg(F.collect_list("start").alias("starts"))
    shortened = cut_texts(texts.select("key", "text").dropDuplicates(["key"]).join(starts, "key"), size)
    return scan.drop("marks"), shortened


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses to repeated passages of 35 words, and a digest of what is left."""
    scan, shortened = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digests = shortened.select("key", "n_removed", F.sha2("left", 256).alias("digest"))
    return scan.join(digests, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), F.coalesce("digest", "whole").alias("kept_sha256")
    )
