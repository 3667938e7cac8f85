"""Short codes for embedding vectors.

A vector is cut into equal parts, and each part is replaced by the number of the most
similar entry in the codebook of its position.  The codebooks start as the parts of the
first vectors and move to the mean of the parts that chose them.

The nearest entry is found by Orchard's search.  Every entry has a list of all entries
by distance.  A part walks along the list of the best entry so far and goes over to the
list of any better one that it meets.  Beyond twice the part's own distance to the entry
that the list belongs to, nothing on it can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.hot_keys import with_group_values
from loanlens.llm.stored import stored

#: Whole numbers are held within these limits, so that squared distances fit in 64 bits.
LARGEST = 2**26
#: Parts searched at once.
BLOCK = 1 << 16


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of every part, the smaller one of equals, and its squared distance."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    gaps = np.take_along_axis(between, lists, axis=1)
    best = np.zeros(len(parts), dtype=np.int64)
    distance = ((parts - entries[0]) ** 2).sum(1)
    for low in range(0, len(parts), BLOCK):
        own = parts[low : low + BLOCK]
        b, d = best[low : low + BLOCK], distance[low : low + BLOCK]
        visited = np.zeros((len(own), len(entries)), dtype=bool)
        visited[:, 0] = True
        walking, place = np.arange(len(own)), np.zeros(len(own), dtype=np.int64)
        while len(walking):
            # Whoever still walks looks at the next entry on the list of its best one.
            go = gaps[b[walking], place] <= 4 * d[walking]
            walking, place = walking[go], place[go]
            met = lists[b[walking], place]
            new = ~visited[walking, met]
            who, met = walking[new], met[new]
            visited[who, met] = True
            far = ((own[who] - entries[met]) ** 2).sum(1)
            better = (far < d[who]) | ((far == d[who]) & (met < b[who]))
            place += 1
            place[np.flatnonzero(new)[better]] = 0
            b[who[better]], d[who[better]] = met[better], far[better]
            left = place < len(entries)
            walking, place = walking[left], place[left]
    return best, distance


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors as (row, part, place) of 1/256 steps, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(256 * values), -LARGEST, LARGEST).astype(np.int64)
    return steps.reshape(len(vectors), parts, -1)


def usable(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id``, ``embedding`` and ``label`` of the rows that can be coded, stored; all vectors are as long as the first."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    rows = rows.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = rows.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    return rows.where(F.size("embedding") == (first[0] if first else 0))


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as (part, entry, place).  A round sends one sum for each of these from a task, and one to the driver."""
    start = rows.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow().column(0).combine_chunks()
    books = whole_parts(start, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        before = books

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(before.shape, dtype=np.int64), np.zeros(before.shape[:2], dtype=np.int64)
            for batch in batches:
                own = whole_parts(batch.column(0), parts)
                for p in range(parts):
                    chosen, _ = nearest(own[:, p], before[p])
                    np.add.at(sums[p], chosen, own[:, p])
                    counts[p] += np.bincount(chosen, minlength=len(counts[p]))
            used = np.argwhere(np.repeat(counts[:, :, None], before.shape[2], axis=2) > 0)
            p, e, at = used.T
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (p, e, at, counts[p, e], sums[p, e, at])], ["part", "entry", "place", "n", "total"])

        moved = rows.select("embedding").mapInArrow(add_up, "part bigint, entry bigint, place bigint, n bigint, total bigint")
        books = before.copy()
        for r in moved.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            books[r.part, r.entry, r.place] = r.total // r.n
    return books


def coded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code``, the number of the nearest entry of every part, and ``error``, the sum of their squared distances."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = whole_parts(batch.column(2), len(books))
            found = [nearest(own[:, p], books[p]) for p in range(len(books))]
            numbers = np.stack([f[0] for f in found], axis=1).astype(np.int32)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(0, numbers.size + 1, len(books), dtype=np.int32)), pa.array(numbers.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes, pa.array(sum(f[1] for f in found))], ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "embedding").mapInArrow(encode, f"vec_id bigint, label {label}, code array<int>, error bigint")


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code``, ``error`` and ``label_error`` of every usable vector, and the codebooks.

    Components count in steps of 1/256, rounded down.  ``label_error`` adds up the errors of
    all vectors with the label; nulls are one label.  Left out are null vectors, those that
    hold null or non-finite components, and those that cannot be cut into ``parts`` or are
    not as long as the vector with the smallest id.  Repeated rows count each.  With fewer
    vectors than ``entries`` the codebooks are shorter, and an empty table gives an empty one.
    """
    rows = stored(usable(vectors, parts), "vectors")
    if rows.isEmpty():
        books = np.zeros((parts, 0, 0), dtype=np.int64)
        return rows.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), books
    books = fit_codebooks(rows, parts, entries, rounds)
    codes = stored(coded(rows, books), "codes")
    labels = codes.groupBy("label").agg(F.count("*").alias("members"), F.sum("error").alias("label_error"))
    return with_group_values(codes, labels, "label", "members"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding in hexadecimal digits, its error, that of its label, and a digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    text = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return codes.select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
