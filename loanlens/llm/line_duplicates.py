"""Removal of lines that several documents of a corpus share.

Every line that is long enough has a 128-bit hash.  The hashes are dealt out by range
and sorted by hash, document and position, so one pass over a partition sees the
first document of every line before all others.  Ranges may cut a frequent line in
two, so that no task gets all of its occurrences: what a partition cannot decide
about its first hash is settled with the first documents that the partitions noted
for their outermost hashes, two rows for each partition.

The result is a compressed bitmap of the lines that each document keeps.  Texts are
read again only for the documents that lose lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.stored import discard, stored

SPACE = b" \t\n\v\f\r"
#: The id under which rows without one are compared: it comes after all others.
NO_ID = 2**63 - 1
#: What a row of the first pass over the sorted lines says.
DROPPED, OPEN, FIRST = 0, 1, 2


def line_hash(line: bytes, least: int) -> bytes:
    """Hash of a line without outer white space, A-Z as a-z; empty if fewer than ``least`` characters are left."""
    line = line.strip(SPACE)
    if len(line) < least or (len(line) < 4 * least and len(line.decode(errors="replace")) < least):
        return b""
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def hashed_lines(documents: DataFrame, least: int) -> DataFrame:
    """Number of lines and SHA-256 of every text, and place and hash of its lines that are long enough."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                counts, whole, places, hashes, ends = [], [], [], [], [0]
                for text in part.column(2).to_pylist():
                    lines = (text or b"").split(b"\n")
                    found = [line_hash(line, least) for line in lines]
                    places.extend(at for at, h in enumerate(found) if h)
                    hashes.extend(h for h in found if h)
                    ends.append(len(places))
                    counts.append(len(lines))
                    whole.append(hashlib.sha256(text or b"").hexdigest())
                words = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, kind)) for v, kind in ((places, pa.int32()), (words[:, 0], pa.int64()), (words[:, 1], pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(whole, pa.string()), *lists], ["doc_id", "version", "n_lines", "whole", "place", "a", "b"])

    schema = "doc_id bigint, version bigint, n_lines bigint, whole string, place array<int>, a array<bigint>, b array<bigint>"
    return documents.select("doc_id", "version", "text").mapInArrow(scan, schema)


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Streams lines sorted by hash, document and place, and tells which of them stand in a later document.

    Returns the ``DROPPED`` lines, the lines with the first hash of a partition as
    ``OPEN``, and the ``FIRST`` document of the first and the last hash of a partition.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, opening, current, owner = ["kind", "a", "b", "doc_id", "version", "place"], None, None, 0

        def rows(kind: int, a: np.ndarray, b: np.ndarray, *rest: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind, np.int8)), *map(pa.array, (a, b, *rest))], names)

        def first(line: tuple[int, int], document: int) -> pa.RecordBatch:
            return rows(FIRST, *(np.array([v], np.int64) for v in (*line, document, 0)), np.zeros(1, np.int32))

        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, doc, version, place = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            owners = doc[starts].copy()
            if (a[0], b[0]) == current:
                owners[0] = owner
            elif current is None:
                opening = (a[0], b[0])
                yield first(opening, owners[0])
            current, owner = (a[-1], b[-1]), owners[-1]
            undecided = (a == opening[0]) & (b == opening[1])
            later = ~undecided & (doc != np.repeat(owners, np.diff(np.r_[starts, len(a)])))
            for kind, chosen in ((OPEN, undecided), (DROPPED, later)):
                if chosen.any():
                    yield rows(kind, a[chosen], b[chosen], doc[chosen], version[chosen], place[chosen])
        if current is not None and current != opening:
            yield first(current, owner)

    return lines.mapInArrow(stream, "kind tinyint, a bigint, b bigint, doc_id bigint, version bigint, place int")


def packed(dropped: DataFrame) -> DataFrame:
    """``keep``: a bit for every line up to the last dropped one or a few more, 1 if it stays, compressed with zlib."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, counts = [], []
            for places in batch.column(2):
                places = places.values.to_numpy()
                bits = np.ones(places.max() // 8 * 8 + 8, dtype=bool)
                bits[places] = False
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
                counts.append(len(places))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(maps, pa.binary())], ["doc_id", "version", "n_dropped", "keep"])

    return dropped.mapInArrow(pack, "doc_id bigint, version bigint, n_dropped bigint, keep binary")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that ``keep`` marks, joined by line feeds; null without ``keep``."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, maps: pd.Series) -> pd.Series:
        left = []
        for text, keep in zip(texts, maps, strict=True):
            if keep is None:
                left.append(None)
                continue
            lines = (text or b"").split(b"\n")
            stays = np.ones(len(lines), dtype=bool)
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
            stays[: len(bits)] = bits
            left.append(b"\n".join(compress(lines, stays)))
        return pd.Series(left, dtype=object)

    return cut(text.cast("binary"), keep).cast("string")


def row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Id and ``version``, a hash of the text, which tells rows with one id apart; a missing id comes after all others."""
    return [F.coalesce(doc_id.cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("version")]


def line_bitmaps(documents: DataFrame, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Two tables: (doc_id, version, n_lines, whole) of every row, and (doc_id, version, n_dropped, keep) of those that lose lines.

    A line is compared without outer white space and with A-Z as a-z.  If it has at
    least ``least`` characters and stands in several documents, all of them but the
    one with the smallest id lose it.  ``whole`` is the SHA-256 of the text.  A null text
    is an empty one, and an empty text is one empty line.  Rows with one id are one
    document; so are all rows without an id, whose id here is ``NO_ID``.
    """
    keyed = documents.select(*row_keys(F.col("doc_id"), F.col("text")), F.col("text").cast("binary").alias("text"))
    scan = stored(hashed_lines(keyed, least), "lines")
    lines = scan.select("doc_id", "version", F.explode(F.arrays_zip("place", "a", "b")).alias("line")).select("line.a", "line.b", "doc_id", "version", "line.place")
    order = ["a", "b", "doc_id", "version", "place"]
    seen = stored(first_occurrences(lines.repartitionByRange(*order).sortWithinPartitions(*order)), "occurrences")
    # Two rows for each partition at most.
    owners = F.broadcast(seen.where(F.col("kind") == FIRST).groupBy("a", "b").agg(F.min("doc_id").alias("owner")))
    settled = seen.where(F.col("kind") == OPEN).join(owners, ["a", "b"]).where("doc_id != owner")
    dropped = seen.where(F.col("kind") == DROPPED).select("doc_id", "version", "place").unionAll(settled.select("doc_id", "version", "place"))
    # A row that comes twice names its lines twice.
    bitmaps = stored(packed(dropped.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))), "bitmaps")
    discard(seen)
    return scan.drop("place", "a", "b"), bitmaps


def without_shared_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """The documents without the lines that one with a smaller id has, as ``line_bitmaps`` finds them; nothing else changes."""
    _, bitmaps = line_bitmaps(documents, least)
    rows = documents.select(F.struct(*documents.columns).alias("row"), *row_keys(F.col("doc_id"), F.col("text")))
    text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(kept_text(F.col("row.text"), F.col("keep")))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    return rows.join(bitmaps, ["doc_id", "version"], "left").select(*columns)


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses to documents with smaller ids, and a digest of what is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scan, bitmaps = line_bitmaps(documents)
    keys = ["doc_id", "version"]
    texts = documents.select(*row_keys(F.col("doc_id"), F.col("text")), "text").join(bitmaps, keys)
    digests = texts.select(*keys, "n_dropped", F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("digest")).dropDuplicates(keys)
    return scan.join(digests, keys, "left").select(
        F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), "n_lines", F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"), F.coalesce("digest", "whole").alias("kept_sha256")
    )
