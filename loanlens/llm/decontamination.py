"""Benchmark decontamination: documents that contain benchmark items.

A document window as long as an item gets a SimHash fingerprint of its words.
Fingerprints are cut into one block more than the radius, so two of them within
the radius agree in a block at least, and a join on the blocks finds them all.
The shingles of window and item, weighted by how often they occur, then decide.

Only windows that hold a five-word shingle of some item at its place are
fingerprinted, and they meet only the items they share one with, so that the pairs do
not grow with the number of unrelated items of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.stored import stored

SHINGLE = 5
#: Counters of a fingerprint's 64 bits, eight to a long; the sign leaves room for 127 words.
LANES = [0x0101010101010101 << k if k < 7 else -(1 << 63) | (0x0101010101010101 << 7 & (1 << 63) - 1) for k in range(8)]
PIECE = 127


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def shingle_hashes(words: Column) -> Column:
    """Hashes of all five consecutive words; empty for shorter texts."""
    parts = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE)))
    return F.when(F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), parts)).otherwise(F.array().cast("array<bigint>"))


def fingerprint(words: Column) -> Column:
    """64-bit SimHash: each bit is the majority of that bit over the hashes of ``words``.

    Bit ``8 * j + k`` is counted in byte ``j`` of counter ``k``, separately for every piece
    of as many words as a byte can count; the counts of the pieces add up.
    """
    pieces = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(PIECE)),
        lambda first: F.aggregate(
            F.slice(words, first, F.lit(PIECE)),
            F.array(*(F.lit(0).cast("long") for _ in range(8))),
            lambda seen, w: F.array(*(seen[k] + F.shiftrightunsigned(w.bitwiseAND(F.lit(LANES[k])), k) for k in range(8))),
        ),
    )
    half = F.size(words) / 2

    def majority(seen: Column) -> Column:
        count = lambda j, k: F.aggregate(seen, F.lit(0).cast("long"), lambda n, piece: n + F.shiftrightunsigned(piece[k], 8 * j).bitwiseAND(F.lit(255)))
        bits = [F.when(count(j, k) > half, F.lit(1 << (8 * j + k) if 8 * j + k < 63 else -(1 << 63))).otherwise(0) for j in range(8) for k in range(8)]
        return sum(bits[1:], bits[0].cast("long"))

    return F.element_at(F.transform(F.array(pieces), majority), 1)


def blocks(print_: Column, radius: int) -> Column:
    """``radius + 1`` blocks of a fingerprint as (number, bits)."""
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    cut = lambda a, b: F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) if b - a < 64 else print_
    return F.array(*(F.struct(F.lit(i).alias("number"), cut(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))))


def weighted(shingles: Column) -> Column:
    """Every shingle hashed with the number of its earlier occurrences, so that sets of them compare weights."""
    return F.transform(shingles, lambda s, i: F.xxhash64(s, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda o: o == s))))


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 15) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and the first word of the best window, per document and item found.

    Items and documents of under five words have no shingles and are never found, nor
    are null texts.  Repeated items are found each; repeated ids count as one document.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).withColumn("shingles", shingle_hashes(F.col("words")))
    items = stored(items.where(F.size("shingles") > 0).distinct().withColumn("n", F.size("words")).withColumn("item_print", fingerprint(F.col("words"))).withColumn("item_weighted", weighted(F.col("shingles"))).withColumn("item", F.xxhash64("words")), "items")
    places = items.select("item", "n", F.posexplode("shingles").alias("place", "shingle")).distinct()

    hashed = documents.select("doc_id", word_hashes(F.col("text")).alias("words"))
    shingles = hashed.select("doc_id", F.size("words").alias("doc_words"), F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle"))
    # A window that would leave the document is moved inside.
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("doc_words") - F.col("n")))
    # A window is compared only with the items that share a shingle at its place.
    windows = shingles.join(places, "shingle").groupBy("doc_id", start.alias("start"), "n").agg(F.collect_set("item").alias("items"))
    wanted = stored(windows, "windows").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "items")).alias("windows"))

    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["n"].alias("n"), w["items"].alias("items"), F.slice("words", w["start"] + 1, w["n"]).alias("words")))
    seen = documents.select("doc_id", "text").join(wanted, "doc_id").withColumn("words", word_hashes(F.col("text"))).select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*")
    seen = seen.withColumn("print", fingerprint(F.col("words"))).withColumn("shingles", shingle_hashes(F.col("words")))
    seen = stored(seen.select("doc_id", "start", "n", "items", "print", weighted(F.col("shingles")).alias("weighted")), "prints")

    sides = [seen.withColumn("item", F.explode("items")).drop("items").withColumn("block", F.explode(blocks(F.col("print"), radius))), items.withColumn("block", F.explode(blocks(F.col("item_print"), radius)))]
    near = sides[0].join(sides[1].select("item_id", "item", "n", "block", "item_print", "item_weighted"), ["item", "n", "block"])
    agree = F.array_position(F.zip_with(blocks(F.col("print"), radius), blocks(F.col("item_print"), radius), lambda a, b: a == b), True)
    near = near.where((F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius) & (agree == F.col("block.number") + 1))
    both = F.size(F.array_intersect("weighted", "item_weighted"))
    scored = near.withColumn("similarity", both / (F.size("weighted") + F.size("item_weighted") - both))
    return (
        scored.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.back")).alias("start"))
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **settings: object) -> DataFrame:
    """The documents that contain no benchmark item; rows without an id stay."""
    return documents.join(contaminated(documents, benchmark, **settings).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
