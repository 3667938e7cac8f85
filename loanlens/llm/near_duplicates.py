"""Near-duplicate documents by an inverted join over bands of MinHash signatures.

Two documents whose shingle sets have the wanted similarity agree in most coordinates of
their signatures.  The coordinates are dealt into bands, so many and so short that such a
pair agrees in a whole band almost for certain, and so long that unlike texts seldom do.
Every document is posted under the bands that another one shares.  Pairs from the postings
count their agreements over the whole signature, and those with enough are confirmed on
their full shingle sets.

Groups of copies are never expanded into pairs.  Equal sets are one node.  First, each
document meets two documents per posting, and the best one is confirmed.  One of the
two is the most typical, whose bands most others share: nearly all of a
large group are similar to it.  A document that is still apart from a large group then
meets some of its members, drawn by chance.  Only pairs that all these links leave apart
are compared after that.

Postings hold ids only.  Signatures and sketches join the pairs and the few postings
that need them, so the data moved grows with the documents.

Such pairs are many where documents come close to the wanted similarity without
reaching it.  A sketch of each set keeps one parity bit for each of 512 classes of
shingles.  Two sketches differ in no more bits than their sets differ in shingles, so
most of these pairs are ruled out, for certain, before their full sets are fetched.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.stored import batches_of, discard, stored
from loanlens.llm.words import LOWERED, in_one_row, mixed, pieces, span_hashes, split_words, window_hashes

#: Most coordinates of a signature.
COORDINATES = 128
#: Parity bits of a sketch, as a power of two.
SKETCH_POWER = 9
#: Columns that hold the sketch, eight bytes each.
PARITIES = [f"parities{k}" for k in range((1 << SKETCH_POWER) // 64)]
#: Classes of ids in the filter of texts, as a power of two.
SIEVE_POWER = 25
#: How many of a posting's largest component a document meets, on average, before it meets all.
DRAWN = 16
#: Share of pairs with just the wanted similarity that the bands may miss, and so may the count of agreements.
LOST = 1e-4
#: Most comparisons of one task within a posting.
COMPARISONS = 50_000_000
FACTORS = np.random.default_rng(5).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one text after the other, and the offsets of the texts.

    A text with fewer words is one shingle, without words it has none.
    """
    w = split_words(texts)
    hashes = span_hashes(w.data, w.start, w.end, LOWERED)
    whole = np.flatnonzero(in_one_row(w, words))
    row, shingles = w.row[whole], window_hashes(hashes, words)[whole]
    short = np.flatnonzero((w.counts > 0) & (w.counts < words))
    if len(short):
        sums = np.array([mixed(np.cumsum(mixed(hashes[w.first[r] : w.first[r + 1]] + np.uint64(w.counts[r])) * np.arange(1, 2 * w.counts[r], 2, dtype=np.uint64)))[-1] for r in short], dtype=np.uint64)
        row, shingles = np.r_[row, short], np.r_[shingles, sums]
    order = np.lexsort((shingles, row)) if len(short) or len(row) < 2 else np.argsort(mixed(shingles ^ mixed(row.astype(np.uint64))), kind="stable")
    r, s = row[order], shingles[order]
    first = np.ones(len(s), dtype=bool)
    first[1:] = (s[1:] != s[:-1]) | (r[1:] != r[:-1])
    keep = np.sort(order[first])
    if len(short):
        keep = keep[np.argsort(row[keep], kind="stable")]
    return shingles[keep], np.searchsorted(row[keep], np.arange(len(texts) + 1))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)][offsets])


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """A hash of every band of every signature, given as documents x coordinates of a band x bands."""
    keys = np.tile(mixed(np.arange(1, lowest.shape[2] + 1, dtype=np.uint64)), (len(lowest), 1))
    for place in range(lowest.shape[1]):
        keys = mixed(keys + lowest[:, place])
    return keys


def signatures(documents: DataFrame, words: int, bands: int) -> DataFrame:
    """Size and identity of every document's shingle set, the bands of its signature, the signature cut to a byte a coordinate, and its sketch."""
    bits = 1 << SKETCH_POWER
    width = COORDINATES // bands

    def long_lists(rows: np.ndarray) -> pa.ListArray:
        """Bytes of every row as a list of longs."""
        longs = np.ascontiguousarray(rows).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(0, longs.size + 1, longs.shape[1], dtype=np.int32), longs.ravel())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            shingles, offsets = shingle_sets(part.column(1), words)
            full = np.flatnonzero(np.diff(offsets))
            lowest = np.zeros((part.num_rows, width * bands), dtype=np.uint64)
            if len(full):
                for k, factor in enumerate(FACTORS[: width * bands]):
                    lowest[full, k] = np.minimum.reduceat(shingles * factor, offsets[full]) >> np.uint64(32)
            lowest = lowest.reshape(-1, width, bands)
            # Each place of the bands fills whole longs.
            brief = long_lists(np.pad(mixed(lowest).astype(np.uint8), ((0, 0), (0, 0), (0, -bands % 8))).reshape(part.num_rows, width * -(-bands // 8) * 8))
            places = np.repeat(np.arange(part.num_rows), np.diff(offsets)) * bits + (mixed(shingles) >> np.uint64(64 - SKETCH_POWER)).astype(np.int64)
            sketch = long_lists(np.packbits(np.bincount(places, minlength=part.num_rows * bits).reshape(-1, bits) & 1, axis=1))
            identity = [pa.array(sums(mixed(shingles ^ np.uint64(salt)), offsets).view(np.int64)) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets).astype(np.int64)), *identity, long_lists(band_keys(lowest)), brief, sketch],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "brief", "sketch"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, brief array<bigint>, sketch array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def similar_texts(pairs: DataFrame, words: int, per_cent: int) -> DataFrame:
    """``a`` and ``b`` of the rows whose ``text`` and ``o_text`` have full shingle sets that are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            sets = [(*shingle_sets(part.column(c), words),) for c in (2, 3)]
            tagged = np.concatenate([mixed(s ^ mixed(np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(o)))) for s, o in sets])
            row = np.concatenate([np.repeat(np.arange(part.num_rows), np.diff(o)) for _, o in sets])
            order = np.argsort(tagged)
            twice = tagged[order][1:] == tagged[order][:-1]
            common = np.bincount(row[order][1:][twice], minlength=part.num_rows)
            union = np.diff(sets[0][1]) + np.diff(sets[1][1]) - common
            yield part.select(["a", "b"]).filter(pa.array(common * 100 >= per_cent * union))

    return pairs.select("a", "b", "text", "o_text").mapInArrow(confirm, "a bigint, b bigint")


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``ids``, which takes no shuffle of ``rows``.

    One bit for each of ``2**SIEVE_POWER`` classes of ids says whether the class has an id, so the
    broadcast table has a fixed greatest size.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - SIEVE_POWER)
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    placed = lambda df: df.withColumn("_place", place).withColumn("_slot", F.shiftright("_place", 6))
    slots = placed(ids).groupBy("_slot").agg(F.bit_or(bit).alias("_bits"))
    return placed(rows).join(F.broadcast(slots), "_slot").where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def brief_columns(bands: int) -> list[list[str]]:
    """For every place within the bands, the columns that hold a byte of its coordinate in each band."""
    return [[f"bytes{place}_{k}" for k in range(-(-bands // 8))] for place in range(COORDINATES // bands)]


def band_bit(band: int | Column) -> int | Column:
    """The bit that stands for a band in the masks below."""
    return (band % 8) * 8 + (F.floor(band / 8) if isinstance(band, Column) else band // 8)


def agreements(bands: int) -> list[Column]:
    """For every place within the bands, the mask of the bands whose bytes there are equal in a row and in the one that it meets."""
    real = sum(1 << band_bit(band) for band in range(bands))
    masks = []
    for columns in brief_columns(bands):
        equal = F.lit(0).cast("long")
        for k, c in enumerate(columns):
            x = F.col(c).bitwiseXOR(F.col(f"o_{c}"))
            # Folds the bits of every byte into its lowest.
            for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
                x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(mask))
            equal = equal.bitwiseOR(F.shiftleft(x.bitwiseXOR(F.lit(0x0101010101010101)), k))
        masks.append(equal.bitwiseAND(F.lit(real - (1 << 64) if real >> 63 else real)))
    return masks


def least_difference() -> Column:
    """In how many bits the two sketches differ: their sets differ in as many shingles at least."""
    counts = [F.bit_count(F.col(c).bitwiseXOR(F.col(f"o_{c}"))) for c in PARITIES]
    return sum(counts[1:], counts[0])


def least_agreements(similarity: float, coordinates: int) -> int:
    """The most agreements that all but the share ``LOST`` of pairs with this similarity reach."""
    below, t = 0.0, 0
    while below <= LOST and t <= coordinates:
        below += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        t += 1
    return t - 1


def bands_for(similarity: float) -> int:
    """The fewest bands, each as long as possible, of which all but the share ``LOST`` of pairs with this similarity share one."""
    return next((n for n in range(1, 64) if (1 - similarity ** (COORDINATES // n)) ** n <= LOST), 64)


def postings(nodes: DataFrame) -> DataFrame:
    """(key, band, id, typical) of every document under each band that another document shares.

    ``typical`` is how often the document's bands occur in all.
    """
    elements = nodes.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "key"))
    times = stored(elements.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"), "frequencies")
    shared = elements.join(times, "key").groupBy("id").agg(F.collect_list(F.struct("key", "band")).alias("keys"), F.sum("times").alias("typical"))
    table = stored(shared.select("id", "typical", F.inline("keys")), "postings")
    discard(times)
    return table


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of distinct ``words``-word shingles, A-Z taken
    as a-z, have at least this Jaccard similarity.  ``component_id`` is the smallest id
    reachable over links; that document is the kept one.  Null texts and texts without
    words are linked with nothing.  Rows that repeat an id are copies of one document.
    """
    per_cent = round(100 * similarity)
    bands = bands_for(similarity)
    places = brief_columns(bands)
    coordinates = bands * len(places)
    with batches_of(documents.sparkSession):
        signed = stored(signatures(documents, words, bands), "signatures")
    identity = ["n_shingles", "set_a", "set_b"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("id")), "classes")
    # Smaller sets are similar enough only when equal.
    least_size = math.ceil(per_cent / (100 - per_cent)) if per_cent < 100 else 2**62
    nodes = stored(signed.join(classes.where(F.col("n_shingles") >= least_size).select(F.col("id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]), "nodes")
    posted = postings(nodes)
    longs = [F.get(array, F.lit(k)).alias(c) for array, names in (("brief", sum(places, [])), ("sketch", PARITIES)) for k, c in enumerate(names)]
    carried = nodes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), *longs)
    others = lambda rows: rows.select(*[F.col(c).alias(f"o_{c}") for c in rows.columns])

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` whose full sets are similar enough; only texts of documents in a pair are read again."""
        pairs = stored(pairs, "pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        texts = with_ids(documents.select("doc_id", "text"), ids).dropDuplicates(["doc_id"])
        led = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("o_text")), "b")
        with batches_of(documents.sparkSession):
            found = stored(similar_texts(led.join(texts.withColumnRenamed("doc_id", "a"), "a"), words, per_cent), "links")
        discard(pairs)
        return found

    n, o_n = F.col("n"), F.col("o_n")
    masks = agreements(bands)
    agreed = sum((F.bit_count(mask) for mask in masks[1:]), F.bit_count(masks[0]))
    possible = (
        (n * 100 >= o_n * per_cent)
        & (o_n * 100 >= n * per_cent)
        & (least_difference() * (100 + per_cent) <= (n + o_n) * (100 - per_cent))
        & (agreed >= least_agreements(similarity, coordinates))
    )

    # Sketches tell small differences well and hardly any large ones; there the agreements decide.
    likeness = agreed / coordinates - 4 * least_difference() / (n + o_n)

    def best_of(met: DataFrame) -> DataFrame:
        """Every ``id`` in ``a`` and the most similar ``o_id`` that it meets in ``b``, by sketch, if any is possible."""
        scored = met.join(carried, "id").join(others(carried), "o_id").where(possible)
        best = scored.groupBy("id").agg(F.max(F.struct(likeness, "o_id")).alias("best"))
        return best.select(F.col("id").alias("a"), F.col("best.o_id").alias("b"))

    # Every document with the best of the documents that lead its postings: the most typical one, and any other.
    leaders = posted.groupBy("key").agg(
        F.array(F.min_by("id", F.struct(-F.col("typical"), F.xxhash64("id"))), F.min_by("id", F.xxhash64("id"))).alias("leaders")
    )
    led = posted.join(leaders, "key").select("id", F.explode("leaders").alias("o_id")).where("id != o_id").distinct()
    near = links(best_of(led))
    labels = connected_components(near)

    # Members of a posting's largest component are compared with those of others only.
    once = (F.col("component") != F.col("o_component")) & ((F.col("o_component") == F.col("main")) | (F.col("component") < F.col("o_component")))

    def divided(labels: DataFrame) -> DataFrame:
        """The rows of postings that hold several components, with the largest one."""
        grouped = stored(posted.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")), "grouped")
        sizes = grouped.groupBy("key", "component").agg(F.count("*").alias("members"))
        most = sizes.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.sum("members").alias("all"), F.max("members").alias("most"))
        rows = stored(grouped.join(most.where("most < all"), "key").drop("typical"), "left")
        discard(grouped)
        return rows

    # In a large group, a document similar to few of its leaders is similar to many others: some, drawn by chance, are enough to find one.
    left = divided(labels)
    crowded = left.where(F.col("most") > DRAWN)
    drawn = crowded.where((F.col("component") == F.col("main")) & (F.pmod(F.xxhash64("id", "key"), "most") < DRAWN))
    met = crowded.where("component != main").select("id", "key").join(drawn.select("key", F.col("id").alias("o_id")), "key").select("id", "o_id").distinct()
    second = links(best_of(met))
    discard(left, labels)
    near = near.unionAll(second)
    labels = connected_components(near)

    left = divided(labels)
    tasks = F.ceil(F.col("all") * (F.col("all") - F.col("most")) / COMPARISONS).cast("int")
    rows = stored(left.withColumn("tasks", tasks).join(carried, "id"), "compared")
    discard(left, labels)
    few = rows.where("component != main").withColumn("task", F.pmod(F.xxhash64("id"), "tasks").cast("int"))
    met = rows.select(F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("o_task"), "*").select("o_task", *[F.col(c).alias(f"o_{c}") for c in ("key", "component", *carried.columns)])
    # A pair counts where it first agrees.  Equal bytes of unequal values may come before, so the second place counts too.
    earlier = F.call_function("shiftleft", F.lit(1).cast("long"), band_bit(F.col("band")).cast("int")) - 1
    first = F.bit_count(functools.reduce(Column.bitwiseAND, masks, earlier)) <= 1
    apart = few.join(met, (F.col("key") == F.col("o_key")) & (F.col("task") == F.col("o_task")) & once & possible & first)
    far = links(apart.select(F.col("id").alias("a"), F.col("o_id").alias("b")).distinct())
    labels = connected_components(near.unionAll(far))

    members = stored(classes.join(labels, "id", "left").select(*identity, F.coalesce("component", "id").alias("component_id")), "members")
    return (
        signed.select("doc_id", *identity)
        .join(members, identity, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(documents: DataFrame, **settings: object) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id; rows without an id stay."""
    dropped = near_duplicates(documents.where("doc_id is not null"), **settings).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under sets of two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2)
