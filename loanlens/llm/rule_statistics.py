"""Statistics behind quality rules, and an isolation forest over them.

A document is rejected when a plain rule fails (fewer than 50 words, or more than
half of its words inside repeated three-word passages) or when its statistics are
isolated by far fewer random splits than those of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.stored import stored
from loanlens.llm.words import SPACE, in_one_row, mixed, pieces, span_hashes, split_words, window_hashes

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The counts that only the forest sees.
MORE_COUNTS = ["n_capitals", "n_lines"]


def repeated(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each hash occurs within its row."""
    keys = mixed(hashes + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    ordered = keys[order]
    edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True]) if len(keys) else np.zeros(1, dtype=np.int64)
    sizes = np.diff(edges)
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.repeat(sizes, sizes)
    return out


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between consecutive offsets."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` and ``MORE_COUNTS`` for every text."""
    w = split_words(texts)
    n, row = len(w.offsets) - 1, w.row
    # Characters are the bytes that do not continue another one.
    word_chars = per_row(((w.data & 0xC0) != 0x80) & ~SPACE[w.data], w.offsets)

    breaks = np.union1d(np.flatnonzero(w.data == 10) + 1, w.offsets)
    begin, end = breaks[:-1], breaks[1:].copy()
    if len(end):
        end -= w.data[end - 1] == 10
    with_word = np.searchsorted(w.start, breaks[1:]) > np.searchsorted(w.start, begin)
    begin, end = begin[with_word], end[with_word]
    line_row = np.searchsorted(w.offsets, begin, side="right") - 1
    times = repeated(line_row, span_hashes(w.data, begin, end))
    # A line that occurs t times is equal to an earlier one t - 1 times.
    again = np.bincount(line_row, 1 - 1 / np.maximum(times, 1), minlength=n)

    hashes = span_hashes(w.data, w.start, w.end)
    inside = np.flatnonzero(in_one_row(w, 3))
    twice = inside[repeated(row[inside], window_hashes(hashes, 3)[inside]) > 1]
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[twice + k] = True

    return {
        "n_words": w.counts.astype(np.int64),
        "word_chars": word_chars,
        "n_symbols": per_row(SYMBOLS[w.data], w.offsets),
        "n_dup_lines": np.rint(again).astype(np.int64),
        "n_repeat_words": np.bincount(row, covered, minlength=n).astype(np.int64),
        "n_capitals": per_row((w.data >= 65) & (w.data <= 90), w.offsets),
        "n_lines": np.bincount(line_row, minlength=n).astype(np.int64),
    }


def rule_failed(s: dict[str, np.ndarray]) -> np.ndarray:
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """Mean word length and shares that do not depend on the text's length; roots spread the small shares out."""
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    shares = [s["n_symbols"] / chars, s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / words, s["n_capitals"] / chars]
    return np.stack([np.log(1 + s["word_chars"] / words), *np.sqrt(shares)], axis=1)


def mean_depth(n: np.ndarray) -> np.ndarray:
    """Mean path length of a failed search in a random binary tree of n rows."""
    n = np.asarray(n, dtype=np.float64)
    m = np.maximum(n, 2)
    return np.where(n < 2, 0.0, np.where(n == 2, 1.0, 2 * (np.log(m - 1) + np.euler_gamma) - 2 * (m - 1) / m))


@dataclass
class IsolationForest:
    """Trees as complete binary trees; a branch that ends early repeats its path length down to the last level."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    rows: int

    @classmethod
    def fit(cls, x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200, rows: int = 256, levels: int = 10, seed: int = 7) -> IsolationForest:
        """Random cuts of the box from ``low`` to ``high``, which may reach beyond the rows.

        A cut through an empty part of the box ends that branch at once, so rows unlike
        all of ``x`` get short paths even where ``x`` itself has no outliers.
        """
        rng = np.random.default_rng(seed)
        rows = min(rows, len(x))
        feature = np.zeros((trees, 2**levels - 1), dtype=np.int64)
        split = np.full((trees, 2**levels - 1), np.inf)
        length = np.zeros((trees, 2**levels))

        def grow(t: int, node: int, depth: int, part: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            wide = np.flatnonzero(high > low)
            if depth == levels or len(part) < 2 or not len(wide):
                first = ((node + 1) << (levels - depth)) - 2**levels
                length[t, first : first + (1 << (levels - depth))] = depth + mean_depth(len(part))
                return
            f = rng.choice(wide)
            cut = rng.uniform(low[f], high[f])
            feature[t, node], split[t, node] = f, cut
            below, above = high.copy(), low.copy()
            below[f] = above[f] = cut
            grow(t, 2 * node + 1, depth + 1, part[part[:, f] <= cut], low, below)
            grow(t, 2 * node + 2, depth + 1, part[part[:, f] > cut], above, high)

        for t in range(trees):
            grow(t, 0, 0, x[rng.choice(len(x), rows, replace=False)], low, high)
        return cls(feature, split, length, rows)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, to four decimals, so that any number of rows has few scores; higher is more isolated."""
        total, at = np.zeros(len(x)), np.arange(len(x))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(len(length)))):
                node = 2 * node + 1 + (x[at, feature[node]] > split[node])
            total += length[node - len(split)]
        return np.round(2 ** (-total / len(self.feature) / max(float(mean_depth(self.rows)), 1.0)), 4)


@dataclass
class RuleModel:
    forest: IsolationForest | None
    threshold: float

    def anomaly(self, s: dict[str, np.ndarray]) -> np.ndarray:
        return self.forest.score(features(s)) if self.forest else np.zeros(len(s["n_words"]))


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, lost: float) -> float:
    """The threshold with the fewest errors that rejects at most the share ``lost`` of the good texts.

    ``good`` and ``bad`` are the numbers of texts with each of the ascending ``scores``.
    """
    wrong_good, wrong_bad = good.sum() - np.cumsum(good), np.cumsum(bad)
    errors = np.where(wrong_good <= lost * good.sum(), wrong_good + wrong_bad, np.inf)
    # Halfway to the next score seen, so that the cut does not sit on a text.
    i = np.flatnonzero(errors == errors.min())[-1]
    return float((scores[i] + scores[min(i + 1, len(scores) - 1)]) / 2)


def fit_rules(texts: list[str], good: np.ndarray, lost: float = 0.005) -> RuleModel:
    """What ``learned_rules`` finds, for a few texts in memory."""
    s = statistics(pa.array(texts, pa.string()))
    keep = ~rule_failed(s)
    x, y = features(s)[keep], good[keep] == 1
    if not y.any():
        return RuleModel(None, 1.0)
    forest = IsolationForest.fit(x[y], x.min(0), x.max(0))
    scores, place = np.unique(np.r_[forest.score(x), 1.0], return_inverse=True)
    good_at, bad_at = (np.bincount(place[:-1][part], minlength=len(scores)) for part in (y, ~y))
    return RuleModel(forest, best_threshold(scores, good_at, bad_at, lost))


def counted_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and all counts of every row; a null text counts as empty."""
    names = [*COUNTS, *MORE_COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            s = statistics(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(s[c]) for c in names)], ["doc_id", *names])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, {', '.join(f'{c} bigint' for c in names)}")


def _counts(part: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {c: part.column(c).to_numpy(zero_copy_only=False) for c in [*COUNTS, *MORE_COUNTS]}


def learned_rules(counted: DataFrame, labels: DataFrame, lost: float = 0.005, trees: int = 200, rows: int = 256) -> RuleModel:
    """A forest over good texts, and the threshold above which texts are more likely bad.

    ``counted`` comes from ``counted_texts``, and ``labels`` marks good texts by 1 in
    ``quality``.  An isolation forest grows each tree on a few rows; they are drawn from
    all good texts.  The box that the trees cut, and the threshold, come from all
    labelled texts that pass the plain rules.  Without good texts nothing is anomalous.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("good in (0, 1)").groupBy("doc_id").agg(F.min("good").alias("good"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            s = _counts(part)
            keep = ~rule_failed(s)
            x = [pa.array(column) for column in features(s)[keep].T]
            yield pa.RecordBatch.from_arrays([*(part.column(c).filter(pa.array(keep)) for c in ("doc_id", "good")), *x], ["doc_id", "good", *inputs])

    inputs = [f"x{k}" for k in range(5)]
    key = counted.schema["doc_id"].dataType.simpleString()
    described = counted.join(known, "doc_id").mapInArrow(describe, f"doc_id {key}, good int, {', '.join(f'{c} double' for c in inputs)}")
    texts = stored(described, "labelled-statistics")
    seen = texts.agg(F.count_if(F.col("good") == 1).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in inputs]).first()
    if not seen["n"]:
        return RuleModel(None, 1.0)
    # About as many rows as all trees take together.
    drawn = texts.where("good = 1").where(F.pmod(F.xxhash64("doc_id"), F.lit(seen["n"])) < trees * rows).select(*inputs)
    x = np.array(sorted(map(tuple, drawn.collect())))
    forest = IsolationForest.fit(x, *(np.array([seen[f"{side}_{c}"] for c in inputs]) for side in ("min", "max")), trees, rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = np.stack([part.column(c).to_numpy() for c in inputs], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(forest.score(x)), part.column("good")], ["score", "good"])

    found = texts.mapInArrow(score, "score double, good int").groupBy("score").agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad"))
    # At most one row for each score of four decimals; a threshold of 1 rejects nothing.
    scores, good, bad = np.array(sorted([*map(tuple, found.collect()), (1.0, 0, 0)])).T
    return RuleModel(forest, best_threshold(scores, good, bad, lost))


def rule_statistics(counted: DataFrame, model: RuleModel) -> DataFrame:
    """Counts, verdict of the plain rules, anomaly score and final verdict of every row of ``counted_texts``.

    A text without words is rejected by the plain rules.  Repeated rows are judged alike.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            s = _counts(part)
            failed, score = rule_failed(s), model.anomaly(s)
            kept = ~failed & (score <= model.threshold)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(part.column(c) for c in COUNTS), pa.array(failed), pa.array(kept), pa.array(score)],
                ["doc_id", *COUNTS, "base_failed", "kept", "anomaly"],
            )

    key = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(judge, f"doc_id {key}, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, kept boolean, anomaly double")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges all documents by plain rules and by what all labelled texts teach."""
    counted = stored(counted_texts(spark.read.parquet(f"{tables_dir}/documents.parquet")), "text-statistics")
    return rule_statistics(counted, learned_rules(counted, spark.read.parquet(f"{tables_dir}/labels.parquet")))
