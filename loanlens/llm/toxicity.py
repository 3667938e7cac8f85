"""Toxicity scores from a small recurrent network that reads all overlapping windows of a text.

A word enters as how much more often it, and the character sequences inside it, occur
in toxic than in other labelled texts.  A bidirectional GRU reads windows of words,
attention pools its states, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.labelled import fit_logistic, fitted_in_task, fold, labelled_sample, sigmoid
from loanlens.llm.stored import batches_of, stored
from loanlens.llm.words import LOWERED, pieces, span_hashes, split_words

WINDOW, STEP, HIDDEN, INPUTS = 64, 48, 8, 4
FOLDS, HELD_OUT = 5, 0
#: Character sequences have so many bytes; both kinds of hashes have so many places in their table.
SEQUENCE, PLACES = 5, 1 << 18
MARKS = np.zeros(256, dtype=bool)
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


@dataclass
class WordPlaces:
    """Table places of the words of some texts and of the character sequences that begin at every byte."""

    first: np.ndarray
    word: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    inside: np.ndarray


def word_places(texts: pa.Array) -> WordPlaces:
    """Words count without the punctuation around them, and A-Z as a-z."""
    w = split_words(texts)
    start, end = w.start.copy(), w.end.copy()
    for _ in range(4):
        start += (end - start > 1) & MARKS[w.data[start]]
        end -= (end - start > 1) & MARKS[w.data[end - 1]]
    lower = w.data + 32 * ((w.data >= 65) & (w.data <= 90)).astype(np.uint8)
    n = len(lower)
    sequence = np.zeros(n, dtype=np.uint32)
    for k in range(min(SEQUENCE, n)):
        sequence[: n - k] = (sequence[: n - k] ^ lower[k:]) * np.uint32(0x01000193)
    sequence = (sequence ^ (sequence >> np.uint32(15))) & np.uint32(PLACES - 1)
    depth = np.zeros(n + 1, dtype=np.int8)
    last = np.maximum(end - SEQUENCE + 1, start)
    depth[start] += 1
    depth[last] -= 1
    word = span_hashes(w.data, start, end, LOWERED) & np.uint64(PLACES - 1)
    return WordPlaces(w.first, word.astype(np.int64), start, end - start, sequence, np.cumsum(depth[:-1]) > 0)


def leaning(places: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For every place, the log ratio of the shares of toxic and other texts that have it; rare ones stay near 0."""
    counts = np.zeros((2, PLACES))
    for p, y in zip(places, toxic, strict=True):
        counts[y][p] += 1
    texts = np.bincount(toxic, minlength=2)[:, None]
    # As if one more text than there are had every place, dealt to the classes by their sizes.
    share = (counts + texts / texts.sum()) / (texts + 1)
    return np.log(share[1] / share[0]).astype(np.float32)


def inputs(p: WordPlaces, words: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """The network's inputs of every word."""
    x = np.zeros((len(p.word), INPUTS), dtype=np.float32)
    if len(x):
        x[:, 0] = words[p.word]
        values = sequences[p.sequence] * p.inside
        x[:, 1] = np.maximum.reduceat(values, p.start)
        x[:, 2] = np.add.reduceat(values, p.start) / np.maximum(p.length - SEQUENCE + 1, 1)
        x[:, 3] = np.log1p(p.length) - 2
    return x


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of all windows, and the first window of every text; texts without words have one empty window."""
    counts = np.diff(first)
    number = 1 + np.maximum(0, -(-(counts - WINDOW) // STEP))
    offsets = np.r_[0, np.cumsum(number)]
    row = np.repeat(np.arange(len(counts)), number)
    begin = first[row] + STEP * (np.arange(offsets[-1]) - offsets[row])
    return begin, np.minimum(begin + WINDOW, first[row + 1]), offsets


def gathered(x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by place in the window and window, zero beyond its end, and which places are used."""
    at = begin + np.arange(WINDOW)[:, None]
    used = at < end
    padded = x if len(x) else np.zeros((1, INPUTS), np.float32)
    return padded[np.where(used, at, 0)] * used[..., None], used.astype(np.float32)


def squashed(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Both reading directions are the first axis of the recurrent weights."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"into": (2, INPUTS, 3 * HIDDEN), "again": (2, HIDDEN, 3 * HIDDEN), "bias": (2, 1, 3 * HIDDEN), "look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "base": (1,)}
        self.w = {k: (rng.normal(0, 0.4, s) if k not in ("bias", "base") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, used: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows; ``keep`` collects what the backward pass needs."""
        w, n = self.w, x.shape[1]
        h = np.zeros((2, n, HIDDEN), dtype=np.float32)
        states = np.empty((WINDOW, n, 2 * HIDDEN), dtype=np.float32)
        for t in range(WINDOW):
            xt, mask = np.stack([x[t], x[-1 - t]]), np.stack([used[t], used[-1 - t]])[..., None]
            a, b = np.matmul(xt, w["into"]) + w["bias"], np.matmul(h, w["again"])
            gates = squashed(a[..., : 2 * HIDDEN] + b[..., : 2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(a[..., 2 * HIDDEN :] + r * b[..., 2 * HIDDEN :])
            if keep is not None:
                keep.append((xt, mask, h, z, r, new, b[..., 2 * HIDDEN :]))
            h = h + mask * (1 - z) * (new - h)
            states[t, :, :HIDDEN], states[-1 - t, :, HIDDEN:] = h[0], h[1]
        weight = np.exp(np.clip(states @ w["look"], -30, 30)) * used
        weight /= weight.sum(0) + 1e-9
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ w["out"] + w["base"]

    def gradients(self, x: np.ndarray, used: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, keep = self.w, []
        d = ((sigmoid(self.forward(x, used, keep)) - y) / len(y)).astype(np.float32)
        states, weight, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["base"][0] = d @ pooled, d.sum()
        dpooled = d[:, None] * w["out"]
        dscore = weight * (np.einsum("tnh,nh->tn", states, dpooled) - (pooled * dpooled).sum(1))
        g["look"] = np.einsum("tn,tnh->h", dscore, states)
        dstates = weight[..., None] * dpooled + dscore[..., None] * w["look"]
        dh = np.zeros((2, len(y), HIDDEN), dtype=np.float32)
        for t in reversed(range(WINDOW)):
            xt, mask, h, z, r, new, bn = keep[t]
            dh = dh + np.stack([dstates[t, :, :HIDDEN], dstates[-1 - t, :, HIDDEN:]])
            dnew = dh * mask * (1 - z) * (1 - new * new)
            dz = dh * mask * (h - new) * z * (1 - z)
            dr = dnew * bn * r * (1 - r)
            da = np.concatenate([dz, dr, dnew], axis=2)
            db = np.concatenate([dz, dr, dnew * r], axis=2)
            g["into"] += np.matmul(xt.transpose(0, 2, 1), da)
            g["bias"] += da.sum(1, keepdims=True)
            g["again"] += np.matmul(h.transpose(0, 2, 1), db)
            dh = dh * (1 - mask * (1 - z)) + np.matmul(db, w["again"].transpose(0, 2, 1))
        return g

    def train(self, x: np.ndarray, used: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 4) -> None:
        """Adam over random batches, half of them toxic windows."""
        rng, mean, square = np.random.default_rng(seed), {}, {}
        sides = [np.flatnonzero(y == k) for k in (0, 1)]
        for step in range(1, steps + 1):
            part = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            for k, g in self.gradients(x[:, part], used[:, part], y[part]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                self.w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)

    def worst(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The highest logit among the windows of every text."""
        begin, end, offsets = windows(first)
        logits = np.empty(len(begin), dtype=np.float32)
        for i in range(0, len(begin), 1024):
            logits[i : i + 1024] = self.forward(*gathered(x, begin[i : i + 1024], end[i : i + 1024]))
        return np.maximum.reduceat(logits, offsets[:-1]) if len(first) > 1 else logits


@dataclass
class ToxicityModel:
    words: np.ndarray
    sequences: np.ndarray
    network: Network = field(default_factory=Network)
    weight: float = 0.0
    intercept: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        p = word_places(texts)
        return sigmoid(self.weight * self.network.worst(inputs(p, self.words, self.sequences), p.first).astype(np.float64) + self.intercept)


def fit_toxicity(texts: list[str], toxic: np.ndarray, parts: int = 4, share: float = 0.1) -> ToxicityModel:
    """The tables see all texts; the network only inputs from tables that did not see the text at hand.

    It learns the most suspicious window of every text, and some others of texts that
    are not toxic.  With one class only, or few texts, the score is the smoothed share of
    toxic texts.
    """
    zero = np.zeros(PLACES, dtype=np.float32)
    if len(toxic) < 2 * parts or toxic.min() == toxic.max():
        return ToxicityModel(zero, zero, intercept=float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))))
    # The places take many times the memory of the texts, so only those of one text are held at once.
    places = lambda: (word_places(pa.array([t])) for t in texts)
    seen = [(np.unique(p.word), np.unique(p.sequence[p.inside])) for p in places()]
    part = np.random.default_rng(9).integers(0, parts, len(texts))
    tables = lambda rows: [leaning([seen[i][k] for i in rows], toxic[rows]) for k in (0, 1)]
    others = [tables(np.flatnonzero(part != k)) for k in range(parts)]
    features, firsts = zip(*((inputs(p, *others[k]), p.first) for p, k in zip(places(), part, strict=True)), strict=True)
    model = ToxicityModel(*tables(np.arange(len(texts))))
    seen.clear()

    rng, chosen, labels = np.random.default_rng(8), [], []
    for x, first, y in zip(features, firsts, toxic, strict=True):
        begin, end, _ = windows(first)
        height = np.array([x[a:b, :2].sum(1).max(initial=-9) for a, b in zip(begin, end, strict=True)])
        picks = {int(height.argmax())} | (set() if y else set(rng.integers(0, len(begin), 2).tolist()))
        chosen += [gathered(x, begin[[i]], end[[i]]) for i in sorted(picks)]
        labels += [y] * len(picks)
    model.network.train(*(np.concatenate(c, axis=1) for c in zip(*chosen, strict=True)), np.array(labels))
    worst = np.array([model.network.worst(x, first)[0] for x, first in zip(features, firsts, strict=True)])
    weights, model.intercept = fit_logistic(worst, toxic)
    model.weight = float(weights[0])
    odds = toxic.mean() / (1 - toxic.mean())
    model.intercept += min(0.0, float(np.log(share / (1 - share) / odds)))
    return model


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(part.column(1)))], ["doc_id", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double")


def toxicity_model(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Learns from at most ``per_class`` labelled texts of each class outside the held-out fold (crc32 of the id modulo 5 is 0)."""
    return fitted_in_task(labelled_sample(documents, labels, "toxic", fold(F.col("doc_id"), FOLDS) != HELD_OUT, per_class), fit_toxicity)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``; rows without an id stay."""
    model = toxicity_model(documents, labels)
    with batches_of(documents.sparkSession):
        scores = stored(toxicity_scores(documents, model), "toxicity")
    return documents.join(scores.where(F.col("score") >= threshold).select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Scores all documents for toxicity."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = toxicity_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(documents, model).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
