"""Bounded samples of labelled documents, and the small models that are fitted on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int, most_chars: int = 25_000_000) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1) and ``text`` of at most ``per_class`` documents of each class.

    ``learn`` is a condition on ``doc_id`` and picks the rows that may be learned
    from.  The sample takes the smallest hashes of ``doc_id``, so reruns agree and
    the row order does not matter.  Texts come whole; those that would take their class
    beyond ``most_chars`` characters are not in the sample, which bounds the
    sample.  Rows with a null id, label or text are left out, an id with several
    labels counts once with its smallest, and a repeated id brings one text.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & learn)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).unionAll(known.where("label = 1").orderBy(*order).limit(per_class))
    # At most 2 * per_class small rows, so the broadcasts are bounded.
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    sizes = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.max(F.length("text")).alias("chars"))
    left, fitting = {0: most_chars, 1: most_chars}, []
    for r in sizes.orderBy(*order).collect():
        if r.chars <= left[r.label]:
            left[r.label] -= r.chars
            fitting.append((r.doc_id, r.label))
    sample = documents.sparkSession.createDataFrame(fitting, sizes.select("doc_id", "label").schema)
    return texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int, most_chars: int = 25_000_000) -> tuple[list[str], np.ndarray]:
    """Texts and labels of ``labelled_sample`` on the driver, by id."""
    rows = labelled_sample(documents, labels, label, learn, per_class, most_chars).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text for r in rows], np.array([r.label for r in rows], dtype=np.int64)


def fitted_in_task[Model](sample: DataFrame, fit: Callable[[list[str], np.ndarray], Model]) -> Model:
    """The model that ``fit`` makes of the texts and labels of a ``labelled_sample``, by id.

    One task fits it, so only the finished model takes memory on the driver.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)), key=lambda row: row[0])
        model = fit([text for _, _, text in rows], np.array([label for _, label, _ in rows], dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = sample.select("doc_id", "label", "text").repartition(1).mapInArrow(learn, "model binary").collect()
    # An empty table may have no task at all.
    return pickle.loads(found[0].model) if found else fit([], np.zeros(0, dtype=np.int64))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression by Newton's method; a constant rate when one class is absent."""
    x = x.reshape(len(y), x.size // max(len(y), 1)).astype(np.float64)
    if len(y) == 0 or y.min() == y.max():
        rate = (y.sum() + 1.0) / (len(y) + 2.0)
        return np.zeros(x.shape[1]), float(np.log(rate / (1 - rate)))
    mean, scale = x.mean(0), x.std(0) + 1e-12
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        penalty = ridge * np.eye(len(w)) * len(y) / 100
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty + 1e-9 * np.eye(len(w)), z.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / scale
    return weights, float(w[-1] - mean @ weights)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
