"""Quality scores from how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled text and one from bad.  A
text is compressed in short blocks with each; the difference of the compressed
sizes, divided by the text's size, becomes a probability through a logistic
calibration on labelled texts that no dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.labelled import fit_logistic, fold, labelled_texts, sigmoid

#: Short enough for the dictionary, and not the text itself, to decide a block's size.
BLOCK = 1500
LEVEL = 3
FOLDS, HELD_OUT = 4, 2


def dictionary(texts: list[bytes], size: int = 110_000, per_text: int = 4) -> bytes:
    """A dictionary of the passages that the texts share; their plain content where there is too little to train on.

    A text of more than ``per_text`` blocks gives that many, spread from its first to its
    last, so that long texts do not outweigh the others.
    """
    blocks = []
    for t in texts:
        count = -(-len(t) // BLOCK)
        used = range(count) if count <= per_text else [k * (count - 1) // (per_text - 1) for k in range(per_text)]
        blocks += [t[i * BLOCK : (i + 1) * BLOCK] for i in used]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[-size:]


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weight: float = 0.0
    intercept: float = 0.0
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": []}

    def difference(self, text: bytes) -> float:
        """Compressed size with the bad dictionary less that with the good one, per byte of text."""
        if not self._compressors:
            for content in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(content)
                words.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False))
        good, bad = self._compressors
        view, total = memoryview(text), 0
        for i in range(0, len(text), BLOCK):
            block = view[i : i + BLOCK]
            total += len(bad.compress(block)) - len(good.compress(block))
        return total / max(len(text), 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.weight * np.array([self.difference(t) for t in texts], dtype=np.float64) + self.intercept)


def fit_compression(texts: list[str], good: np.ndarray) -> CompressionModel:
    """Dictionaries from two thirds of the texts, calibration on the rest.

    With one class only, or none, the score is the smoothed share of good texts.
    """
    raw = [t.encode() for t in texts]
    calibrate = np.arange(len(raw)) % 3 == 0
    sides = [dictionary([t for t, g, c in zip(raw, good, calibrate, strict=True) if g == side and not c]) for side in (1, 0)]
    model = CompressionModel(*sides)
    if not all(sides):
        model.intercept = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
        return model
    x = np.array([model.difference(t) for t, c in zip(raw, calibrate, strict=True) if c])
    weights, model.intercept = fit_logistic(x, good[calibrate])
    model.weight = float(weights[0])
    return model


def compression_scores(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = part.column(1).cast(pa.large_binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score([t or b"" for t in texts]))], ["doc_id", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double")


def quality_scores(spark: SparkSession, tables_dir: str, per_class: int = 3000, threshold: float = 0.7) -> DataFrame:
    """Scores all documents for quality.

    Labels of the held-out fold (crc32 of the id modulo 4 is 2) are never learned
    from; of the others, at most ``per_class`` texts of each class.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    texts, good = labelled_texts(documents, labels, "quality", fold(F.col("doc_id"), FOLDS) != HELD_OUT, per_class)
    return compression_scores(documents, fit_compression(texts, good)).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
