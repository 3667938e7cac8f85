"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All functions work on the UTF-8 bytes of
many rows at once, so no Python code runs per word.

Hashes are polynomials modulo 2**64 over random byte weights, taken from
prefix sums: the sum of ``weight[byte] * BASE**position`` between two positions,
divided by ``BASE**start``, does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Text bytes handled at once; a longer row is still handled whole.
STEP_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
EXACT = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same weights for A-Z as for a-z.
LOWERED = EXACT.copy()
LOWERED[65:91] = EXACT[97:123]


@dataclass
class Words:
    """Words of several rows: ``data[start[i]:end[i]]`` is word i; row r has words ``first[r]:first[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, nulls as empty texts, and the offsets of its rows."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_UP, _DOWN = powers(BASE, STEP_BYTES), powers(INVERSE, STEP_BYTES)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, weights: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hashes of ``data[start[i]:end[i]]``; the spans are in order and do not overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + STEP_BYTES, side="right")))
        part = data[low : end[j - 1]]
        up, down = (_UP, _DOWN) if len(part) < STEP_BYTES else (powers(BASE, len(part) + 1), powers(INVERSE, len(part) + 1))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(weights[part] * up[: len(part)], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = mixed((sums[b] - sums[a]) * down[a])
        i = j
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factors = powers(BASE, size)
    if size <= 8:
        out = hashes[:n] * factors[0]
        for k in range(1, size):
            out = out + hashes[k : k + n] * factors[k]
        return mixed(out)
    up, down = (_UP, _DOWN) if len(hashes) < STEP_BYTES else (powers(BASE, len(hashes)), powers(INVERSE, len(hashes)))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * down[:n])


def in_one_row(words: Words, size: int) -> np.ndarray:
    """Of every window of ``size`` consecutive words, whether one row holds it all."""
    row = words.row
    return row[size - 1 :] == row[: len(row) - size + 1] if len(row) >= size else np.zeros(0, dtype=bool)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that a piece has about ``STEP_BYTES`` of text, or one long row."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        i = 0
        while i < batch.num_rows:
            done = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, done + STEP_BYTES, side="right")))
            yield batch.slice(i, j - i)
            i = j
