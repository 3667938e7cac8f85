"""A random forest for two classes that grows all its trees level by level.

Every pass reads the binned rows once.  A task counts, for one tree after the other, how
often each class falls into each bin of the inputs that a node may split on.  The counts
of all tasks are added up per tree, and the best split of every node starts the next
level.  Only the splits come to the driver.

How often a row counts for a tree, and which inputs a node may use, depends on the seed,
the row's key and the node alone.  So the forest does not depend on how the rows are
partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import mixed

#: Rows handled at once.
STEP_ROWS = 1 << 16
#: Nodes whose counts travel together.
NODES = 64
#: How often a row is drawn into the sample of a tree, by 16 random bits: as with replacement, once on average.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def split_points(rows: DataFrame, n_inputs: int, bins: int) -> list[np.ndarray]:
    """For every input the values that separate its bins: midpoints if it has few distinct values, else quantiles."""
    inputs = [F.col("features")[i] for i in range(n_inputs)]
    shares = [k / bins for k in range(1, bins)]
    found = rows.agg(*[F.approx_count_distinct(x) for x in inputs], *[F.percentile_approx(x, shares) for x in inputs]).first()
    points = [np.unique(np.array(q or [], dtype=np.float64)) for q in found[n_inputs:]]
    # The number of distinct values is approximate.
    few = [i for i in range(n_inputs) if found[i] <= 2 * bins]
    for i, values in zip(few, rows.agg(F.lit(0), *[F.collect_set(inputs[i]) for i in few]).first()[1:], strict=True):
        if len(values) <= bins:
            distinct = np.unique(np.array(values, dtype=np.float64))
            points[i] = (distinct[1:] + distinct[:-1]) / 2
    return points


def binned(values: np.ndarray, points: list[np.ndarray]) -> np.ndarray:
    """The bin of every input, row by row."""
    return np.stack([np.searchsorted(p, values[:, i]) for i, p in enumerate(points)], axis=1).astype(np.uint8)


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def reached(bins: np.ndarray, rows: np.ndarray, split_on: np.ndarray, split_at: np.ndarray, levels: int) -> np.ndarray:
    """The node of a tree that each of the ``rows`` is in after so many levels.

    Node n has the children 2n + 1 and 2n + 2.  A leaf passes its rows on to its left child.
    """
    flat, start = bins.ravel(), rows * bins.shape[1]
    node = np.zeros(len(rows), dtype=np.int64)
    for _ in range(levels):
        node = 2 * node + 1 + (flat[start + split_on[node]] > split_at[node])
    return node


def places(inputs: np.ndarray, n_bins: np.ndarray) -> np.ndarray:
    """Where the counts of each node's inputs begin, in bins, and their end."""
    return np.r_[0, np.cumsum(n_bins[inputs].ravel())]


def best_splits(counts: np.ndarray, inputs: np.ndarray, n_bins: np.ndarray, weights: np.ndarray, min_leaf: int) -> dict[str, np.ndarray]:
    """Of every node the split with the largest decrease of the Gini impurity, from its bins x classes counts.

    The gain is 0 where no split leaves ``min_leaf`` rows on both sides.
    """
    edges = places(inputs, n_bins)
    sums = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
    width = np.diff(edges)
    left = sums[1:] - np.repeat(sums[edges[:-1]], width, axis=0)
    total = sums[edges[1:]] - sums[edges[:-1]]
    right = np.repeat(total, width, axis=0) - left

    def impurity(n: np.ndarray) -> np.ndarray:
        """Times the weight."""
        w = n * weights
        return 2 * w[:, 0] * w[:, 1] / np.maximum(w.sum(1), 1e-300)

    gain = np.repeat(impurity(total), width) - impurity(left) - impurity(right)
    gain[(left.sum(1) < min_leaf) | (right.sum(1) < min_leaf)] = 0
    first = edges[:-1].reshape(inputs.shape)[:, 0]
    best = np.maximum.reduceat(gain, first)
    node = np.repeat(np.arange(len(inputs)), np.diff(np.r_[first, len(gain)]))
    hits = np.flatnonzero(gain == best[node])
    at = hits[np.searchsorted(node[hits], np.arange(len(inputs)))]
    column = np.searchsorted(edges, at, side="right") - 1
    return {"input": inputs.ravel()[column], "bin": at - edges[column], "gain": np.where(best > 1e-9 * impurity(total)[:: inputs.shape[1]], best, 0), "left": left[at], "right": right[at]}


class Forest(Transformer):
    """Adds ``probability``, the mean share of either class in the leaves that a row reaches."""

    def __init__(self, points: list[np.ndarray], split_on: np.ndarray, split_at: np.ndarray, share: np.ndarray, importances: np.ndarray) -> None:
        super().__init__()
        self.points, self.split_on, self.split_at, self.share = points, split_on, split_at, share
        self.featureImportances = DenseVector(importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        points, split_on, split_at, share = self.points, self.split_on, self.split_at, self.share
        levels = int(math.log2(share.shape[1] + 1)) - 1

        @F.arrow_udf("array<double>")
        def probability(features: pa.Array) -> pa.Array:
            bins = binned(matrix(features, len(points)), points)
            rows, p = np.arange(len(bins)), np.zeros(len(bins))
            for tree in range(len(share)):
                p += share[tree][reached(bins, rows, split_on[tree], split_at[tree], levels)]
            p /= len(share)
            return pa.ListArray.from_arrays(np.arange(0, 2 * len(p) + 1, 2, dtype=np.int32), np.stack([1 - p, p], axis=1).ravel())

        return dataset.withColumn("probability", array_to_vector(probability(vector_to_array("features"))))


class ForestClassifier(Estimator):
    """Learns ``label`` (0 or 1) from the vectors in ``features``; both classes weigh the same in all.

    A node splits on one of the square root of all inputs, drawn for it.  ``key`` tells rows apart.
    """

    def __init__(self, label: str, key: str, num_trees: int, max_depth: int, min_leaf: int, seed: int, bins: int = 128) -> None:
        super().__init__()
        self.label, self.key, self.num_trees, self.max_depth, self.min_leaf, self.seed, self.bins = label, key, num_trees, max_depth, min_leaf, seed, bins

    def _fit(self, dataset: DataFrame) -> Forest:
        draw = F.xxhash64(F.lit(self.seed), F.col(self.key)).alias("draw")
        rows = dataset.select(draw, F.col(self.label).cast("int").alias("label"), vector_to_array("features").alias("features"))
        sizes = dict(rows.groupBy("label").count().collect())
        weights = np.array([sum(sizes.values()) / (2 * sizes[c]) if c in sizes else 0.0 for c in (0, 1)])
        n_inputs = len(dataset.select(vector_to_array("features")).first()[0])
        points = split_points(rows, n_inputs, self.bins)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in batches:
                bins = binned(matrix(part.column(2), n_inputs), points)
                packed = pa.Array.from_buffers(pa.binary(n_inputs), len(bins), [None, pa.py_buffer(np.ascontiguousarray(bins))])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), packed.cast(pa.binary())], ["draw", "label", "bins"])

        table = rows.mapInArrow(cut, "draw bigint, label int, bins binary").persist()
        try:
            return self._grown(table, points, weights)
        finally:
            table.unpersist()

    def _grown(self, table: DataFrame, points: list[np.ndarray], weights: np.ndarray) -> Forest:
        trees, min_leaf, nodes, n_inputs = self.num_trees, self.min_leaf, 2 ** (self.max_depth + 1) - 1, len(points)
        n_bins = np.array([len(p) + 1 for p in points])
        split_on, split_at = np.zeros((trees, nodes), np.uint8), np.full((trees, nodes), 255, np.uint8)
        counts, gains = np.zeros((trees, nodes, 2)), np.zeros((trees, nodes))
        grows = np.zeros((trees, nodes), dtype=bool)
        grows[:, 0] = True
        for level in range(self.max_depth):
            below = slice(2**level - 1, 2 ** (level + 1) - 1)
            rng = np.random.default_rng([self.seed, level])
            drawn = np.argsort(rng.random((trees, 2**level, n_inputs)), axis=2)[..., : math.ceil(math.sqrt(n_inputs))].astype(np.uint8)
            growing = grows[:, below]
            if not growing.any():
                break
            inputs = [drawn[tree][growing[tree]] for tree in range(trees)]
            found = table.mapInArrow(lambda batches: level_counts(level, split_on, split_at, growing, inputs, n_bins, batches), "tree int, part int, counts binary")
            splits = found.groupBy("tree", "part").applyInArrow(
                lambda counts: level_splits(inputs, n_bins, weights, min_leaf, counts),
                "tree int, place int, input int, bin int, gain double, left0 bigint, left1 bigint, right0 bigint, right1 bigint",
            )
            s = splits.toArrow()
            column = lambda name: s.column(name).to_numpy()
            tree, place = column("tree"), column("place")
            which = np.argsort(~growing, axis=1, kind="stable")
            node = below.start + which[tree, place]
            left, right = (np.stack([column(f"{side}{c}") for c in (0, 1)], axis=1) * weights for side in ("left", "right"))
            counts[tree, node] = left + right
            split = column("gain") > 0
            tree, node = tree[split], node[split]
            split_on[tree, node], split_at[tree, node], gains[tree, node] = column("input")[split], column("bin")[split], column("gain")[split]
            counts[tree, 2 * node + 1], counts[tree, 2 * node + 2] = left[split], right[split]
            for child in (1, 2):
                grows[tree, 2 * node + child] = (counts[tree, 2 * node + child] > 0).all(1)
        return Forest(points, *finished(split_on, split_at, counts, gains, n_inputs))


def finished(split_on: np.ndarray, split_at: np.ndarray, counts: np.ndarray, gains: np.ndarray, n_inputs: int) -> tuple[np.ndarray, ...]:
    """Splits, class 1's share in every node, and the importance of the inputs; splits into two leaves of one verdict are taken back."""
    inner, verdict = gains > 0, counts[..., 1] > counts[..., 0]
    for node in reversed(range(inner.shape[1] // 2)):
        a, b = 2 * node + 1, 2 * node + 2
        inner[:, node] &= inner[:, a] | inner[:, b] | (verdict[:, a] != verdict[:, b])
    split_at = np.where(inner, split_at, 255).astype(np.uint8)
    share = counts[..., 1] / np.maximum(counts.sum(2), 1e-300)
    for node in range(inner.shape[1] // 2):
        leaf = ~inner[:, node]
        share[leaf, 2 * node + 1] = share[leaf, node]
    by_tree = np.stack([np.bincount(on[i], g[i], n_inputs) for on, g, i in zip(split_on, gains, inner, strict=True)])
    importances = (by_tree / np.maximum(by_tree.sum(1, keepdims=True), 1e-300)).sum(0)
    return split_on, split_at, share, importances / max(importances.sum(), 1e-300)


def level_counts(
    level: int, split_on: np.ndarray, split_at: np.ndarray, growing: np.ndarray, inputs: list[np.ndarray], n_bins: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tree the bins x classes counts of its growing nodes over the task's rows, in parts of ``NODES`` nodes."""
    read = [(b.column(0).to_numpy(), b.column(1).to_numpy(), np.frombuffer(b"".join(b.column(2).to_pylist()), np.uint8)) for b in batches if b.num_rows]
    if not read:
        return
    draw, label, bins = (np.concatenate(c) for c in zip(*read, strict=True))
    draw, bins = draw.view(np.uint64), bins.reshape(len(draw), -1)
    salts = mixed(np.arange(1, len(growing) + 1, dtype=np.uint64))
    for tree in np.flatnonzero(growing.any(1)):
        edges = places(inputs[tree], n_bins)
        first = 2 * edges[:-1].reshape(inputs[tree].shape)
        place = np.where(growing[tree], np.cumsum(growing[tree]) - 1, -1)
        total = np.zeros(2 * edges[-1])
        for i in range(0, len(draw), STEP_ROWS):
            part = bins[i : i + STEP_ROWS]
            times = DRAWS[mixed(draw[i : i + STEP_ROWS] + salts[tree]) >> np.uint64(48)]
            rows = np.flatnonzero(times)
            at = place[reached(part, rows, split_on[tree], split_at[tree], level) - (2**level - 1)]
            if not growing[tree].all():
                rows, at = rows[at >= 0], at[at >= 0]
            flat, start, y, n = part.ravel(), rows * part.shape[1], label[i : i + STEP_ROWS][rows], times[rows].astype(np.float64)
            for k in range(inputs[tree].shape[1]):
                total += np.bincount(first[at, k] + 2 * flat[start + inputs[tree][at, k]].astype(np.int64) + y, n, len(total))
        cuts = [*first[::NODES, 0], len(total)]
        pieces = [total[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array([tree] * len(pieces), pa.int32()), pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["tree", "part", "counts"])


def level_splits(inputs: list[np.ndarray], n_bins: np.ndarray, weights: np.ndarray, min_leaf: int, found: pa.Table) -> pa.Table:
    """The best splits of up to ``NODES`` nodes of a tree, from the counts of all tasks."""
    tree, part = found.column("tree")[0].as_py(), found.column("part")[0].as_py()
    counts = sum(np.frombuffer(c.as_buffer(), np.int32).astype(np.int64) for c in found.column("counts")).reshape(-1, 2)
    best = best_splits(counts, inputs[tree][part * NODES : (part + 1) * NODES], n_bins, weights, min_leaf)
    n = len(best["gain"])
    sides = {f"{side}{c}": best[side][:, c] for side in ("left", "right") for c in (0, 1)}
    columns = {"tree": np.full(n, tree, np.int32), "place": np.arange(n, dtype=np.int32) + part * NODES, "input": best["input"].astype(np.int32), "bin": best["bin"].astype(np.int32), "gain": best["gain"], **sides}
    return pa.table(columns)
