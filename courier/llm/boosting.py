"""Gradient-boosted trees for yes-or-no labels, over arrays or tables of features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BoostedTrees:
    """Full trees of one depth, fitted one after another to what is left of the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.n_trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)[1:-1], method="lower")) for column in rows.T]
        return self.grow(cuts, lambda level: self.sums(level, cuts, rows, labels, np.ones(len(rows))))

    def fit_table(self, table: DataFrame) -> BoostedTrees:
        """Fit to all rows (x: array<double>, y: int, weight: double) of a table, which stay with Spark.

        Each level of a tree is one pass; only sums per node, feature and bin come back.
        """
        n = len(table.first()["x"])
        shares = np.linspace(0, 1, self.bins // 2 + 1)[1:-1].tolist()
        found = table.groupBy("y").agg(*[F.percentile_approx(F.col("x")[i], shares).alias(f"f{i}") for i in range(n)]).collect()
        cuts = [np.unique([value for row in found for value in row[f"f{i}"]]) for i in range(n)]

        def sums(level: int) -> np.ndarray:
            def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = 0.0
                for batch in batches:
                    rows = batch.column("x").flatten().to_numpy().reshape(-1, n)
                    total = total + self.sums(level, cuts, rows, batch.column("y").to_numpy(), batch.column("weight").to_numpy())
                if np.ndim(total):
                    yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

            parts = table.select("x", "y", "weight").mapInArrow(part, "sums array<double>").toLocalIterator()
            return sum(np.array(row["sums"]) for row in parts).reshape(2, 2 ** level, n, self.bins)

        return self.grow(cuts, sums)

    def sums(self, level: int, cuts: list[np.ndarray], rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Slope and curvature of the loss by node of the last tree's ``level``, feature and bin."""
        chance = self.predict(rows, self.trees[:-1])
        slope, curve = weights * (labels - chance), weights * chance * (1 - chance)
        feature, cut, _ = self.trees[-1]
        node = np.zeros(len(rows), np.int64)
        for _ in range(level):
            node = self.step(rows, node, feature, cut)
        first, size = (node - (2 ** level - 1)) * self.bins, 2 ** level * self.bins
        places = [first + np.searchsorted(own, column) for own, column in zip(cuts, rows.T)]
        return np.array([[np.bincount(place, w, size).reshape(-1, self.bins) for place in places]
                         for w in (slope, curve)]).swapaxes(1, 2)

    def grow(self, cuts: list[np.ndarray], sums: Callable[[int], np.ndarray]) -> BoostedTrees:
        open_bins = np.arange(self.bins) < np.array([[len(own)] for own in cuts])
        for _ in range(self.n_trees):
            feature, cut = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, np.inf)
            value = np.zeros(2 ** self.depth)
            self.trees.append((feature, cut, value))
            for level in range(self.depth):
                g, h = sums(level)
                left_g, left_h, all_g, all_h = g.cumsum(2), h.cumsum(2), g.sum(2, keepdims=True), h.sum(2, keepdims=True)
                gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
                gain = np.where(open_bins, gain, 0)
                for n in range(2 ** level):
                    f, at = np.unravel_index(gain[n].argmax(), gain[n].shape)
                    left = all_g[n, f, 0], all_h[n, f, 0]
                    if gain[n, f, at] > 1e-6:
                        feature[2 ** level - 1 + n], cut[2 ** level - 1 + n] = f, cuts[f][at]
                        left = left_g[n, f, at], left_h[n, f, at]
                    if level == self.depth - 1:
                        right = all_g[n, f, 0] - left[0], all_h[n, f, 0] - left[1]
                        value[2 * n:2 * n + 2] = [self.rate * slope / (curve + 1) for slope, curve in (left, right)]
        return self

    @staticmethod
    def step(rows: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])

    def predict(self, rows: np.ndarray, trees: list | None = None) -> np.ndarray:
        """Probability of a yes for each row."""
        margin = np.zeros(len(rows))
        for feature, cut, value in self.trees if trees is None else trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = self.step(rows, node, feature, cut)
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))
