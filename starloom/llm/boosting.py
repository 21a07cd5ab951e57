"""Gradient-boosted trees that are fitted on counts and scored by Spark itself.

Rows with equal features are one row with two counts, so what is fitted has a
size bounded by the features' levels. The fitted trees are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 20
DEPTH = 3
RATE = 0.4
SMOOTH = 1.0


@dataclass
class Node:
    """A leaf's value, or a split: rows with ``feature`` up to ``limit`` go left."""

    value: float = 0.0
    feature: int = -1
    limit: int = 0
    left: Node | None = None
    right: Node | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.limit, self.left.predict(x), self.right.predict(x))

    def column(self, features: list[Column]) -> Column:
        if self.feature < 0:
            return F.lit(self.value)
        return F.when(features[self.feature] <= self.limit, self.left.column(features)).otherwise(
            self.right.column(features))


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Node:
    g, h = gradient.sum(), weight.sum()
    best, split = g * g / (h + SMOOTH) + 1e-6, None
    for f in range(x.shape[1]) if depth else ():
        levels, at = np.unique(x[:, f], return_inverse=True)
        gl, hl = (np.cumsum(np.bincount(at, v))[:-1] for v in (gradient, weight))
        gain = gl**2 / (hl + SMOOTH) + (g - gl) ** 2 / (h - hl + SMOOTH)
        if len(gain) and gain.max() > best:
            best, split = gain.max(), (f, int(levels[gain.argmax()]))
    if split is None:
        return Node(value=float(RATE * g / (h + SMOOTH)))
    left = x[:, split[0]] <= split[1]
    return Node(0.0, *split, *(_grow(x[s], gradient[s], weight[s], depth - 1) for s in (left, ~left)))


def fit(x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> list[Node]:
    """Trees for the log odds of ``positive`` against ``negative`` counts of each row of ``x``."""
    trees, total = [], np.zeros(len(x))
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-total))
        n = positive + negative
        trees.append(_grow(x, positive - n * chance, n * chance * (1 - chance), DEPTH))
        total += trees[-1].predict(x)
    return trees


def predict(trees: list[Node], x: np.ndarray) -> np.ndarray:
    return sum((t.predict(x) for t in trees), np.zeros(len(x)))


def score(trees: list[Node], features: list[Column]) -> Column:
    """The same prediction as a column expression."""
    total = F.lit(0.0)
    for tree in trees:
        total = total + tree.column(features)
    return total
