"""A small random forest for two classes, trained on a bounded number of rows and then sent to
the tasks that score all others."""

from __future__ import annotations

import numpy as np

# A leaf is the share of positive rows; an inner node is (feature, threshold, below, above).
Node = float | tuple[int, float, "Node", "Node"]


def _best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray) -> tuple[float, int, float] | None:
    """The split with the least impurity, as ``(impurity, feature, threshold)``."""
    best = None
    n = len(y)
    below = np.arange(1, n)
    for f in features.tolist():
        order = np.argsort(x[:, f], kind="stable")
        values, hits = x[order, f], np.cumsum(y[order])
        left, right = hits[:-1], hits[-1] - hits[:-1]
        impurity = left * (1 - left / below) + right * (1 - right / (n - below))
        impurity[values[1:] == values[:-1]] = np.inf
        at = int(impurity.argmin()) if n > 1 else 0
        if n > 1 and np.isfinite(impurity[at]) and (best is None or impurity[at] < best[0]):
            best = float(impurity[at]), f, float((values[at] + values[at + 1]) / 2)
    return best


def _grow(x: np.ndarray, y: np.ndarray, depth: int, tried: int, rng: np.random.Generator) -> Node:
    share = float(y.mean())
    split = _best_split(x, y, rng.choice(x.shape[1], tried, replace=False)) if depth and 0 < share < 1 else None
    if split is None:
        return share
    _, feature, threshold = split
    low = x[:, feature] <= threshold
    return feature, threshold, _grow(x[low], y[low], depth - 1, tried, rng), _grow(x[~low], y[~low], depth - 1, tried, rng)


def _score(node: Node, x: np.ndarray) -> np.ndarray:
    if isinstance(node, float):
        return np.full(len(x), node)
    feature, threshold, below, above = node
    low = x[:, feature] <= threshold
    out = np.empty(len(x))
    out[low], out[~low] = _score(below, x[low]), _score(above, x[~low])
    return out


class RandomForest:
    """Trees grown on bootstrap samples, each split choosing among half of the features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int, depth: int, seed: int = 17):
        rng = np.random.default_rng(seed)
        tried = max(1, x.shape[1] // 2)
        samples = (rng.integers(0, len(y), len(y)) for _ in range(trees))
        self._trees = [_grow(x[s], y[s], depth, tried, rng) for s in samples]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The mean share of positive rows in the leaves that each row reaches."""
        return np.mean([_score(tree, x) for tree in self._trees], axis=0)
