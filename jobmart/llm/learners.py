"""Fitting small models to a bounded sample of dense features, in a form that tasks can apply to whole arrays."""

from typing import NamedTuple

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def base_rate(labels: np.ndarray) -> float:
    """The share of positive labels, kept away from 0 and 1; a half if there are no labels."""
    return float((labels.sum() + 0.5) / (len(labels) + 1))


def log_odds(rate: float) -> float:
    return float(np.log(rate / (1 - rate)))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Ridge logistic regression by Newton's method: a weight per feature, then the intercept.

    The model is fitted on top of the labels' base rate, so its margin is a log likelihood ratio.
    """
    design = np.column_stack([features, np.ones(len(features))])
    weights, offset = np.zeros(design.shape[1]), log_odds(base_rate(labels))

    def loss(weights: np.ndarray) -> float:
        margins = offset + design @ weights
        return (
            np.logaddexp(0, np.where(labels, -margins, margins)).sum()
            + penalty * weights @ weights / 2
        )

    for _ in range(50):
        fitted = sigmoid(offset + design @ weights)
        curvature = (design.T * fitted * (1 - fitted)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            curvature, design.T @ (labels - fitted) - penalty * weights
        )
        before = loss(weights)
        while loss(weights + step) > before:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, whose ``leaves`` add up to a log odds. Node n has children 2n+1 and 2n+2."""

    base: float
    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 3,
        rate: float = 0.2,
        bins: int = 64,
    ) -> "BoostedTrees":
        """Gradient boosting of the logistic loss, with second-order leaf values and splits found on histograms."""
        edges = np.array([_bin_edges(column, bins) for column in features.T])
        binned = np.array(
            [np.searchsorted(cuts, column) for cuts, column in zip(edges, features.T)]
        )
        inner = (trees, 2**depth - 1)
        rows = np.arange(len(labels))
        model = cls(
            log_odds(base_rate(labels)),
            np.zeros(inner, int),
            np.zeros(inner),
            np.zeros((trees, 2**depth)),
        )
        margins = np.full(len(labels), model.base)
        for tree in range(trees):
            fitted, node = sigmoid(margins), np.zeros(len(labels), int)
            slopes = labels - fitted, fitted * (1 - fitted)
            for width in 2 ** np.arange(depth):
                columns, last_bins = _find_best_splits(
                    binned + node * bins, slopes, width, bins
                )
                model.columns[tree, width - 1 : 2 * width - 1] = columns
                model.cuts[tree, width - 1 : 2 * width - 1] = edges[columns, last_bins]
                node = 2 * node + (binned[columns[node], rows] > last_bins[node])
            gradient, curvature = (
                np.bincount(node, values, 2**depth) for values in slopes
            )
            model.leaves[tree] = rate * gradient / (curvature + 1)
            margins += model.leaves[tree, node]
        return model

    @classmethod
    def mean_of(cls, models: list["BoostedTrees"]) -> "BoostedTrees":
        """One model whose margin is the mean of theirs."""
        bases, columns, cuts, leaves = zip(*models)
        return cls(
            np.mean(bases),
            np.concatenate(columns),
            np.concatenate(cuts),
            np.concatenate(leaves) / len(models),
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        inner = self.cuts.shape[1]
        node = np.zeros((len(features), len(trees)), int)
        for _ in range(inner.bit_length()):
            values = np.take_along_axis(features, self.columns[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.cuts[trees, node])
        return self.base + self.leaves[trees, node - inner].sum(axis=1)


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Upper edges that lie between a feature's distinct values. The last is infinite."""
    values = np.unique(column)
    between = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return between[np.linspace(0, len(between) - 1, bins).round().astype(int)]


def _find_best_splits(
    cells: np.ndarray, slopes: tuple, nodes: int, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature to split on and the last bin that goes left."""
    gradient, curvature = (
        np.stack(
            [
                np.bincount(row, values, nodes * bins).reshape(nodes, bins)
                for row in cells
            ],
            axis=1,
        ).cumsum(axis=2)
        for values in slopes
    )
    right_gain = (gradient[..., -1:] - gradient) ** 2 / (
        curvature[..., -1:] - curvature + 1
    )
    return np.divmod(
        (gradient**2 / (curvature + 1) + right_gain).reshape(nodes, -1).argmax(axis=1),
        bins,
    )


class Isotonic(NamedTuple):
    """A non-decreasing map from margins to probabilities, linear between its knots and flat beyond them."""

    knots: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Pool adjacent violators. Without labels, every margin maps to a half."""
        values, codes, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, positives, count in zip(
            values.tolist(), np.bincount(codes, labels).tolist(), counts.tolist()
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, more_positives, more = pools.pop()
                positives = positives + more_positives
                count = count + more
            pools.append((low, high, positives, count))
        pools = np.array(pools or [(0, 0, 1, 2)], float)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(margins, self.knots, self.levels), 0, 1)
