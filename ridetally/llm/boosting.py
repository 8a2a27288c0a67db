"""Gradient-boosted decision trees for binary classification, with monotonic constraints.

Trees are grown on histograms with second-order gains (Chen and Guestrin, 2016). A split on a
constrained feature is allowed only if its child values satisfy the constraint, and their midpoint
then bounds the values in both subtrees. This makes every tree, and therefore the ensemble,
monotonic in that feature.
"""

from dataclasses import dataclass

import numpy as np

from ridetally.llm.training import sigmoid

RISING, FREE, FALLING = 1, 0, -1

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves from a node to `child`, or to `child + 1` if its `feature` value exceeds
    `threshold`. A leaf is its own child and has an infinite threshold, so traversal stays there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.3,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit the ensemble by minimising cross-entropy.

    `constraints` holds the monotonic constraint of each feature: RISING, FREE or FALLING. With no
    training rows, the model always predicts 0.5.
    """
    nodes_per_tree = 2 ** (depth + 1) - 1
    forest = Forest(
        feature=np.zeros(num_trees * nodes_per_tree, np.int64),
        threshold=np.full(num_trees * nodes_per_tree, np.inf),
        child=np.arange(num_trees * nodes_per_tree),
        value=np.zeros(num_trees * nodes_per_tree),
        roots=np.arange(num_trees) * nodes_per_tree,
        depth=depth,
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T)
        ],
        axis=1,
    )
    logits = np.full(len(labels), forest.prior)
    for root in forest.roots:
        predicted = sigmoid(logits)
        stats = np.stack(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(labels))]
        )
        pending_nodes = [(0, np.arange(len(labels)), (-np.inf, np.inf))]
        while pending_nodes:
            node_offset, rows, bounds = pending_nodes.pop()
            node = root + node_offset
            left_offset = 2 * node_offset + 1
            split = None
            if left_offset < nodes_per_tree:
                split = _find_best_split(
                    bins[rows], stats[:, rows], constraints, bounds, min_leaf_rows
                )
            if split is None:
                forest.value[node] = (
                    learning_rate * _newton_step(stats[:, rows].sum(axis=1), bounds)[0]
                )
                logits[rows] += forest.value[node]
                continue
            feature, split_bin, left_bounds, right_bounds = split
            left_mask = bins[rows, feature] <= split_bin
            values = features[rows, feature]
            forest.feature[node], forest.child[node] = feature, root + left_offset
            forest.threshold[node] = (
                values[left_mask].max() + values[~left_mask].min()
            ) / 2
            pending_nodes.append((left_offset, rows[left_mask], left_bounds))
            pending_nodes.append((left_offset + 1, rows[~left_mask], right_bounds))
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced to cover wide gaps in the data."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, _NUM_BINS // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _newton_step(
    stat_sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within `bounds` and its gain, from summed gradient stats."""
    residual = stat_sums[0]
    hessian = stat_sums[1] + _L2_REGULARIZATION
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - hessian * value / 2)


def _find_best_split(
    bins: np.ndarray,
    stats: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
    min_leaf_rows: int,
) -> tuple[int, int, tuple[float, float], tuple[float, float]] | None:
    """Return (feature, last left bin, left bounds, right bounds), or None if no split has gain."""
    num_features = len(constraints)
    flat_bins = (bins + _NUM_BINS * np.arange(num_features)).ravel()
    histogram = np.stack(
        [
            np.bincount(flat_bins, stat.repeat(num_features), num_features * _NUM_BINS)
            for stat in stats
        ]
    )
    left = histogram.reshape(3, num_features, _NUM_BINS).cumsum(axis=2)
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = _newton_step(
        left, bounds
    ), _newton_step(right, bounds)
    is_valid = np.minimum(left[2], right[2]) >= min_leaf_rows
    is_valid &= constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(
        is_valid, left_gain + right_gain - _newton_step(stats.sum(axis=1), bounds)[1], 0
    )
    feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, split_bin] <= 1e-9:
        return None
    midpoint = (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2
    lower = (bounds[0], midpoint)
    upper = (midpoint, bounds[1])
    child_bounds = {
        RISING: (lower, upper),
        FREE: (bounds, bounds),
        FALLING: (upper, lower),
    }
    return feature, split_bin, *child_bounds[constraints[feature]]
