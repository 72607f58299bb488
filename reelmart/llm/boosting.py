"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from reelmart.llm.arrays import sigmoid
from reelmart.sources.task_io import pickle_module_by_value

# Number of quantile bins per feature. The bin edges are the candidate split points.
NUM_BINS = 48

# L2 regularization added to each leaf's Hessian sum, which shrinks the values of small leaves toward zero.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node `n` routes values above its threshold in `cuts` to `2n + 2`, and all others to `2n + 1`.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(examples))[:, None]
        nodes = np.zeros((len(examples), len(trees)), np.intp)
        num_splits = self.features.shape[1]
        for _ in range(num_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    examples[rows, self.features[trees, nodes]]
                    > self.cuts[trees, nodes]
                )
            )
        return self.leaves[trees, nodes - num_splits].sum(axis=1)

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss, growing each tree level-wise with histogram-based splits."""
        edges = np.quantile(
            examples, np.arange(1, NUM_BINS + 1) / NUM_BINS, axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, examples.T)
            ]
        )
        edges[:, -1] = np.inf
        global_bins = bins + NUM_BINS * np.arange(len(edges))
        num_splits = 2**depth - 1
        model = cls(
            np.zeros((trees, num_splits), np.intp),
            np.zeros((trees, num_splits)),
            np.zeros((trees, num_splits + 1)),
        )

        margins = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for num_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    global_bins, nodes, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                model.cuts[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
            residual_sum, hessian_sum = [
                np.bincount(nodes, values, num_splits + 1)
                for values in (residuals, hessians)
            ]
            model.leaves[tree] = (
                learning_rate * residual_sum / (hessian_sum + LEAF_PENALTY)
            )
            margins += model.leaves[tree, nodes]
        return model


def _find_best_splits(
    global_bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the left child's last bin."""
    num_features = global_bins.shape[1]
    hist_indices = (global_bins + nodes[:, None] * num_features * NUM_BINS).ravel()
    cum_residual, cum_hessian = [
        np.bincount(
            hist_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        .reshape(num_nodes, num_features, NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    ]
    left_gain = cum_residual**2 / (cum_hessian + LEAF_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold in `probs` that reaches `min_precision` on held-out data, or infinity if none does."""
    order = np.argsort(-probs)
    is_last_of_tie = np.diff(probs[order], append=-1) != 0
    meets_precision = np.cumsum(labels[order]) >= min_precision * np.arange(
        1, len(order) + 1
    )
    return float(probs[order][meets_precision & is_last_of_tie].min(initial=np.inf))


pickle_module_by_value(__name__)
