"""A second-order factorization machine (Rendle, ICDM 2010) over binary hashed term features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from reelmart.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_start_mask,
    sigmoid,
)
from reelmart.sources.task_io import pickle_module_by_value

# Batch size for operations that upcast terms to 64 bits, to avoid making a 64-bit copy of the whole sample.
TERM_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss."""

    rank: int = 4
    steps: int = 500
    batch: int = 96
    # Minimum document frequency for a term to get a linear weight and latent factors, respectively.
    weight_examples: int = 2
    factor_examples: int = 16
    weight_rate: float = 0.75
    factor_rate: float = 0.1
    # Regularization strength: L1 for the weights, L2 for the factors.
    weight_penalty: float = 0.003
    factor_penalty: float = 0.05
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Binary classifier whose margin is the sum of `bias`, the term weights and the pairwise factor dot products.

    `terms` is the sorted vocabulary of hashes, and `factors` has one column per term. The interaction sum is
    divided by the square root of the term count so that it doesn't dominate the linear weights in long texts.
    """

    terms: pd.Index
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 from each example's distinct terms, ignoring out-of-vocabulary terms."""
        margins, _factor_sums = self._margins(*self._known(terms, bounds))
        return sigmoid(margins)

    @classmethod
    def fit(
        cls,
        terms: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Fit a model to 0/1 labels. If either class is missing, the model predicts the smoothed positive rate."""
        n_positive = int(labels.sum())
        bias = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        vocabulary = _frequent_terms(
            terms if 0 < n_positive < len(labels) else terms[:0], config.weight_examples
        )
        model = cls(
            pd.Index(vocabulary),
            bias,
            np.zeros(len(vocabulary)),
            np.zeros((config.rank, len(vocabulary))),
        )
        if len(vocabulary):
            model._descend(*model._known(terms, bounds), labels, config)
        return model

    def _known(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids of in-vocabulary terms and the adjusted bounds of each example."""
        feature_ids = np.empty(len(terms), np.int32)
        count = 0
        oov_positions = [bounds[:0]]
        for start in range(0, len(terms), TERM_BATCH_SIZE):
            batch_features = self.terms.get_indexer(
                terms[start : start + TERM_BATCH_SIZE]
            )
            oov_positions.append(start + np.flatnonzero(batch_features < 0))
            batch_features = batch_features[batch_features >= 0]
            feature_ids[count : count + len(batch_features)] = batch_features
            count += len(batch_features)
        return feature_ids[:count], bounds - np.searchsorted(
            np.concatenate(oov_positions), bounds
        )

    def _margins(
        self, feature_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's margin and factor sums. Interactions use (square of sum - sum of squares) / 2."""
        factors = self.factors.take(feature_ids, axis=1)
        factor_sums = _segment_sums(factors, bounds)
        interactions = (
            (factor_sums**2).sum(axis=0)
            - _segment_sums(np.einsum("ij,ij->j", factors, factors), bounds)
        ) / 2
        return (
            self.bias
            + _segment_sums(self.weights[feature_ids], bounds)
            + interactions * _pair_scale(bounds),
            factor_sums,
        )

    def _descend(
        self,
        feature_ids: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        """Run AdaGrad, with higher weight learning rates for more predictive terms (Wang and Manning, ACL 2012)."""
        rng = np.random.default_rng(config.seed)
        lengths = np.diff(bounds)
        n_features = len(self.terms)
        doc_freq = _count_terms(feature_ids, n_features)
        positive_doc_freq = _count_terms(
            feature_ids[np.repeat(labels == 1, lengths)], n_features
        )
        learning_rates = config.weight_rate * _term_log_odds(
            positive_doc_freq, doc_freq, labels.mean()
        )
        has_factors = doc_freq >= config.factor_examples
        self.factors = rng.normal(0, 0.05, self.factors.shape) * has_factors

        weight_accumulator = np.full(n_features, 1e-2)
        factor_accumulator = np.full(n_features, 1e-2)
        bias_accumulator = 1e-2
        for _ in range(config.steps):
            batch = rng.integers(0, len(labels), config.batch)
            batch_features = feature_ids[concat_ranges(bounds[batch], lengths[batch])]
            batch_bounds = lengths_to_bounds(lengths[batch])
            margins, factor_sums = self._margins(batch_features, batch_bounds)
            errors = sigmoid(margins) - labels[batch]
            codes, active_features = pd.factorize(batch_features)
            example_idx = segment_ids(batch_bounds)

            bias_accumulator += errors.sum() ** 2
            self.bias -= config.weight_rate * errors.sum() / np.sqrt(bias_accumulator)

            gradient = np.bincount(codes, errors[example_idx])
            weight_accumulator[active_features] += gradient**2
            step_size = learning_rates[active_features] / np.sqrt(
                weight_accumulator[active_features]
            )
            updated = self.weights[active_features] - step_size * gradient
            self.weights[active_features] = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * config.weight_penalty, 0
            )

            pair_errors = errors * _pair_scale(batch_bounds)
            factors = self.factors.take(active_features, axis=1)
            gradient = np.stack(
                [
                    np.bincount(codes, (pair_errors * factor_sum)[example_idx])
                    for factor_sum in factor_sums
                ]
            )
            gradient -= factors * np.bincount(codes, pair_errors[example_idx])
            factor_accumulator[active_features] += (gradient**2).sum(axis=0)
            step_size = (
                config.factor_rate
                / np.sqrt(factor_accumulator[active_features])
                * has_factors[active_features]
            )
            updated = factors - step_size * gradient
            self.factors[:, active_features] = updated * (
                1 - np.minimum(step_size * config.factor_penalty, 1)
            )


def _frequent_terms(terms: np.ndarray, min_count: int) -> np.ndarray:
    sorted_terms = np.sort(terms)
    run_starts = np.flatnonzero(run_start_mask(sorted_terms))
    return sorted_terms[
        run_starts[np.diff(run_starts, append=len(sorted_terms)) >= min_count]
    ]


def _count_terms(feature_ids: np.ndarray, n_features: int) -> np.ndarray:
    return sum(
        np.bincount(batch, minlength=n_features)
        for batch in np.array_split(
            feature_ids, len(feature_ids) // TERM_BATCH_SIZE + 1
        )
    )


def _term_log_odds(
    positive_doc_freq: np.ndarray, doc_freq: np.ndarray, prior: float
) -> np.ndarray:
    """Return each term's absolute log-odds ratio against the prior, weighted by significance, with a small floor."""
    positive_rate = (positive_doc_freq + prior) / (doc_freq + 1)
    effect_size = np.abs(
        np.log(positive_rate / (1 - positive_rate)) - np.log(prior / (1 - prior))
    )
    log_likelihood_ratio = doc_freq * (
        positive_rate * np.log(positive_rate / prior)
        + (1 - positive_rate) * np.log((1 - positive_rate) / (1 - prior))
    )
    return 0.01 + effect_size * sigmoid(
        log_likelihood_ratio - np.log(len(doc_freq)) / 2
    )


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each example's values along the last axis, returning 0 for examples with no terms."""
    sums = np.zeros((*values.shape[:-1], len(bounds) - 1))
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[..., non_empty] = np.add.reduceat(values, bounds[non_empty], axis=-1)
    return sums


def _pair_scale(bounds: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(np.diff(bounds), 1))


pickle_module_by_value(__name__)
