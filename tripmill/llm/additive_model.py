"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A sample's log-odds are a sum of lookup table entries: one table per feature, indexed by the feature's bin,
and one per selected feature pair. The tables are fitted by boosting shallow trees, each restricted to a single
term. Terms are updated round-robin with a low learning rate so that correlated features share their effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_FEATURE_BINS, _PAIR_BINS = 64, 16
_FEATURE_LEAVES = 3
_LEARNING_RATE = 0.05
_RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` with an axis for each of one or two ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        base_logits = np.full(len(samples), self.intercept)
        return _logistic(
            sum(
                (term.table.take(term.cells(samples)) for term in self.terms),
                base_logits,
            )
        )


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, num_rounds: int = 40, pairs: int = 6
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` interaction terms that best explain the residuals.

    With no training samples, the model predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    logits = np.full(len(samples), intercept)
    features = range(samples.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, bins) for column in samples.T]
        for bins in (_FEATURE_BINS, _PAIR_BINS)
    )

    def init_term(term_features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in term_features)
        return Term(
            term_features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges])
        )

    main_effects = [init_term((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, logits, num_rounds)

    def score_interaction(term: Term) -> float:
        return _quadrant_gains(_histogram(term, term.cells(samples), labels, logits))[
            0
        ].max()

    candidates = (init_term(pair, pair_edges) for pair in combinations(features, 2))
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    _boost(interactions, samples, labels, logits, num_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values: most at quantiles, the rest in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, bins * 7 // 8, endpoint=False), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: bins // 8 - 1]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic gradient boosting, updating the terms' tables and ``logits`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            fit_tree = _fit_feature_tree if len(term.features) == 1 else _fit_pair_tree
            step = _LEARNING_RATE * fit_tree(_histogram(term, cells, labels, logits))
            term.table[...] += step
            logits += step.take(cells)


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Sum the residuals and Hessians of the log loss for each cell of the term's table."""
    probs = _logistic(logits)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _leaf_value(histogram: np.ndarray) -> float:
    return histogram[0].sum() / (histogram[1].sum() + _RIDGE)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain for a split after each bin of the last axis. The final entry is the unsplit leaf's gain."""
    left_sums = histogram.cumsum(axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _fit_feature_tree(histogram: np.ndarray) -> np.ndarray:
    """Grow a single-feature tree leaf-wise (best split first) and return its value for each bin."""
    splits = [0, histogram.shape[1]]
    for _ in range(_FEATURE_LEAVES - 1):
        leaf_gains = (
            _split_gains(histogram[:, start:end]) for start, end in pairwise(splits)
        )
        splits = sorted(
            {
                *splits,
                1
                + np.concatenate([gains - gains[-1] for gains in leaf_gains]).argmax(),
            }
        )
    return np.repeat(
        [_leaf_value(histogram[:, start:end]) for start, end in pairwise(splits)],
        np.diff(splits),
    )


def _quadrant_gains(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each split on the first feature, return the total gain and each side's best split on the second."""
    left_sums = histogram.cumsum(axis=1)
    child_gains = np.stack(
        [_split_gains(left_sums), _split_gains(left_sums[:, -1:] - left_sums)]
    )
    return child_gains.max(axis=2).sum(axis=0), 1 + child_gains.argmax(axis=2).T


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best depth-2 tree, trying both features at the root, and return its value for each cell."""
    values = np.zeros(histogram.shape[1:])
    orientations = [(histogram, values), (histogram.transpose(0, 2, 1), values.T)]
    sums, table = max(
        orientations, key=lambda orientation: _quadrant_gains(orientation[0])[0].max()
    )
    gains, child_splits = _quadrant_gains(sums)
    root_split = 1 + gains.argmax()
    for row_slice, split in zip(
        (slice(root_split), slice(root_split, None)), child_splits[root_split - 1]
    ):
        for col_slice in (slice(split), slice(split, None)):
            table[row_slice, col_slice] = _leaf_value(sums[:, row_slice, col_slice])
    return values
