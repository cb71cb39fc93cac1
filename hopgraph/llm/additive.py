"""A generalized additive model with pairwise interactions, as lookup tables over binned features.

This follows Lou, Caruana, Gehrke and Hooker (2013): shallow trees are boosted on one feature at a
time, round-robin and with a low learning rate, so that no feature absorbs the effect of a
correlated one. The pairs that best explain the residuals are then boosted the same way.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2 = 1.0


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or pair, as a ``table`` with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialized term; ``edges`` holds the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A classifier whose log-odds are an intercept plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    n_pairs: int = 8,
    n_bins: int = 64,
    n_pair_bins: int = 16,
    cycles: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit binary labels by minimizing log loss. With no rows, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(values)) for term in terms]
        for _, (term, cells) in itertools.product(range(cycles), term_cells):
            step = (
                learning_rate
                * _fit_shallow_tree(*_histograms(term, cells, log_odds, labels))[1]
            )
            term.table[...] += step
            log_odds[...] += step.take(cells)
        return terms

    def score_interaction(pair: Term) -> float:
        return _fit_shallow_tree(
            *_histograms(pair, pair.cells(values), log_odds, labels)
        )[0]

    fine_edges, coarse_edges = (
        [_bin_edges(x, n) for x in values.T] for n in (n_bins, n_pair_bins)
    )
    main_effects = boost([Term.blank((feature,), fine_edges) for feature in features])
    pairs = [
        Term.blank(pair, coarse_edges) for pair in itertools.combinations(features, 2)
    ]
    best_pairs = boost(sorted(pairs, key=score_interaction, reverse=True)[:n_pairs])
    return AdditiveModel(intercept, (*main_effects, *best_pairs))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each midway between two observed values."""
    levels = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(
        np.minimum(np.searchsorted(levels, quantiles), len(levels) - 2)
    )
    return (
        (levels[lower_idx] + levels[lower_idx + 1]) / 2
        if len(levels) > 1
        else levels[:0]
    )


def _histograms(
    term: Term, cells: np.ndarray, log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the residuals and their variances for each cell of a term's table."""
    probs = _sigmoid(log_odds)
    return tuple(
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    )


def _fit_shallow_tree(
    residuals: np.ndarray, variances: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a depth-2 tree and return its gain and the Newton step per cell."""
    if residuals.ndim == 2:
        by_row = _fit_pair_tree(residuals, variances)
        by_col = _fit_pair_tree(residuals.T, variances.T)
        return by_row if by_row[0] >= by_col[0] else (by_col[0], by_col[1].T)
    _, split = _find_best_splits(residuals, variances)
    child_steps = [
        _fit_stump(residuals[side], variances[side])
        for side in (slice(split), slice(split, None))
    ]
    steps = np.concatenate(child_steps)
    return float(steps @ residuals), steps


def _fit_pair_tree(
    residuals: np.ndarray, variances: np.ndarray
) -> tuple[float, np.ndarray]:
    """Jointly fit the best row split and the best column split on each side of it."""
    prefix_sums = [np.cumsum(sums, axis=0) for sums in (residuals, variances)]
    gains = (
        _find_best_splits(*prefix_sums)[0]
        + _find_best_splits(*(sums[-1] - sums for sums in prefix_sums))[0]
    )
    split = int(gains.argmax()) + 1
    steps = np.empty_like(residuals)
    for side in (slice(split), slice(split, None)):
        steps[side] = _fit_stump(
            residuals[side].sum(axis=0), variances[side].sum(axis=0)
        )
    return float(gains.max()), steps


def _fit_stump(residuals: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return the Newton step per bin for the best single split."""
    steps = np.empty_like(residuals)
    if len(steps):
        _, split = _find_best_splits(residuals, variances)
        for side in (slice(split), slice(split, None)):
            steps[side] = residuals[side].sum() / (variances[side].sum() + _L2)
    return steps


def _find_best_splits(
    residuals: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of the best split along the last axis and the number of bins to its left."""
    left_sum = np.cumsum(residuals, axis=-1)
    left_weight = np.cumsum(variances, axis=-1)
    right_sum = left_sum[..., -1:] - left_sum
    right_weight = left_weight[..., -1:] - left_weight
    gains = left_sum**2 / (left_weight + _L2) + right_sum**2 / (right_weight + _L2)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
