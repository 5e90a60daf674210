"""A generalized additive model with pairwise interactions, as lookup tables over binned features.

The log-odds of a row are an intercept plus one cell of each table. Tables are trained by cyclic
boosting: each cycle updates every table in turn with a shallow tree fitted to the residuals and
scaled by the learning rate. Interactions are selected and boosted after the main effects (Lou et
al., "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 64
_PAIR_BINS = 16
_LEAF_PENALTY = 2.0
_VALIDATE_EVERY = 8
_EARLY_STOPPING_PATIENCE = 5
_MIN_GAIN = 1e-4


@dataclass
class Term:
    """A lookup table of log-odds with one axis per feature and bin boundaries in ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, matrix[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        base_log_odds = np.full(len(matrix), self.intercept)
        return sum(
            (term.table.take(term.cells(matrix)) for term in self.terms), base_log_odds
        )

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        return _sigmoid(self.log_odds(matrix))


def fit_additive_model(
    matrix: np.ndarray,
    labels: np.ndarray,
    pairs: int = 6,
    cycles: int = 200,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the model to 0/1 labels, holding out every eighth row for early stopping.

    With no training rows, the model predicts a probability of 0.5.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), []
    )
    if len(np.unique(labels)) < 2:
        return model
    features = range(matrix.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(matrix[:, f], num_bins) for f in features]
        for num_bins in (_BINS, _PAIR_BINS)
    )
    _boost(
        model,
        [_init_term((f,), main_edges) for f in features],
        matrix,
        labels,
        cycles,
        learning_rate,
    )

    probs = model.probabilities(matrix)
    candidates = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    candidates.sort(
        key=lambda term: -_fit_shallow_tree(term, term.cells(matrix), labels, probs)[1]
    )
    _boost(model, candidates[:pairs], matrix, labels, cycles, learning_rate)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the midpoints between each quantile and the next larger distinct value."""
    distinct_values = np.unique(values).astype(float)
    quantiles = np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct_values, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct_values) - 1]
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Add the terms to the model and boost them until the validation loss stops improving."""
    val_mask = np.arange(len(labels)) % _VALIDATE_EVERY == _VALIDATE_EVERY - 1
    val_matrix = matrix[val_mask]
    val_signs = 2 * labels[val_mask] - 1
    matrix, labels = matrix[~val_mask], labels[~val_mask]
    log_odds = model.log_odds(matrix)
    indices_by_term = [term.cells(matrix) for term in terms]
    model.terms += terms
    val_losses = []
    for _ in range(cycles):
        for term, cell_indices in zip(terms, indices_by_term):
            update = (
                learning_rate
                * _fit_shallow_tree(term, cell_indices, labels, _sigmoid(log_odds))[0]
            )
            term.table += update
            log_odds += update.take(cell_indices)
        if len(val_matrix):
            val_losses.append(
                np.logaddexp(0, -val_signs * model.log_odds(val_matrix)).mean()
            )
        if (
            len(val_losses) > _EARLY_STOPPING_PATIENCE
            and val_losses[-1] > val_losses[-1 - _EARLY_STOPPING_PATIENCE] - _MIN_GAIN
        ):
            return


def _fit_shallow_tree(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree and return its Newton step, as a table, along with its gain."""
    shape = term.table.shape
    residual = np.bincount(cell_indices, labels - probs, term.table.size).reshape(shape)
    hessian = np.bincount(cell_indices, probs * (1 - probs), term.table.size).reshape(
        shape
    )
    split_orders = [(0, 0)] if len(shape) == 1 else [(0, 1), (1, 0)]
    trees = [_compute_leaf_values(residual, hessian, axes) for axes in split_orders]
    return max(
        ((tree, float((tree * residual).sum())) for tree in trees), key=lambda t: t[1]
    )


def _compute_leaf_values(
    residual: np.ndarray, hessian: np.ndarray, axes: tuple[int, ...]
) -> np.ndarray:
    """Return leaf values by splitting for maximum gain on the first axis, recursing on the rest."""
    if not axes:
        return np.full(residual.shape, residual.sum() / (hessian.sum() + _LEAF_PENALTY))
    axis, num_bins = axes[0], residual.shape[axes[0]]
    if num_bins == 1:
        return _compute_leaf_values(residual, hessian, axes[1:])
    cum_resid, cum_hess = (
        x.swapaxes(0, axis).reshape(num_bins, -1).sum(axis=1).cumsum()
        for x in (residual, hessian)
    )
    gains = cum_resid**2 / (cum_hess + _LEAF_PENALTY) + (
        cum_resid[-1] - cum_resid
    ) ** 2 / (cum_hess[-1] - cum_hess + _LEAF_PENALTY)
    split_indices = [gains[:-1].argmax() + 1]
    children = zip(
        np.split(residual, split_indices, axis), np.split(hessian, split_indices, axis)
    )
    return np.concatenate(
        [_compute_leaf_values(*child, axes[1:]) for child in children], axis
    )
