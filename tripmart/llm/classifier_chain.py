"""A chain of logistic regression models over hashed word features and the predictions of earlier links.

Follows Read et al., "Classifier chains for multi-label classification", 2011. Later links are trained on
out-of-fold probabilities from earlier ones, which match the uncertainty seen at inference time. Training
on true labels or in-sample predictions would make them rely too heavily on earlier links.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tripmart.llm.words import Words

N_FEATURES = 2**22

_MIN_Z_SCORE = 3.0
_MIN_ODDS_RATIO = 4.0
_L2_PENALTY = 0.03
_TOLERANCE = 1e-3
_NEWTON_STEPS = 12
_CONJUGATE_GRADIENT_STEPS = 20


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_texts(cls, texts: Sequence[bytes]) -> SparseFeatures:
        """Build hashed bag-of-words features, using the square root of each term's frequency per hundred words."""
        words = Words(texts)
        flat_indices = words.owners * N_FEATURES + (
            words.hashes.view(np.int64) & N_FEATURES - 1
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows = (flat_indices // N_FEATURES).astype(np.int32)
        columns = (flat_indices & N_FEATURES - 1).astype(np.int32)
        return cls(
            len(texts),
            rows,
            columns,
            np.sqrt(100 * counts / words.counts[rows], dtype=np.float32),
        )

    def narrowed(
        self, columns: np.ndarray, dense_features: Sequence[np.ndarray]
    ) -> SparseFeatures:
        """Select the sorted ``columns``, reindex them from 0, and append ``dense_features`` and an intercept column."""
        column_mask = np.zeros(N_FEATURES, bool)
        column_mask[columns] = True
        selected = column_mask[self.columns]
        new_indices = np.arange(self.n_rows * (len(dense_features) + 1))
        return SparseFeatures(
            self.n_rows,
            np.append(self.rows[selected], new_indices % max(self.n_rows, 1)),
            np.append(
                np.searchsorted(columns, self.columns[selected]),
                len(columns) + new_indices // max(self.n_rows, 1),
            ),
            np.concatenate(
                [self.values[selected], *dense_features, np.ones(self.n_rows)]
            ),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(self.columns, self.values * vector[self.rows])


@dataclass(frozen=True)
class ChainLink:
    """A logistic regression model with weights ordered as word features, earlier links, then the intercept."""

    words: np.ndarray
    weights: np.ndarray

    def predict(
        self, features: SparseFeatures, previous_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(
            features.narrowed(self.words, previous_probs).times(self.weights)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier with one link per category, in prediction order."""

    links: Mapping[str, ChainLink]

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: Mapping[str, np.ndarray],
        n_folds: int,
        max_words: int,
    ) -> ClassifierChain:
        """Fit one link per boolean label, in order, each with at most ``max_words`` word features.

        Rows should be in random order, since folds are assigned by row index.
        """
        folds = np.arange(features.n_rows) % n_folds
        links = {}
        previous_probs = []
        for category, targets in labels.items():
            links[category] = _fit_link(
                features, previous_probs, targets, folds >= 0, max_words
            )
            if len(links) < len(labels):
                out_of_fold_probs = np.zeros(features.n_rows)
                for fold in range(n_folds):
                    link = _fit_link(
                        features, previous_probs, targets, folds != fold, max_words
                    )
                    out_of_fold_probs[folds == fold] = link.predict(
                        features, previous_probs
                    )[folds == fold]
                previous_probs.append(out_of_fold_probs)
        return cls(links)

    def predict(self, features: SparseFeatures) -> dict[str, np.ndarray]:
        """Return the predicted probabilities for each category."""
        probs: dict[str, np.ndarray] = {}
        for category, link in self.links.items():
            probs[category] = link.predict(features, list(probs.values()))
        return probs


def _fit_link(
    features: SparseFeatures,
    previous_probs: Sequence[np.ndarray],
    targets: np.ndarray,
    train_mask: np.ndarray,
    max_words: int,
) -> ChainLink:
    """Fit a link on the rows in ``train_mask``, or return a constant model if they have fewer than two classes."""
    if len(set(targets[train_mask].tolist())) < 2:
        return ChainLink(
            np.empty(0, int),
            np.append(
                np.zeros(len(previous_probs)),
                np.inf if targets[train_mask].any() else -np.inf,
            ),
        )
    word_columns = _select_features(features, targets, train_mask, max_words)
    return ChainLink(
        word_columns,
        _fit_logistic(
            features.narrowed(word_columns, previous_probs), targets, train_mask
        ),
    )


def _select_features(
    features: SparseFeatures,
    targets: np.ndarray,
    train_mask: np.ndarray,
    max_words: int,
) -> np.ndarray:
    """Select up to ``max_words`` features that are overrepresented in positive rows by both odds ratio and z-score."""
    candidates, positive_counts = np.unique(
        features.columns[(train_mask & targets)[features.rows]], return_counts=True
    )
    doc_freq = np.zeros(N_FEATURES, np.int32)
    np.add.at(doc_freq, features.columns[train_mask[features.rows]], np.int32(1))
    base_rate = targets[train_mask].mean()
    expected = doc_freq[candidates] * base_rate
    high_odds = (
        positive_counts * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (doc_freq[candidates] - positive_counts) * base_rate
    )
    z_scores = (
        high_odds
        * (positive_counts - expected)
        / np.sqrt(expected * (1 - base_rate) + 0.25)
    )
    top_indices = np.argsort(-z_scores, kind="stable")[:max_words]
    return np.sort(candidates[top_indices[z_scores[top_indices] >= _MIN_Z_SCORE]])


def _fit_logistic(
    design: SparseFeatures, targets: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized log loss using Newton's method with backtracking line search."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (np.logaddexp(0, logits) - targets * logits)[
            train_mask
        ].sum() + _L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(design.columns.max() + 1)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design.times(weights))
        neg_gradient = (
            design.transposed_times(train_mask * (targets - probs))
            - _L2_PENALTY * weights
        )
        step = _newton_step(design, train_mask * probs * (1 - probs), neg_gradient)
        previous_loss = compute_loss(weights)
        while compute_loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if step @ neg_gradient < _TOLERANCE * previous_loss:
            break
    return weights


def _newton_step(
    design: SparseFeatures, curvature: np.ndarray, neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with the conjugate gradient method, without materializing the Hessian."""
    step = np.zeros_like(neg_gradient)
    residual = neg_gradient
    direction = neg_gradient
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (squared_norm := residual @ residual) < 1e-12:
            break
        hessian_product = (
            design.transposed_times(curvature * design.times(direction))
            + _L2_PENALTY * direction
        )
        step_size = squared_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / squared_norm * direction
    return step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
