"""Ordinal regression: a cumulative-logit model over hashed text features, fitted on a sample.

A single weight vector gives each text a score s, and ordered thresholds map scores to grades:
P(grade > k) = sigmoid(s - threshold[k]) (McCullagh 1980).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakeline.llm.tokens import hash_strings, mix64, split_words

FEATURE_BITS = 22
STEM_LENGTHS = (4, 5)
# A feature's value is its relative term frequency raised to SHARE_EXPONENT. EXTRA_WORDS is added to
# each text's length as smoothing, so that a word in a very short text does not dominate.
SHARE_EXPONENT = 0.6
EXTRA_WORDS = 50
EDGE_PUNCTUATION = ".,;:!?\"'()"
# Word shapes collapse each run of lower-case letters, upper-case letters or digits to a placeholder.
SHAPE_RULES = (
    (r"\p{Ll}+", "a"),
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"\p{N}+", "0"),
)

# A feature is relevant only if its G statistic exceeds ASSOCIATION_THRESHOLD, which rarely happens
# by chance. Its score is shrunk by adding DAMPING_TEXTS to its document frequency.
ASSOCIATION_THRESHOLD = 8.0
DAMPING_TEXTS = 5
MAX_STEPS = 150


class SparseFeatures(NamedTuple):
    """A sparse feature matrix with ``n_texts`` rows, in coordinate (COO) format sorted by row."""

    n_texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_texts)


class OrdinalModel(NamedTuple):
    """Fitted ``weights`` for the features in ``columns``, and thresholds between adjacent grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per grade."""
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[self.columns] = self.weights
        return np.diff(
            _cumulative_probabilities(features.times(weights), self.thresholds), axis=1
        )


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Compute sublinear term frequencies of the hashed words, stems and word shapes in each text.

    The shape feature also encodes whether a word repeats the previous word.
    """
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, EDGE_PUNCTUATION))
    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS]
    shapes = words.vocabulary
    for pattern, replacement in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (words.positions() > 0)

    def hash_to_buckets(strings: pa.Array, seed: int) -> np.ndarray:
        return (
            mix64(hash_strings(strings), seed) >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)

    feature_groups = [
        words.spread(hash_to_buckets(terms, i))
        for i, terms in enumerate([shapes, normalized, *stems])
    ]
    feature_groups[0] ^= is_repeat
    flat_indices = (words.owners << FEATURE_BITS) | np.stack(feature_groups)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, 1 << FEATURE_BITS)
    values = (counts / (words.counts[rows] + EXTRA_WORDS)).astype(
        np.float32
    ) ** SHARE_EXPONENT
    return SparseFeatures(
        len(texts), rows.astype(np.int32), columns.astype(np.int32), values
    )


def fit_ordinal_model(
    features: SparseFeatures,
    ratings: np.ndarray,
    penalty: float,
    balanced: bool = False,
) -> OrdinalModel:
    """Fit the model to ``ratings`` by maximum likelihood with an adaptive ridge penalty.

    Only a few of the hundreds of words in a text may determine its grade. Features with a stronger
    univariate association with the grades are therefore penalized less, and features with no
    association are dropped.

    If ``balanced``, samples are reweighted so that every grade contributes equally to the likelihood.
    """
    grades, labels, class_counts = np.unique(
        ratings, return_inverse=True, return_counts=True
    )
    sample_weight = (
        len(labels) / (len(grades) * class_counts[labels]) if balanced else 1.0
    )
    columns, scales = _score_feature_relevance(features, labels)
    column_map = np.full(1 << FEATURE_BITS, -1, np.int32)
    column_map[columns] = np.arange(len(columns))
    selected = np.flatnonzero(column_map[features.columns] >= 0)
    col_indices = column_map[features.columns[selected]].astype(np.intp)
    row_indices = features.rows[selected].astype(np.intp)
    scaled = SparseFeatures(
        features.n_texts,
        row_indices,
        col_indices,
        features.values[selected] * scales[col_indices],
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, and the first threshold followed by the positive threshold gaps."""
        weights, threshold_params = np.split(params, [len(columns)])
        return weights, np.append(
            threshold_params[:1], np.exp(np.minimum(threshold_params[1:], 20))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack(params)
        cdf = _cumulative_probabilities(scaled.times(weights), np.cumsum(gaps))
        lower, upper = (
            cdf[np.arange(len(labels)), labels + offset] for offset in (0, 1)
        )
        likelihood = np.maximum(upper - lower, 1e-300)
        score_grad = sample_weight * (1 - upper - lower)
        slope = sample_weight / likelihood
        weight_grad = np.bincount(
            col_indices, score_grad[row_indices] * scaled.values, len(columns)
        )
        threshold_grad = np.bincount(
            labels, lower * (1 - lower) * slope, len(grades) + 1
        )
        threshold_grad -= np.bincount(
            labels + 1, upper * (1 - upper) * slope, len(grades) + 1
        )
        gap_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1] * np.append(1, gaps[1:])
        loss = (
            penalty / 2 * weights @ weights - (sample_weight * np.log(likelihood)).sum()
        )
        return loss, np.append(weight_grad + penalty * weights, gap_grad)

    x0 = np.zeros(len(columns) + max(len(grades) - 1, 0))
    weights, gaps = unpack(_minimize_lbfgs(objective, x0, MAX_STEPS) if len(x0) else x0)
    return OrdinalModel(grades, np.cumsum(gaps), columns, weights * scales)


def _score_feature_relevance(
    features: SparseFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by a G-test against the labels, returning their columns and scores."""
    doc_freq = np.bincount(features.columns, minlength=1 << FEATURE_BITS)
    columns = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[columns]
    totals = np.zeros((labels.max(initial=0) + 1, len(columns)))
    for label in range(len(totals)):
        in_class = (labels == label)[features.rows]
        sums = np.bincount(
            features.columns[in_class], features.values[in_class], 1 << FEATURE_BITS
        )
        totals[label] = sums[columns] + 1e-12
    observed = totals / totals.sum(0)
    expected = totals.sum(1, keepdims=True) / max(totals.sum(), 1e-12)
    excess = (
        2 * doc_freq * (observed * np.log(observed / expected)).sum(0)
        - ASSOCIATION_THRESHOLD
    )
    return columns[excess > 0], (excess / (doc_freq + DAMPING_TEXTS))[excess > 0]


def _cumulative_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade <= k) for every k, with zeros in the first column and ones in the last."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((cutpoints - scores[:, None]) / 2)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while True:
            expected_decrease = -(gradient @ direction)
            if expected_decrease <= 1e-7 * max(loss, 1):
                return params
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
