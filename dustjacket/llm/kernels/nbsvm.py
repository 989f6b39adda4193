"""A support vector machine with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators for word n-grams and word-shape n-grams. Shape features let the model
detect all-caps text, symbol runs and repeated words, even for out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np

from dustjacket.llm.kernels.hashing import ngram_hashes, mix64
from dustjacket.llm.kernels.ragged import Ragged, run_start_mask
from dustjacket.llm.kernels.words import WHITE_SPACE, Words, make_translation_table

FEATURE_BITS = 20

_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3)
_MAX_SHAPE_LENGTH = 12
_CASED_WORDS = make_translation_table(WHITE_SPACE, fold_case=False)

# Lowercase, uppercase, digits and non-ASCII bytes form four classes; other bytes get one each.
_BYTE_CLASSES = np.minimum(np.arange(256, dtype=np.uint64), 128)
for _alike in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASSES[list(_alike.encode())] = ord(_alike[0])


@dataclass(frozen=True)
class Machine:
    """A linear SVM over binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: Ragged, is_positive: np.ndarray, cost: float, seed: int
    ) -> "Machine":
        ratios = log_count_ratios(features, is_positive)
        rows = list(
            zip(features, Ragged(_scale_features(features, ratios), features.offsets))
        )
        weights, bias = dual_coordinate_descent(
            rows, is_positive, len(ratios), cost, seed
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, features: Ragged) -> np.ndarray:
        terms = _scale_features(features, self.ratios) * self.weights.take(
            features.values
        )
        return features.sums(terms) + self.bias


def ngram_indicators(texts: list[bytes]) -> Ragged:
    """Return the distinct hashed n-gram feature indices of each text."""
    words = Words(texts, _CASED_WORDS)
    hashes = words.hashes()
    key_dtype = np.min_scalar_type(len(texts) << FEATURE_BITS)
    text_prefixes = hashes.owners().astype(key_dtype) << FEATURE_BITS
    is_repeat = ~(run_start_mask(hashes.values) | run_start_mask(text_prefixes))
    shapes = (
        _BYTE_CLASSES.take(words.data[words.starts]) << 16
        | _BYTE_CLASSES.take(words.data[words.ends - 1]) << 8
        | np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).astype(np.uint64)
        << 1
        | is_repeat
    )
    keys = []
    for symbols, orders in (
        (hashes.values, _WORD_ORDERS),
        (mix64(shapes), _SHAPE_ORDERS),
    ):
        for order in orders:
            indices = (ngram_hashes(symbols, order) >> (64 - FEATURE_BITS)).astype(
                key_dtype
            )
            start_prefixes = text_prefixes[: len(indices)]
            keys.append(
                (start_prefixes | indices)[start_prefixes == text_prefixes[order - 1 :]]
            )
    keys = np.sort(np.concatenate(keys))
    keys = np.compress(run_start_mask(keys), keys)
    indices = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return Ragged.from_owners(indices, keys >> FEATURE_BITS, len(texts))


def log_count_ratios(features: Ragged, is_positive: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or 0 if unseen."""
    positive_mask = np.repeat(is_positive, features.lengths)
    pos_counts, neg_counts = (
        np.bincount(features.values[mask], minlength=1 << FEATURE_BITS)
        for mask in (positive_mask, ~positive_mask)
    )
    is_seen = (pos_counts + neg_counts) > 0
    pos_counts = pos_counts[is_seen] + 1
    neg_counts = neg_counts[is_seen] + 1
    ratios = np.zeros(len(is_seen), np.float32)
    ratios[is_seen] = np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    seed: int,
    tolerance: float = 0.1,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared norm plus ``cost`` times the hinge loss.

    Each row is a pair of feature indices and values. Follows Hsieh et al., "A Dual Coordinate
    Descent Method for Large-scale Linear SVM", 2008.
    """
    rng = np.random.default_rng(seed)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    duals = [0.0] * len(rows)
    weights = np.zeros(n_features)
    bias = 0.0
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            indices, values = rows[row]
            row_weights = weights.take(indices)
            gradient = signs[row] * (float(row_weights @ values) + bias) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_dual != duals[row]:
                step = (new_dual - duals[row]) * signs[row]
                weights[indices] = row_weights + step * values
                bias, duals[row] = bias + step, new_dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def fit_sigmoid(
    margins: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds (Platt scaling, 1999).

    A weak prior of slope 2 and intercept 0 dominates when there are few or no margins.
    """
    design_matrix = np.stack([margins, np.ones(len(margins))], axis=1)
    weights = weights * len(weights) / max(weights.sum(), 1)
    coefficients = prior = np.array([2.0, 0.0])
    # This is an upper bound on the curvature, so its inverse is a safe step size.
    max_curvature = 0.25 * weights @ (design_matrix**2).sum(axis=1) + 1
    for _ in range(2000):
        errors = weights * (sigmoid(design_matrix @ coefficients) - is_positive)
        coefficients = (
            coefficients
            - (errors @ design_matrix + coefficients - prior) / max_curvature
        )
    return coefficients


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _scale_features(features: Ragged, ratios: np.ndarray) -> np.ndarray:
    values = ratios.take(features.values)
    norms = np.maximum(np.sqrt(features.sums(values * values)), 1e-12).astype(
        np.float32
    )
    return values / np.repeat(norms, features.lengths)
