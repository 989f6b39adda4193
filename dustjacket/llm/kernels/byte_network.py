"""Byte-level convolutional network with multiple filter widths, max pooling and a softmax."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dustjacket.kernels.arrays import spans
from dustjacket.llm.kernels.ragged import Ragged, lengths_to_offsets, ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that the widest filter is applied exactly once at every byte offset.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_EMBEDDING_SIZE = 8
_INFERENCE_BATCH_SIZE = 32
_TRAIN_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_TRUNCATED_WINDOW_FRACTION = 0.3


class ByteNetwork:
    """Classifies texts into ``n_classes`` classes using windows of ``WINDOW_BYTES`` bytes."""

    def __init__(self, n_classes: int, filters_per_width: int, seed: int):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        # All filters share one matrix, with narrower filters zero-padded to the maximum width.
        self._in_filter = (
            np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)[:, None] < widths
        )
        self.embeddings = self._noise(0.5, 256, _EMBEDDING_SIZE)
        self.filters = self._noise(0.2, *self._in_filter.shape) * self._in_filter
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = self._noise(0.1, len(widths), n_classes)
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's class probabilities as a byte-weighted mean over its windows."""
        data, offsets = _concat_texts(texts)
        lengths = np.diff(offsets)
        n_windows = -(-lengths // _STRIDE)
        window_idx = Ragged.from_lengths(
            ranges(np.zeros_like(n_windows), n_windows), n_windows
        )
        text_idx = window_idx.owners()
        starts = offsets[text_idx] + _STRIDE * window_idx.values
        remaining = offsets[text_idx + 1] - starts

        pooled = np.empty((len(starts), len(self.filter_bias)), np.float32)
        for batch in spans(len(starts), _INFERENCE_BATCH_SIZE):
            ngrams = _extract_ngrams(
                _extract_windows(data, starts[batch], remaining[batch])
            )
            pooled[batch] = self._responses(ngrams).max(axis=0)
        weighted_probs = self._classify(pooled)[1].T * (
            np.minimum(remaining, _STRIDE) / lengths[text_idx]
        )
        return np.stack(
            [window_idx.sums(class_probs) for class_probs in weighted_probs], axis=1
        )

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int) -> None:
        """Train with Adam on random windows of non-empty texts, truncating some to mimic short texts."""
        data, offsets = _concat_texts(texts)
        first_moments = [np.zeros_like(param) for param in self.parameters]
        second_moments = [np.zeros_like(param) for param in self.parameters]
        for step in range(1, steps + 1):
            text_idx = self._random.integers(len(texts), size=_TRAIN_BATCH_SIZE)
            text_starts = offsets[text_idx]
            text_ends = offsets[text_idx + 1]
            starts = self._random.integers(
                text_starts, np.maximum(text_ends - _STRIDE, text_starts + 1)
            )
            max_lengths = self._random.integers(
                8, WINDOW_BYTES / _TRUNCATED_WINDOW_FRACTION, len(text_idx)
            )
            windows = _extract_windows(
                data, starts, np.minimum(text_ends - starts, max_lengths)
            )

            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            _, gradients = self.loss_and_gradients(windows, labels[text_idx])
            for param, grad, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                param -= learning_rate * m / (np.sqrt(v) + 1e-8)

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list]:
        """Return the mean cross-entropy loss and its gradient for each of ``parameters``."""
        rows = np.arange(len(windows))
        ngrams = _extract_ngrams(windows)
        feature_maps = self._responses(ngrams)
        hidden, errors = self._classify(feature_maps.max(axis=0))
        loss = -np.log(errors[rows, labels] + 1e-30).mean()
        errors[rows, labels] -= 1
        errors /= len(windows)

        grad_pooled = (errors @ self.output.T) * (hidden > 0)
        argmax_ngrams = ngrams[feature_maps.argmax(axis=0), rows[:, None]]
        patches = self.embeddings.take(argmax_ngrams, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return loss, [
            np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), grad, 256)
                    for grad in grad_patches.T
                ],
                axis=1,
            ),
            np.einsum("wfk,wf->kf", patches, grad_pooled) * self._in_filter,
            grad_pooled.sum(axis=0),
            hidden.T @ errors,
            errors.sum(axis=0),
        ]

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the convolution output, indexed by position, window and filter."""
        patches = self.embeddings.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _noise(self, scale: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, scale, shape).astype(np.float32)


def _concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join([*texts, bytes(WINDOW_BYTES)]).lower()
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        np.array([len(text) for text in texts])
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract ``WINDOW_BYTES`` bytes at each start offset, zero-padded beyond the given length."""
    mask = np.arange(WINDOW_BYTES) < lengths[:, None]
    return sliding_window_view(data, WINDOW_BYTES)[starts] * mask


def _extract_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and window."""
    return sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
