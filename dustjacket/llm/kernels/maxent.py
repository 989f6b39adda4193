"""Maximum-entropy language model with hashed features and a class-factored softmax.

The output layer has ``WIDTH`` classes of ``WIDTH`` slots each. Half the slots are dedicated to the
most frequent words. All other words are bucketed into the remaining slots by suffix, and split a
slot's probability in proportion to their counts:

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | slot)

Each feature is hashed to a row of a fixed-size table that stores its weight for each of the
``WIDTH`` outputs. See Goodman, "Classes for Fast Maximum Entropy Training", 2001, and Mikolov
et al., "Strategies for Training Large Scale Neural Network Language Models", 2011.
"""

from collections.abc import Iterator

import numpy as np

from dustjacket.kernels.arrays import spans
from dustjacket.llm.kernels.hashing import HashTable, combine_hashes, mix64
from dustjacket.llm.kernels.ragged import Ragged, ranges
from dustjacket.llm.kernels.words import WHITESPACE_TRANSLATION, Words

WIDTH = 32
SLOTS = WIDTH * WIDTH
DEDICATED_SLOTS = SLOTS // 2

# Lags of the context words for each feature: bigram, trigram and one-word skip-gram.
FEATURES = ((1,), (1, 2), (2,))

_END_OF_TEXT = 0
_TOKENS_PER_STEP = 2048
_LEARNING_RATE = 0.3
_MAX_LOGIT = 30


def tokenize(texts: list[bytes]) -> tuple[Ragged, np.ndarray]:
    """Return each text's word hashes plus an end-of-text token, and each token's shared slot."""
    words = Words(texts, WHITESPACE_TRANSLATION)
    last_byte, second_last, third_last = (
        words.data[np.maximum(words.ends - offset, words.starts - 1)].astype(np.uint64)
        for offset in (1, 2, 3)
    )
    slot_in_class = mix64(second_last << 8 | third_last) % WIDTH
    shared_slots = (
        DEDICATED_SLOTS + last_byte % (WIDTH // 2) * WIDTH + slot_in_class
    ).astype(np.int32)
    hashes, ends = words.hashes(), words.offsets[1:]
    tokens = Ragged.from_lengths(
        np.insert(hashes.values, ends, _END_OF_TEXT), hashes.lengths + 1
    )
    return tokens, np.insert(shared_slots, ends, DEDICATED_SLOTS)


class Lexicon:
    """Stores the counts and slots of frequent tokens, and the smoothed count of every slot.

    Token counts use add-one smoothing, and each shared slot gets one extra count for unseen tokens.
    ``shared_masses`` holds the per-slot totals computed as if no token had a dedicated slot.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        shared: np.ndarray,
        shared_masses: np.ndarray,
    ):
        order = np.lexsort([hashes, -counts])
        self._ranks = HashTable.of(
            hashes[order], np.arange(1, len(order) + 1, dtype=np.int32)
        )
        self._counts = np.concatenate([[0], counts[order]])
        top_idx = order[:DEDICATED_SLOTS]
        self.masses = shared_masses - np.bincount(
            shared[top_idx], counts[top_idx] + 1, SLOTS
        )
        self.masses[: len(top_idx)] = counts[top_idx] + 1
        self.masses[DEDICATED_SLOTS:] += 1

    def look_up(self, tokens: Ragged, shared: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each token's slot and count. The count is 0 for tokens not in the lexicon."""
        ranks = self._ranks.get(tokens.values)
        slots = np.where((ranks > 0) & (ranks <= DEDICATED_SLOTS), ranks - 1, shared)
        return Ragged(slots, tokens.offsets), self._counts.take(ranks)


class SlotModel:
    """Models P(slot | history). With zero ``weights``, this is proportional to ``masses``."""

    def __init__(self, masses: np.ndarray, weights: np.ndarray):
        self.weights = weights
        priors = np.maximum(masses, 1e-9).reshape(WIDTH, WIDTH)
        # One row for each within-class softmax, plus a final row for the softmax over classes.
        priors = np.vstack([priors, priors.sum(axis=1)])
        self._biases = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def log10_probabilities(self, slots: Ragged) -> np.ndarray:
        log_probs = np.zeros(len(slots.values))
        for batch, bias_rows, targets, weight_rows in self._choices(slots):
            exp_logits, normalizers = self._odds(bias_rows, weight_rows)
            log_probs[batch] += np.log10(
                exp_logits[np.arange(len(exp_logits)), targets] / normalizers
            )
        return log_probs

    def learn(self, slots: Ragged, update_counts: np.ndarray) -> None:
        """Run mini-batch SGD on the tokens, decaying each row's rate with its ``update_counts``."""
        # View pairs of floats as complex numbers to halve the number of scatter-add writes.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(WIDTH // 2)
        for _, bias_rows, targets, weight_rows in self._choices(slots):
            gradient, normalizers = self._odds(bias_rows, weight_rows)
            gradient /= -normalizers[:, None]
            gradient[np.arange(len(targets)), targets] += 1
            for feature_rows in weight_rows:
                old_counts = update_counts[feature_rows]
                np.add.at(update_counts, feature_rows, 1.0)
                new_counts = update_counts[feature_rows]
                # Updates to the same row accumulate within a batch, so scale each one down.
                rates = _LEARNING_RATE / np.maximum(
                    np.sqrt(new_counts), (new_counts - old_counts) / 4
                )
                updates = (gradient * rates.astype(np.float32)[:, None]).view(
                    np.complex64
                )
                pair_idx = feature_rows[:, None] * len(pair_offsets) + pair_offsets
                np.add.at(weight_pairs, pair_idx.ravel(), updates.ravel())

    def _choices(
        self, slots: Ragged
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token slice, bias rows, targets, weight rows) per batch and softmax level."""
        contexts = _hash_contexts(slots)
        classes, slot_in_class = np.divmod(slots.values, WIDTH)
        for batch in spans(len(classes), _TOKENS_PER_STEP):
            root_rows = np.full(len(classes[batch]), WIDTH)
            for bias_rows, targets in (
                (root_rows, classes[batch]),
                (classes[batch], slot_in_class[batch]),
            ):
                hashes = combine_hashes(contexts[:, batch], bias_rows.astype(np.uint64))
                yield batch, bias_rows, targets, hashes.view(np.int64) & (
                    len(self.weights) - 1
                )

    def _odds(
        self, bias_rows: np.ndarray, weight_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self._biases.take(bias_rows, axis=0)
        for feature_rows in weight_rows:
            logits += self.weights.take(feature_rows, axis=0)
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        return exp_logits, np.einsum("tc->t", exp_logits)


def _hash_contexts(slots: Ragged) -> np.ndarray:
    """Hash every feature at every token, using a padding slot before the start of each text."""
    position = ranges(np.zeros(len(slots), np.int64), slots.lengths)
    lagged_slots = {
        lag: np.where(position >= lag, np.roll(slots.values, lag), SLOTS).astype(
            np.uint64
        )
        for lag in set().union(*FEATURES)
    }
    return np.stack(
        [
            combine_hashes(*(lagged_slots[lag] | (lag << 32) for lag in feature))
            for feature in FEATURES
        ]
    )
