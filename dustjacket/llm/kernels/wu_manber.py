"""Wu-Manber multi-pattern search (1994), using words as symbols.

The scan is vectorized over many cursors, each covering its own lane of consecutive words. A cursor
hashes only the block of words at its position, then advances as far as the shift table allows.
"""

import numpy as np
import pyarrow.compute as pc

from dustjacket.kernels.arrays import rows_as_bytes, factorize
from dustjacket.llm.kernels.hashing import combine_hashes
from dustjacket.llm.kernels.ragged import Ragged, iter_bounded_slices, ranges
from dustjacket.llm.kernels.words import ALPHANUMERIC_TRANSLATION, Words

_BLOCK_WORDS = 2
_LANE_WORDS = 96
_MAX_SHIFT_TABLE_BITS = 26
_COMPARISON_BATCH_SIZE = 1 << 18


class WindowSearch:
    """Matches every ``window``-word n-gram of the items. Shorter items must match in full."""

    def __init__(self, items: list[bytes], window: int):
        words = Words(items, ALPHANUMERIC_TRANSLATION)
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window)
        self._n_items = len(items)
        # The shortest pattern limits the maximum shift, so build separate tables for each length.
        self._patterns = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_ids = np.flatnonzero(lengths == length)
            starts = ranges(words.offsets[item_ids], word_counts[item_ids] - length + 1)
            self._patterns.append(Patterns(words, starts, length))

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, Ragged, Ragged]:
        """Return the word count, matched word positions and matched item indices of each text."""
        words = Words(texts, ALPHANUMERIC_TRANSLATION)
        is_hit = np.zeros(len(words), bool)
        match_keys = [np.zeros(0, np.int64)]
        for patterns in self._patterns:
            starts, matched_pattern_ids = patterns.occurrences(words)
            for offset in range(patterns.length):
                is_hit[starts + offset] = True
            text_ids, pattern_ids = np.unique(
                [words.text_of(starts), matched_pattern_ids], axis=1
            )
            item_ids = patterns.items.take(pattern_ids)
            match_keys.append(
                text_ids[item_ids.owners()] * self._n_items + item_ids.values
            )

        hits = np.flatnonzero(is_hit)
        hit_text_ids = words.text_of(hits)
        item_text_ids, item_ids = np.divmod(
            np.unique(np.concatenate(match_keys)), self._n_items
        )
        return (
            np.diff(words.offsets),
            Ragged.from_owners(
                hits - words.offsets[hit_text_ids], hit_text_ids, len(texts)
            ),
            Ragged.from_owners(item_ids, item_text_ids, len(texts)),
        )


class Patterns:
    """Deduplicated patterns of equal length, with their shift table and suffix-hash buckets."""

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.length = length
        self._words = words
        self._block = min(_BLOCK_WORDS, length)

        starts = starts[np.argsort(self._bucket_keys(words, starts))]
        codes = factorize(words.bytes_at(np.arange(len(words))))
        ngrams = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
        pattern_ids = factorize(rows_as_bytes(ngrams)).astype(np.int64)
        self._starts = starts[np.unique(pattern_ids, return_index=True)[1]]
        self._keys = self._bucket_keys(words, self._starts)
        radix = len(words.offsets)
        pattern_ids, item_ids = np.divmod(
            np.unique(pattern_ids * radix + words.text_of(starts)), radix
        )
        self.items = Ragged.from_owners(item_ids, pattern_ids, len(self._starts))

        max_shift = length - self._block + 1
        table_bits = min(
            (64 * max_shift * len(self._starts)).bit_length(), _MAX_SHIFT_TABLE_BITS
        )
        self._shifts = np.full(
            1 << table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[
                self._slots(words, self._starts + length - self._block - shift)
            ] = shift

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of each match. Matches never span texts."""
        starts = self.candidates(words)
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        keys = self._bucket_keys(words, starts)
        first = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - first
        matches = [np.zeros((2, 0), np.int64)]
        for batch in iter_bounded_slices(
            sizes, _COMPARISON_BATCH_SIZE, _COMPARISON_BATCH_SIZE
        ):
            positions = np.repeat(starts[batch], sizes[batch])
            pattern_ids = ranges(first[batch], sizes[batch])
            for offset in range(self.length):
                expected = self._words.bytes_at(self._starts[pattern_ids] + offset)
                is_match = np.asarray(
                    pc.equal(words.bytes_at(positions + offset), expected)
                )
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([positions, pattern_ids]))
        return tuple(np.hstack(matches))

    def candidates(self, words: Words) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        stops = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < stops
            cursors, stops = cursors[in_lane], stops[in_lane]
        return np.concatenate(candidate_starts)

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return combine_hashes(
            *(words.hashes_at(starts + offset) for offset in range(self._block))
        )

    def _slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts).view(np.int64) & (
            len(self._shifts) - 1
        )

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return keys that bucket patterns by suffix hash and sort each bucket by prefix hash."""
        suffix_hashes = self._block_hashes(words, starts + self.length - self._block)
        return (suffix_hashes << 32) | (self._block_hashes(words, starts) >> 32)
