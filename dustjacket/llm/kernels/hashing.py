"""Vectorized 64-bit hashing of byte strings, and a compact table keyed by those hashes."""

import numpy as np

from dustjacket.llm.kernels.ragged import lengths_to_offsets, ranges

# Bytes of padding a buffer must have after the last string to be hashed.
PADDING = 8

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    mixed = values + _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine the arrays element-wise into hashes that depend on argument order."""
    for other in others:
        hashes = hashes * _STEP + other
    return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    return combine_hashes(*(hashes[offset : offset + count] for offset in range(width)))


def hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``, reading it in 8-byte lanes."""
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    head = lanes[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
    hashes = combine_hashes(lengths.astype(np.uint64), head)

    long_idx = np.flatnonzero(lengths > 8)
    n_tail_lanes = (lengths[long_idx] - 1) // 8
    offsets = 8 * ranges(np.ones_like(n_tail_lanes), n_tail_lanes)
    string_idx = np.repeat(long_idx, n_tail_lanes)
    tail = lanes[starts[string_idx] + offsets] & _LEADING_BYTE_MASKS.take(
        lengths[string_idx] - offsets, mode="clip"
    )
    tail_hashes = combine_hashes(mix64(offsets.astype(np.uint64)), tail)
    hashes[long_idx] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_lanes)[:-1]
    )
    return hashes


class HashTable:
    """Maps up to ``capacity`` hashes to positive integers, using flat arrays and linear probing."""

    def __init__(self, capacity: int, dtype: type = np.int32):
        self.capacity = capacity
        self.size = 0
        self._mask = (1 << (2 * max(capacity, 1) - 1).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self._values = np.zeros(self._mask + 1, dtype)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        table = cls(len(keys), values.dtype)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = keys.view(np.int64) & self._mask
        values = self._values.take(slots)
        pending = np.flatnonzero((self._keys.take(slots) != keys) & (values != 0))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            values[pending] = probed_values = self._values.take(slots)
            is_collision = (self._keys.take(slots) != keys[pending]) & (
                probed_values != 0
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if self.size + len(keys) > self.capacity:
            raise OverflowError(f"The table holds at most {self.capacity} keys")
        self.size += len(keys)
        slots = keys.view(np.int64) & self._mask
        while len(keys):
            is_free = self._values[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            # When several keys collide on a free slot, the last write wins.
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask
