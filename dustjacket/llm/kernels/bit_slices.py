"""Top-k inner products on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A column of integers is stored as a list of bitmaps, least significant bit first, with 64 rows per
word. Addition uses only AND, OR and XOR. The bitmaps have leading batch axes, so each operation is
vectorized across terms and queries.
"""

from itertools import zip_longest

import numpy as np

from dustjacket.kernels.arrays import cumcount

SlicedNumber = list[np.ndarray]


class BitSlicedIndex:
    """Index of integer rows: ``slices[b, a]`` is bit ``b`` of attribute ``a`` minus its minimum."""

    def __init__(self, slices: np.ndarray, minimums: np.ndarray):
        self.slices = slices
        self.minimums = minimums
        # Negative weights add the complement, which offsets every row's score by the same constant.
        # The last term is zero and pads queries that have fewer terms than others.
        self._terms = np.concatenate(
            [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
        )

    @classmethod
    def of(cls, rows: np.ndarray) -> "BitSlicedIndex":
        minimums = rows.min(axis=0)
        shifted = (rows - minimums).T
        n_bits = max(int(shifted.max()).bit_length(), 1)
        return cls(
            np.stack([to_bitmaps(shifted >> bit & 1) for bit in range(n_bits)]),
            minimums,
        )

    def rows(self, indices: np.ndarray) -> np.ndarray:
        """Reconstruct the rows at ``indices`` from the bit slices."""
        bits = self.slices.view(np.uint8)[:, :, indices >> 3] >> (indices & 7) & 1
        return np.einsum("bar,b->ra", bits, 1 << np.arange(len(bits))) + self.minimums

    def top(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and row indices of the top ``k`` rows in each query's ``allowed`` bitmap.

        Slices are scanned from most to least significant. Rows still tied after the last slice have
        identical scores and fill the remaining positions in row order.
        """
        selected, tied = np.zeros_like(allowed), allowed
        for bits in reversed(self._scores(queries)):
            higher = tied & bits
            exceeds_k = _popcount(selected | higher)[:, None] > k
            selected = np.where(exceeds_k, selected, selected | higher)
            tied = np.where(exceeds_k, higher, tied & ~bits)
        tied_query, tied_row = _set_bit_positions(tied)
        in_top_k = cumcount(tied_query) < (k - _popcount(selected))[tied_query]
        top_query, top_row = _set_bit_positions(selected)
        return np.concatenate([top_query, tied_query[in_top_k]]), np.concatenate(
            [top_row, tied_row[in_top_k]]
        )

    def _scores(self, queries: np.ndarray) -> SlicedNumber:
        """Compute each query's inner product with every row, up to a per-query constant."""
        n_attributes = queries.shape[1]
        zero_term = self._terms.shape[1] - 1
        magnitudes = np.abs(queries)
        terms = np.arange(n_attributes) + n_attributes * (queries < 0)
        total = []
        for shift in range(int(magnitudes.max()).bit_length()):
            is_set = magnitudes >> shift & 1
            active_terms = np.sort(np.where(is_set, terms, zero_term))[
                :, : max(is_set.sum(axis=1).max(), 1)
            ]
            partial_sum = _tree_sum(
                [bits.take(active_terms.T, axis=0) for bits in self._terms]
            )
            total[shift:] = _add(total[shift:], partial_sum)
        return total


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    packed = np.packbits(bits.astype(bool), axis=1, bitorder="little")
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    ).view("<u8")


def _add(left: SlicedNumber, right: SlicedNumber) -> SlicedNumber:
    zero = np.zeros_like(right[0])
    total, carry = [], zero.copy()
    for a, b in zip_longest(left, right, fillvalue=zero):
        half_sum = a ^ b
        total.append(half_sum ^ carry)
        carry &= half_sum
        carry |= np.bitwise_and(a, b, out=half_sum)
    return [*total, carry] if carry.any() else total


def _tree_sum(terms: SlicedNumber) -> SlicedNumber:
    """Sum along the first axis by pairwise reduction."""
    unpaired_sum = []
    while (count := len(terms[0])) > 1:
        half = count // 2
        if count % 2:
            unpaired_sum = _add(unpaired_sum, [bits[-1] for bits in terms])
        terms = _add(
            [bits[:half] for bits in terms], [bits[half : 2 * half] for bits in terms]
        )
    return _add(unpaired_sum, [bits[0] for bits in terms])


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _set_bit_positions(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little")
    return np.divmod(np.flatnonzero(bits.view(bool)), bits.shape[1])
