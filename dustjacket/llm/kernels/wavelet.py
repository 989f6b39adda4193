"""A wavelet matrix over token ids; see "The Wavelet Matrix", Information Systems 47, 2015."""

from functools import cached_property

import numpy as np

from dustjacket.kernels.arrays import spans
from dustjacket.llm.kernels.ragged import lengths_to_offsets

_BLOCK_BITS = 512
_SYMBOL_BATCH_SIZE = 1 << 16
# For each position in a block, a mask of eight 64-bit words that selects the preceding bits.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)


class BitPlane:
    """A bit vector with rank and select, backed by one cumulative count per 512-bit block.

    ``packed`` uses little-endian bit order and is zero-padded to a whole number of blocks, with at
    least one bit of padding.
    """

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_BITS // 64)
        self.zeros = length - int(np.bitwise_count(self._blocks).sum())

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of the given bit value before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(
            self._blocks[block_ids] & _PREFIX_MASKS[bit_offsets]
        )
        n_ones = self._ones_before[block_ids] + popcounts.sum(axis=-1, dtype=np.int64)
        return np.where(bits, n_ones, positions - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of token ids, stored as the bit planes of their indices in ``alphabet``.

    The first plane holds the most significant bits. Each later plane is built after stably sorting
    the sequence by the previous bit. The alphabet is ordered by descending frequency, so the upper
    planes are mostly zeros and compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: list[bytes], length: int):
        self.alphabet = alphabet
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, chunks: list[np.ndarray]) -> "WaveletMatrix":
        """Build a wavelet matrix from the concatenation of non-empty token id arrays."""
        id_bound = max(int(chunk.max()) for chunk in chunks) + 1
        counts = sum(np.bincount(chunk, minlength=id_bound) for chunk in chunks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(id_bound, np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = np.concatenate([id_to_code.take(chunk) for chunk in chunks])

        plane_size = (len(codes) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        planes = []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            packed, low, high = [], [], []
            for batch in spans(len(codes), _SYMBOL_BATCH_SIZE):
                bits = codes[batch] & (1 << shift) != 0
                packed.append(np.packbits(bits, bitorder="little").tobytes())
                low.append(np.compress(~bits, codes[batch]))
                high.append(np.compress(bits, codes[batch]))
            planes.append(b"".join(packed).ljust(plane_size, b"\0"))
            np.concatenate(low + high, out=codes)
        return cls(alphabet, planes, len(codes))

    def codes(self) -> np.ndarray:
        """Decode the full sequence to alphabet indices by undoing the sorts in reverse order."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        unsorted = np.empty_like(codes)
        for shift, plane in enumerate(reversed(self.planes)):
            low = codes[: plane.zeros]
            high = codes[plane.zeros :]
            high |= 1 << shift
            packed = np.frombuffer(plane.packed, np.uint8)
            for batch in spans(self.length, _SYMBOL_BATCH_SIZE):
                target = unsorted[batch]
                bits = np.unpackbits(
                    packed[batch.start // 8 :], None, len(target), "little"
                )
                ones = np.flatnonzero(bits.view(bool))
                zeros = np.flatnonzero(~bits.view(bool))
                target[ones], high = high[: len(ones)], high[len(ones) :]
                target[zeros], low = low[: len(zeros)], low[len(zeros) :]
            codes, unsorted = unsorted, codes
        return codes

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return self.alphabet[codes]

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of ``token`` in the half-open range ``[start, stop)``."""
        return len(self._descend(self._bits_of(token), start, stop))

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        bits = self._bits_of(token)
        leaf_range = self._descend(bits, 0, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for batch in spans(len(positions), _SYMBOL_BATCH_SIZE):
            for plane, bit in zip(reversed(self.planes), reversed(bits)):
                positions[batch] = plane.select(
                    bit, positions[batch] - bit * plane.zeros
                )
        return positions

    def _bits_of(self, token: int) -> list[int] | None:
        matches = np.flatnonzero(self.alphabet == token).tolist()
        shifts = reversed(range(len(self.planes)))
        return [matches[0] >> shift & 1 for shift in shifts] if matches else None

    def _descend(self, bits: list[int] | None, start: int, stop: int) -> range:
        """Map symbols in ``[start, stop)`` matching ``bits`` to their range after the last sort."""
        if bits is None:
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in zip(self.planes, bits):
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return range(*bounds.tolist())
