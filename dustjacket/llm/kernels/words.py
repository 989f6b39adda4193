"""Word tokenization over batches of UTF-8 bytes, without allocating a string per word."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from dustjacket.llm.kernels.hashing import PADDING, hash_strings
from dustjacket.llm.kernels.ragged import Ragged, lengths_to_offsets

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"


def make_translation_table(separators: Iterable[int], fold_case: bool = True) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    separators = set(separators)
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


WHITESPACE_TRANSLATION = make_translation_table(WHITE_SPACE)
# All non-ASCII bytes are treated as letters.
ALPHANUMERIC_TRANSLATION = make_translation_table(
    set(range(128)).difference((string.ascii_letters + string.digits).encode())
)


class Words:
    """The words in a batch of texts, indexed in order. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        joined = b" ".join([b"", *texts, b" " * PADDING]).translate(translation_table)
        self.data = np.frombuffer(joined, np.uint8)
        in_word = self.data != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.offsets = np.searchsorted(self._edges, text_starts, "right") // 2

    def __len__(self) -> int:
        return len(self._edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self._edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1::2]

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return Ragged(hash_strings(self.data, self.starts, self.ends), self.offsets)

    def hashes_at(self, indices: np.ndarray) -> np.ndarray:
        return hash_strings(self.data, self.starts[indices], self.ends[indices])

    def bytes_at(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(2 * indices)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, indices, "right") - 1
