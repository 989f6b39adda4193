"""Byte-level BPE encoding with a cache, so each distinct pre-token is tokenized only once.

A byte-level BPE tokenizer never merges across the start of whitespace, or between an ASCII letter
and the punctuation after it. Texts are split into pieces at those boundaries. A piece is usually
one pre-token and occasionally a few, and concatenating the pieces' token ids gives exactly the
token ids of the full text.
"""

import json
import string
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

from dustjacket.kernels.arrays import spans
from dustjacket.llm.kernels.hashing import PADDING, HashTable, hash_strings
from dustjacket.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from dustjacket.llm.kernels.words import WHITE_SPACE

MAX_CACHED_PRETOKENS = 1 << 21

_CACHED_IDS_PER_PRETOKEN = 6
_BYTES_PER_STRING = 512
_STRINGS_PER_CALL = 256
_PUNCTUATION = b".,;:!?"

# Per-byte flags: bits 0 and 1 mark the two sides of a whitespace split, 2 and 3 a punctuation one.
_FLAGS = bytes(
    (byte in WHITE_SPACE)
    | (byte > 32) << 1
    | (byte in _PUNCTUATION) << 2
    | (chr(byte) in string.ascii_letters) << 3
    for byte in range(256)
)
# Whether a character may be non-ASCII whitespace, indexed by its last two UTF-8 bytes.
_MULTIBYTE_SPACE_PREFIXES = np.zeros((256, 256), bool)
for _character in [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]:
    _MULTIBYTE_SPACE_PREFIXES[tuple(_character.encode()[-2:])] = True


class Pretokens:
    """Texts split into pieces, with bytes per piece in ``content`` and ``hashes`` per text."""

    def __init__(self, texts: list[bytes]):
        joined = b"".join([*texts, bytes(PADDING)])
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        is_split = _safe_split_mask(joined)
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        data = np.frombuffer(joined, np.uint8)
        self.content = Ragged(data, split_offsets)
        hashes = hash_strings(data, split_offsets[:-1], split_offsets[1:])
        self.hashes = Ragged(hashes, split_offsets.searchsorted(text_offsets))


class CachedTokenizer:
    """A tokenizer loaded from a JSON ``definition``, with a bounded cache.

    Neither the loaded tokenizer nor the cache is pickled; each worker builds its own.
    """

    def __init__(self, definition: str, cached_pieces: int = MAX_CACHED_PRETOKENS):
        self._definition = definition
        self._capacity = cached_pieces
        self._empty_cache()

    def __reduce__(self):
        return CachedTokenizer, (self._definition, self._capacity)

    def encode(self, texts: list[bytes]) -> Ragged:
        """Return the token ids of each text."""
        pieces = Pretokens(texts)
        entries = self._entries(pieces, np.arange(len(pieces.content)))
        lengths = entries & 0xFFFFFFFF
        ids = self._ids.take(ranges(entries >> 32, lengths))
        return Ragged.from_lengths(ids, pieces.hashes.sums(lengths, np.int64))

    def lengths(self, pieces: Pretokens, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each piece at ``indices``."""
        return self._entries(pieces, indices) & 0xFFFFFFFF

    def _entries(self, pieces: Pretokens, indices: np.ndarray) -> np.ndarray:
        """Return each piece's cache entry as ``offset << 32 | length``, tokenizing cache misses."""
        hashes = pieces.hashes.values[indices]
        entries = self._places.get(hashes)
        misses = np.flatnonzero(entries == 0)
        new_keys, first, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_pieces = pieces.content.take(indices[misses[first]])
        # A piece's byte length is an upper bound on its token count.
        if self._places.size + len(
            new_keys
        ) > self._places.capacity or self._used + len(new_pieces.values) > len(
            self._ids
        ):
            self._empty_cache(len(indices), len(pieces.content.values))
            return self._entries(pieces, indices)

        ids = self._ask_tokenizer(new_pieces)
        new_entries = (self._used + ids.offsets[:-1]) << 32 | ids.lengths
        self._ids[self._used : self._used + len(ids.values)] = ids.values
        self._used += len(ids.values)
        self._places.put(new_keys, new_entries)
        entries[misses] = new_entries[inverse]
        return entries

    def _empty_cache(self, min_pieces: int = 0, min_ids: int = 0) -> None:
        self._places = HashTable(max(self._capacity, min_pieces), np.int64)
        self._ids = np.empty(
            max(self._capacity * _CACHED_IDS_PER_PRETOKEN, min_ids), np.uint32
        )
        self._used = 0

    def _ask_tokenizer(self, pieces: Ragged) -> Ragged:
        """Tokenize pieces, concatenating them at safe split points to reduce tokenizer calls."""
        joined = pieces.values.tobytes()
        starts = pieces.offsets[:-1]
        is_break = (
            run_start_mask(starts // _BYTES_PER_STRING)
            | ~_safe_split_mask(joined)[starts]
        )
        bounds = [*starts[is_break].tolist(), len(joined)]
        texts = [joined[start:end].decode() for start, end in zip(bounds, bounds[1:])]
        ids = []
        for batch in spans(len(texts), _STRINGS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[batch], add_special_tokens=False
            ):
                ids += encoding.ids
        ids = np.array(ids, np.uint32)
        return Ragged(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(pieces.offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if splitting texts into pieces could change this tokenizer's output."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    split_chars = set((WHITE_SPACE + _PUNCTUATION).decode())
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be applied piece by piece"
        )
    for token in config.get("added_tokens", []):
        is_context_sensitive = any(map(token.get, ("lstrip", "rstrip", "single_word")))
        if is_context_sensitive or split_chars & set(token["content"]):
            raise ValueError(
                f"The added token {token['content']!r} reaches across pieces"
            )


def _safe_split_mask(joined: bytes) -> np.ndarray:
    """Return a mask of the bytes before which the text can safely be split."""
    flags = np.frombuffer(joined.translate(_FLAGS), np.uint8)
    is_split = np.zeros(len(flags), bool)
    is_split[1:] = flags[:-1] >> 1 & flags[1:] & 0b101
    data = np.frombuffer(joined, np.uint8)
    multibyte_ends = np.flatnonzero(is_split[2:] & (data[1:-1] >= 0x80)) + 2
    is_split[multibyte_ends] = ~_MULTIBYTE_SPACE_PREFIXES[
        data[multibyte_ends - 2], data[multibyte_ends - 1]
    ]
    return is_split
