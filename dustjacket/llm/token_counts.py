"""Exact token counts using a two-tier map-side lookup; pre-tokens are never shuffled.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to the worker's local cache, and only cache misses reach the tokenizer.
"""

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_valid_utf8

from dustjacket.llm.kernels.hashing import HashTable
from dustjacket.llm.kernels.pretokens import (
    CachedTokenizer,
    Pretokens,
    validate_tokenizer_definition,
)
from dustjacket.llm.sampling import draw_sample, text_keys
from dustjacket.llm.tasks import (
    add_fields,
    to_utf8_bytes,
    broadcast_model,
    apply_text_kernel,
)

MAX_FREQUENT_PRETOKENS = 1 << 18


def load_encoder(tokenizer_file: str) -> CachedTokenizer:
    """Load a byte-level BPE tokenizer from a JSON file. Executors do not need the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    return CachedTokenizer(definition)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8("text")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without adding special tokens.

    A special token that appears literally in a text counts as one token. Null and empty texts have
    0 tokens, and duplicate rows are preserved. Frequent pre-tokens come from a sample limited by
    ``sample_rows`` and ``sample_bytes``, which affect performance but never the counts.
    """
    encoder = load_encoder(tokenizer_file)
    sample = draw_sample(
        docs, text_keys(docs, lit(0).alias("label")), sample_rows, sample_bytes
    )
    count_lookup = _build_token_count_lookup(
        Pretokens(to_utf8_bytes(sample.texts)), encoder
    )
    lookup_broadcast = broadcast_model(docs.sparkSession, (count_lookup, encoder))

    def count_batch_tokens(texts: list[bytes]) -> dict:
        lookup, cached_encoder = lookup_broadcast.value
        pretokens = Pretokens(texts)
        lengths = lookup.get(pretokens.hashes.values).astype(np.int64)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = cached_encoder.lengths(pretokens, miss_indices)
        return {"n_tokens": pretokens.hashes.sums(lengths, np.int64)}

    return add_fields(
        docs, apply_text_kernel(count_batch_tokens, "n_tokens long", valid_utf8_text())
    )


def _build_token_count_lookup(
    pretokens: Pretokens, encoder: CachedTokenizer
) -> HashTable:
    """Build a hash table of one-byte token counts for the most frequent repeated pre-tokens."""
    hashes, first_indices, counts = np.unique(
        pretokens.hashes.values, return_index=True, return_counts=True
    )
    top_indices = np.argsort(-counts)[
        : min(np.count_nonzero(counts > 1), MAX_FREQUENT_PRETOKENS)
    ]
    lengths = encoder.lengths(pretokens, first_indices[top_indices])
    fits_uint8 = lengths < 256
    return HashTable.of(
        hashes[top_indices][fits_uint8], lengths[fits_uint8].astype(np.uint8)
    )
