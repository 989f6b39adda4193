"""Test token counts and token shards against reference tokenization of the full texts."""

import itertools
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from dustjacket.llm import queries
from dustjacket.llm.kernels.pretokens import CachedTokenizer
from dustjacket.llm.kernels.wavelet import WaveletMatrix
from dustjacket.llm.token_counts import count_tokens, load_encoder
from dustjacket.llm.token_shards import TokenShards, write_token_shards
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    write_tokenizer,
)

FRAGMENTS = [
    *"the s t ing 1 11 ' 's 'll . .. , ! é à 漢 \N{OPEN BOOK} <|endoftext|> <|end".split(),
    *"   \n\n\t\r\0\x1c\x7f\x85  ᠎ ​ 　",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "".join(FRAGMENTS),
    generate_text(0, 180_000),
    *(generate_text(i) for i in range(40)),
]
ROWS = [
    (None, "first"),
    *((i - 5, text) for i, text in enumerate(TEXTS)),
    *[(99, "copy")] * 30,
]
EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoders(small_tokenizer):
    """Return the reference tokenizer and an encoder with a cache small enough to overflow often."""
    tokenizer = Tokenizer.from_file(small_tokenizer)
    return tokenizer, CachedTokenizer(tokenizer.to_str(), cached_pieces=32)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_cached_tokenizer_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_rejects_tokenizer_without_regex_pretokenization(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(write_tokenizer(tmp_path / "whole.json", use_regex=False))


@pytest.mark.parametrize("sample_bytes", [0, 4000])
def test_counts_are_independent_of_first_tier_cache(
    spark, small_tokenizer, sample_bytes
):
    counts_df = count_tokens(
        documents(spark, ROWS), small_tokenizer, sample_bytes=sample_bytes
    )
    ids = reference_token_ids(small_tokenizer, [text for _, text in ROWS])
    expected = [(row[0], "own", len(tokens)) for row, tokens in zip(ROWS, ids)]
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_same_rows(counts_df.select("doc_id", "added", "n_tokens"), expected)


def test_invalid_utf8_counts_as_replacement_character(spark, small_tokenizer):
    counts_df = count_tokens(
        spark.sql("SELECT string(x'61ff') AS text"), small_tokenizer
    )
    assert counts_df.select("n_tokens").first()[0] == len(
        *reference_token_ids(small_tokenizer, ["a�"])
    )


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(1, 1), (700, 1), (512, 2), (1023, 5), (9000, 256), (150_000, 90_000)],
)
def test_wavelet_matrix_queries_match_original_sequence(length, symbols):
    ids = 7 * np.random.default_rng(0).integers(0, symbols, length)
    source_matrix = WaveletMatrix.of(
        [part for part in np.array_split(ids, 3) if len(part)]
    )
    matrix = WaveletMatrix(
        source_matrix.alphabet, [plane.packed for plane in source_matrix.planes], length
    )
    np.testing.assert_array_equal(matrix.alphabet[matrix.codes()], ids)
    np.testing.assert_array_equal(matrix.access(np.arange(length)[::-11]), ids[::-11])
    for token in (ids[0], ids[-1], 1):
        np.testing.assert_array_equal(
            matrix.occurrences(token), np.flatnonzero(ids == token)
        )
        assert (
            matrix.count(token, length // 3, length)
            == (ids[length // 3 :] == token).sum()
        )


@pytest.fixture(scope="module")
def stored(spark, small_tokenizer, tmp_path_factory):
    """Write token shards and return their path and the expected (doc_id, offset, tokens) rows."""
    path = tmp_path_factory.mktemp("shards")
    docs = documents(spark, ROWS[::-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_shards(docs, str(path), small_tokenizer, EOS_TOKEN_ID, shard_tokens=900)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ids = [
        [*tokens, EOS_TOKEN_ID]
        for tokens in reference_token_ids(small_tokenizer, [text for _, text in ROWS])
    ]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    return path, [
        (row[0], offset, tokens) for row, offset, tokens in zip(ROWS, offsets, ids)
    ]


def test_shards_round_trip(spark, stored):
    path, rows = stored
    expected = [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, offset, ids in rows
    ]
    assert_same_rows(TokenShards(spark, str(path)).documents(), expected)
    shards_df = spark.read.parquet(f"{path}/shards")
    assert shards_df.count() == len(list(path.glob("shards/*.zstd.parquet"))) > 10
    assert shards_df.filter("n_tokens > 900 AND size(doc_ids) > 1").isEmpty()


def test_shards_are_searched_without_decoding(spark, stored):
    shards = TokenShards(spark, str(stored[0]))
    doc_ids, token_ids = zip(
        *((doc_id, token) for doc_id, _, tokens in stored[1] for token in tokens)
    )
    start = len(token_ids) - 3000
    assert_same_rows(
        shards.tokens(start, start + 9000), enumerate(token_ids[start:], start)
    )
    expected_counts = [
        (token, token_ids.count(token)) for token in (EOS_TOKEN_ID, token_ids[0])
    ]
    assert_same_rows(
        shards.counts([EOS_TOKEN_ID, token_ids[0], 10**6]), expected_counts
    )
    eos_positions = [
        (doc_ids[i], i) for i, token in enumerate(token_ids) if token == EOS_TOKEN_ID
    ]
    assert_same_rows(shards.occurrences(EOS_TOKEN_ID), eos_positions)


def test_handles_empty_tables_and_rejects_overwrite(spark, small_tokenizer, tmp_path):
    empty_df = documents(spark, [])
    assert count_tokens(empty_df, small_tokenizer).isEmpty()
    shards = write_token_shards(empty_df, str(tmp_path), small_tokenizer, EOS_TOKEN_ID)
    assert shards.documents().isEmpty() and shards.tokens(0, 5).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_shards(empty_df, str(tmp_path), small_tokenizer, EOS_TOKEN_ID)


def test_token_queries_match_reference_tokenizer(
    spark, sample_tables, sample, installed_tokenizer
):
    doc_ids, texts = zip(*sample("documents", "doc_id", "text"))
    token_ids = reference_token_ids(installed_tokenizer, texts)
    expected_counts = [
        (doc_id, len(text.encode()), len(tokens), len(tokens) > 1024)
        for doc_id, text, tokens in zip(doc_ids, texts, token_ids)
    ]
    assert_same_rows(
        queries.document_token_counts(spark, sample_tables), expected_counts
    )
    offsets = itertools.accumulate((len(tokens) + 1 for tokens in token_ids), initial=0)
    expected_stored_rows = [
        (
            doc_id,
            offset,
            len(tokens) + 1,
            crc32(np.array([*tokens, EOS_TOKEN_ID], "<u4").tobytes()),
        )
        for doc_id, offset, tokens in zip(doc_ids, offsets, token_ids)
    ]
    assert_same_rows(
        queries.stored_token_ids(spark, sample_tables), expected_stored_rows
    )
