"""Test the helpers shared by all text operators."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dustjacket.llm.kernels.hashing import HashTable
from dustjacket.llm.kernels.ragged import iter_bounded_slices
from dustjacket.llm.kernels.words import (
    WHITESPACE_TRANSLATION,
    ALPHANUMERIC_TRANSLATION,
    Words,
)
from dustjacket.llm.sampling import draw_sample, text_keys
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_text


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aaaabZ1_. \t\n\x1c\0Ü \N{OPEN BOOK}", max_size=40), max_size=6)
)
def test_word_splitting_and_hashing(texts):
    for translation, split in (
        (WHITESPACE_TRANSLATION, brute_force.words),
        (ALPHANUMERIC_TRANSLATION, brute_force.plain_words),
    ):
        hashes = Words([text.encode() for text in texts], translation).hashes()
        assert hashes.lengths.tolist() == [len(split(text)) for text in texts]
        words = [word for text in texts for word in split(text)]
        assert (
            len(set(zip(words, hashes.values)))
            == len(set(words))
            == len(set(hashes.values))
        )


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)]
    words += [b"\0" * length for length in range(1, 41)]
    assert len(set(Words(words, WHITESPACE_TRANSLATION).hashes().values)) == len(words)


def test_hash_table_resolves_collisions_and_enforces_capacity():
    keys = np.arange(100, dtype=np.uint64) << 7
    table = HashTable(60)
    table.put(keys[:30], np.arange(1, 31))
    table.put(keys[30:60], np.arange(31, 61))
    assert table.get(keys).tolist() == [*range(1, 61), *[0] * 40]
    with pytest.raises(OverflowError):
        table.put(keys[60:61], np.ones(1))


def test_bounded_slices_cover_all_items():
    slices = iter_bounded_slices(
        np.array([1, 1, 9, 2, 2, 0, 0, 0, 0]), max_total=4, max_count=3
    )
    assert [(span.start, span.stop) for span in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 9),
    ]


def test_sample_is_bounded_balanced_and_independent_of_order_and_partitioning(spark):
    rows = [
        (i, generate_text(i, 10), "rare" if i < 30 else "common") for i in range(600)
    ]
    rows += [(600, "a copy", "common")] * 300

    def sample_rows(input_rows, partitions, max_bytes):
        docs = documents(spark, input_rows, partitions)
        return draw_sample(
            docs, text_keys(docs, col("lang").alias("label")), 40, max_bytes
        )

    sample = sample_rows(rows, 3, 10**6)
    assert len(sample.texts.unique()) == 40 and (sample.labels == "rare").sum() > 10
    assert sample.weights.sum() == pytest.approx(601)
    assert set(zip(sample.texts.to_pylist(), sample.labels)) <= {
        row[1:] for row in rows
    }
    assert sample_rows(rows[::-1], 1, 10**6).texts.equals(sample.texts)
    assert 400 < sum(map(len, sample_rows(rows, 1, 500).texts.to_pylist())) <= 500
