"""Test bit-sliced vector search against brute-force pairwise scoring."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dustjacket.llm import queries
from dustjacket.llm.kernels.bit_slices import BitSlicedIndex, to_bitmaps
from dustjacket.llm.vector_search import top_inner_products
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.brute_force import top_k_by_dot_product
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).coalesce(2)
    return vectors_df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    rows=st.integers(1, 140),
    attributes=st.integers(1, 9),
    largest=st.sampled_from([0, 1, 3, 200, 2**27]),
    k=st.integers(1, 7),
)
def test_bit_sliced_index_returns_exact_top_k(rows, attributes, largest, k):
    rng = np.random.default_rng(rows)
    vectors, query_vectors = (
        rng.integers(-largest, largest + 1, (n, attributes)) for n in (rows, 4)
    )
    candidate_mask = rng.random((4, rows)) < 0.8
    index = BitSlicedIndex.of(vectors)
    np.testing.assert_array_equal(index.rows(np.arange(rows)), vectors)
    query_ids, row_ids = index.top(query_vectors, to_bitmaps(candidate_mask), k)
    for query_id, ranking in enumerate(
        np.argsort(-query_vectors @ vectors.T, kind="stable")
    ):
        assert sorted(row_ids[query_ids == query_id]) == sorted(
            ranking[candidate_mask[query_id, ranking]][:k]
        )


@pytest.mark.parametrize("blocks", [{}, {"rows_per_block": 20, "queries_per_block": 9}])
def test_handles_edge_case_vectors_ties_and_duplicates(spark, blocks):
    vectors = np.random.default_rng(0).normal(0, 0.3, (90, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [0.5] * 9,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [-1e-9],
    ]
    rows = [*enumerate([*edge_cases, *vectors.tolist()]), (None, [9.0] * 6)]
    corpus = [*rows, rows[9], rows[13]]
    actual_df = top_inner_products(
        table(spark, [*corpus, (500, [3e38] * 6)]),
        table(spark, rows[:25] * 2),
        **blocks
    )
    assert not re.search("Broadcast|Cartesian", get_executed_plan(actual_df))
    assert_same_rows(actual_df, top_k_by_dot_product(corpus, rows[:25]))


def test_handles_small_and_empty_tables(spark):
    small_df = table(spark, [(1, [1.0]), (2, [-0.5])])
    empty_df = table(spark, [])
    assert_same_rows(
        top_inner_products(small_df, small_df), [(1, 1, 2, -32768), (2, 1, 1, -32768)]
    )
    assert top_inner_products(table(spark, [(3, [math.nan])]), small_df).isEmpty()
    assert (
        top_inner_products(small_df, empty_df).isEmpty()
        and top_inner_products(empty_df, small_df).isEmpty()
    )


def test_best_inner_products_query_matches_brute_force(spark, sample_tables, sample):
    rows = sample("embeddings", "vec_id", "embedding")
    expected = top_k_by_dot_product(rows, [row for row in rows if row[0] % 50 == 0])
    assert_same_rows(queries.best_inner_products(spark, sample_tables), expected)
