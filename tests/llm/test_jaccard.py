"""Test the blocked Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dustjacket.llm import jaccard, queries
from dustjacket.llm.kernels import incidence
from dustjacket.llm.kernels.ragged import Ragged
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import jaccard_groups
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, mutate_text, generate_text


def make_edge_case_rows() -> list[tuple]:
    """Build near-threshold clusters, a long chain, a shared passage, duplicates and edge cases."""
    words = generate_text(2, 400).split()
    passage = generate_text(3, 40)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(mutate_text(generate_text(1, 100), i % 5, i) for i in range(60)),
        *(" ".join(words[start : start + 60]) for start in range(0, 200, 6)),
        *(f"{passage} {generate_text(100 + i, i % 15)}" for i in range(45)),
        *(
            " ".join(words[300 : 300 + length])
            for length in (4, 5, 7, 8, 33, 34, 44, 58)
        ),
        *[generate_text(4)] * 70,
        generate_text(5, 20_000),
        mutate_text(generate_text(5, 20_000), 300, 0),
        f"{generate_text(5, 14_000)} {generate_text(6, 6000)}",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:9],
        (None, generate_text(4)),
        (None, generate_text(7)),
        (None, generate_text(7)),
        (0, generate_text(8)),
    ]


@pytest.mark.parametrize("sizes", [(1, 1), (1, 60), (70, 90)])
def test_intersection_sizes_combine_dense_and_sparse_columns(monkeypatch, sizes):
    monkeypatch.setattr(incidence, "_CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    matrices = [
        rng.random((n_rows, 800)) < 1 / np.arange(1, 801) ** 0.7 for n_rows in sizes
    ]
    left, right = (
        Ragged.from_lengths(np.nonzero(matrix)[1], matrix.sum(axis=1))
        for matrix in matrices
    )
    assert (
        incidence.intersection_sizes(left, right)
        == matrices[0] @ matrices[1].T.astype(int)
    ).all()


def test_counts_shared_shingles_across_batches_and_emits_hot_keys_twice():
    batches = {0: [b"a b c"], 1: [b"c d e", *[b"x y"] * 40]}
    blocks = pa.Table.from_batches(
        incidence.split_column_blocks(
            incidence.shingle_sets(texts, 1), offset + np.arange(len(texts)), 1
        )
        for offset, texts in batches.items()
    )
    assert len(Ragged.from_arrow(blocks["keys"]).values) == 10
    expected = [(0, 1), (1, 1), *((row_id, 2) for row_id in range(2, 42))]
    assert (
        collect_rows(incidence.total_shared(incidence.count_shared(blocks, 3)))
        == expected
    )


def test_hot_shingle_does_not_skew_column_blocks():
    blocks = incidence.split_column_blocks(
        incidence.shingle_sets([b"x"] * 800, 1), np.arange(800), 8
    )
    assert Ragged.from_arrow(blocks["owners"]).lengths.max() <= 102


def test_components_match_brute_force_with_small_blocks(spark):
    rows = make_edge_case_rows()
    actual_df = jaccard.jaccard_components(documents(spark, rows), rows_per_block=8)
    assert_same_rows(actual_df, [row[:3] for row in jaccard_groups(rows)])


def test_counts_each_edge_once_with_custom_threshold(spark):
    rows = make_edge_case_rows()
    actual_df = jaccard.jaccard_components(
        documents(spark, rows), width=3, percent=60, count_links=True, rows_per_block=8
    )
    assert_same_rows(actual_df, jaccard_groups(rows, 3, 60))


def test_large_cluster_deduplicates_to_one_row_with_minimal_replication(
    spark, monkeypatch
):
    assignment_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_multiply(assignments_df, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    near_duplicates = [
        (i // 2, mutate_text(generate_text(1, 150), 1, i)) for i in range(10, 3010)
    ]
    other_rows = [
        (1, None),
        (1, None),
        (2, " "),
        (3, generate_text(3)),
        (None, generate_text(4)),
    ]
    docs = documents(spark, [*near_duplicates, *other_rows, *other_rows[-2:]])
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sum(assignment_counts) < 1.05 * len(
        {text for _, text in near_duplicates}
    )
    expected = [(row[0], "own") for row in [*other_rows, near_duplicates[0]]]
    assert_same_rows(deduped_df.select("doc_id", "row_key"), expected)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard.jaccard_components(documents(spark, []), percent=0)


def test_near_duplicate_groups_query_matches_brute_force(spark, sample_tables, sample):
    expected = [
        row[:3] for row in jaccard_groups(sample("documents", "doc_id", "text"))
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_tables), expected)
