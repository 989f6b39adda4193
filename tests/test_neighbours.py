"""Check similarity joins against brute-force scoring for each join strategy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode

from dustjacket.kernels.arrays import to_list_array
from dustjacket.kernels.matching import TopKMatcher
from dustjacket.kernels.metrics import COSINE, SQUARED_DISTANCE, nearest_centroid
from dustjacket.operators import self_join
from dustjacket.operators.neighbours import (
    rank_target_by_distance,
    nearest,
    range_search,
)
from dustjacket.operators.pairing import (
    BLOCK_JOIN,
    BROADCAST_QUERIES,
    BROADCAST_CORPUS,
    JoinStrategy,
)
from dustjacket.operators.quantized import quantize, search_codes
from dustjacket.operators.self_join import HierarchyConfig, knn_self_join
from tests.brute_force import cosine
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows

PAIRINGS = {
    "few queries": BROADCAST_QUERIES,
    "small corpus": BROADCAST_CORPUS,
    "too many queries": JoinStrategy("queries", max_broadcast_rows=5, block_rows=16),
    "corpus too large": JoinStrategy("corpus", max_broadcast_rows=5, block_rows=16),
}


def make_queries_and_corpus(
    seed: int, n_queries: int, n_rows: int
) -> tuple[pa.Table, pa.Table]:
    """Sample both tables from a small pool with zero, scaled, huge and near-duplicate vectors."""
    rng = np.random.default_rng(seed)
    pool = rng.normal(size=(16, 24)).astype(np.float32)
    pool[1:5] = [0 * pool[0], 2 * pool[0], 2.0**100 * pool[5], pool[0] + 1e-4 * pool[6]]
    probabilities = [1 / 3, *[2 / 45] * 15]

    def make_table(count: int, key_column: str, vector_column: str) -> pa.Table:
        titles = pa.array(
            rng.choice(["a", "a", "b", "c", "", None], count), pa.string()
        )
        vectors = to_list_array(pool[rng.choice(16, count, p=probabilities)])
        return pa.table(
            {
                key_column: rng.permutation(count),
                "title": titles,
                vector_column: vectors,
            }
        )

    queries = make_table(n_queries, "query", "query_vector").rename_columns(
        {"title": "unlike"}
    )
    return queries, make_table(n_rows, "cover_id", "vector")


def score(metric, query: dict, row: dict) -> float:
    if metric is COSINE:
        return cosine(query["query_vector"], row["vector"])
    return float((np.subtract(query["query_vector"], row["vector"]) ** 2).sum())


def expected_ranking(
    metric, query: dict, rows: list[dict], dedup_keys=()
) -> list[dict]:
    sign = -1 if metric is COSINE else 1
    scored = [{**row, "score": score(metric, query, row)} for row in rows]
    best_by_key = {}
    for hit in sorted(scored, key=lambda hit: (sign * hit["score"], hit["cover_id"])):
        best_by_key.setdefault(
            tuple(hit[column] for column in dedup_keys or ["cover_id"]), hit
        )
    return list(best_by_key.values())


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    metric=st.sampled_from([COSINE, SQUARED_DISTANCE]),
    distinct=st.sampled_from([(), ("title",), ("title", "score")]),
    unlike=st.sampled_from([None, "title"]),
    in_cells=st.booleans(),
    batch_rows=st.sampled_from([1, 7, 100]),
)
def test_top_k_matcher_matches_brute_force(
    seed, metric, distinct, unlike, in_cells, batch_rows
):
    queries, corpus = make_queries_and_corpus(seed, 6, 60)
    queries = queries.append_column("wanted", [[1, 2, 3, 5, 12, 2**31]])
    if in_cells:
        queries = queries.append_column(
            "cells", [[[0], [1, 2], [], [2, 0, 1], [7], [0, 1]]]
        )
        corpus = corpus.append_column(
            "cell", [[hash(v[0]) % 3 for v in corpus["vector"].to_pylist()]]
        )
    expected = []
    for query in queries.to_pylist():
        rows = [
            row
            for row in corpus.to_pylist()
            if not in_cells or row["cell"] in query["cells"]
        ]
        rows = [row for row in rows if not unlike or row["title"] != query["unlike"]]
        hits = expected_ranking(metric, query, rows, distinct)[: query["wanted"]]
        expected += [
            (query["query"], hit["cover_id"], hit["score"], rank)
            for rank, hit in enumerate(hits, 1)
        ]
    matcher = TopKMatcher(
        metric, ["query"], ["cover_id", "title"], ["cover_id"], distinct, unlike
    )
    results = [
        pa.table(batch) for batch in matcher(queries, corpus.to_batches(batch_rows))
    ]
    rows = [
        tuple(row.values())
        for batch in results
        for row in batch.drop_columns("title").to_pylist()
    ]
    assert_same_rows(rows, expected)


@pytest.fixture(scope="module")
def sides(spark):
    queries, corpus = make_queries_and_corpus(1, 40, 90)
    queries = queries.drop_columns("unlike")
    dfs = [spark.createDataFrame(table).repartition(4) for table in (queries, corpus)]
    return *dfs, queries.to_pylist(), corpus.to_pylist()


@pytest.mark.parametrize("pairing", PAIRINGS.values(), ids=PAIRINGS)
@pytest.mark.parametrize(
    ("metric", "distinct"), [(COSINE, ("title", "score")), (SQUARED_DISTANCE, ())]
)
def test_nearest(sides, pairing, metric, distinct):
    queries_df, corpus_df, query_rows, corpus_rows = sides
    expected = [
        (query["query"], rank, hit["cover_id"], hit["title"], hit["score"])
        for query in query_rows
        for rank, hit in enumerate(
            expected_ranking(metric, query, corpus_rows, distinct)[1:5], start=1
        )
    ]
    result_df = nearest(
        queries_df, corpus_df, 4, metric, skip=1, distinct=distinct, pairing=pairing
    )
    assert ("query_block" in get_executed_plan(result_df)) == (
        pairing.max_broadcast_rows == 5
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", ["few queries", "too many queries"])
def test_each_query_vector_is_computed_once(spark, sides, name):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    queries_df = sides[0].mapInArrow(count_rows, sides[0].schema)
    assert nearest(queries_df, sides[1], 2, pairing=PAIRINGS[name]).count() == 80
    assert rows_computed.value == 40


@pytest.mark.parametrize("pairing", PAIRINGS.values(), ids=PAIRINGS)
def test_range_search(sides, pairing):
    queries_df, corpus_df, query_rows, corpus_rows = sides
    expected = [
        (query["query"], hit["cover_id"], hit["title"], hit["score"])
        for query in query_rows
        for hit in expected_ranking(COSINE, query, corpus_rows)
        if hit["score"] >= 0.3
    ]
    assert_same_rows(
        range_search(queries_df, corpus_df, 0.3, pairing=pairing), expected
    )
    assert range_search(queries_df, corpus_df, 1.5, pairing=pairing).isEmpty()


@pytest.mark.parametrize("pairing", PAIRINGS.values(), ids=PAIRINGS)
def test_rank_target_by_distance(sides, pairing):
    queries_df, corpus_df, query_rows, corpus_rows = sides
    targets_df = corpus_df.selectExpr(
        "cover_id AS query", "cover_id AS mark_id", "vector AS mark_vector"
    )
    expected = [
        (query["query"], rank)
        for query in query_rows
        for rank, hit in enumerate(
            expected_ranking(SQUARED_DISTANCE, query, corpus_rows), start=1
        )
        if hit["cover_id"] == query["query"]
    ]
    assert_same_rows(
        rank_target_by_distance(
            queries_df.join(targets_df, "query"), corpus_df, "cover_id", pairing
        ),
        expected,
    )


def test_nearest_skips_non_finite_vectors(spark):
    rows = [
        (1, [math.nan, 1.0]),
        (2, [None, 1.0]),
        (3, [math.inf, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    corpus_df = spark.createDataFrame(
        rows, "cover_id long, vector array<float>"
    ).coalesce(1)
    queries_df = spark.createDataFrame(
        [(0, [1.0, 0.0])], "query long, query_vector array<float>"
    )
    assert collect_rows(nearest(queries_df, corpus_df, 9)) == [(0, 1, 4, -1.0)]


def test_nearest_centroid_breaks_ties_by_lowest_index():
    centroids = np.array([[5.0, 5.0], [1.0, 1e6], [-1.0, 1e6], [1.0, 1e6]])
    cell_ids, distances = nearest_centroid(
        np.array([[0, 1e6], [-1e-3, 1e6], [1, 1e6]]), centroids
    )
    assert cell_ids.tolist() == [1, 2, 1] and distances[2] == 0


@pytest.mark.parametrize("pairing", PAIRINGS.values(), ids=PAIRINGS)
def test_quantized_search_matches_exact_search(sides, pairing):
    queries_df = sides[0]
    corpus_df = sides[1].select(col("cover_id").alias("id"), "vector")
    codes_df = corpus_df.select("id", quantize("vector").alias("code"))
    result_df = search_codes(
        queries_df, codes_df, corpus_df, 3, pairing=pairing
    ).select("query", "rank", "score")
    exact_df = nearest(queries_df, corpus_df, 3, SQUARED_DISTANCE, ties=["id"]).drop(
        "id"
    )
    assert_same_rows(result_df, collect_rows(exact_df))


def test_quantize_compresses_vector_at_least_8x(spark):
    df = spark.createDataFrame(
        [(np.linspace(-1, 1, 512).tolist(),)], "vector array<float>"
    )
    assert len(df.select(quantize("vector")).first()[0]) <= 512 * 4 / 8


@pytest.mark.parametrize(
    "pyramid", [HierarchyConfig(height=1), HierarchyConfig(3, probes=5, cell_vectors=5)]
)
def test_knn_self_join(spark, pyramid):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 1500)] + rng.normal(0, 0.3, (1500, 16))
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(1500) < 1 / 3, 0, rng.integers(0, 400, 1500))
    table = pa.table(
        {
            "id": np.arange(1500),
            "label": labels,
            "vector": to_list_array(vectors.astype("f")),
        }
    )
    hits = sorted(collect_rows(knn_self_join(spark.createDataFrame(table), 4, pyramid)))
    assert [hit[:2] for hit in hits] == [
        (row_id, rank) for row_id in range(1500) for rank in (1, 2, 3, 4)
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.where(
        labels[:, None] != labels, unit_vectors @ unit_vectors.T, -np.inf
    )
    assert [hit[3] for hit in hits] == pytest.approx(
        [similarities[hit[0], hit[2]] for hit in hits], abs=1e-6
    )
    kth_scores = np.sort(similarities)[:, -4]
    assert np.mean([hit[3] >= kth_scores[hit[0]] - 1e-6 for hit in hits]) >= 0.9


def test_knn_self_join_widens_search_when_probed_cells_only_have_same_label(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 8)).astype(np.float32)
    table = pa.table(
        {
            "id": np.arange(600),
            "label": np.arange(600) < 3,
            "vector": to_list_array(vectors),
        }
    )
    result_df = knn_self_join(
        spark.createDataFrame(table), 4, HierarchyConfig(probes=1, cell_vectors=8)
    )
    assert_same_rows(
        result_df.groupBy("id").count(),
        [(row_id, 4 if row_id < 3 else 3) for row_id in range(600)],
    )


def test_knn_self_join_finds_neighbours_of_dense_single_label_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 6)).astype(np.float32)
    labels = np.arange(2400)
    vectors[:800], labels[:800] = vectors[0] + 0.01 * vectors[:800], -1
    table = pa.table(
        {"id": np.arange(2400), "label": labels, "vector": to_list_array(vectors)}
    )
    result_df = knn_self_join(spark.createDataFrame(table), 4).filter("id < 800")
    hit_count, min_id, min_score = result_df.agg(
        F.count("*"), F.min("similar_id"), F.min("score")
    ).first()
    assert hit_count == 800 * 4 and min_id >= 800 and min_score > 0.8


@pytest.fixture(scope="module")
def clustered(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 16))[rng.integers(0, 20, 2000)]
    vectors = to_list_array(
        (vectors + rng.normal(0, 0.3, vectors.shape)).astype(np.float32)
    )
    labels = rng.integers(0, 900, 2000)
    table = pa.table({"id": np.arange(2000), "label": labels, "vector": vectors})
    return spark.createDataFrame(table)


def test_knn_self_join_does_not_shuffle_vector_once_per_probe(clustered, monkeypatch):
    shuffled_row_counts = []

    def nearest_spy(queries, *args, pairing, **kwargs):
        if pairing == BLOCK_JOIN:
            shuffled_row_counts.append(
                queries.select(explode(array_distinct("shelves"))).count()
            )
        return nearest(queries, *args, pairing=pairing, **kwargs)

    monkeypatch.setattr(self_join, "nearest", nearest_spy)
    monkeypatch.setattr(self_join, "_SHELF_ROWS", 16)
    assert knn_self_join(clustered, 4).count() == 2000 * 4
    assert 2000 <= sum(shuffled_row_counts) < 2000 * HierarchyConfig().probes / 2


def test_knn_self_join_is_independent_of_partitioning_and_broadcasting(
    clustered, monkeypatch
):
    expected = collect_rows(knn_self_join(clustered, 4, HierarchyConfig(probes=3)))
    monkeypatch.setattr(self_join, "_SHELF_ROWS", 16)
    monkeypatch.setattr(self_join, "_MAX_BROADCAST_LEADERS", 0)
    assert_same_rows(knn_self_join(clustered, 4, HierarchyConfig(probes=3)), expected)


def test_row_in_two_cells_is_found_by_probing_either():
    vectors = to_list_array(np.ones((2, 4), np.float32))
    corpus_batch = pa.record_batch({"id": [7, 7], "cell": [1, 2], "vector": vectors})
    queries = {
        "query": [0, 1],
        "cells": [[1], [2]],
        "wanted": [1, 1],
        "query_vector": vectors,
    }
    matcher = TopKMatcher(COSINE, ["query"], ["id"], ["id"], distinct=["id"])
    (hits,) = matcher(pa.table(queries), [corpus_batch])
    assert hits["query"].to_pylist() == [0, 1]
