"""Check index training and approximate search invariants against brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from dustjacket.queries import index, streams, vector_steps
from tests.brute_force import cosine, squared_distances
from tests.comparing import assert_same_rows, collect_rows


def max_cell_count(tables) -> int:
    return min(768, math.ceil(len(np.unique(tables.cover_matrix + 0.0, axis=0)) / 10))


def assert_balanced_cells(cell_ids, tables):
    assert set(cell_ids) <= set(range(max_cell_count(tables)))
    assert len(set(cell_ids)) >= max_cell_count(tables) / 2


def recall(
    hits_by_query: dict, queries: dict, rows: list[dict], id_column: str = "cover_id"
) -> float:
    """Validate the order, uniqueness and length of each hit list, then return recall@3."""
    ids = [row[id_column] for row in rows]
    in_top_k = []
    assert {key for key, hits in hits_by_query.items() if hits} == (
        set(queries) if rows else set()
    )
    for key, query in queries.items() if rows else ():
        distances = dict(
            zip(ids, squared_distances([query], [row["vector"] for row in rows])[0])
        )
        assert hits_by_query[key] == sorted(
            set(hits_by_query[key]), key=lambda hit: (distances[hit], hit)
        )
        assert len(hits_by_query[key]) == min(3, len(rows))
        in_top_k += [
            distances[hit] <= sorted(distances.values())[:3][-1]
            for hit in hits_by_query[key]
        ]
    return np.mean(in_top_k) if in_top_k else 1.0


def validate_and_group_hits(hits: list[tuple], queries: dict, tables) -> dict:
    """Validate (query key, rank, id, distance) rows and return the ranked ids for each query."""
    vectors = {row["cover_id"]: row["vector"] for row in tables.covers}
    hits_by_query = defaultdict(list)
    for key, rank, cover_id, distance in sorted(hits):
        hits_by_query[key].append(cover_id)
        assert rank == len(hits_by_query[key])
        assert distance == pytest.approx(
            ((vectors[cover_id] - queries[key]) ** 2).sum(), abs=1e-9
        )
    return hits_by_query


def test_load_vector_collection(spark, folder, tables):
    expected = []
    for row in tables.exported:
        if row["vector"] is None:
            expected.append((row["export_id"], "bad_vector", None, None))
        elif row["title"] is None or len(row["title"]) > 500:
            expected.append((row["export_id"], "bad_title", None, None))
        else:
            expected.append((row["export_id"], "loaded", row["title"], row["vector"]))
    result_df = index.load_vector_collection(spark, folder)
    assert_same_rows(result_df.drop("id"), expected)
    status_ids = collect_rows(result_df.select("status", "id"))
    assert all(
        (status == "loaded") == (row_id is not None) for status, row_id in status_ids
    )
    assert all(
        n == 1 for (_, row_id), n in Counter(status_ids).items() if row_id is not None
    )


def test_train_ivf_centroids(spark, folder, tables):
    cells = sorted(collect_rows(index.train_ivf_centroids(spark, folder)))
    assert_balanced_cells([cell[0] for cell in cells], tables)
    distances = squared_distances(tables.cover_matrix, [cell[1] for cell in cells])
    ids = np.array([row["cover_id"] for row in tables.covers])
    within_cluster_sse = 0
    for i, (_, _, size, cost, representative_id) in enumerate(cells):
        in_cell = distances.argmin(axis=1) == i
        member_distances = distances[in_cell, i]
        points = tables.cover_matrix[in_cell]
        assert size == in_cell.sum() > 0
        assert cost == pytest.approx(member_distances.sum(), abs=1e-9)
        assert member_distances[ids[in_cell] == representative_id] == pytest.approx(
            [member_distances.min()], abs=1e-9
        )
        within_cluster_sse += ((points - points.mean(axis=0)) ** 2).sum()
    assert within_cluster_sse >= 0.99 * sum(cell[3] for cell in cells)


def test_build_ivf_index(spark, folder, tables):
    assignments = sorted(collect_rows(index.build_ivf_index(spark, folder)))
    assert [row[0] for row in assignments] == [row["cover_id"] for row in tables.covers]
    cell_ids = np.array([row[1] for row in assignments])
    points = tables.cover_matrix
    assert_balanced_cells(cell_ids, tables)
    assert len(np.unique(np.c_[points + 0.0, cell_ids], axis=0)) == len(
        np.unique(points + 0.0, axis=0)
    )
    means = [points[cell_ids == cell_id].mean(axis=0) for cell_id in set(cell_ids)]
    next_iteration_cost = (
        squared_distances(points, means).min(axis=1, initial=np.inf).sum()
    )
    cost = sum(row[2] for row in assignments)
    assert 0.99 * cost <= next_iteration_cost <= cost + 1e-6


def test_append_to_ivf_index(spark, folder, tables):
    cells = sorted(collect_rows(index.append_to_ivf_index(spark, folder)))
    assert_balanced_cells([cell[0] for cell in cells], tables)
    exported = [row["vector"] for row in tables.exported if row["vector"]]
    for column, points in ((2, tables.cover_matrix), (3, exported)):
        counts = Counter(
            row.argmin() for row in squared_distances(points, [c[1] for c in cells])
        )
        assert [cell[column] for cell in cells] == [
            counts[i] for i in range(len(cells))
        ]
    assert all(cell[2] > 0 for cell in cells)


def assert_cell_stats(
    cells: list, points: np.ndarray, training_points: np.ndarray
) -> float:
    """Validate (cell, centroid, size, cost) rows and return the within-cluster sum of squares."""
    max_cells = min(768, math.ceil(len(np.unique(training_points + 0.0, axis=0)) / 10))
    assert max_cells / 2 <= len(cells) and all(cell[0] < max_cells for cell in cells)
    distances = squared_distances(points, [cell[1] for cell in cells])
    within_cluster_sse = 0
    for i, (_, _, size, cost) in enumerate(cells):
        in_cell = distances.argmin(axis=1) == i
        assert size == in_cell.sum() > 0
        assert cost == pytest.approx(distances[in_cell, i].sum(), abs=1e-9)
        within_cluster_sse += (
            (points[in_cell] - points[in_cell].mean(axis=0)) ** 2
        ).sum()
    return within_cluster_sse


def test_rebuild_ivf_index(spark, folder, tables):
    exported = np.reshape(
        [row["vector"] for row in tables.exported if row["vector"]], (-1, 512)
    )
    points = np.vstack([exported, tables.cover_matrix])
    rows = sorted(collect_rows(index.rebuild_ivf_index(spark, folder)))
    old_cells, new_cells = (
        [row[1:] for row in rows if row[0] == version] for version in ("old", "new")
    )
    assert_cell_stats(old_cells, points, exported)
    cost = sum(cell[3] for cell in new_cells)
    assert 0.99 * cost <= assert_cell_stats(new_cells, points, points)
    assert cost <= sum(cell[3] for cell in old_cells)


def test_stream_grow_collection(spark, folder, tables):
    has_valid_title = [
        row["title"] is not None and len(row["title"]) <= 500 for row in tables.covers
    ]
    points = tables.cover_matrix[has_valid_title]
    cells = sorted(collect_rows(streams.stream_grow_collection(spark, folder)))
    assert_cell_stats(cells, points, points)


def test_export_cells_assigns_nearest_trained_centroid(spark, folder, tables):
    centroids = [
        cell[1]
        for cell in sorted(collect_rows(index.train_ivf_centroids(spark, folder)))
    ]
    valid_rows = [row for row in tables.exported if row["vector"]]
    distances = squared_distances([row["vector"] for row in valid_rows], centroids)
    expected = [
        (row["export_id"], d.argmin(), d.min()) for row, d in zip(valid_rows, distances)
    ]
    assert_same_rows(vector_steps.export_cells(spark, folder), expected)


def test_ivf_knn_join(spark, folder, tables):
    queries = {
        row["export_id"]: row["vector"] for row in tables.exported if row["vector"]
    }
    hits_by_query = validate_and_group_hits(
        collect_rows(index.ivf_knn_join(spark, folder)), queries, tables
    )
    assert recall(hits_by_query, queries, tables.covers) >= 0.9


def test_compressed_index_search(spark, folder, tables):
    hits_by_query = validate_and_group_hits(
        collect_rows(index.compressed_index_search(spark, folder)),
        tables.probes,
        tables,
    )
    assert recall(hits_by_query, tables.probes, tables.covers) >= 0.9


@pytest.mark.parametrize(
    ("query", "source", "id_column"),
    [
        (index.search_index_titles, "covers", "cover_id"),
        (vector_steps.export_titles_near_sentences, "exported", "export_id"),
    ],
)
def test_index_search_returns_nearest_titles(
    spark, folder, tables, query, source, id_column
):
    rows = [
        row
        for row in getattr(tables, source)
        if row["vector"] is not None
        and row["title"] is not None
        and len(row["title"]) <= 500
    ]
    title_by_id = {row[id_column]: row["title"] for row in rows}
    result = sorted(collect_rows(query(spark, folder)))
    query_ids = sorted(row["query_id"] for row in tables.rows("query_sentences"))
    assert [row[0] for row in result] == query_ids
    assert all(
        titles == "".join(f"{title_by_id[hit]}\n\n" for hit in ids)
        for _, ids, titles in result
    )
    assert (
        recall({key: ids for key, ids, _ in result}, tables.sentences, rows, id_column)
        >= 0.8
    )


def test_ivf_recall_curve(spark, folder, tables):
    curves = defaultdict(list)
    for probe_id, *point in sorted(collect_rows(index.ivf_recall_curve(spark, folder))):
        curves[probe_id].append(point)
    assert set(curves) == (set(tables.probes) if tables.covers else set())
    ids = [row["cover_id"] for row in tables.covers]
    for probe_id, curve in curves.items():
        distances = dict(
            zip(
                ids,
                squared_distances([tables.probes[probe_id]], tables.cover_matrix)[0],
            )
        )
        ground_truth = sorted(ids, key=distances.get)[:3]
        probe_counts, rows_scanned, hit_lists, recalls = map(list, zip(*curve))
        assert probe_counts == [1, 2, 4, 8, 16, 32, 768]
        assert (rows_scanned, recalls) == (sorted(rows_scanned), sorted(recalls))
        assert (rows_scanned[-1], hit_lists[-1]) == (len(ids), ground_truth)
        assert [len(hits) for hits in hit_lists] == [
            min(n_rows, 3) for n_rows in rows_scanned
        ]
        true_positives = [
            sum(distances[hit] <= distances[ground_truth[-1]] for hit in hits)
            for hits in hit_lists
        ]
        assert recalls == [count / len(ground_truth) for count in true_positives]


def test_similar_covers(spark, folder, tables):
    covers = {row["cover_id"]: row for row in tables.covers}
    hits_by_cover = defaultdict(list)
    for cover_id, rank, similar_id, score in sorted(
        collect_rows(index.similar_covers(spark, folder))
    ):
        cover = covers[cover_id]
        neighbour = covers[similar_id]
        hits_by_cover[cover_id].append((-score, similar_id))
        assert (
            rank == len(hits_by_cover[cover_id])
            and cover["title"] != neighbour["title"]
        )
        assert score == pytest.approx(
            cosine(cover["vector"], neighbour["vector"]), abs=1e-12
        )
    norms = np.linalg.norm(tables.cover_matrix, axis=1, keepdims=True)
    unit_vectors = tables.cover_matrix / np.where(norms > 0, norms, 1)
    title_hashes = np.array([hash(repr(row["title"])) for row in tables.covers])
    in_top_k = []
    for cover_id, vector, title_hash in zip(covers, unit_vectors, title_hashes):
        top_scores = np.sort((unit_vectors @ vector)[title_hashes != title_hash])[-4:]
        assert hits_by_cover[cover_id] == sorted(set(hits_by_cover[cover_id])) and len(
            hits_by_cover[cover_id]
        ) == len(top_scores)
        in_top_k += [
            -neg_score >= top_scores[0] - 1e-12
            for neg_score, _ in hits_by_cover[cover_id]
        ]
    assert sum(in_top_k) >= 0.8 * len(in_top_k)
