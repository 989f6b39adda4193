"""Check classifier ROC AUC on held-out editions and linear projections against NumPy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from dustjacket.queries import learning
from tests.brute_force import roc_auc, cosine
from tests.comparing import assert_same_rows, collect_rows


def assign_split(key: str | None, label: bool | None = True) -> str:
    if label is None:
        return "unlabelled"
    return "test" if (key or "").endswith(("0", "5")) else "train"


def labels_by_edition(tables, *flags: str) -> dict[str, bool | None]:
    flags_by_edition = defaultdict(list)
    for row in tables.editions:
        flags_by_edition[row["edition_key"]] += [
            row[flag] for flag in flags if row["subjects"] is not None
        ]
    return {
        key: max(values, default=None)
        for key, values in flags_by_edition.items()
        if key is not None
    }


def assert_accurate(predictions: list[tuple], min_auc: float) -> None:
    """Check score range and test ROC AUC, relaxing or skipping AUC on small, noisy test sets."""
    assert all(0 <= row[3] <= 1 for row in predictions)
    test_rows = [
        (label, score) for _, label, split, score in predictions if split == "test"
    ]
    class_counts = Counter(label for label, _ in test_rows)
    minority_count = min(class_counts[True], class_counts[False])
    if minority_count >= 30:
        assert roc_auc(*zip(*test_rows)) >= (min_auc if minority_count >= 300 else 0.65)


def test_learn_fiction_from_covers(spark, folder, tables):
    labels = labels_by_edition(tables, "fiction")
    predictions = sorted(
        collect_rows(learning.learn_fiction_from_covers(spark, folder))
    )
    keys = [(row["cover_id"], row["edition_key"]) for row in tables.covers]
    assert [row[:3] for row in predictions] == [
        (cover_id, labels.get(key), assign_split(key, labels.get(key)))
        for cover_id, key in keys
    ]
    vectors = [tuple(vector) for vector in tables.cover_matrix]
    assert len({(vector, row[3]) for vector, row in zip(vectors, predictions)}) == len(
        set(vectors)
    )
    assert_accurate(predictions, 0.8)


def test_learn_audience_from_text(spark, folder, tables):
    labels = labels_by_edition(tables, "juvenile", "children")
    predictions = collect_rows(learning.learn_audience_from_text(spark, folder))
    expected = [(key, label, assign_split(key, label)) for key, label in labels.items()]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert_accurate(predictions, 0.75)


def test_reduce_cover_vectors(spark, folder, tables):
    result = sorted(collect_rows(learning.reduce_cover_vectors(spark, folder)))
    assert [row[0] for row in result] == [row["cover_id"] for row in tables.covers]
    if result:
        centred = tables.cover_matrix - tables.cover_matrix.mean(axis=0)
        reduced = np.array([row[1] for row in result])
        assert [row[2] for row in result] == pytest.approx((centred**2).sum(axis=1))
        max_sum_of_squares = (np.linalg.svd(centred, compute_uv=False)[:64] ** 2).sum()
        assert reduced.shape[1] == 64 and (reduced**2).sum() == pytest.approx(
            max_sum_of_squares
        )
        components = np.linalg.lstsq(centred, reduced, rcond=1e-9)[0]
        assert np.allclose(centred @ components, reduced, atol=1e-6)
        assert np.linalg.norm(components, 2) <= 1 + 1e-6
        assert len(np.unique(reduced, axis=0)) <= len(np.unique(centred, axis=0))


def test_learn_text_to_cover_map(spark, folder, tables):
    pairs = [
        (
            row["cover_id"],
            assign_split(row["edition_key"]),
            np.append(x, 1),
            row["vector"],
        )
        for row in tables.covers
        if (x := tables.text_vector(row["text"])) is not None
    ]
    train = [pair for pair in pairs if pair[1] == "train"]
    # Apply the ridge penalty as extra rows that regularize the weights but not the intercept.
    features = np.vstack([*(pair[2] for pair in train), 10 * np.eye(512, 513)])
    targets = np.vstack([*(pair[3] for pair in train), np.zeros((512, 512))])
    coefficients = np.linalg.lstsq(features, targets)[0]
    expected = [
        (key, split, cosine(x[:-1], y), cosine(x @ coefficients, y))
        for key, split, x, y in pairs
    ]
    assert_same_rows(learning.learn_text_to_cover_map(spark, folder), expected, 1e-7)
