"""Test the quality classifier's components and held-out accuracy. Low-quality text is synthetic."""

from zlib import crc32

import numpy as np
import pytest

from dustjacket.llm import queries
from dustjacket.llm.kernels.nbsvm import (
    dual_coordinate_descent,
    log_count_ratios,
    ngram_indicators,
)
from dustjacket.llm.kernels.ragged import Ragged
from dustjacket.llm.quality import fit_quality_model, score_quality
from tests.comparing import get_executed_plan, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def text_of(seed: int) -> str:
    """Generate a text; every fourth seed gives a low-quality one (all caps or repeated words)."""
    words = generate_text(seed).split()
    if seed % 4:
        return " ".join(words)
    return "!! ".join(words).upper() if seed % 8 else " ".join(sorted(words[:6] * 10))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def scores(spark, model, texts) -> list[float]:
    scored_df = score_quality(documents(spark, list(enumerate(texts))), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    return [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((i, text_of(i)) for i in range(300)),
        (1, text_of(1)),
        (None, "x"),
        (300, None),
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(301)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(documents(spark, rows), labels(spark, label_rows))


def test_ngram_features_are_binary_and_independent_of_batch():
    single = ngram_indicators([b"a b a b a"])
    batched = ngram_indicators([b"a", b"a b a b a b a", b""])
    assert (
        single.values.tolist() == list(batched)[1].tolist() and batched.lengths[2] == 0
    )


def test_log_count_ratios():
    features = Ragged.from_lengths(np.array([0, 1, 0, 1]), np.array([2, 1, 1]))
    ratios = log_count_ratios(features, np.array([True, True, False]))
    assert ratios[:3] == pytest.approx(
        [np.log(3 / 5 / (1 / 3)), np.log(2 / 5 / (2 / 3)), 0]
    )


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    is_positive = points @ [1, -2, 0] + rng.normal(size=60) > 0.5
    rows = [(np.arange(3), point) for point in points]
    solution = np.append(
        *dual_coordinate_descent(rows, is_positive, 3, 0.5, 0, 1e-8, max_epochs=5000)
    )

    def objective(weights):
        margins = np.where(is_positive, 1, -1) * (points @ weights[:3] + weights[3])
        return weights @ weights / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    assert objective(solution) <= min(
        map(objective, solution + rng.normal(0, 0.01, (300, 4)))
    )


def test_classifies_unseen_texts(spark, model):
    actual = scores(spark, model, [text_of(i) for i in range(1000, 1080)])
    assert [score > 0.5 for score in actual] == [i % 4 > 0 for i in range(80)]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = f"{generate_text(1, 30)} " * 10_000
    *edge_scores, clean_score, corrupted_score = scores(
        spark, model, [*EDGE_CASE_TEXTS * 2, long_text, long_text + text_of(4)]
    )
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[:3] == [0] * 3
        and edge_scores[:9] == edge_scores[9:]
    )
    assert corrupted_score < clean_score


def test_handles_empty_tables_and_single_class(spark, model):
    empty_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert scores(spark, empty_model, ["words", None]) == [0.5, 0]
    positive_only_model = fit_quality_model(
        documents(spark, [(1, "words")]), labels(spark, [(1, 1)])
    )
    assert scores(spark, positive_only_model, ["other words"])[0] > 0.5
    assert scores(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_tables, sample):
    true_labels = dict(sample("labels", "doc_id", "quality"))
    actual = sorted(collect_rows(queries.quality_scores(spark, sample_tables)))
    expected_split = [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0)
        for (doc_id,) in sample("documents", "doc_id")
    ]
    assert [row[:2] for row in actual] == expected_split
    assert all(predicted == (score >= 0.3) for *_, score, predicted in actual)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, is_held_out, _, predicted in actual
            if is_held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions)
