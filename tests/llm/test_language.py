"""Test the byte-level language classifier with gradient checks and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from dustjacket.llm import queries
from dustjacket.llm.kernels.byte_network import WINDOW_BYTES, ByteNetwork
from dustjacket.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(60)
    ]
    rows += [
        rows[0],
        (None, None, "zz"),
        (70, "123", "zz"),
        (71, generate_text(71), None),
    ]
    return fit_language_model(documents(spark, rows), steps=60)


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return [
        row[1:]
        for row in sorted(
            collect_rows(predictions_df.select("doc_id", "lang_pred", "score"))
        )
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, 4, seed=0)
    for name in ("embeddings", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    batch = rng.integers(0, 256, (5, WINDOW_BYTES), np.uint8), rng.integers(0, 3, 5)
    loss, gradients = network.loss_and_gradients(*batch)
    for param, gradient in zip(network.parameters, gradients):
        step = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        param += step
        loss_delta = network.loss_and_gradients(*batch)[0] - loss
        param -= step
        assert (
            loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)
            and loss_delta
        )


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    texts = [generate_text(1000 + i, 12, LANGUAGES[i % 3]) for i in range(60)]
    assert [
        language for language, _ in predict_languages(spark, model, texts)
    ] == LANGUAGES * 20


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 5000, 'aa')} {generate_text(2, 150_000, 'bb')} {generate_text(3, 5000, 'aa')}"
    [(language, score)] = predict_languages(spark, model, [text])
    assert language == "bb" and 0.85 < score < 0.97


def test_handles_edge_case_texts(spark, model):
    predictions = predict_languages(spark, model, EDGE_CASE_TEXTS * 2)
    assert [i for i, result in enumerate(predictions[:9]) if result == ("und", 0)] == [
        0,
        1,
        2,
        5,
    ]
    assert predictions[:9] == predictions[9:] and all(
        0 <= score <= 1 for _, score in predictions
    )


def test_drops_unidentified_rows_and_preserves_others(spark, model):
    mixed_text = " ".join(
        generate_text(1, 300, language)[:1000] for language in LANGUAGES
    )
    docs = documents(
        spark,
        [
            (None, generate_text(5)),
            (None, generate_text(5)),
            (1, None),
            (2, "42"),
            (3, mixed_text),
        ],
    )
    filtered_df = drop_unidentified(docs, model, min_score=0.7)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        filtered_df
    )
    assert_same_rows(filtered_df, collect_rows(docs.filter("doc_id IS NULL")))


def test_handles_unlabelled_and_empty_input(spark, model):
    unlabelled_df = documents(spark, [(1, "words"), (2, "42")])
    empty_model = fit_language_model(unlabelled_df)
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0)]
    assert drop_unidentified(unlabelled_df, empty_model).count() == 1
    assert fit_language_model(documents(spark, [])) == empty_model
    assert predict_languages(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_tables, sample):
    true_labels = dict(sample("documents", "doc_id", "lang"))
    actual = collect_rows(queries.document_languages(spark, sample_tables))
    expected_split = [
        (doc_id, crc32(str(doc_id).encode()) % 3 == 1) for doc_id in true_labels
    ]
    assert sorted(row[:2] for row in actual) == expected_split
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, is_held_out, lang, _ in actual
                if is_held_out
            ]
        )
        > 0.97
    )
