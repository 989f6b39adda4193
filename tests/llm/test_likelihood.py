"""Test unigram scores against a Python reference and check that the model learns from context."""

import random
from zlib import crc32

import numpy as np
import pytest

from dustjacket.llm import queries
from dustjacket.llm.kernels.maxent import SLOTS, SlotModel
from dustjacket.llm.kernels.ragged import Ragged
from dustjacket.llm.likelihood import fit_text_model, score_texts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import unigram_scores, words
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def bracketed(seed: int, matching: bool = True) -> str:
    """Generate text where each opening token determines the closing token two positions later."""
    rng, parts = random.Random(seed), []
    for filler in generate_text(seed, 40).split():
        bracket_type = rng.randrange(4)
        parts.append(
            f"open{bracket_type} {filler} close{(bracket_type + (not matching)) % 4}"
        )
    return " ".join(parts)


TRAINING_TEXTS = [*map(bracketed, range(200)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(None, text) for text in TRAINING_TEXTS])
    return fit_text_model(docs, table_bits=14, steps=2, max_frequent=3000)


def test_counts_are_exact_for_frequent_and_rare_tokens(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        bracketed(1),
        bracketed(1),
        generate_text(999, 200_000),
        "unseen " * 5000,
    ]
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    scored = collect_rows(score_texts(documents(spark, rows), model))
    expected = [
        (row[0], *result)
        for row, result in zip(rows, unigram_scores(TRAINING_TEXTS, texts))
    ]
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(-np.inf < row[-1] < 0 for row in scored)


def test_model_learns_ngrams_and_skip_grams(spark, model):
    docs = documents(spark, [(0, bracketed(500)), (1, bracketed(500, matching=False))])
    matched, mismatched = score_texts(docs, model).orderBy("doc_id").collect()
    assert matched.score > matched.base_score + 0.3 * matched.n_tokens
    assert matched.score > mismatched.score + 0.2 * matched.n_tokens


def test_probabilities_sum_to_one(model):
    continuations = np.array([[0, 700, slot] for slot in range(SLOTS)])
    sequences = Ragged.from_lengths(continuations.ravel(), np.full(SLOTS, 3))
    log_probs = SlotModel(model.lexicon.masses, model.weights).log10_probabilities(
        sequences
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)
    assert model.lexicon.masses.sum() == model.n_tokens + model.n_distinct + SLOTS // 2


def test_handles_empty_tables(spark, model):
    assert score_texts(documents(spark, []), model).isEmpty()
    empty_model = fit_text_model(documents(spark, []), table_bits=4, steps=1)
    [scored] = collect_rows(
        score_texts(documents(spark, [(1, "two words")]), empty_model)
    )
    assert scored[:-1] == (1, 3, 0, 0) and -np.inf < scored[-1] < 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_tables, sample
):
    ids, texts = zip(*sample("documents", "doc_id", "text"))
    held_out_mask = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    training_texts = [
        text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out
    ]
    total_tokens = sum(len(words(text)) + 1 for text in training_texts)
    expected = [
        (doc_id, is_held_out, n_tokens, n_known, total_tokens, base_score)
        for doc_id, is_held_out, (n_tokens, n_known, base_score) in zip(
            ids, held_out_mask, unigram_scores(training_texts, texts)
        )
    ]
    actual = collect_rows(queries.text_likelihoods(spark, sample_tables))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert np.mean([(row[6] - row[5]) / row[2] for row in actual if row[1]]) > 0.05
