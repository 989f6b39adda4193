"""Check the Wu-Manber search against a brute-force sliding-window reference."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustjacket.llm import queries
from dustjacket.llm.decontamination import drop_contaminated, find_benchmark_overlap
from dustjacket.llm.kernels.words import ALPHANUMERIC_TRANSLATION, Words
from dustjacket.llm.kernels.wu_manber import Patterns, WindowSearch
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.brute_force import find_benchmark_matches
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

PASSAGE = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE.upper()),
    (9, PASSAGE.upper()),
    (9, generate_text(2, 12)),
    (None, "again " * 40),
    (3, "One."),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    PASSAGE.replace(" ", ",\n"),
    " ".join(PASSAGE.split()[:9]),
    " ".join(PASSAGE.split()[9:18]),
    f"{generate_text(3, 200_000)} {generate_text(2, 12)}",
]
ROWS = [*enumerate(TEXTS), (None, PASSAGE), (None, PASSAGE), (0, "clean")]

small_vocab_texts = st.lists(st.sampled_from(["a", "B", "c", "-"]), max_size=120).map(
    " ".join
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(small_vocab_texts, min_size=1, max_size=9),
    st.lists(small_vocab_texts, max_size=4),
    st.integers(1, 6),
)
def test_search_finds_all_matches(texts, items, window):
    searcher = WindowSearch([item.encode() for item in items], window)
    actual = [
        (n_words, hits.tolist(), list(map(str, item_indices)))
        for n_words, hits, item_indices in zip(
            *searcher.search([text.encode() for text in texts])
        )
    ]
    assert actual == find_benchmark_matches(texts, enumerate(items), window)


def test_search_skips_most_words_in_clean_text():
    patterns = Patterns(
        Words([PASSAGE.encode()], ALPHANUMERIC_TRANSLATION), np.arange(16), 10
    )
    words = Words([generate_text(4, 10_000).encode()], ALPHANUMERIC_TRANSLATION)
    visited = set()
    original_hashes_at = words.hashes_at
    words.hashes_at = lambda indices: visited.update(indices) or original_hashes_at(
        indices
    )
    patterns.candidates(words)
    assert len(visited) < 0.3 * len(words)


def test_rejects_window_matching_only_prefix_and_suffix():
    _, hits, _ = WindowSearch([b"a b c d e f g h i j"], 10).search(
        [b"a b c d x f g h i j"]
    )
    assert not len(hits.values)


@pytest.mark.parametrize("bytes_per_pass", [10**6, 250])
def test_overlap_matches_reference_on_edge_cases(spark, bytes_per_pass):
    docs = documents(spark, ROWS)
    result = find_benchmark_overlap(
        docs, benchmark(spark), bytes_per_pass=bytes_per_pass
    )
    hits = find_benchmark_matches([text for _, text in ROWS], BENCHMARK_ITEMS)
    expected = [(doc_id, "own", *hit) for (doc_id, _), hit in zip(ROWS, hits)]
    assert_same_rows(
        result.select("doc_id", "doc", "n_words", "hit_words", "item_ids"), expected
    )


def test_preserves_clean_rows_without_shuffle(spark):
    docs = documents(spark, [(1, PASSAGE), (2, "clean"), (3, None)])
    result = drop_contaminated(docs, benchmark(spark))
    assert result.columns == docs.columns
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result, collect_rows(docs.filter("doc_id > 1")))


def test_handles_empty_inputs(spark):
    assert find_benchmark_overlap(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(documents(spark, ROWS[:5]), benchmark(spark, [])).count() == 5
    )


def test_benchmark_overlap_query_matches_reference(spark, sample_tables, sample):
    doc_ids, texts = zip(*sample("documents", "doc_id", "text"))
    matches = find_benchmark_matches(texts, sample("benchmark", "item_id", "text"))
    expected = [
        (
            doc_id,
            n,
            len(hits),
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (n, hits, items) in zip(doc_ids, matches)
    ]
    assert_same_rows(queries.benchmark_overlap(spark, sample_tables), expected)
