"""Test mix targets against a Python reference, plus sample size, balance and inclusion rates."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from dustjacket.llm import queries
from dustjacket.llm.mixing import mix_sources, plan_mix
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.brute_force import compute_mix_targets, words
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

SOURCES = ["", "B", "a", "￿", "\N{OPEN BOOK}", None]
ROWS = [
    (i, "w " * (1 + i * i % 97), None, SOURCES[i % 9 % 6] if i % 3 else "B")
    for i in range(900)
]
ROWS += [
    (900 + i, text, None, SOURCES[i % 6]) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
]
ROWS += [(None, "w w", None, "a"), ROWS[4], ROWS[4], (950, None, None, "wordless")]


def assert_near_targets(sources, sizes, source_sizes, targets, sampled_sizes):
    totals = Counter()
    sampled_totals = Counter()
    max_sizes = Counter()
    for source, size, sampled_size in zip(sources, sizes, sampled_sizes):
        totals[source] += size
        sampled_totals[source] += sampled_size
        max_sizes[source] = max(max_sizes[source], size)
        assert sampled_size in (0, size, 2 * size)
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    expected = compute_mix_targets(
        totals, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)}
    )
    assert list(source_sizes) == [totals[source] for source in sources]
    assert list(targets) == pytest.approx([expected[source] for source in sources])
    assert all(
        abs(sampled_totals[source] - expected[source]) <= max_sizes[source]
        for source in totals
    )


def test_edge_case_rows_meet_targets_regardless_of_order_and_partitioning(spark):
    columns = (
        "doc_id",
        "text",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "band",
    )
    plan_df = plan_mix(documents(spark, ROWS), (3, 1, 2))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_executed_plan(plan_df)
    )
    rows = collect_rows(plan_df.select(*columns))
    _, texts, sources, sizes, source_sizes, targets, copies, passthrough = zip(*rows)
    assert list(sizes) == [len(words(text)) for text in texts] and set(passthrough) == {
        "own"
    }
    assert_near_targets(
        sources, sizes, source_sizes, targets, map(int.__mul__, sizes, copies)
    )

    reordered_df = documents(spark, ROWS[::-1], partitions=1)
    mixed_df = mix_sources(reordered_df, (3, 1, 2))
    assert mixed_df.columns == reordered_df.columns
    expected = [(*row[:3], "own", "own") for row in rows for _ in range(row[6])]
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source", "row", "size"), expected
    )


def test_sample_has_fixed_size_and_respects_priorities(spark):
    rows = [(i, "five words in each text", None, "web") for i in range(4000)]
    priority = lit([None, 1.0, 3.0, 0.0])[col("doc_id") % 4]
    docs = documents(
        spark, [*rows, (4000, "", None, "unlisted"), (4001, "", None, None)]
    )
    plan_df = plan_mix(docs, {"web": 1}, total_share=1.25, priority=priority)
    copies = dict(plan_df.groupBy(col("doc_id") % 4).sum("copies").collect())
    assert sum(copies.values()) == 5000 and copies[0] == copies[3] == 1000
    assert copies[1] == pytest.approx(1250, abs=40)


def test_heavily_duplicated_rows_do_not_exceed_source_quota(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(i, "two words", None, "web") for i in range(200)]
    rows += [(7, "two words", None, "books")] * 200
    rows += [(None, "two words", f"lang{i % 7}", None) for i in range(200)]
    weights = {"web": 1, "books": 1, None: 1}
    mixed_df, reordered_mixed_df = (
        mix_sources(docs, weights, total_share=1.25).select("source", "doc_id", "lang")
        for docs in (documents(spark, rows), documents(spark, rows[::-1], partitions=1))
    )
    mixed_rows = collect_rows(mixed_df)
    assert Counter(source for source, *_ in mixed_rows) == dict.fromkeys(weights, 250)
    assert_same_rows(reordered_mixed_df, mixed_rows)


def test_handles_very_long_text_and_empty_table(spark):
    plan_df = plan_mix(documents(spark, [(1, "w " * 500_000)]), (1,), total_share=5)
    assert collect_rows(plan_df.select("size", "target", "copies")) == [
        (500_000, 1e6, 2)
    ]
    assert mix_sources(documents(spark, []), (3, 1, 2)).isEmpty()


def test_source_mix_query_meets_targets(spark, sample_tables, sample):
    ids, texts, sources = zip(*sample("documents", "doc_id", "text", "source"))
    actual_ids, sizes, *plan_columns, _ = zip(
        *sorted(collect_rows(queries.source_mix(spark, sample_tables)))
    )
    assert actual_ids == ids and list(sizes) == [len(words(text)) for text in texts]
    assert_near_targets(sources, sizes, *plan_columns)
