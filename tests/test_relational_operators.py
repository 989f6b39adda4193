"""Tests for join, ranking, co-occurrence and graph operators, including large-input code paths."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from dustjacket.operators import joins
from dustjacket.operators.cooccurrence import frequent_pairs
from dustjacket.operators.graph import connected_components, follow_pointers
from dustjacket.operators.joins import (
    broadcast_if_small,
    collect_if_small,
    bloom_semi_join,
    lookup_join,
    bloom_anti_join,
    filter_by_ids,
)
from dustjacket.operators.ranking import (
    first_per_key,
    last_per_key,
    rank_by_count,
    top_k,
    distributed_top_k,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(12_000, numPartitions=40).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key long, name string"
    )
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how, rows_per_slice=100), expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    joined_df = lookup_join(
        skewed, spark.range(500).toDF("key"), "key", rows_per_slice=100
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 12_000 / 4


def test_lookup_join_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, spark.createDataFrame([(0,)], "key int"), "key")


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    candidates_df = bloom_semi_join(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert candidates_df.filter("id % 10 = 0").count() == 20_000
    assert candidates_df.count() < 20_100


def test_bloom_anti_join_is_complement_of_semi_join(spark):
    df = spark.range(3000).selectExpr("nullif(id % 50, 7) AS a", "string(id) AS b")
    keys_df = df.filter("b < 100")
    assert bloom_semi_join(df, keys_df, "a", "b").count() == 100
    assert bloom_anti_join(df, keys_df, "a", "b").filter("b >= 100").count() == 2900


@pytest.mark.parametrize("max_words", [2, 1000])
def test_filter_by_ids_returns_exact_matches(spark, monkeypatch, max_words):
    monkeypatch.setattr(joins, "MAX_BITMAP_WORDS", max_words)
    filtered_df = filter_by_ids(spark.range(-200, 200), spark.range(-500, 100, 7), "id")
    assert_same_rows(filtered_df, [(id,) for id in range(-500, 100, 7) if id >= -200])


def test_collect_if_small_checks_byte_size_before_collecting(spark, monkeypatch):
    df = spark.range(3).selectExpr(
        "array(named_struct('text', repeat('x', 100))) AS nested"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 299)
    monkeypatch.setattr(type(df), "toArrow", None)
    assert collect_if_small(df, 5) is None


def test_distributed_top_k_ranks_across_partitions_for_large_k(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    k = when(col("key") == 0, 2**31).otherwise(2)
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("id"))) - 1
    expected_df = skewed.withColumn("rank", rank).filter(col("rank").between(1, k))
    ranked_df = distributed_top_k(skewed, ["key"], [desc("id")], k, 1)
    assert_same_rows(ranked_df, collect_rows(expected_df))


def test_broadcast_and_collect_respect_row_limit(spark):
    for num_rows, strategy in ((5, "BroadcastHashJoin"), (6, "SortMergeJoin")):
        right_df = broadcast_if_small(spark.range(num_rows), max_rows=5)
        assert strategy in get_executed_plan(spark.range(9).join(right_df, "id"))
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, 1, "a"), (None, 2, "b")], "k int, v int, x string"
    )
    assert_same_rows(last_per_key(df, ["k"], ["v"]), [(1, 1, "a"), (None, 2, "b")])
    assert_same_rows(first_per_key(df, ["k"], ["v"]), [(1, None, "z"), (None, 2, "b")])


@pytest.mark.parametrize("salt_by", [(), ("id",)])
def test_top_k(skewed, salt_by):
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("id"))) - 1
    expected_df = skewed.withColumn("rank", rank).filter("rank BETWEEN 1 AND 3")
    assert_same_rows(
        top_k(skewed, ["key"], [desc("id")], 3, 1, salt_by), collect_rows(expected_df)
    )


def test_rank_by_count(spark):
    counts = [1, 1, 1, 2, 3, 3, 4, 7, 8, 8, 2**40, 2**40 + 1]
    ranked_df = rank_by_count(
        spark.createDataFrame([(count,) for count in counts], "count long")
    )
    assert_same_rows(
        ranked_df,
        [(count, 1 + sum(other > count for other in counts)) for count in counts],
    )


@pytest.mark.parametrize("block_items", [3, 64])
def test_frequent_pairs(spark, block_items):
    rng = random.Random(0)
    baskets = [rng.sample(range(60), rng.choice([0, 1, 2, 4, 25])) for _ in range(40)]
    baskets += [[98, 99]] * 3
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    num_nonempty = sum(map(bool, baskets))
    expected = [
        (a, b, n, n * num_nonempty / support[a] / support[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<int>"
    )
    assert_same_rows(frequent_pairs(baskets_df, 3, block_items), expected)


def test_connected_components(spark):
    nodes = [f"n{i:03d}" for i in random.Random(0).sample(range(500), 500)]
    chain = nodes[:250]
    star = nodes[250:420]
    ring = nodes[420:498]
    pair = nodes[498:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        *[pair, pair[::-1], pair],
    ]
    expected = [
        (n, min(component))
        for component in (chain, star, ring, pair)
        for n in component
        if n != min(component)
    ]
    edges_df = spark.createDataFrame(edges, "node string, parent string")
    assert_same_rows(connected_components(edges_df), expected)


def test_follow_pointers(spark):
    chain = [(node, node - 1, 1, "end" if node == 1 else None) for node in range(1, 71)]
    cyclic_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    pointers = chain + [(node, target, 1, None) for node, target in cyclic_edges]
    resolved_df = follow_pointers(
        spark.createDataFrame(
            pointers, "node int, target int, hops int, outcome string"
        )
    )
    assert_same_rows(
        resolved_df.dropna(), [(node, 0, node, "end") for node in range(1, 71)]
    )
    assert_same_rows(
        resolved_df.filter("outcome IS NULL").select("node"),
        [(node,) for node, _ in cyclic_edges],
    )
