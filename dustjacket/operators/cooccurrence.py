"""Frequent item pair mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from dustjacket.functions.columns import fingerprint
from dustjacket.operators.joins import lookup_join
from dustjacket.sources.scratch import materialize_with_metrics

BLOCK_ITEMS = 64


def frequent_pairs(
    baskets: DataFrame, min_count: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_count`` baskets.

    The input ``items`` column holds each basket's distinct items. The output has the pair
    (``first`` < ``second``), its co-occurrence count (``together``) and its ``lift``.

    Results are exact and nothing is capped. To reduce the cost:

    - identical baskets are deduplicated and counted, so their pairs are generated once;
    - items in fewer than ``min_count`` baskets cannot be in a frequent pair and are pruned;
    - large baskets are split into blocks, and the block pairs are distributed across tasks;
    - pair counts are aggregated map-side, before they are shuffled.
    """
    weighted_df, metrics = materialize_with_metrics(
        baskets.filter(size("items") > 0)
        .groupBy(sort_array("items").alias("items"))
        .count(),
        "baskets",
        baskets=F.sum("count"),
    )
    basket_items_df = weighted_df.select(
        fingerprint("items").alias("basket"), "count", explode("items").alias("item")
    )
    support_df = basket_items_df.groupBy("item").agg(F.sum("count").alias("support"))
    pruned_df = (
        lookup_join(
            basket_items_df,
            support_df.filter(col("support") >= min_count),
            "item",
            "inner",
        )
        .groupBy("basket", "count")
        .agg(sort_array(collect_list(struct("item", "support"))).alias("items"))
        .filter(size("items") > 1)
    )

    def explode_block_starts(start):
        return explode(sequence(start, size("items"), lit(block_size)))

    block_pairs_df = (
        pruned_df.withColumn("left_start", explode_block_starts(lit(1)))
        .withColumn("right_start", explode_block_starts(col("left_start")))
        .select(
            "count",
            F.slice("items", "left_start", block_size).alias("lefts"),
            F.slice("items", "right_start", block_size).alias("rights"),
        )
        .repartition("lefts", "rights")
    )
    pairs_df = (
        block_pairs_df.select("count", explode("lefts").alias("left"), "rights")
        .select("count", "left", explode("rights").alias("right"))
        .filter(col("left.item") < col("right.item"))
        .groupBy(col("left.item").alias("first"), col("right.item").alias("second"))
        .agg(
            F.sum("count").alias("together"),
            F.max(col("left.support").cast("double") * col("right.support")).alias(
                "apart"
            ),
        )
        .filter(col("together") >= min_count)
    )
    lift = col("together") * float(metrics["baskets"] or 0) / col("apart")
    return pairs_df.select("first", "second", "together", lift.alias("lift"))
