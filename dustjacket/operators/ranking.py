"""Per-key deduplication, top-k and ranking without sorting a whole group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from dustjacket.functions.columns import ColumnOrName, fingerprint
from dustjacket.operators.joins import lookup_join
from dustjacket.sources.scratch import materialize

_TOP_K_SLICES = 256
# Low bits of monotonically_increasing_id() that hold the row index; the rest hold the partition ID.
_ROW_INDEX_BITS = 33


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Implemented as an aggregation, so each task reduces a hot key to one row before the shuffle.
    ``extra_aggs`` are computed over all rows of the key and added as columns.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    agg_exprs = (agg.alias(name) for name, agg in extra_aggs.items())
    aggregated = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_winner"), *agg_exprs
    )
    return aggregated.select(*keys, "_winner.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate each key to its row with the smallest ``order`` values. Nulls sort first."""
    first_row = min_by(struct(*rows.columns), struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_winner")).select("_winner.*")


def top_k(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    skip: int = 0,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per key after skipping ``skip`` rows, with a 1-based ``rank``.

    For a small ``k``, Spark limits each group before the shuffle. ``salt_by`` names columns that
    vary within a group and adds a preliminary top-k per salt bucket, which helps when the input
    comes from a very large number of tasks.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(col("rank") <= k + skip)

    if salt_by:
        rows = rank_and_limit(rows, *keys, pmod(xxhash64(*salt_by), lit(_TOP_K_SLICES)))
    top_rows = rank_and_limit(rows, *keys).filter(col("rank") > skip)
    return top_rows.withColumn("rank", col("rank") - skip)


def add_row_index(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 0-based global row index according to ``order``, which must be a total ordering.

    Each task sorts and numbers one range partition, and only the partition sizes are collected.
    The result is materialized and cheap to read.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id()), "ranges"
    )
    partition_id = shiftright("_serial", _ROW_INDEX_BITS)
    local_index = col("_serial") % (1 << _ROW_INDEX_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    row_index = (
        expr(f"array({', '.join(map(str, offsets))})")[partition_id] + local_index
    )
    return sorted_df.withColumn(output_col, row_index).drop("_serial")


def add_deterministic_id(rows: DataFrame, output_col: str) -> DataFrame:
    """Add unique IDs that depend on the table's contents, but not on row order or partitioning."""
    # Duplicate rows are interchangeable, so the source partition ID can safely spread them out.
    sort_keys = {
        "_content": fingerprint(*rows.columns),
        "_origin": spark_partition_id(),
    }
    return add_row_index(rows.withColumns(sort_keys), list(sort_keys), output_col).drop(
        *sort_keys
    )


def distributed_top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: Column,
    skip: int = 0,
) -> DataFrame:
    """Like ``top_k``, but supports a very large per-key ``k`` by letting a key span many tasks."""
    keyed = materialize(rows.withColumn("_group", fingerprint(*keys)), "unranked")
    indexed = add_row_index(keyed, ["_group", *order], "_position")
    group_offsets = indexed.groupBy("_group").agg(F.min("_position").alias("_first"))
    indexed = lookup_join(indexed, group_offsets, "_group")
    rank = col("_position") - col("_first") + 1 - skip
    top_rows = indexed.filter(rank.between(1, k)).withColumn("rank", rank.cast("int"))
    return top_rows.drop("_group", "_position", "_first")


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, value_col: ColumnOrName, output_col: str
) -> DataFrame:
    """For each Spark partition ID in ``partition_col``, sum ``value_col`` over all lower IDs.

    Both the window's input and the result have only one row per partition.
    """
    totals = rows.groupBy(partition_col).agg(F.sum(value_col).alias(output_col))
    running_total = F.sum(output_col).over(Window.orderBy(partition_col))
    return totals.withColumn(output_col, running_total - col(output_col))


def rank_by_count(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Add ``rank``: one plus the number of rows with a higher count, so that ties share a rank.

    Ranks are computed on the distinct counts. Counts that sum to N have at most sqrt(2N)
    distinct values (1.4 million for a trillion), which bounds the broadcast size. ``counts`` is
    read more than once.
    """
    histogram = (
        counts.groupBy(count_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_bits", length(F.bin(count_col)))
    )
    # Bucket by bit length: a count ranks below all higher buckets and larger counts in its bucket.
    bucket_offsets = (
        histogram.select(
            explode(sequence(lit(0), col("_bits") - 1)).alias("_bits"), "_rows"
        )
        .groupBy("_bits")
        .agg(F.sum("_rows").alias("_longer"))
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy("_bits").orderBy(desc(count_col))
    )
    rank = coalesce("_longer", lit(0)) + running_total - col("_rows") + 1
    ranks = histogram.join(broadcast(bucket_offsets), "_bits", "left").select(
        count_col, rank.alias("rank")
    )
    return counts.join(broadcast(ranks), count_col).select(*counts.columns, "rank")
