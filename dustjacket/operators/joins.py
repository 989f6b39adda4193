"""Skew-safe joins and broadcasts whose size is bounded or checked."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
)

from dustjacket.sources.scratch import materialize_with_metrics

ROWS_PER_SLICE = 1000
MAX_SLICES = 20_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 256 << 20
MAX_BROADCAST_IDS = 1_000_000
MAX_BITMAP_WORDS = 1 << 23

# A Bloom filter has at most 2**22 words of 64 bits.
_BLOOM_WORD_BITS = 22


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    holds_vectors: bool = False,
    key_counts: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    The rows of a hot key, including null, are salted into slices, and the matching lookup rows are
    replicated for each slice. Other keys join as usual. Only the hashes of the ``MAX_HOT_KEYS``
    most frequent keys are broadcast; any other key accounts for less than 0.01% of the rows.

    The key columns of ``rows`` are scanned an extra time, so pass rows that are cheap to read, or
    ``key_counts`` with the ``count`` of each key. Set ``holds_vectors`` if the lookup has vector
    columns: the planner estimates an array as one element and might broadcast an oversized table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Repeated lookup rows would show up in a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(f"The keys {keys} must have the same types on both sides")
    required_slices = least(ceil(col("count") / rows_per_slice), lit(MAX_SLICES)).cast(
        "int"
    )
    key_hash = xxhash64(*keys).alias("_key")
    if key_counts is None:
        counts = rows.groupBy(key_hash).count()
    else:
        hot_key_counts = key_counts.filter(col("count") > rows_per_slice)
        counts = hot_key_counts.groupBy(key_hash).agg(F.sum("count").alias("count"))
    hot_keys = (
        counts.filter(col("count") > rows_per_slice)
        .orderBy(desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", required_slices.alias("_slices"))
    )
    n_slices = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_slices = df.withColumn("_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_slices.withColumn("_salt", salt).drop("_key", "_slices")

    # Salting by partition id also spreads exact duplicates and is stable across task retries.
    left = add_salt(rows, pmod(spark_partition_id(), n_slices))
    right = add_salt(lookup, explode(sequence(lit(0), n_slices - 1)))
    if holds_vectors:
        right = right.hint("merge")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """Return rows whose key is in ``wanted``, plus some false positives, without shuffling them.

    Use this before a join to keep large unmatched rows out of its shuffle. The Bloom filter has a
    fixed size, so the false positive rate rises once there are tens of millions of keys.
    """
    return _bloom_join(rows, wanted, on, "left_semi")


def bloom_anti_join(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(rows, wanted, on, "left_anti")


def filter_by_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """Return exactly the rows whose integer id is in ``ids``, without shuffling them if possible.

    The ids are packed into a bitmap, which is broadcast if it has at most ``MAX_BITMAP_WORDS``
    words, enough for half a billion consecutive ids. Larger bitmaps fall back to ``lookup_join``.
    """
    word_index = shiftright(on, 6).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(`{on}` & 63))")
    bitmap = ids.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = skew_safe_join(
        rows.select("*", word_index), bitmap, "_word", "inner", MAX_BITMAP_WORDS
    )
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).drop("_word", "_bits")


def broadcast_if_small(ids: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Materialize a table of ids and numbers, and hint a broadcast or merge join by row count."""
    materialized, metrics = materialize_with_metrics(ids, "ids", rows=count("*"))
    return materialized.hint("broadcast" if metrics["rows"] <= max_rows else "merge")


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Join rows with potentially skewed keys to a ``lookup`` table of fixed-width columns.

    The lookup is materialized and counted. If it has at most ``max_rows`` rows, it is broadcast to
    avoid shuffling ``rows``; otherwise this falls back to ``lookup_join``.
    """
    materialized, metrics = materialize_with_metrics(lookup, "facts", rows=count("*"))
    if metrics["rows"] > max_rows:
        return lookup_join(rows, materialized, on, how)
    return rows.join(
        broadcast(materialized), on if isinstance(on, str) else list(on), how
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect rows as an Arrow table to broadcast, or return None if over the row or byte limit.

    The size check and the collect each scan the input, so pass rows that are cheap to read.
    """
    size = rows.agg(
        *(agg_expr.alias(name) for name, agg_expr in _size_aggregates(rows).items())
    ).first()
    return _collect_within_limits(rows, size.asDict(), max_rows)


def materialize_and_collect_if_small(
    rows: DataFrame, max_rows: int
) -> tuple[DataFrame, pa.Table | None]:
    """Materialize an expensive DataFrame and return it with its ``collect_if_small`` result."""
    materialized, size = materialize_with_metrics(
        rows, "side", **_size_aggregates(rows)
    )
    return materialized, _collect_within_limits(materialized, size, max_rows)


def _collect_within_limits(
    rows: DataFrame, size: dict, max_rows: int
) -> pa.Table | None:
    within_limits = (
        size["n_rows"] <= max_rows and (size["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
    )
    return rows.toArrow().combine_chunks() if within_limits else None


def _size_aggregates(rows: DataFrame) -> dict[str, Column]:
    n_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return {"n_rows": count("*"), "n_bytes": F.sum(lit(n_bytes))}


def _estimate_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, returning a plain int for fixed-width types."""
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)).cast("bigint")
    if not isinstance(kind, ArrayType):
        return 4 if isinstance(kind, (FloatType, IntegerType)) else 8
    if isinstance(element_bytes := _estimate_bytes(value[0], kind.elementType), int):
        return element_bytes * zeroifnull(array_size(value)).cast("bigint")
    sizes = transform(value, lambda element: _estimate_bytes(element, kind.elementType))
    return zeroifnull(aggregate(sizes, lit(0).cast("bigint"), lambda acc, x: acc + x))


def _bloom_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index = shiftrightunsigned(xxhash64(*keys), 64 - _BLOOM_WORD_BITS)
    hash_sql = f"hash(`{'`, `'.join(keys)}`)"
    # shiftleft on a long uses only the lowest six bits of the shift amount.
    bit_mask = expr(
        f"shiftleft(1L, {hash_sql}) | shiftleft(1L, shiftright({hash_sql}, 6))"
    )
    # A nullable column would add a null check to a semi join, preventing reuse by an anti join.
    combined_mask = coalesce(bit_or(bit_mask), lit(0))
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        combined_mask.alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
