"""General helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Prevent predicate pushdown from re-evaluating an expensive expression.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    It never pushes a filter below a generator whose output the filter references, so the value is
    wrapped in a single-element generator. Use it as a top-level column, one per ``select``.
    """
    return explode(array(value))


def fingerprint(*values: ColumnOrName) -> Column:
    """Hash wide values into a compact 128-bit grouping or join key."""
    # Spark's hash skips nulls, so include a null indicator for each value.
    hash_inputs = [*values, *(isnull(value) for value in values)]
    return struct(
        xxhash64(*hash_inputs).alias("high"),
        xxhash64(lit(1), *hash_inputs).alias("low"),
    )


def in_hash_sample(hash_col: ColumnOrName, fraction: float) -> Column:
    """Return true for ``fraction`` of all 64-bit hashes. A smaller fraction selects a subset."""
    return as_column(hash_col) <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
