"""Checks, text forms and arithmetic for vectors held as ``array<float>``."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    greatest,
    lit,
    split,
    sqrt,
    when,
    zip_with,
)

from dustjacket.functions.columns import ColumnOrName, as_column, let

DIMENSION = 512

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_valid_vector(vector: ColumnOrName, dimension: int = DIMENSION) -> Column:
    """Check whether the vector has exactly ``dimension`` finite elements. Never returns null."""
    return coalesce((array_size(vector) == dimension) & _is_finite(vector), lit(False))


def vector_status(vector: ColumnOrName, dimension: int = DIMENSION) -> Column:
    """Return the vector's validation status.

    One of ``missing``, ``empty``, ``wrong_length``, ``not_finite``, ``zero`` or ``ok``.
    """
    size = array_size(vector)
    return (
        when(size.isNull(), "missing")
        .when(size == 0, "empty")
        .when(size != dimension, "wrong_length")
        .when(~_is_finite(vector), "not_finite")
        .when((array_min(vector) == 0) & (array_max(vector) == 0), "zero")
        .otherwise("ok")
    )


def format_vector(vector: ColumnOrName) -> Column:
    """Serialize a vector as comma-separated floats that round-trip exactly."""
    return array_join(as_column(vector).cast("array<string>"), ",")


def parse_vector(text: ColumnOrName, dimension: int = DIMENSION) -> Column:
    """Parse ``dimension`` comma-separated finite decimals into a vector; null for other input."""
    is_well_formed = as_column(text).rlike(
        rf"\A{_DECIMAL_PATTERN}(?:,{_DECIMAL_PATTERN})*+\z"
    )
    parsed = when(is_well_formed, split(text, ",").cast("array<float>"))
    return let(parsed, lambda vector: when(is_valid_vector(vector, dimension), vector))


def norm(vector: ColumnOrName) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute cosine similarity as a double; 0 if either vector is zero, null if either is null."""
    dot = _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))
    # Guard against division by zero. Any nonzero product of float vector norms is far above this floor.
    return dot / greatest(norm(left) * norm(right), lit(sys.float_info.min))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    return _array_sum(
        zip_with(left, right, lambda x, y: F.pow(x.cast("double") - y, 2))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _is_finite(vector: ColumnOrName) -> Column:
    """Check that no element is null, NaN or infinite.

    Uses array functions that support codegen instead of an interpreted lambda.
    """
    # array_contains returns null if there is a null element and no match; NaN sorts above infinity.
    has_neg_inf = array_contains(vector, lit(-math.inf).cast("float"))
    return has_neg_inf.eqNullSafe(False) & (array_max(vector) < math.inf)
