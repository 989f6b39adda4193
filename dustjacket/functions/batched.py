"""Vector arithmetic on Arrow batches, for jobs whose vectors already come from a Python stage.

Spark interprets array aggregations element by element, which takes three to five times as long.
All vectors must be valid or null.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dustjacket.functions.columns import ColumnOrName
from dustjacket.kernels.arrays import to_matrix


def batched_cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute cosine similarity as a double; 0 if either vector is zero, null if either is null."""

    def rowwise_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        norm_products = np.sqrt(_rowwise_dot(a, a)) * np.sqrt(_rowwise_dot(b, b))
        return _rowwise_dot(a, b) / np.where(norm_products > 0, norm_products, 1)

    @arrow_udf("double")
    def cosine_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return _apply_to_non_null(rowwise_cosine, left_vectors, right_vectors)

    return cosine_udf(left, right)


def batched_squared_distance_from(
    vector: ColumnOrName, origin: np.ndarray | float = 0.0
) -> Column:
    """Compute the squared Euclidean distance from ``origin``; null for a null vector."""

    def rowwise_squared_distance(points: np.ndarray) -> np.ndarray:
        diffs = points - origin
        return _rowwise_dot(diffs, diffs)

    @arrow_udf("double")
    def squared_distance_udf(vectors: pa.Array) -> pa.Array:
        return _apply_to_non_null(rowwise_squared_distance, vectors)

    return squared_distance_udf(vector)


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("rd,rd->r", a, b, dtype=np.float64)


def _apply_to_non_null(func, *columns: pa.Array) -> pa.Array:
    valid_mask = np.all([np.asarray(pc.is_valid(column)) for column in columns], axis=0)
    results = np.zeros(len(valid_mask))
    if valid_mask.any():
        results[valid_mask] = func(
            *(to_matrix(column.filter(valid_mask)) for column in columns)
        )
    return pa.array(results, mask=~valid_mask)
