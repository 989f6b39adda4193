"""Linear models solved in closed form from the moments of a DataFrame.

Fitting takes a single pass over the data, whereas gradient descent needs one per iteration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from dustjacket.functions.columns import ColumnOrName
from dustjacket.kernels.arrays import to_list_array, to_matrix
from dustjacket.operators.moments import Moments


@dataclass(frozen=True)
class AffineMap:
    """An affine transformation that maps a vector ``x`` to ``weights @ (x - centre) + offset``."""

    weights: np.ndarray
    centre: np.ndarray
    offset: np.ndarray

    def __call__(self, vector: ColumnOrName) -> Column:
        """Return the transformed vectors as ``array<double>``, preserving nulls."""

        @arrow_udf("array<double>")
        def apply_map(vectors: pa.Array) -> pa.Array:
            centred = (
                np.asarray(vectors.flatten()).reshape(-1, len(self.centre))
                - self.centre
            )
            # Multiply each vector separately so that equal vectors get equal results in any batch.
            transformed = (centred[:, None, :] @ self.weights.T)[:, 0, :] + self.offset
            return to_list_array(transformed, np.asarray(vectors.is_valid()))

        return apply_map(vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters to a new Parquet directory, one labelled row per vector."""
        rows = [self.centre, self.offset, *self.weights]
        table = pa.table(
            {
                "line": np.arange(len(rows)),
                "part": ["centre", "offset", *["weights"] * len(self.weights)],
                "values": pa.array(rows, pa.list_(pa.float64())),
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AffineMap":
        rows = spark.read.parquet(path).toArrow().sort_by("line")["values"]
        return cls(to_matrix(rows[2:]), to_matrix(rows[:1])[0], to_matrix(rows[1:2])[0])


def principal_components(moments: Moments, n_components: int) -> AffineMap:
    """Fit PCA and return the projection of centred vectors onto the top principal components."""
    _, eigenvectors = np.linalg.eigh(moments.xx)
    components = np.ascontiguousarray(eigenvectors.T[::-1][:n_components])
    return AffineMap(components, moments.mean_x, np.zeros(len(components)))


def ridge_regression(moments: Moments, l2_penalty: float) -> AffineMap:
    """Fit least squares with an L2 penalty on the weights. The intercept is not penalised."""
    weights = _solve_symmetric(
        moments.xx + l2_penalty * np.eye(len(moments.xx)), moments.xy
    )
    return AffineMap(np.ascontiguousarray(weights.T), moments.mean_x, moments.mean_y)


def linear_discriminant(moments: Moments) -> AffineMap:
    """Fit two-class LDA with a shared covariance; the model outputs the log-odds of a 0/1 target.

    The covariance is shrunk towards a scaled identity matrix with one pseudo-observation per
    feature. This regularises small samples and has less effect as the row count grows.
    """
    count = moments.count
    positive_rate = moments.mean_y[0]
    n_features = len(moments.mean_x)
    prior_log_odds = np.log(
        (count * positive_rate + 1) / (count * (1 - positive_rate) + 1)
    )
    label_scatter = count * positive_rate * (1 - positive_rate)
    variance = np.trace(moments.xx) / (count * n_features)
    if label_scatter <= 0 or variance <= 0:
        return AffineMap(
            np.zeros((1, n_features)), moments.mean_x, np.array([prior_log_odds])
        )
    mean_diff = moments.xy[:, 0] / label_scatter
    within_scatter = moments.xx - label_scatter * np.outer(mean_diff, mean_diff)
    covariance = (within_scatter + n_features * variance * np.eye(n_features)) / (
        count + n_features
    )
    midpoint = moments.mean_x + (0.5 - positive_rate) * mean_diff
    return AffineMap(
        _solve_symmetric(covariance, mean_diff)[None, :],
        midpoint,
        np.array([prior_log_odds]),
    )


def _solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    # With some OpenBLAS builds, np.linalg.solve hangs if it is the first multithreaded call
    # after a fork, and launching Spark's JVM forks the process.
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors / eigenvalues) @ (eigenvectors.T @ rhs)
