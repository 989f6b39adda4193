"""Distributed sums and cross-products of vectors: the sufficient statistics for linear models."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustjacket.kernels.arrays import split_batches, to_list_array, to_matrix

_MATRIX_ROW_SCHEMA = "line bigint, values array<double>"
_ROW_BATCH_SIZE = 4096
_MAX_COLLECTED_BYTES = 32 << 20


def sum_matrices(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    total_bytes: float = np.inf,
) -> np.ndarray | None:
    """Return the sum of ``aggregate_batch(batch)`` over all batches, or None for empty input.

    All matrices must have the same shape. Each task computes a partial sum, and these are shuffled
    and merged by matrix row, so the driver collects one matrix regardless of the task count. The
    shuffle is skipped if ``total_bytes``, the combined size of the partial sums, is small enough.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            aggregate_batch(batch) for batch in split_batches(batches, _ROW_BATCH_SIZE)
        )
        if isinstance(total, np.ndarray):
            yield _matrix_to_record_batch(np.arange(len(total)), total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in split_batches(batches, _ROW_BATCH_SIZE):
            for row_index, values in zip(
                batch["line"].to_pylist(), to_matrix(batch["values"])
            ):
                totals[row_index] = totals.get(row_index, 0) + values
        if totals:
            yield _matrix_to_record_batch(
                np.array(list(totals)), np.stack(list(totals.values()))
            )

    sums_df = df.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
    if total_bytes > _MAX_COLLECTED_BYTES:
        sums_df = sums_df.repartition("line").mapInArrow(
            merge_partial_sums, _MATRIX_ROW_SCHEMA
        )
    matrix_rows = sums_df.toArrow().sort_by("line")
    if not matrix_rows.num_rows:
        return None
    values = to_matrix(matrix_rows["values"])
    return values.reshape(len(matrix_rows["line"].unique()), -1, values.shape[1]).sum(
        axis=1
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred cross-product sums of features ``x`` and targets ``y``."""

    count: int
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    xy: np.ndarray


def compute_moments(
    df: DataFrame, x_col: str, y_col: str | None = None
) -> Moments | None:
    """Compute the moments of one or two array columns in one pass. Return None for empty input."""

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        features = np.c_[np.ones(batch.num_rows), to_matrix(batch[x_col])]
        xy = (
            features.T @ to_matrix(batch[y_col])
            if y_col
            else np.empty((features.shape[1], 0))
        )
        return np.c_[features.T @ features, xy]

    sums = sum_matrices(
        df.select(x_col, *([y_col] if y_col else [])), compute_cross_products
    )
    if sums is None:
        return None
    count, dim = sums[0, 0], len(sums) - 1
    means = sums[0, 1:] / count
    centred = sums[1:, 1:] - count * np.outer(means[:dim], means)
    return Moments(
        int(count), means[:dim], means[dim:], centred[:, :dim], centred[:, dim:]
    )


def _matrix_to_record_batch(
    row_indices: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"line": row_indices, "values": to_list_array(matrix)})
