"""Arrow/NumPy conversions and helpers for grouping within a batch."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row.

    If ``valid_mask`` is given, the rows fill its true positions and all other positions are null.
    """
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel()), mask=pa.array(~valid_mask)
    )


def factorize(values: ArrowColumn) -> np.ndarray:
    """Encode values as zero-based codes in order of first appearance. Null gets its own code."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return np.asarray(values.dictionary_encode(null_encoding="encode").indices)


def rows_as_bytes(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    """View each matrix row as a fixed-size binary value (zero-copy for C-contiguous input)."""
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(row_type, len(matrix), [None, data])


def cumcount(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of preceding rows with the same keys."""
    order = np.lexsort(keys)
    is_run_start = np.zeros(len(order), bool)
    for key in keys:
        sorted_key = key[order]
        is_run_start[1:] |= sorted_key[1:] != sorted_key[:-1]
    positions = np.arange(len(order))
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(positions * is_run_start)
    return counts


def spans(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` elements that cover ``range(length)``."""
    return (slice(start, start + size) for start in range(0, length, size))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches of at most ``max_rows`` rows to bound task memory."""
    return (
        batch[span] for batch in batches for span in spans(batch.num_rows, max_rows)
    )
