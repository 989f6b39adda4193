"""Nearest neighbour search over scalar-quantized codes, about a tenth the size of the vectors.

A code stores a vector's value range and three bits per dimension. Quantization needs no training,
so codes for new vectors can simply be appended. Each code also stores its reconstruction error,
which the search uses to set the margin on its distance estimates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from dustjacket.functions.vectors import squared_distance
from dustjacket.kernels.arrays import (
    cumcount,
    split_batches,
    rows_as_bytes,
    spans,
    to_matrix,
    factorize,
)
from dustjacket.kernels.matching import (
    QUERY_BATCH_SIZE,
    ROW_BATCH_SIZE,
    nonzero_2d,
    take,
)
from dustjacket.kernels.metrics import (
    ROUNDING_TOLERANCE,
    SQUARED_DISTANCE,
    squared_norms,
)
from dustjacket.operators.joins import broadcast_if_small, lookup_join
from dustjacket.operators.neighbours import get_query_keys
from dustjacket.operators.pairing import BROADCAST_QUERIES, JoinStrategy, run_matcher
from dustjacket.operators.ranking import top_k
from dustjacket.sources.scratch import checkpoint, materialize

_BITS = 3
_MAX_LEVEL = 2**_BITS - 1
# Three doubles: minimum value, quantization step and squared reconstruction error.
_HEADER_BYTES = 24


def quantize(vector_col: str) -> Column:
    """Quantize valid vectors to binary codes (216 bytes for 512 dimensions)."""

    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        return _encode(to_matrix(vectors).astype(np.float64))

    return encode(vector_col)


def search_codes(
    queries: DataFrame,
    codes: DataFrame,
    corpus: DataFrame,
    k: int,
    n_stddevs: float = 3,
    pairing: JoinStrategy = BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` nearest rows with ``rank`` and exact squared distance as ``score``.

    ``codes`` has ``id`` and ``code``; ``corpus`` has ``id`` and ``vector``. Each code gives a
    distance estimate, plus or minus ``n_stddevs`` standard deviations. All rows that could be in
    the top ``k`` within those bounds are reranked on their full vectors, with no candidate limit.
    """
    keys = get_query_keys(queries)
    bounds_schema = StructType.fromDDL("id bigint, low double, high double")
    schema = StructType([*queries.select(*keys).schema, *bounds_schema])
    estimates_df = run_matcher(
        queries, codes, _CandidateMatcher(keys, k, n_stddevs), schema, pairing
    ).rows
    estimates_df = materialize(estimates_df, "estimates")
    thresholds_df = (
        top_k(estimates_df, keys, ["high"], k)
        .groupBy(*keys)
        .agg(F.max("high").alias("bar"))
    )
    pruned_df = lookup_join(estimates_df, thresholds_df, keys).filter(
        col("low") <= col("bar")
    )
    candidates_df = corpus.join(broadcast_if_small(pruned_df.select(*keys, "id")), "id")
    pairs_df = lookup_join(checkpoint(candidates_df), queries, keys, holds_vectors=True)
    scored_df = pairs_df.select(
        *keys, "id", squared_distance("query_vector", "vector").alias("score")
    )
    return top_k(scored_df, keys, ["score", "id"], k)


@dataclass(frozen=True)
class _CandidateMatcher:
    """Yields estimated ``low`` and ``high`` distance bounds for candidate rows.

    A row is pruned once ``k`` other rows have an upper bound below its lower bound.
    """

    keys: list[str]
    k: int
    deviations: float

    def __call__(
        self, queries: pa.Table, codes: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        vectors = SQUARED_DISTANCE.prepare_queries(to_matrix(queries["query_vector"]))
        dim = vectors.shape[1]
        top_k_upper = np.full((len(vectors), self.k), np.inf)
        for batch in split_batches(codes, ROW_BATCH_SIZE):
            # Identical codes, including the exact error value, indicate duplicate vectors.
            sorted_batch = batch.sort_by("id")
            rows = sorted_batch.filter(
                cumcount(factorize(sorted_batch["code"])) < self.k
            )
            reconstructed, error = _decode(rows["code"], dim)
            for span in spans(len(vectors), QUERY_BATCH_SIZE):
                distance = np.maximum(
                    SQUARED_DISTANCE.floor(vectors[span], reconstructed), 0
                )
                # Quantization error is isotropic: on average it adds its squared norm, and its dot
                # product with the true difference has the standard deviation used here.
                margin = self.deviations * 2 * np.sqrt(distance * error / dim)
                margin += (
                    4 * ROUNDING_TOLERANCE * (distance + squared_norms(reconstructed))
                )
                lower = distance - error - margin
                upper = distance - error + margin
                merged_upper = np.partition(
                    np.c_[top_k_upper[span], upper], self.k - 1, axis=1
                )
                top_k_upper[span] = merged_upper[:, : self.k]
                query_indices, row_indices = nonzero_2d(
                    lower <= merged_upper[:, self.k - 1, None]
                )
                yield {
                    **take(queries, self.keys, query_indices + span.start),
                    "id": rows["id"].take(row_indices),
                    "low": lower[query_indices, row_indices],
                    "high": upper[query_indices, row_indices],
                }


def _encode(vectors: np.ndarray) -> pa.Array:
    minimum = vectors.min(axis=1, keepdims=True)
    step = (vectors.max(axis=1, keepdims=True) - minimum) / _MAX_LEVEL
    levels = np.rint((vectors - minimum) / np.where(step > 0, step, 1)).astype(np.uint8)
    header = np.c_[minimum, step, squared_norms(minimum + step * levels - vectors)]
    bit_planes = [np.packbits(levels & (1 << bit), axis=1) for bit in range(_BITS)]
    codes = np.hstack([np.ascontiguousarray(header, "<f8").view(np.uint8), *bit_planes])
    return rows_as_bytes(codes).cast(pa.binary())


def _decode(codes: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dequantized vectors and their squared reconstruction errors."""
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    minimum, step, error = raw[:, :_HEADER_BYTES].copy().view("<f8").T
    bit_planes = raw[:, _HEADER_BYTES:].reshape(len(codes), _BITS, -1)
    bits = np.unpackbits(bit_planes, axis=2, count=dim)
    levels = sum(bits[:, bit] << bit for bit in range(_BITS))
    return minimum[:, None] + step[:, None] * levels, error
