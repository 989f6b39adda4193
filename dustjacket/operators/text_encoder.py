"""Text encoders that embed text in the same vector space as the cover images."""

from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
)

from dustjacket.functions.columns import (
    ColumnOrName,
    as_column,
    fingerprint,
    evaluate_once,
)
from dustjacket.functions.text import words
from dustjacket.kernels.arrays import to_list_array, to_matrix
from dustjacket.operators.joins import collect_if_small, lookup_join

ENCODED_TEXT_SCHEMA = "n_tokens int, n_known int, embedding array<float>"
MAX_BROADCAST_TOKENS = 100_000


class TextEncoder(Protocol):
    def embed(self, df: DataFrame, text_col: ColumnOrName, output: str) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and the embedding of the full text (null if it has none)."""


class MeanTokenEncoder:
    """Embeds text as the mean ``weights`` of its in-vocabulary tokens, including repeats.

    Tokens are lowercased runs of ASCII letters and digits. The weights are broadcast if the
    vocabulary has at most ``max_broadcast_tokens`` entries, and joined to the tokens otherwise.
    """

    def __init__(
        self, text_weights: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ):
        self._weights = text_weights.select("token", "weights")
        self._max_broadcast_tokens = max_broadcast_tokens

    def embed(self, df: DataFrame, text_col: ColumnOrName, output: str) -> DataFrame:
        encode = self._by_join if self._shared is None else self._by_broadcast
        return flatten_encoded(encode(df, text_col), df.columns, output)

    @cached_property
    def _shared(self) -> Broadcast | None:
        table = collect_if_small(self._weights, self._max_broadcast_tokens)
        return (
            self._weights.sparkSession.sparkContext.broadcast(table) if table else None
        )

    def _by_broadcast(self, df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        broadcast_weights = self._shared

        @arrow_udf(ENCODED_TEXT_SCHEMA)
        def encode(token_lists: pa.Array) -> pa.Array:
            return _mean_pool_tokens(token_lists, broadcast_weights.value)

        return df.withColumn("_encoded", evaluate_once(encode(words(text_col))))

    def _by_join(self, df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        keyed = df.withColumn("_text", as_column(text_col)).withColumn(
            "_id", fingerprint("_text")
        )
        token_counts = (
            keyed.dropDuplicates(["_id"])
            .select("_id", explode(words("_text")).alias("word"))
            .groupBy("_id", lower("word").alias("token"))
            .count()
        )
        mean = F.sum(col("weight").cast("double") * col("count")) / F.sum("count")
        vectors = (
            lookup_join(
                token_counts, self._weights, "token", "inner", holds_vectors=True
            )
            .select("_id", "count", posexplode("weights").alias("position", "weight"))
            .groupBy("_id", "position")
            .agg(F.sum("count").alias("known"), mean.cast("float").alias("mean"))
            .groupBy("_id")
            .agg(
                F.max("known").alias("_known"),
                sort_array(collect_list(struct("position", "mean")))["mean"].alias(
                    "_mean"
                ),
            )
        )
        encoded = struct(
            size(words("_text")).alias("n_tokens"),
            coalesce("_known", lit(0)).cast("int").alias("n_known"),
            col("_mean").alias("embedding"),
        )
        joined = lookup_join(keyed, vectors, "_id", holds_vectors=True)
        return joined.withColumn("_encoded", encoded)


def flatten_encoded(df: DataFrame, keep_cols: list[str], output: str) -> DataFrame:
    """Select ``keep_cols``, then the fields of the ``_encoded`` struct (``ENCODED_TEXT_SCHEMA``)."""
    vector = col("_encoded.embedding").alias(output)
    return df.select(*keep_cols, "_encoded.n_tokens", "_encoded.n_known", vector)


def _mean_pool_tokens(token_lists: pa.ListArray, model: pa.Table) -> pa.StructArray:
    weights = to_matrix(model["weights"])
    token_ids = pc.index_in(
        pc.ascii_lower(token_lists.flatten()), value_set=model["token"].combine_chunks()
    )
    text_idx = np.asarray(
        token_lists.value_parent_indices().filter(token_ids.is_valid()), np.int64
    )
    n_known = np.bincount(text_idx, minlength=len(token_lists))
    # Sorting by token makes the sum independent of word order.
    pairs, counts = np.unique(
        text_idx * len(weights) + token_ids.drop_null(), return_counts=True
    )
    text_idx, token_idx = np.divmod(pairs, len(weights))
    offsets = np.flatnonzero(np.diff(text_idx, prepend=-1, append=-1))
    sums = np.empty((np.count_nonzero(n_known), weights.shape[1]))
    counts = counts.astype(np.float64)
    for total, start, end in zip(sums, offsets, offsets[1:]):
        np.einsum(
            "t,td->d", counts[start:end], weights[token_idx[start:end]], out=total
        )
    means = (sums / n_known[n_known > 0, None]).astype(np.float32)
    return pa.StructArray.from_arrays(
        [
            token_lists.value_lengths(),
            pa.array(n_known, pa.int32()),
            to_list_array(means, n_known > 0),
        ],
        ["n_tokens", "n_known", "embedding"],
    )
