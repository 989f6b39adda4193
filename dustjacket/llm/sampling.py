"""Bounded sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from dustjacket.functions.columns import ColumnOrName
from dustjacket.operators.joins import skew_safe_join
from dustjacket.sources.scratch import materialize


class Sample(NamedTuple):
    """Distinct texts in random order, each weighted by the number of texts it represents."""

    texts: pa.Array | pa.ChunkedArray
    labels: np.ndarray
    weights: np.ndarray


def hash_uniform(*cols: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def text_keys(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``extra_cols`` with the text's hash (``key``) and size (``n_bytes``), without the text."""
    n_bytes = coalesce(octet_length("text"), lit(0))
    return docs.select(
        *extra_cols, xxhash64("text").alias("key"), n_bytes.alias("n_bytes")
    )


def draw_sample(
    docs: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a class-balanced sample of at most ``max_rows`` full texts and ``max_bytes`` in total.

    ``labelled`` holds the candidate ``text_keys``, each with a ``label``. Sampling runs on those
    narrow rows, so only sampled texts are shuffled. The result does not depend on row order or
    partitioning.
    """
    eligible = labelled.filter(col("label").isNotNull() & (col("n_bytes") <= max_bytes))
    eligible = materialize(
        eligible.select("key", "n_bytes", "label").distinct(), "labelled"
    )
    sampled = (
        skew_safe_join(eligible, eligible.groupBy("label").count(), "label")
        .orderBy(hash_uniform("key", "label") * col("count"), "key", "label")
        .limit(max_rows)
        .toArrow()
    )
    sampled = sampled.filter(
        _greedy_fit_mask(sampled["n_bytes"].to_pylist(), max_bytes)
    ).sort_by("key")
    if not sampled.num_rows:
        return Sample(pa.array([], pa.string()), np.array([]), np.array([]))

    sampled_keys = broadcast(docs.sparkSession.createDataFrame(sampled.select(["key"])))
    keyed = docs.select(xxhash64("text").alias("key"), "text")
    matched = (
        keyed.join(sampled_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    texts = matched["text"].take(
        np.searchsorted(np.asarray(matched["key"]), np.asarray(sampled["key"]))
    )

    labels = np.asarray(sampled["label"])
    _, class_indices, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return Sample(
        texts, labels, np.asarray(sampled["count"]) / class_counts[class_indices]
    )


def _greedy_fit_mask(sizes: list[int], budget: int) -> np.ndarray:
    """Return a mask that greedily selects, in order, each item that fits the remaining budget."""
    mask = np.zeros(len(sizes), bool)
    for position, size in enumerate(sizes):
        if size <= budget:
            mask[position] = True
            budget -= size
    return mask
