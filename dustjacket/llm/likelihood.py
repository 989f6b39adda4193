"""Scoring texts with a hashed maximum-entropy language model that is trained on a whole corpus.

Training makes one pass over the tokens, split into a few steps. In each step all tasks start from
the same weights and apply gradient updates on their own partition; the weight deltas are then
averaged in a shuffle. Only the fixed-size weight table is collected to the driver.

The token counts grow with the corpus, so they remain distributed. Counts of frequent tokens are
broadcast, and the rest are looked up with a join.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from dustjacket.kernels.arrays import rows_as_bytes
from dustjacket.llm.kernels.maxent import SLOTS, WIDTH, Lexicon, SlotModel, tokenize
from dustjacket.llm.kernels.ragged import Ragged
from dustjacket.llm.tasks import (
    add_fields,
    broadcast_model,
    apply_text_kernel,
    iter_text_batches,
)
from dustjacket.operators.joins import lookup_join
from dustjacket.sources.scratch import materialize, materialize_with_metrics

MAX_FREQUENT_TOKENS = 1 << 22

_COUNT_BATCH_BYTES = 8 << 20
_MAX_TRAINING_TASKS = 4096
_ROWS_PER_BLOCK = 256


class TextModel(NamedTuple):
    """A trained model. ``counts`` holds every training ``token`` and its ``count``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    weights: np.ndarray


def fit_text_model(
    docs: DataFrame,
    table_bits: int = 16,
    steps: int = 3,
    max_frequent: int = MAX_FREQUENT_TOKENS,
) -> TextModel:
    """Train a language model on the ``text`` column.

    Texts are split on whitespace, with A-Z lowercased and an end-of-text token appended. Features
    are hashed into ``2 ** table_bits`` rows of weights, which are synchronized across tasks
    ``steps`` times. A token is frequent if its relative frequency exceeds ``1 / max_frequent``, so
    fewer than ``max_frequent`` tokens are broadcast. Null texts are treated as empty, and duplicate
    rows are all counted.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        _count_tokens, "token long, shared int, count long"
    )
    counts, totals = materialize_with_metrics(
        partial_counts.groupBy("token", "shared").agg(F.sum("count").alias("count")),
        "token-counts",
        tokens=coalesce(F.sum("count"), lit(0)),
        distinct=count("*"),
    )
    lexicon = _build_lexicon(counts, totals["tokens"] // max_frequent)
    lexicon_bc = broadcast_model(docs.sparkSession, lexicon)
    weights = np.zeros((1 << table_bits, WIDTH), np.float32)
    for step in range(steps):
        step_texts = texts.filter(pmod(xxhash64("text"), lit(steps)) == step)
        weights = weights + _compute_mean_update(step_texts, lexicon_bc, weights)
    lexicon_bc.destroy()
    return TextModel(
        counts.drop("shared"), totals["tokens"], totals["distinct"], lexicon, weights
    )


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under a
    unigram model with add-one smoothing, and ``n_known`` counts the tokens seen in training.

    A null or empty text has only the end-of-text token. Rows are scored independently, even if ids
    are null or duplicated, and other columns are ignored. A model trained on an empty corpus has an
    empty vocabulary and gives a ``base_score`` of 0.
    """
    components = (model.lexicon, SlotModel(model.lexicon.masses, model.weights))
    model_bc = broadcast_model(docs.sparkSession, components)

    def score_batch(texts: list[bytes]) -> dict:
        lexicon, slot_model = model_bc.value
        tokens, shared_slots = tokenize(texts)
        slots, counts = lexicon.look_up(tokens, shared_slots)
        log_per_count = slot_model.log10_probabilities(slots) - np.log10(
            lexicon.masses[slots.values]
        )
        is_rare = counts == 0
        rare_hashes = tokens.values[is_rare].view(np.int64)
        return {
            "n_tokens": tokens.lengths,
            "log_per_count": tokens.sums(log_per_count),
            "log_counts": tokens.sums(np.log10(counts + 1)),
            "rare": Ragged.from_lengths(
                rare_hashes, tokens.sums(is_rare, np.int64)
            ).to_arrow(),
        }

    schema = "n_tokens long, log_per_count double, log_counts double, rare array<long>"
    scored = add_fields(
        docs.select("doc_id", "text"), apply_text_kernel(score_batch, schema)
    ).drop("text")
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )

    rare_tokens = scored.select("row", explode("rare").alias("token"))
    rare_stats = (
        lookup_join(rare_tokens, model.counts, "token", "inner")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    doc_stats = scored.withColumn("n_frequent", col("n_tokens") - size("rare")).drop(
        "rare"
    )
    return doc_stats.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"], _COUNT_BATCH_BYTES):
            tokens, shared_slots = tokenize(texts)
            encoded = pa.array(tokens.values.view(np.int64)).dictionary_encode()
            indices = np.asarray(encoded.indices)
            slots = np.empty(len(encoded.dictionary), np.int32)
            slots[indices] = shared_slots
            counts = np.bincount(indices)
            yield pa.record_batch(
                {"token": encoded.dictionary, "shared": slots, "count": counts}
            )


def _build_lexicon(counts: DataFrame, count_threshold: int) -> Lexicon:
    frequent = counts.filter(col("count") > count_threshold).toArrow()
    masses = (
        counts.groupBy("shared").agg(F.sum(col("count") + 1).alias("mass")).toArrow()
    )
    shared_masses = np.zeros(SLOTS)
    shared_masses[np.asarray(masses["shared"])] = np.asarray(masses["mass"])
    hashes, shared_slots, token_counts = (
        np.asarray(frequent[name]) for name in ("token", "shared", "count")
    )
    return Lexicon(hashes.view(np.uint64), token_counts, shared_slots, shared_masses)


def _compute_mean_update(
    texts: DataFrame, lexicon_bc: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Train on each partition and return the mean weight delta, weighted by token count."""
    weights_bc = texts.sparkSession.sparkContext.broadcast(weights)
    block_size = min(_ROWS_PER_BLOCK, len(weights)) * WIDTH

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SlotModel(lexicon_bc.value.masses, weights_bc.value.copy())
        visit_counts = np.zeros(len(model.weights))
        n_tokens = 0
        for batch in batches:
            for _, text_batch in iter_text_batches(batch["text"]):
                slots, _ = lexicon_bc.value.look_up(*tokenize(text_batch))
                model.learn(slots, visit_counts)
                n_tokens += len(slots.values)
        if n_tokens:
            blocks = (
                (model.weights - weights_bc.value)
                .astype(np.float16)
                .reshape(-1, block_size)
            )
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "tokens": np.full(len(blocks), n_tokens),
                    "change": rows_as_bytes(blocks).cast(pa.binary()),
                }
            )

    training_texts = texts.coalesce(_MAX_TRAINING_TASKS)
    updates = training_texts.mapInArrow(
        train_partition, "block long, tokens long, change binary"
    )
    block_means = (
        updates.groupBy("block")
        .applyInArrow(_average_updates, "block long, change binary")
        .collect()
    )
    weights_bc.destroy()
    mean_update = np.zeros_like(weights)
    for block_id, values in block_means:
        mean_update.reshape(-1, block_size)[block_id] = np.frombuffer(
            values, np.float32
        )
    return mean_update


def _average_updates(changes: pa.Table) -> pa.Table:
    token_counts = np.asarray(changes["tokens"])
    mean = sum(
        np.frombuffer(update.as_py(), np.float16) * weight
        for update, weight in zip(changes["change"], token_counts / token_counts.sum())
    )
    return pa.table(
        {"block": changes["block"][:1], "change": [mean.astype(np.float32).tobytes()]}
    )
