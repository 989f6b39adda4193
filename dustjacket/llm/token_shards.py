"""Store a tokenized corpus in shards that can be searched without decoding.

Each shard is a single-row, Zstandard-compressed Parquet file holding a wavelet matrix of token ids
plus the ids and lengths of its documents. Using Parquet lets Spark write the files to any supported
storage and commit them atomically, even if executors are lost.

    <path>/shards/   part, offset, n_tokens, doc_ids, doc_lengths, alphabet, planes
    <path>/parts/    part, part_start

A ``part`` is the range partition written by one task. A shard starts at ``part_start + offset``.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from dustjacket.llm.kernels.ragged import iter_bounded_slices, lengths_to_offsets
from dustjacket.llm.kernels.wavelet import WaveletMatrix
from dustjacket.llm.tasks import BATCH_ROWS, broadcast_model, iter_text_batches
from dustjacket.llm.token_counts import valid_utf8_text, load_encoder
from dustjacket.operators.ranking import compute_partition_offsets

SHARD_TOKENS = 1 << 24

_SHARD_SCHEMA = """part long, offset long, n_tokens long, doc_ids array<long>,
    doc_lengths array<long>, alphabet array<long>, planes array<binary>"""
_TOKENS_PER_BATCH = 1 << 20


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each full text, append ``eos_id``, and write the token ids in ``doc_id`` order.

    ``path`` must not already contain shards. A shard holds complete documents and at most
    ``shard_tokens`` tokens, unless a single document exceeds that. Null and empty texts encode to
    just ``eos_id``. Null ids sort first. Duplicate rows are preserved, and rows with the same id
    are ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder_broadcast = broadcast_model(spark, load_encoder(tokenizer_file))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _ShardBuilder(TaskContext.get().partitionId())
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                encoded = encoder_broadcast.value.encode(texts)
                token_ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
                lengths = encoded.lengths + 1
                offsets = lengths_to_offsets(lengths)
                for doc_slice in iter_bounded_slices(
                    lengths, shard_tokens, len(lengths)
                ):
                    chunk = token_ids[
                        offsets[doc_slice.start] : offsets[doc_slice.stop]
                    ]
                    if builder.n_tokens + len(chunk) > shard_tokens:
                        yield from builder.finish_shard()
                    builder.add(
                        batch["doc_id"][rows][doc_slice], lengths[doc_slice], chunk
                    )
        yield from builder.finish_shard()

    # Break ties by input partition id so heavily duplicated rows can be split across partitions.
    sort_keys = ("doc_id", "text_hash", "origin")
    keyed = docs.select(
        col("doc_id").cast("long"),
        valid_utf8_text().alias("text"),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_docs.select("doc_id", "text").mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
        f"{path}/shards"
    )

    written = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    compute_partition_offsets(written, "part", "n_tokens", "part_start").write.parquet(
        f"{path}/parts"
    )
    return TokenShards(spark, path)


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, path: str):
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        parts = spark.read.schema("part long, part_start long").parquet(f"{path}/parts")
        start = col("part_start") + col("offset")
        # Safe to broadcast: the parts table has one small row per writer task.
        self._shards = shards.join(broadcast(parts), "part").withColumn("start", start)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            codes = shard.matrix.codes()
            alphabet = shard.matrix.alphabet.astype("<u4")
            lengths = np.diff(shard.bounds)
            for doc_slice in iter_bounded_slices(
                lengths, _TOKENS_PER_BATCH, BATCH_ROWS
            ):
                offsets = shard.bounds[doc_slice.start : doc_slice.stop + 1]
                token_ids = alphabet.take(codes[offsets[0] : offsets[-1]])
                byte_offsets = (token_ids.itemsize * (offsets - offsets[0])).astype(
                    np.int32
                )
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard.start + offsets[:-1],
                    "n_tokens": lengths[doc_slice],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return _map_shards(self._shards, decode_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in the half-open range ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            local_stop = min(stop - shard.start, shard.matrix.length)
            for batch_start in range(
                max(start - shard.start, 0), local_stop, BATCH_ROWS
            ):
                positions = np.arange(
                    batch_start, min(batch_start + BATCH_ROWS, local_stop)
                )
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        matching_shards = self._shards.filter(overlaps)
        # The range predicate on part is pushed down to the scan, which skips all other files.
        part_range = matching_shards.agg(F.min("part"), F.max("part")).first()
        matching_shards = matching_shards.filter(col("part").between(*part_range))
        return _map_shards(matching_shards, read_tokens, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each requested ``token``, omitting tokens that never occur."""
        unique_tokens = sorted(set(tokens))

        def count_occurrences(shard: _Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.count(token, 0, shard.matrix.length)
                for token in unique_tokens
            ]
            yield {"token": unique_tokens, "count": counts}

        shard_counts = _map_shards(
            self._holding(unique_tokens), count_occurrences, "token long, count long"
        )
        return (
            shard_counts.filter(col("count") > 0)
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and ``position`` of every occurrence of the token."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token)
            doc_ids = shard.doc_ids.take(
                np.searchsorted(shard.bounds, positions, "right") - 1
            )
            yield {"doc_id": doc_ids, "position": shard.start + positions}

        return _map_shards(
            self._holding([token]), find_occurrences, "doc_id long, position long"
        )

    def _holding(self, tokens: list[int]) -> DataFrame:
        return self._shards.filter(
            arrays_overlap("alphabet", lit(tokens).cast("array<long>"))
        )


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                alphabet = np.asarray(row["alphabet"].values)
                matrix = WaveletMatrix(
                    alphabet, row["planes"].as_py(), row["n_tokens"].as_py()
                )
                offsets = lengths_to_offsets(np.asarray(row["doc_lengths"].values))
                shard = _Shard(
                    row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                )
                yield from map(pa.record_batch, func(shard))

    return shards.mapInArrow(process_shards, schema)


class _ShardBuilder:
    """Buffers documents for the current shard of one partition."""

    def __init__(self, part: int):
        self._part = part
        self._offset = 0
        self._runs: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        # Copy the document ids so the source batch and its texts can be freed.
        compact_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
        self._runs.append((pa.concat_arrays([doc_ids]), lengths, compact_ids))
        self.n_tokens += len(token_ids)

    def finish_shard(self) -> Iterator[pa.RecordBatch]:
        """Yield the buffered shard as one row, if non-empty, then advance the offset and reset."""
        if not self._runs:
            return
        doc_ids, lengths, token_ids = map(list, zip(*self._runs))
        matrix = WaveletMatrix.of(token_ids)
        yield pa.record_batch(
            {
                "part": [self._part],
                "offset": [self._offset],
                "n_tokens": [self.n_tokens],
                "doc_ids": _to_single_list_array(pa.concat_arrays(doc_ids)),
                "doc_lengths": _to_single_list_array(pa.array(np.concatenate(lengths))),
                "alphabet": _to_single_list_array(pa.array(matrix.alphabet)),
                "planes": _to_single_list_array(
                    pa.array([p.packed for p in matrix.planes], pa.binary())
                ),
            }
        )
        self._offset, self._runs, self.n_tokens = self._offset + self.n_tokens, [], 0


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
