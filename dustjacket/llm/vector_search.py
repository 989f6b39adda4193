"""Exact top-k search by integer inner product, using a bit-sliced index.

Vectors and queries are packed into blocks of bounded size, and each pair of blocks (a tile) is
processed as one row. Nothing is broadcast, and each tile emits only its local top ``k`` per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from dustjacket.kernels.arrays import spans
from dustjacket.llm.kernels.bit_slices import BitSlicedIndex, to_bitmaps
from dustjacket.llm.kernels.ragged import Ragged
from dustjacket.operators.ranking import top_k

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096

_BLOCK_SCHEMA = "block long, ids array<long>, minimums array<long>, slices binary"
_BITMAP_WORDS_PER_BATCH = 1024
_MAX_TASKS = 100_000


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs have a ``vec_id`` and an ``embedding``, which is quantised as floor(scale * x).
    The score is the inner product of the quantised vectors. Ties go to the smaller ``vec_id``, and
    a query never matches a row with its own id.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    squared norm exceeds 2**62, where scores could overflow. Shorter vectors are zero-padded.
    Duplicate rows in ``vectors`` are separate hits. Queries with the same id share one result list.
    Other columns are ignored.
    """
    queries = queries.select("vec_id", "embedding").distinct()
    index_blocks, n_index_blocks = _build_index_blocks(vectors, scale, rows_per_block)
    query_blocks, n_query_blocks = _build_index_blocks(
        queries, scale, queries_per_block
    )
    n_partitions = min(n_index_blocks * n_query_blocks, _MAX_TASKS)

    def replicate_to_tiles(
        blocks: DataFrame, name: str, stride: int, n_other: int, other_stride: int
    ):
        other_block = explode(sequence(lit(0), lit(n_other - 1))).alias("other")
        tile_id = col("block") * stride + col("other").cast("long") * other_stride
        tiled = blocks.select("*", other_block).select(
            tile_id.alias("tile"), struct("*").alias(name)
        )
        return tiled.repartition(n_partitions, "tile")

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_block, query_block in zip(batch["rows"], batch["queries"]):
                yield _search_block(
                    *_load_index_block(index_block), *_load_index_block(query_block), k
                )

    tiles = replicate_to_tiles(
        index_blocks, "rows", n_query_blocks, n_query_blocks, 1
    ).join(
        replicate_to_tiles(
            query_blocks, "queries", 1, n_index_blocks, n_query_blocks
        ).hint("merge"),
        "tile",
    )
    hits = tiles.mapInArrow(search_tiles, "query_id long, vec_id long, score long")
    top_hits = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _build_index_blocks(
    vectors: DataFrame, scale: float, rows_per_block: int
) -> tuple[DataFrame, int]:
    """Build a bit-sliced index with one row per block, and return it with the block count."""
    non_null_vectors = vectors.select(col("vec_id").cast("long"), "embedding").dropna()
    n_blocks = max(math.ceil(vectors.count() / rows_per_block), 1)

    def build_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        is_valid, quantised = _quantise(Ragged.from_arrow(rows["embedding"]), scale)
        index = BitSlicedIndex.of(quantised[is_valid] if is_valid.any() else quantised)
        block = {
            "block": rows["block"][:1],
            "ids": [np.asarray(rows["vec_id"])[is_valid]],
            "minimums": [index.minimums],
            "slices": [index.slices.tobytes()],
        }
        return pa.table(block)[: int(is_valid.any())]

    # Salt the hash with the input partition id to spread heavily duplicated rows across blocks.
    block_id = pmod(xxhash64("vec_id", spark_partition_id()), lit(n_blocks))
    grouped = non_null_vectors.withColumn("block", block_id).groupBy("block")
    return grouped.applyInArrow(build_block, _BLOCK_SCHEMA), n_blocks


def _quantise(vectors: Ragged, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and the quantised integer matrix, with invalid vectors zeroed."""
    has_value = np.arange(max(vectors.lengths.max(), 1)) < vectors.lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = vectors.values
    with np.errstate(over="ignore", invalid="ignore"):
        matrix = np.floor(matrix * scale)
        is_valid = (matrix * matrix).sum(axis=1) <= 2.0**62
    return is_valid, np.where(is_valid[:, None], matrix, 0).astype(np.int64)


def _load_index_block(block: pa.StructScalar) -> tuple[np.ndarray, BitSlicedIndex]:
    ids = np.asarray(block["ids"].values)
    minimums = np.asarray(block["minimums"].values)
    words = np.frombuffer(block["slices"].as_py(), "<u8")
    return ids, BitSlicedIndex(
        words.reshape(-1, len(minimums), math.ceil(len(ids) / 64)), minimums
    )


def _search_block(
    ids: np.ndarray,
    index: BitSlicedIndex,
    query_ids: np.ndarray,
    query_block: BitSlicedIndex,
    k: int,
) -> pa.RecordBatch:
    _, n_dims, n_words = index.slices.shape
    hits = []
    for query_slice in spans(
        len(query_ids), math.ceil(_BITMAP_WORDS_PER_BATCH / n_words)
    ):
        queries = query_block.rows(np.arange(len(query_ids))[query_slice])[:, :n_dims]
        queries = np.pad(queries, ((0, 0), (0, n_dims - queries.shape[1])))
        query_idx, row_idx = index.top(
            queries, to_bitmaps(query_ids[query_slice, None] != ids), k
        )
        scores = np.einsum("ha,ha->h", queries[query_idx], index.rows(row_idx))
        hits.append([query_ids[query_slice][query_idx], ids[row_idx], scores])
    return pa.record_batch(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
