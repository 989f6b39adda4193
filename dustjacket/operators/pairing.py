"""Join strategies that co-locate queries and corpus rows without materializing a cross join.

A matcher takes a block of queries and batches of corpus rows, and yields only the results to keep.
The side expected to be small is broadcast after a size check, and the other is scanned without a
shuffle. Above the broadcast limit, a block nested loop join splits both sides into blocks. For each
pair of blocks (a tile), a task buffers the queries and streams the corpus rows.

The corpus may be bucketed: each row then has a bucket ID in ``shelf``, each query lists the buckets
it needs in ``shelves``, and only those buckets are read or shuffled for that query.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from dustjacket.operators.joins import materialize_and_collect_if_small

Matcher = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[dict]]
Side = Literal["queries", "corpus"]

# Caps the size of the broadcast table of block counts, which has one row per bucket.
MAX_BUCKETS = 1 << 20

_OUTPUT_BATCH_ROWS = 10_000
# Corpus rows are streamed, so corpus blocks can be larger than query blocks by this factor.
_CORPUS_BLOCK_FACTOR = 2
_TILE_KEYS = ("tile_shelf", "query_block", "corpus_block")


class JoinStrategy(NamedTuple):
    """Broadcast and block size settings for the join. The defaults suit vectors of about 2 KB."""

    small_side: Side | None = "queries"
    max_broadcast_rows: int = 32_768
    block_rows: int = 65_536


BROADCAST_QUERIES = JoinStrategy()
BROADCAST_CORPUS = JoinStrategy(small_side="corpus")
BLOCK_JOIN = JoinStrategy(small_side=None)


class MatchResult(NamedTuple):
    """The matcher's output and the side, if any, that was broadcast in full to every call."""

    rows: DataFrame
    whole_side: Side | None


def run_matcher(
    queries: DataFrame,
    corpus: DataFrame,
    matcher: Matcher,
    schema: StructType,
    strategy: JoinStrategy,
    pruned_corpus: DataFrame | None = None,
) -> MatchResult:
    """Run the matcher, comparing each query with each corpus row in its buckets exactly once.

    ``pruned_corpus`` omits rows that cannot affect the result. Computing it costs a shuffle, so it
    is only used for the block join, which shuffles every row multiple times.
    """

    def match_block(
        block: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in matcher(block, batches) if block.num_rows else ():
            yield from pa.table(columns).select(schema.names).to_batches(
                _OUTPUT_BATCH_ROWS
            )

    sc = corpus.sparkSession.sparkContext
    if strategy.small_side == "queries":
        queries, block = materialize_and_collect_if_small(
            queries, strategy.max_broadcast_rows
        )
        if block is not None:
            broadcast = sc.broadcast(block)
            matches_df = _prune_corpus(corpus, block).mapInArrow(
                lambda batches: match_block(broadcast.value, batches), schema
            )
            return MatchResult(matches_df, "queries")
    elif strategy.small_side == "corpus":
        corpus, block = materialize_and_collect_if_small(
            corpus, strategy.max_broadcast_rows
        )
        if block is not None:
            broadcast = sc.broadcast(block.to_batches())

            def match_query_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from match_block(pa.table(batch), broadcast.value)

            return MatchResult(
                queries.mapInArrow(match_query_batches, schema), "corpus"
            )
    corpus = corpus if pruned_corpus is None else pruned_corpus
    return MatchResult(
        _match_in_tiles(queries, corpus, match_block, schema, strategy.block_rows), None
    )


def is_in(column: str, values: Iterable[int]) -> Column:
    """Build a ``column IN (values)`` filter for pushdown, in one call regardless of list size."""
    in_list = ", ".join(str(int(value)) for value in values)
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)


def _prune_corpus(corpus: DataFrame, queries: pa.Table) -> DataFrame:
    """Filter the corpus to the buckets and cells the queries need, using predicate pushdown."""
    for corpus_col, query_col in (("shelf", "shelves"), ("cell", "cells")):
        if query_col in queries.column_names:
            corpus = corpus.filter(
                is_in(corpus_col, pc.list_flatten(queries[query_col]).unique())
            )
    return corpus.filter(lit(queries.num_rows > 0))


def _match_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    match_block: Callable,
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    if "shelf" not in corpus.columns:
        queries = queries.withColumn("shelves", lit([0]))
        corpus = corpus.withColumn("shelf", lit(0))
    queries = queries.withColumn("shelf", explode(array_distinct("shelves"))).drop(
        "shelves"
    )

    def count_blocks(df: DataFrame, side: str, block_size: int) -> DataFrame:
        return df.groupBy("shelf").agg(
            ceil(count("*") / block_size).alias(f"{side}_blocks")
        )

    # A skewed bucket gets more blocks on the skewed side, so every tile fits in one task.
    block_counts_df = count_blocks(queries, "query", block_rows).join(
        count_blocks(corpus, "corpus", block_rows * _CORPUS_BLOCK_FACTOR), "shelf"
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each row to a block on its own side and replicate it for each block on the other."""
        block_id = pmod(xxhash64(*df.columns), col(f"{side}_blocks"))
        other_block_id = explode(
            sequence(lit(0).cast("bigint"), col(f"{other_side}_blocks") - 1)
        )
        return df.join(F.broadcast(block_counts_df), "shelf").select(
            col("shelf").alias("tile_shelf"),
            block_id.alias(f"{side}_block"),
            other_block_id.alias(f"{other_side}_block"),
            lit(side == "corpus").alias("is_corpus"),
            struct(*df.columns).alias(side),
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tile, query_block = None, None
        for (*tile, is_corpus), runs in groupby(_runs(batches), itemgetter(0)):
            side = "corpus" if is_corpus else "query"
            side_batches = (
                pa.RecordBatch.from_struct_array(run[side]) for _, run in runs
            )
            if not is_corpus:
                buffered_tile = tile
                query_block = pa.Table.from_batches(side_batches).combine_chunks()
            elif tile == buffered_tile:
                yield from match_block(query_block, side_batches)

    tiled_df = assign_tiles(queries, "query", "corpus").unionByName(
        assign_tiles(corpus, "corpus", "query"), True
    )
    # Sort corpus rows by cell so that each contiguous range is relevant to only a few queries.
    cell_order = ["corpus.cell"] if "cell" in corpus.columns else []
    sorted_df = tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_corpus", *cell_order
    )
    return sorted_df.mapInArrow(match_partition, schema)


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches wherever the (tile, side) key changes, yielding each slice with its key."""
    for batch in batches:
        keys = np.stack(
            [np.asarray(batch[name]) for name in (*_TILE_KEYS, "is_corpus")], axis=1
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(keys)]):
            yield keys[start].tolist(), batch[start:stop]
