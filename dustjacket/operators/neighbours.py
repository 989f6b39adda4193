"""Similarity joins between a DataFrame of queries and a corpus.

Queries have a ``query_vector`` and are keyed by their other columns. Corpus rows have a ``vector``,
and their other columns are passed through to the result. Query vectors must be valid. Corpus
vectors must have the same dimension, and are skipped if they contain non-finite values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from dustjacket.functions.columns import fingerprint
from dustjacket.functions.vectors import DIMENSION, is_valid_vector
from dustjacket.kernels.matching import TopKMatcher, CloserRowCounter, ThresholdMatcher
from dustjacket.kernels.metrics import COSINE, Metric
from dustjacket.operators.pairing import BROADCAST_QUERIES, JoinStrategy, run_matcher
from dustjacket.operators.ranking import first_per_key, top_k, distributed_top_k

# Query columns that control the search and are not part of the query key.
_QUERY_CONTROL_COLUMNS = (
    "query_vector",
    "cells",
    "shelves",
    "unlike",
    "mark_vector",
    "mark_id",
)


def as_corpus(
    df: DataFrame, *columns: str | Column, vector: str = "image_embedding"
) -> DataFrame:
    """Build a corpus from the rows with a valid vector, keeping the given columns."""
    return df.filter(is_valid_vector(vector)).select(
        *columns, col(vector).alias("vector")
    )


def searchable(
    df: DataFrame, *columns: str, vector: str = "image_embedding"
) -> DataFrame:
    """Like ``as_corpus``, but defer the finiteness check to the search, where it is much faster."""
    filtered_df = df.filter(array_size(vector) == DIMENSION)
    return filtered_df.select(*columns, col(vector).alias("vector"))


def as_queries(
    df: DataFrame, *keys: str | Column, vector: str = "query_vector"
) -> DataFrame:
    """Build queries from the rows with a valid vector, keyed by the given columns."""
    return df.filter(is_valid_vector(vector)).select(
        *keys, col(vector).alias("query_vector")
    )


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int | str,
    metric: Metric = COSINE,
    *,
    skip: int = 0,
    ties: Sequence[str] = ("cover_id",),
    distinct: Sequence[str] = (),
    unlike: str | None = None,
    keep_vector: bool = False,
    pairing: JoinStrategy = BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` matches after the first ``skip``, with ``rank`` and ``score``.

    Each task keeps only its top ``k + skip`` rows per query, so only those are shuffled.

    Args:
        k: The number of matches, or the name of a query column holding a per-query value.
        ties: Corpus columns used to break score ties, ascending with nulls first.
        distinct: Corpus columns, optionally including ``score``, to deduplicate matches on.
        unlike: A corpus column. Rows where it equals the query's ``unlike`` are excluded.
        keep_vector: Whether to include ``vector`` in the result.
    """
    keys = get_query_keys(queries)
    payload_cols = tuple(
        name for name in corpus.columns if name not in ("vector", "cell", "shelf")
    )
    payload_cols += ("vector",) if keep_vector else ()
    k = col(k).cast("bigint") if isinstance(k, str) else k
    pruned_corpus = None
    if isinstance(k, int) and not distinct and not unlike:
        pruned_corpus = top_k(corpus, [fingerprint("vector")], ties, k + skip).drop(
            "rank"
        )
    result = run_matcher(
        queries.filter(lit(k) > 0).withColumn("wanted", lit(k + skip).cast("bigint")),
        corpus,
        TopKMatcher(metric, keys, payload_cols, ties, distinct, unlike),
        _schema(queries, keys, corpus, payload_cols)
        .add("score", DoubleType())
        .add("rank", IntegerType()),
        pairing,
        pruned_corpus,
    )
    if result.whole_side == "corpus":
        hits_df = result.rows.filter(col("rank") > skip).withColumn(
            "rank", col("rank") - skip
        )
    else:
        order_by = [-col("score") if metric.higher_is_better else col("score"), *ties]
        hits_df = (
            first_per_key(result.rows, [*keys, *distinct], order_by)
            if distinct
            else result.rows
        )
        if isinstance(k, int):
            # When every task emits results for every query, use salting to merge in two stages.
            # If the matches were deduplicated, that shuffle already acts as the first stage.
            use_salting = result.whole_side == "queries" and not distinct
            hits_df = top_k(
                hits_df, keys, order_by, k, skip, salt_by=ties if use_salting else ()
            )
        else:
            hits_df = distributed_top_k(hits_df, keys, order_by, k, skip)
    return hits_df.select(*keys, "rank", *payload_cols, "score")


def range_search(
    queries: DataFrame,
    corpus: DataFrame,
    threshold: float,
    metric: Metric = COSINE,
    pairing: JoinStrategy = BROADCAST_QUERIES,
) -> DataFrame:
    """Return all pairs whose ``score`` is at least as good as ``threshold``. The search is exact."""
    keys = get_query_keys(queries)
    payload_cols = tuple(name for name in corpus.columns if name != "vector")
    schema = _schema(queries, keys, corpus, payload_cols).add("score", DoubleType())
    return run_matcher(
        queries,
        corpus,
        ThresholdMatcher(metric, keys, payload_cols, threshold),
        schema,
        pairing,
    ).rows


def rank_target_by_distance(
    queries: DataFrame,
    corpus: DataFrame,
    id_col: str,
    pairing: JoinStrategy = BROADCAST_QUERIES,
) -> DataFrame:
    """Return the ``rank`` of each query's target row in the full corpus, by squared distance.

    Queries specify the target with ``mark_vector`` and ``mark_id``. Rows that rank ahead of it are
    counted within each partition, so no sort by distance is needed.
    """
    keys = get_query_keys(queries)
    schema = _schema(queries, keys, corpus, ()).add("closer", LongType())
    corpus = corpus.select(id_col, "vector")
    counts_df = run_matcher(
        queries, corpus, CloserRowCounter(keys, id_col), schema, pairing
    ).rows
    return counts_df.groupBy(*keys).agg((F.sum("closer") + 1).alias("rank"))


def collect_in_rank_order(column: str) -> Column:
    """Aggregate a column of one query's matches into an array ordered by rank."""
    return sort_array(collect_list(struct("rank", column)))[column]


def format_titles(titles: Column) -> Column:
    """Concatenate titles, each followed by two newlines. A null array gives an empty string."""
    lines = transform(titles, lambda title: concat(title, lit("\n\n")))
    return coalesce(array_join(lines, ""), lit(""))


def get_query_keys(queries: DataFrame) -> list[str]:
    """Return the names of the columns that identify a query."""
    return [name for name in queries.columns if name not in _QUERY_CONTROL_COLUMNS]


def _schema(
    queries: DataFrame,
    keys: Sequence[str],
    corpus: DataFrame,
    payload_cols: Sequence[str],
) -> StructType:
    fields = [queries.schema[name] for name in keys] + [
        corpus.schema[name] for name in payload_cols
    ]
    return StructType([StructField(field.name, field.dataType) for field in fields])
