"""Approximate k-nearest-neighbour self-join between corpus rows with different labels.

A fixed number of cells would make the join quadratic, so the index is hierarchical: a random sample
of the vectors act as cell leaders, a sample of those as their leaders, and so on. Each vector is
routed down the hierarchy through its most similar leaders and compared only with the members of
their cells (Chierichetti et al., "Finding Near Neighbors Through Cluster Pruning", 2007).

A dense cluster of rows with the same label must not prevent its members from reaching other labels.
Each row therefore probes at most one leader per label. If its nearest leader has a different label
from its own, the row is also indexed under its second-nearest leader.

Vectors are expensive to shuffle, so routing is map-side on levels whose leaders fit in a broadcast.
When a shuffle is needed, a vector is replicated once per bucket (the ``shelf`` column) that holds
any of its cells. Those cells are close together, so cells with the same parent leader share a
bucket. Neither optimization affects the result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from dustjacket.functions.columns import fingerprint, in_hash_sample, evaluate_once
from dustjacket.kernels.matching import TopKMatcher
from dustjacket.kernels.metrics import COSINE
from dustjacket.operators.joins import (
    skew_safe_join,
    lookup_join,
    materialize_and_collect_if_small,
)
from dustjacket.operators.neighbours import collect_in_rank_order, nearest
from dustjacket.operators.pairing import BLOCK_JOIN, MAX_BUCKETS, BROADCAST_CORPUS
from dustjacket.operators.ranking import first_per_key, top_k
from dustjacket.sources.scratch import checkpoint, materialize, materialize_with_metrics

_SHELF_ROWS = 2048
_WIDENING = 4
_RESERVE_POINTS = 4096
_MAX_BROADCAST_LEADERS = 131_072
# Fields recorded for each leader in a route.
_STOP = ("hash", "own_shelf", "label")


class HierarchyConfig(NamedTuple):
    """Search hierarchy parameters, which are independent of corpus size.

    There are ``height`` levels of leaders, and each row visits ``probes`` leaders per level. A cell
    has about ``cell_vectors`` members; the default balances the cost across levels. For N vectors,
    each is then compared with about probes * (height + 1) * N ** (1 / (height + 1)) others.
    """

    height: int = 2
    probes: int = 8
    cell_vectors: float | None = None


class _Level(NamedTuple):
    """One level's materialized leaders and their broadcast, or None if too large to broadcast."""

    leaders: DataFrame
    shared: Broadcast | None


def knn_self_join(
    corpus: DataFrame, k: int, config: HierarchyConfig = HierarchyConfig()
) -> DataFrame:
    """Find ``k`` neighbours with a different label for each (``id``, ``label``, ``vector``) row.

    Returns ``id``, ``rank``, ``similar_id`` and the exact cosine similarity as ``score``. Rows
    whose cells hold fewer than ``k`` candidates are retried with more probes, then against a
    bounded fallback sample stratified by label. No row requires a full corpus scan.
    """
    rows = corpus.withColumn("point", fingerprint("vector", "label"))
    points = checkpoint(_merge_duplicates(rows, k))
    n_points, n_vectors = points.agg(
        F.count("*"), approx_count_distinct("hash")
    ).first()
    height, probes, cell_vectors = config
    cell_vectors = cell_vectors or max(n_vectors / probes, 1) ** (1 / (height + 1))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    shelves = min(max(n_vectors // _SHELF_ROWS, parallelism), MAX_BUCKETS)

    routed, levels = points, []
    for level in range(height, 0, -1):
        sampled = routed.filter(in_hash_sample("hash", cell_vectors**-level))
        # A bucket larger than one block would have its rows replicated across many tiles.
        bucket_by_parent = (
            level < height and cell_vectors ** (level + 1) <= BLOCK_JOIN.block_rows
        )
        levels.append(_select_leaders(sampled, shelves, bucket_by_parent))
        routed = _descend(routed, levels[-1], probes)
    routed = checkpoint(routed)
    # A query excludes only one label, so the first k + 1 points per vector are always enough.
    candidates = _explode_cell_assignments(
        _limit_points_per_vector(routed, k + 1).drop("point", "hash")
    )

    def find_complete_hits(queries: DataFrame) -> tuple[DataFrame, int]:
        neighbours = _search_cells(
            queries, candidates, k, distinct=["id"], unlike="label"
        )
        complete = _collect_top_rows(neighbours, k).filter(size("best") == k)
        complete, metrics = materialize_with_metrics(
            complete, "hits", points=F.count("*")
        )
        return complete, metrics["points"]

    hits, n_complete = find_complete_hits(routed)
    if n_complete < n_points:
        retry_points = _find_points_missing_hits(points, hits)
        for leaders in levels:
            retry_points = _descend(retry_points, leaders, probes * _WIDENING)
        retry_hits, n_retry_hits = find_complete_hits(checkpoint(retry_points))
        hits = hits.unionByName(retry_hits)
        n_complete = n_complete + n_retry_hits
    if n_complete < n_points:
        remaining = _as_queries(_find_points_missing_hits(points, hits))
        fallback = _select_fallback_points(points, k)
        matches = nearest(
            remaining,
            fallback,
            k,
            ties=["id"],
            unlike="label",
            pairing=BROADCAST_CORPUS,
        )
        hits = hits.unionByName(_collect_top_rows(matches, k))

    members = materialize(rows.select("id", "point"), "members")
    return lookup_join(members, hits, "point", "inner").select("id", inline("best"))


def _select_fallback_points(points: DataFrame, k: int) -> DataFrame:
    """Sample points round-robin across labels, so excluding any one label still leaves ``k``."""
    sample_size = max(_RESERVE_POINTS, 2 * k)
    ranked = top_k(points, ["label"], ["hash", "id"], sample_size, salt_by=["id"])
    sampled_ids = ranked.orderBy("rank", "hash", "id").limit(sample_size).select("id")
    return points.join(broadcast(sampled_ids), "id").drop("point", "hash")


def _merge_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Deduplicate rows to one point per vector and label.

    Duplicates have the same neighbours, and only their ``k`` lowest ``ids`` can appear in a result.
    """
    merged = (
        top_k(rows, ["point"], ["id"], k)
        .groupBy("point")
        .agg(
            F.min("id").alias("id"),
            sort_array(collect_list("id")).alias("ids"),
            first("label").alias("label"),
            first("vector").alias("vector"),
        )
    )
    return merged.withColumn("hash", xxhash64("vector"))


def _limit_points_per_vector(points: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest-ID points per vector. Ranking reads only the vector hashes."""
    cutoffs = top_k(points.select("hash", "id"), ["hash"], ["id"], 1, skip=count - 1)
    joined = skew_safe_join(
        points, cutoffs.select("hash", col("id").alias("last_id")), "hash"
    )
    return joined.filter(coalesce(col("id") <= col("last_id"), lit(True))).drop(
        "last_id"
    )


def _find_points_missing_hits(points: DataFrame, hits: DataFrame) -> DataFrame:
    missing = points.select("point").join(hits, "point", "left_anti")
    return skew_safe_join(points, missing, "point", "left_semi")


def _select_leaders(sampled: DataFrame, shelves: int, bucket_by_parent: bool) -> _Level:
    """Select one leader per vector, with ``hash`` as its cell ID and ``own_shelf`` as its bucket."""
    bucket_key = coalesce(get("cells", 0), "hash") if bucket_by_parent else col("hash")
    leaders = first_per_key(sampled, ["hash"], ["id"]).drop("point", "ids")
    leaders = leaders.withColumn(
        "own_shelf", pmod(bucket_key, lit(shelves)).cast("int")
    )
    materialized, table = materialize_and_collect_if_small(
        _explode_cell_assignments(leaders), _MAX_BROADCAST_LEADERS
    )
    if table is None:
        return _Level(materialized, None)
    table = table.sort_by("cell") if "cell" in table.column_names else table
    return _Level(materialized, sampled.sparkSession.sparkContext.broadcast(table))


def _descend(points: DataFrame, level: _Level, probes: int) -> DataFrame:
    """Route points to the cells of ``level``. The result is expensive to read more than once.

    Adds the ``cells`` each point will probe, their buckets (``shelves``), and the cells it is
    indexed under (``homes``).
    """
    if level.shared is not None:
        routed = points.withColumn(
            "route", evaluate_once(_route_by_broadcast(points, level, probes))
        )
    else:
        points = checkpoint(points)
        nearest_leaders = _search_cells(
            points, level.leaders, probes, distinct=["label"]
        )
        route_entries = nearest_leaders.withColumn("stop", struct(*_STOP))
        routes = route_entries.groupBy("point").agg(
            collect_in_rank_order("stop").alias("route")
        )
        routed = points.join(materialize(routes, "routes"), "point", "left")
    route = col("route")
    n_assignments = when(col("label").eqNullSafe(get(route, 0)["label"]), 1).otherwise(
        2
    )
    assignments = transform(
        F.slice(route, lit(1), n_assignments),
        lambda leader: struct(
            leader["hash"].alias("cell"), leader["own_shelf"].alias("shelf")
        ),
    )
    routing_cols = {
        "cells": route["hash"],
        "shelves": route["own_shelf"],
        "homes": assignments,
    }
    return routed.withColumns(routing_cols).drop("route")


def _route_by_broadcast(points: DataFrame, level: _Level, probes: int) -> Column:
    """Return each point's nearest broadcast leaders, closest first and at most one per label."""
    broadcast_leaders = level.shared
    matcher = TopKMatcher(
        COSINE, ["position"], ["id", *_STOP], ties=["id"], distinct=["label"]
    )

    @arrow_udf(ArrayType(level.leaders.select(*_STOP).schema))
    def compute_routes(batch: pa.Array) -> pa.Array:
        leaders = broadcast_leaders.value
        n_queries = len(batch)
        queries = pa.Table.from_struct_array(batch)
        queries = queries.append_column("position", pa.array(np.arange(n_queries)))
        queries = queries.append_column("wanted", pa.array(np.full(n_queries, probes)))
        empty_hits = {"position": [], **{name: leaders[name][:0] for name in _STOP}}
        hits = next(matcher(queries, leaders.to_batches()), empty_hits)
        offsets = np.searchsorted(
            np.asarray(hits["position"]), np.arange(n_queries + 1)
        )
        route_entries = pa.StructArray.from_arrays(
            [hits[name].combine_chunks() for name in _STOP], _STOP
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), route_entries)

    cell_cols = ["cells"] if "cells" in points.columns else []
    return compute_routes(struct(col("vector").alias("query_vector"), *cell_cols))


def _explode_cell_assignments(points: DataFrame) -> DataFrame:
    """Explode ``homes`` into one row per ``cell`` and ``shelf``. Unrouted input is unchanged."""
    if "homes" not in points.columns:
        return points
    return points.select("*", inline("homes")).drop("cells", "shelves", "homes")


def _search_cells(
    points: DataFrame, candidates: DataFrame, k: int, **options
) -> DataFrame:
    """Find each point's ``k`` nearest candidates in its cells, or globally if not yet routed."""
    pairing = BLOCK_JOIN if "cells" in points.columns else BROADCAST_CORPUS
    return nearest(
        _as_queries(points), candidates, k, ties=["id"], pairing=pairing, **options
    )


def _as_queries(points: DataFrame) -> DataFrame:
    renamed = points.withColumnsRenamed({"vector": "query_vector", "label": "unlike"})
    return renamed.drop("id", "ids", "hash", "homes")


def _collect_top_rows(neighbours: DataFrame, k: int) -> DataFrame:
    """Expand each point's neighbours back into corpus rows and collect the top ``k`` as ``best``."""
    exploded = neighbours.select("point", explode("ids").alias("similar_id"), "score")
    ranked = top_k(exploded, ["point"], [desc("score"), "similar_id"], k)
    top_rows = collect_list(struct("rank", "similar_id", "score"))
    return ranked.groupBy("point").agg(top_rows.alias("best"))
