"""Per-task vector search kernels that match a block of queries against a corpus partition.

Queries have a ``query_vector`` column and corpus rows a ``vector`` column. If the corpus is divided
into cells, each row has a ``cell`` and a query only probes the rows in its ``cells``. Every matcher
yields dictionaries of Arrow columns containing the query's ``keys``, the corpus row's ``carry``
(pass-through) columns, and the matcher's own result columns.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dustjacket.kernels.arrays import (
    cumcount,
    split_batches,
    rows_as_bytes,
    spans,
    to_matrix,
    factorize,
)
from dustjacket.kernels.metrics import (
    ROUNDING_TOLERANCE,
    SQUARED_DISTANCE,
    Metric,
    squared_norms,
)

ROW_BATCH_SIZE = 2048
QUERY_BATCH_SIZE = 512

# Smaller batches span fewer cells, which wastes less work on cells that a query does not probe.
_CELL_ROW_BATCH_SIZE = 512
_HITS_BEFORE_MERGE = 50_000


class _ScoredPairs(NamedTuple):
    """Parallel arrays of query indices, row indices and costs. Ties go to the lower row index."""

    query: np.ndarray
    row: np.ndarray
    cost: np.ndarray


@dataclass(frozen=True)
class TopKMatcher:
    """Find the top ``wanted`` rows for each query, with their ``score`` and ``rank``.

    ``ties`` lists the tie-breaker columns for equal scores. Results are deduplicated on the
    ``distinct`` columns, which may include ``score``, keeping the best row. If ``unlike`` is set,
    a row is excluded when that column equals the query's ``unlike`` value.
    """

    metric: Metric
    keys: Sequence[str]
    carry: Sequence[str]
    ties: Sequence[str]
    distinct: Sequence[str] = ()
    unlike: str | None = None

    def __call__(
        self, queries: pa.Table, corpus: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        top_k = np.asarray(queries["wanted"])
        hit_tables, n_buffered, n_merged = [], 0, 0
        for hits in self._hits_per_block(queries, top_k, corpus):
            hit_tables.append(hits)
            n_buffered += hits.num_rows
            if n_buffered > 2 * n_merged + _HITS_BEFORE_MERGE:
                hit_tables = [self._merge(hit_tables, top_k)[0]]
                n_buffered = n_merged = hit_tables[0].num_rows
        if n_buffered:
            hits, rank = self._merge(hit_tables, top_k)
            yield {
                **take(queries, self.keys, hits["_query"]),
                **{name: hits[name] for name in self.carry},
                "score": self.metric.flip(np.asarray(hits["_cost"])),
                "rank": rank.astype(np.int32),
            }

    def _hits_per_block(
        self, queries: pa.Table, top_k: np.ndarray, corpus: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        vectors = self.metric.prepare_queries(to_matrix(queries["query_vector"]))
        batch_size = (
            _CELL_ROW_BATCH_SIZE if "cells" in queries.column_names else ROW_BATCH_SIZE
        )
        for batch, matrix, finite_idx in _iter_finite_batches(corpus, batch_size):
            candidates = self._contenders(batch, matrix, finite_idx, top_k.max())
            rows = batch.drop_columns("vector").take(candidates)
            points = self.metric.prepare_corpus(matrix[candidates])
            groups = self._groups(rows)
            for query_idx, exclusion_masks in self._blocks(queries, top_k, rows):
                best = self._search(
                    vectors[query_idx],
                    top_k[query_idx],
                    points,
                    groups,
                    exclusion_masks,
                )
                passthrough = take(batch, self.carry, candidates[best.row])
                yield pa.table(
                    {**passthrough, "_query": query_idx[best.query], "_cost": best.cost}
                )

    def _contenders(
        self,
        rows: pa.RecordBatch,
        matrix: np.ndarray,
        finite_idx: np.ndarray,
        max_copies: int,
    ) -> np.ndarray:
        """Return finite row indices in tie-break order, pruning duplicates outside the top k."""
        vector_ids = factorize(rows_as_bytes(matrix))
        order = self._tie_order(rows)
        if "cell" in rows.column_names:
            # Prune duplicates per cell, since a query may probe one copy's cell but not another's.
            vector_ids = vector_ids * rows.num_rows + factorize(rows["cell"])
        row_idx = order[np.isin(order, finite_idx)]
        if self.distinct:
            groups = [group[row_idx] for group in self._groups(rows)]
            row_idx = row_idx[cumcount(vector_ids[row_idx], *groups) == 0]
        if self.unlike:
            # A query excludes only one label, so k copies per label and 2k in total are enough.
            row_idx = row_idx[
                cumcount(vector_ids[row_idx], factorize(rows[self.unlike])[row_idx])
                < max_copies
            ]
            max_copies *= 2
        return row_idx[cumcount(vector_ids[row_idx]) < max_copies]

    def _blocks(
        self, queries: pa.Table, top_k: np.ndarray, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield batches of query indices relevant to these rows, with masks of excluded pairs."""
        active_idx, mask_fns = np.arange(queries.num_rows), []
        if "cells" in queries.column_names:
            probed, cell_idx = _probed_cells(queries["cells"], rows["cell"])
            active_idx = active_idx[probed.any(axis=1)]
            mask_fns.append(
                lambda query_idx: (~probed[query_idx]).take(cell_idx, axis=1)
            )
        if self.unlike:
            labels = factorize(rows[self.unlike])
            excluded_labels = _index_in(queries["unlike"], rows[self.unlike].unique())
            mask_fns.append(
                lambda query_idx: excluded_labels[query_idx, None] == labels
            )
        # Bucket by order of magnitude so one very large k does not widen every query's search.
        magnitude = np.log10(top_k[active_idx]).astype(int)
        for bucket in (
            active_idx[magnitude == value] for value in np.unique(magnitude)
        ):
            for span in spans(len(bucket), QUERY_BATCH_SIZE):
                yield bucket[span], [mask_fn(bucket[span]) for mask_fn in mask_fns]

    def _search(
        self,
        vectors: np.ndarray,
        top_k: np.ndarray,
        points: np.ndarray,
        groups: list[np.ndarray],
        exclusion_masks: list[np.ndarray],
    ) -> _ScoredPairs:
        """Return the top-k pairs in one block, computing exact costs only for viable candidates."""
        lower_bound = self.metric.floor(vectors, points)
        for mask in exclusion_masks:
            np.putmask(lower_bound, mask, np.inf)

        def score_pairs(query: np.ndarray, row: np.ndarray) -> _ScoredPairs:
            lower_bound[query, row] = np.inf
            return _ScoredPairs(
                query, row, self.metric.cost_of_pairs(vectors, points, query, row)
            )

        # Score the pairs with the smallest bounds first. The k-th hit sets the cutoff for the rest.
        shortlist_size = min(len(points), top_k.max() * (2 if self.distinct else 1))
        shortlist = np.argpartition(lower_bound, shortlist_size - 1, axis=1)[
            :, :shortlist_size
        ]
        query, column = np.nonzero(
            np.take_along_axis(lower_bound, shortlist, axis=1) < np.inf
        )
        best, rank = self._best(
            score_pairs(query, shortlist[query, column]), groups, top_k
        )
        cutoff = np.full(len(vectors), np.finfo(float).max)
        cutoff_row = np.zeros(len(vectors), int)
        is_kth = rank == top_k[best.query]
        cutoff[best.query[is_kth]], cutoff_row[best.query[is_kth]] = (
            best.cost[is_kth],
            best.row[is_kth],
        )

        query, row = nonzero_2d(lower_bound <= cutoff[:, None])
        is_candidate = (lower_bound[query, row] < cutoff[query]) | (
            row < cutoff_row[query]
        )
        candidates = score_pairs(query[is_candidate], row[is_candidate])
        return self._best(
            _ScoredPairs(*map(np.concatenate, zip(best, candidates))), groups, top_k
        )[0]

    def _merge(
        self, hit_tables: list[pa.Table], top_k: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        hits = pa.concat_tables(hit_tables).combine_chunks()
        order = self._tie_order(hits)
        query, cost = (np.asarray(hits[name])[order] for name in ("_query", "_cost"))
        groups = [group[order] for group in self._groups(hits)]
        best, rank = self._best(
            _ScoredPairs(query, np.arange(len(order)), cost), groups, top_k
        )
        return hits.take(order[best.row]), rank

    def _best(
        self, pairs: _ScoredPairs, groups: list[np.ndarray], top_k: np.ndarray
    ) -> tuple[_ScoredPairs, np.ndarray]:
        """Return each query's top-k pairs and their ranks, deduplicated on ``distinct``."""
        order = np.lexsort((pairs.row, pairs.cost, pairs.query))
        if self.distinct:
            dedup_keys = [pairs.query, *(group[pairs.row] for group in groups)]
            dedup_keys += [pairs.cost] if "score" in self.distinct else []
            order = order[cumcount(*(key[order] for key in dedup_keys)) == 0]
        rank = cumcount(pairs.query[order]) + 1
        is_hit = rank <= top_k[pairs.query[order]]
        return _ScoredPairs(*(values[order[is_hit]] for values in pairs)), rank[is_hit]

    def _groups(self, rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        return [factorize(rows[name]) for name in self.distinct if name != "score"]

    def _tie_order(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        sort_keys = [(name, "ascending") for name in self.ties]
        order = pc.sort_indices(
            rows.select(self.ties), sort_keys, null_placement="at_start"
        )
        return np.asarray(order).astype(np.intp)


@dataclass(frozen=True)
class ThresholdMatcher:
    """Find every pair whose ``score`` is at least as good as ``limit``."""

    metric: Metric
    keys: Sequence[str]
    carry: Sequence[str]
    limit: float

    def __call__(
        self, queries: pa.Table, corpus: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        vectors = self.metric.prepare_queries(to_matrix(queries["query_vector"]))
        max_cost = self.metric.flip(self.limit)
        for rows, matrix, finite_idx in _iter_finite_batches(corpus, ROW_BATCH_SIZE):
            points = self.metric.prepare_corpus(matrix[finite_idx])
            for span in spans(len(vectors), QUERY_BATCH_SIZE):
                query, row = nonzero_2d(
                    self.metric.floor(vectors[span], points) <= max_cost
                )
                query += span.start
                cost = self.metric.cost_of_pairs(vectors, points, query, row)
                is_hit = cost <= max_cost
                yield {
                    **take(queries, self.keys, query[is_hit]),
                    **take(rows, self.carry, finite_idx[row[is_hit]]),
                    "score": self.metric.flip(cost[is_hit]),
                }


@dataclass(frozen=True)
class CloserRowCounter:
    """Count the rows that are closer to each query than its target row, as column ``closer``.

    The query's ``mark_vector`` and ``mark_id`` identify the target row. At equal distance, the row
    with the lower ``id_column`` counts as closer.
    """

    keys: Sequence[str]
    id_column: str

    def __call__(
        self, queries: pa.Table, corpus: Iterable[pa.RecordBatch]
    ) -> Iterator[dict]:
        metric = SQUARED_DISTANCE
        vectors = metric.prepare_queries(to_matrix(queries["query_vector"]))
        cutoff = metric.cost(
            vectors, metric.prepare_corpus(to_matrix(queries["mark_vector"]))
        )
        target_ids = np.asarray(queries["mark_id"])
        n_closer = np.zeros(len(vectors), np.int64)
        for rows, matrix, finite_idx in _iter_finite_batches(corpus, ROW_BATCH_SIZE):
            points = metric.prepare_corpus(matrix[finite_idx])
            ids = np.asarray(rows[self.id_column])[finite_idx]
            sq_norms = squared_norms(points)
            for span in spans(len(vectors), QUERY_BATCH_SIZE):
                margin = cutoff[span, None] - metric.floor(vectors[span], points)
                clearly_closer = margin > 2 * ROUNDING_TOLERANCE * (
                    squared_norms(vectors[span])[:, None] + sq_norms
                )
                n_closer[span] += clearly_closer.sum(axis=1)
                query, row = nonzero_2d((margin >= 0) & ~clearly_closer)
                query += span.start
                cost = metric.cost_of_pairs(vectors, points, query, row)
                is_closer = (cost < cutoff[query]) | (
                    (cost == cutoff[query]) & (ids[row] < target_ids[query])
                )
                n_closer += np.bincount(query[is_closer], minlength=len(n_closer))
        yield {**{name: queries[name] for name in self.keys}, "closer": n_closer}


def take(
    rows: pa.Table | pa.RecordBatch, columns: Sequence[str], indices: np.ndarray
) -> dict:
    """Return the values of ``columns`` at the given row indices, keyed by column name."""
    return {name: rows[name].take(indices) for name in columns}


def nonzero_2d(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a matrix via ``np.flatnonzero``, which is many times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _iter_finite_batches(
    corpus: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (batch, vector matrix, finite row indices) for each batch with a finite vector."""
    for rows in split_batches(corpus, batch_size):
        matrix = to_matrix(rows["vector"])
        finite_idx = np.flatnonzero(np.isfinite(matrix).all(axis=1))
        if len(finite_idx):
            yield rows, matrix, finite_idx


def _probed_cells(
    query_cells: pa.ChunkedArray, row_cells: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-query probe mask over the rows' distinct cells, and each row's cell index."""
    unique_cells = row_cells.unique()
    cell_idx = _index_in(pc.list_flatten(query_cells), unique_cells)
    probed = np.zeros((len(query_cells), len(unique_cells)), bool)
    probed[
        np.asarray(pc.list_parent_indices(query_cells))[cell_idx >= 0],
        cell_idx[cell_idx >= 0],
    ] = True
    return probed, _index_in(row_cells, unique_cells)


def _index_in(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if absent. Null matches null."""
    return np.asarray(pc.index_in(values, value_set=value_set).fill_null(-1))
