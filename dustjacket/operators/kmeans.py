"""Train the centroids of an inverted file (IVF) index with k-means (Lloyd's algorithm).

Each iteration is one distributed pass with one matrix multiplication per batch; only centroids and
per-cell totals cross the network. The input is scanned repeatedly, so pass a DataFrame that is
cheap to read, such as a checkpoint.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    first,
    lit,
    log,
    pmod,
    xxhash64,
)

from dustjacket.functions.columns import in_hash_sample
from dustjacket.kernels.arrays import to_matrix
from dustjacket.kernels.metrics import SQUARED_DISTANCE, nearest_centroid
from dustjacket.operators.moments import sum_matrices

DEFAULT_CELLS = 768
# Caps the size of the broadcast centroids and of the in-memory distance matrix used to seed them.
MAX_CELLS = 8192
VECTORS_PER_CELL = 10
TOLERANCE = 0.009

_WARM_UP_VECTORS_PER_CELL = 256
_WARM_UP_VECTORS_PER_TASK = 2048
_SEED_CANDIDATES_PER_CELL = 3


class Clustering(NamedTuple):
    """K-means result: centroids, row count per cluster, and total squared distance (inertia)."""

    centroids: np.ndarray
    sizes: np.ndarray
    cost: float


def fit_kmeans(
    df: DataFrame, max_cells: int = DEFAULT_CELLS, tolerance: float = TOLERANCE
) -> Clustering:
    """Fit k-means on ``vector`` until the relative cost improvement is at most ``tolerance``.

    Creates one cell per ten distinct vectors, up to ``max_cells``. No cell is empty, and cells
    with adjacent IDs tend to be close together.

    Warm-up iterations run on a cached, bounded sample of the distinct vectors, weighted by their
    duplicate counts. Unless the sample covers every vector, the final iterations run on all rows.
    """
    if not 1 <= max_cells <= MAX_CELLS:
        raise ValueError(f"max_cells must be from 1 to {MAX_CELLS}, not {max_cells}")
    hashed_df = df.select("vector", xxhash64("vector").alias("hash"))
    n_distinct = hashed_df.agg(approx_count_distinct("hash")).first()[0]
    if n_distinct == 0:
        return Clustering(np.empty((0, 0)), np.empty(0, np.int64), 0.0)

    fraction = max_cells * _WARM_UP_VECTORS_PER_CELL / n_distinct
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(min(fraction, 1) * n_distinct / _WARM_UP_VECTORS_PER_TASK),
        parallelism,
    )
    sample_df = (
        hashed_df.filter(in_hash_sample("hash", fraction))
        .groupBy("hash")
        .agg(first("vector").alias("vector"), count("*").alias("weight"))
        .repartition(n_tasks, "hash")
        .persist()
    )
    try:
        n_distinct = sample_df.count()
        n_cells = min(max_cells, math.ceil(n_distinct / VECTORS_PER_CELL))
        candidates = _sample_weighted(
            sample_df, n_distinct, min(n_cells * _SEED_CANDIDATES_PER_CELL, MAX_CELLS)
        )
        initial_centroids = _init_centroids(candidates, n_cells)
        clustering = _settle(
            sample_df.drop("hash"), initial_centroids, tolerance, n_tasks
        )
    finally:
        sample_df.unpersist()
    return (
        refine_centroids(df, clustering.centroids, tolerance)
        if fraction < 1
        else clustering
    )


def refine_centroids(
    df: DataFrame, centroids: np.ndarray, tolerance: float = TOLERANCE
) -> Clustering:
    """Run k-means on all rows, warm-starting from the given centroids."""
    return _settle(df.select("vector", lit(1).alias("weight")), centroids, tolerance)


def has_too_few_cells(df: DataFrame, n_cells: int, max_cells: int) -> bool:
    """Return whether ``fit_kmeans`` would more than double ``n_cells``. Large indexes skip the scan."""
    if 2 * n_cells >= max_cells:
        return False
    return (
        df.select(xxhash64("vector")).distinct().count()
        > 2 * n_cells * VECTORS_PER_CELL
    )


def _sample_weighted(
    points_df: DataFrame, n_points: int, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` vectors deterministically, with probability proportional to ``weight``."""
    uniform = (pmod(xxhash64("hash"), lit(2**40)) + 1) / 2**40
    sampling_key = -log(uniform) / col("weight")
    # Well over sample_size keys are expected below this cutoff, so drop the rest within each task.
    candidates_df = points_df.filter(sampling_key < (1.5 * sample_size + 50) / n_points)
    sample = candidates_df.orderBy(sampling_key).limit(sample_size).toArrow()
    return to_matrix(sample["vector"]).astype(np.float64)


def _settle(
    points_df: DataFrame,
    centroids: np.ndarray,
    tolerance: float,
    n_tasks: float = math.inf,
) -> Clustering:
    """Iterate until the relative improvement is at most ``tolerance``, discarding that last step."""
    current, means = _lloyd_step(points_df, centroids, n_tasks)
    while True:
        updated, means = _lloyd_step(points_df, means, n_tasks)
        if updated.cost >= (1 - tolerance) * current.cost:
            return current
        current = updated


def _lloyd_step(
    points_df: DataFrame, centroids: np.ndarray, n_tasks: float
) -> tuple[Clustering, np.ndarray]:
    """Assign points to their nearest centroid; return the clustering and non-empty cell means."""
    broadcast_centroids = points_df.sparkSession.sparkContext.broadcast(centroids)

    def compute_cell_totals(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["vector"])
        cell_ids, distances = nearest_centroid(vectors, broadcast_centroids.value)
        terms = np.c_[np.ones(len(cell_ids)), distances, vectors]
        terms *= np.asarray(batch["weight"])[:, None]
        return _sums_by_cell(terms, cell_ids, len(broadcast_centroids.value))

    totals = sum_matrices(points_df, compute_cell_totals, n_tasks * centroids.nbytes)
    broadcast_centroids.unpersist()
    non_empty = totals[:, 0] > 0
    sizes = totals[non_empty, 0]
    costs = totals[non_empty, 1]
    sums = totals[non_empty, 2:]
    return (
        Clustering(centroids[non_empty], sizes.astype(np.int64), costs.sum()),
        sums / sizes[:, None],
    )


def _sums_by_cell(terms: np.ndarray, cell_ids: np.ndarray, n_cells: int) -> np.ndarray:
    """Sum the rows of ``terms`` by cell ID, in one pass regardless of the number of cells."""
    n_columns = terms.shape[1]
    flat_indices = cell_ids[:, None] * n_columns + np.arange(n_columns)
    return np.bincount(
        flat_indices.ravel(), terms.ravel(), n_cells * n_columns
    ).reshape(n_cells, n_columns)


def _init_centroids(points: np.ndarray, n_cells: int) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on a few candidates per cell."""
    distances = np.maximum(SQUARED_DISTANCE.floor(points, points), 0)
    rng = np.random.default_rng(0)
    selected, min_distances = [0], distances[0]
    while len(selected) < n_cells:
        weights = min_distances + np.finfo(float).tiny
        weights[selected] = 0
        trials = rng.choice(len(points), 8, p=weights / weights.sum())
        trial_distances = np.minimum(min_distances, distances[trials])
        best_trial = trial_distances.sum(axis=1).argmin()
        selected.append(trials[best_trial])
        min_distances = trial_distances[best_trial]
    return points[_nearest_neighbour_path(selected, distances)]


def _nearest_neighbour_path(indices: list[int], distances: np.ndarray) -> list[int]:
    """Order the point indices by greedily visiting the nearest unvisited point."""
    path, unvisited = indices[:1], indices[1:]
    while unvisited:
        path.append(unvisited.pop(distances[path[-1], unvisited].argmin()))
    return path
