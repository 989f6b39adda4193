"""An inverted file (IVF) index that stores each vector, uncompressed, under its nearest centroid.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from dustjacket.functions.columns import evaluate_once
from dustjacket.kernels.arrays import spans, to_list_array, to_matrix
from dustjacket.kernels.metrics import SQUARED_DISTANCE, nearest_centroid
from dustjacket.operators.joins import collect_if_small
from dustjacket.operators.kmeans import (
    DEFAULT_CELLS,
    MAX_CELLS,
    Clustering,
    fit_kmeans,
    refine_centroids,
)
from dustjacket.operators.neighbours import nearest
from dustjacket.operators.pairing import BROADCAST_QUERIES, JoinStrategy, is_in
from dustjacket.sources.folders import Folder
from dustjacket.sources.scratch import checkpoint
from dustjacket.sources.stored import StoredTable

DEFAULT_PROBES = 16
ROWS_PER_PARTITION = 2048

_VECTOR_BATCH_SIZE = 2048


class Cells:
    """The centroids of an index, as a table of ``cell``, ``centroid`` and ``shelf``.

    ``shelf`` is the storage partition, which holds a range of consecutive cells. A cell with at
    least ``shelf_rows`` rows gets its own partition; smaller cells are grouped to avoid small files.
    """

    def __init__(self, spark: SparkSession, table: pa.Table):
        self._spark = spark
        self._table = table.sort_by("cell")

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        max_cells: int = DEFAULT_CELLS,
        shelf_rows: int = ROWS_PER_PARTITION,
    ) -> "Cells":
        """Fit k-means on the ``vector`` column. ``rows`` should be cheap to scan repeatedly."""
        return cls._of(rows.sparkSession, fit_kmeans(rows, max_cells), shelf_rows)

    def relearn(self, rows: DataFrame, max_cells: int, current_cost: float) -> "Cells":
        """Refit k-means, or refine the existing centroids if the new fit exceeds ``current_cost``."""
        clustering = fit_kmeans(rows, max_cells)
        if clustering.cost > current_cost and 0 < len(self) <= max_cells:
            clustering = refine_centroids(rows, to_matrix(self._table["centroid"]))
        return self._of(self._spark, clustering, ROWS_PER_PARTITION)

    @classmethod
    def _of(
        cls, spark: SparkSession, clustering: Clustering, shelf_rows: int
    ) -> "Cells":
        centroids, cell_sizes, _ = clustering
        columns = {
            "cell": np.arange(len(cell_sizes), dtype=np.int32),
            "centroid": to_list_array(centroids),
            "shelf": _assign_cell_partitions(cell_sizes, shelf_rows),
        }
        return cls(spark, pa.table(columns))

    def __len__(self) -> int:
        return self._table.num_rows

    def to_frame(self) -> DataFrame:
        return self._spark.createDataFrame(self._table)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``cell`` nearest to each ``vector``, its ``sq_distance`` and its ``shelf``."""
        broadcast_cells = self._shared

        @arrow_udf("cell int, sq_distance double, shelf int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            cells = broadcast_cells.value
            points = to_matrix(vectors)
            centroids = to_matrix(cells["centroid"])
            assignments = [
                nearest_centroid(points[span], centroids)
                for span in spans(len(points), _VECTOR_BATCH_SIZE)
            ]
            cell_ids, distances = map(np.concatenate, zip(*assignments))
            columns = [
                cell_ids.astype(np.int32),
                distances,
                np.asarray(cells["shelf"])[cell_ids],
            ]
            return pa.StructArray.from_arrays(columns, ["cell", "sq_distance", "shelf"])

        return rows.withColumn("_place", evaluate_once(assign_cell("vector"))).select(
            *rows.columns, "_place.*"
        )

    def probe(self, queries: DataFrame, probes: int) -> DataFrame:
        """Add ``cells``: the ``probes`` cells nearest to each ``query_vector``, nearest first.

        ``shelves`` holds the storage partition of each of those cells, in the same order.
        """
        broadcast_cells = self._shared

        @arrow_udf("cells array<int>, shelves array<int>")
        def find_probe_cells(vectors: pa.Array) -> pa.Array:
            cells = broadcast_cells.value
            points = to_matrix(vectors).astype(np.float64)
            centroids = np.asarray(pc.list_flatten(cells["centroid"])).reshape(
                -1, points.shape[1]
            )
            cell_id_batches = [
                _find_nearest_cells(points[span], centroids, probes)
                for span in spans(len(points), _VECTOR_BATCH_SIZE)
            ]
            cell_ids = np.concatenate(cell_id_batches)
            columns = [
                to_list_array(cell_ids),
                to_list_array(np.asarray(cells["shelf"])[cell_ids]),
            ]
            return pa.StructArray.from_arrays(columns, ["cells", "shelves"])

        probes_df = queries.withColumn(
            "_near", evaluate_once(find_probe_cells("query_vector"))
        )
        return probes_df.select(*queries.columns, "_near.*")

    @cached_property
    def _shared(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(self._table)


class IvfIndex:
    """An IVF index stored at a path. The constructor opens it; ``build`` creates a new one.

    Rows have an ``id``, a ``vector`` and any additional columns. They are added in named batches,
    and ids only need to be unique within a batch.

    Each rebuild writes a new generation to its own directory. An instance is pinned to the latest
    generation that was complete when it was opened, so a search never mixes generations.
    """

    def __init__(self, spark: SparkSession, path: str, generation: int | None = None):
        self._spark, self._path = spark, path
        if generation is None:
            complete = (
                n for n in self._generations() if IvfIndex(spark, path, n).exists()
            )
            generation = next(complete, 1)
        self._centroids = StoredTable(spark, f"{path}/{generation}/centroids")
        self._vectors = StoredTable(spark, f"{path}/{generation}/vectors")

    def exists(self) -> bool:
        return self._vectors.exists()

    def last_label(self) -> str:
        """Return the label of the latest append or rebuild."""
        return self._vectors.last_label()

    @cached_property
    def cells(self) -> Cells:
        table = collect_if_small(self._centroids.read(), MAX_CELLS)
        if table is None:
            raise ValueError(
                f"{self._centroids.path} holds more than {MAX_CELLS} centroids"
            )
        return Cells(self._spark, table)

    def build(
        self,
        rows: DataFrame,
        batch: str = "initial",
        max_cells: int = DEFAULT_CELLS,
        shelf_rows: int = ROWS_PER_PARTITION,
    ) -> "IvfIndex":
        """Train centroids on ``rows`` and write both. The input is evaluated only once."""
        if self.exists():
            raise FileExistsError(f"An index is already stored at {self._vectors.path}")
        rows = checkpoint(rows)
        cells = Cells.learn(rows, max_cells, shelf_rows)
        return self._fill(cells, rows.withColumn("batch", lit(batch)))

    def rebuild(
        self,
        max_cells: int = DEFAULT_CELLS,
        rows: DataFrame | None = None,
        label: str = "",
    ) -> "IvfIndex":
        """Write and return a new generation, with centroids trained on all rows.

        Uses the stored rows unless ``rows`` is given, which must include a ``batch`` column. The
        previous generation remains usable, and later runs open it if this rebuild is interrupted.
        """
        if rows is None:
            rows = checkpoint(self.rows().drop("cell", "sq_distance", "shelf"))
            label = self.last_label()
            current_cost = self.rows().agg(F.sum("sq_distance")).first()[0]
            cells = self.cells.relearn(rows, max_cells, current_cost or 0.0)
        else:
            rows = checkpoint(rows)
            cells = Cells.learn(rows, max_cells)
        new_index = IvfIndex(
            self._spark, self._path, max(self._generations(), default=0) + 1
        )
        return new_index._fill(cells, rows, label)

    def append(self, rows: DataFrame, batch: str, label: str = "") -> None:
        """Append rows whose ids are not yet in the batch. Centroids and stored rows are unchanged.

        Writers that append often and guarantee new ids can pass a ``label``. This skips the check
        for existing ids, periodically compacts small directories and makes retries idempotent.
        """
        if not self.cells and not rows.isEmpty():
            raise ValueError(
                "The index was built from no rows and has no cell to add to"
            )
        if not label:
            existing_ids_df = self.rows().filter(col("batch") == batch).select("id")
            rows = rows.join(existing_ids_df, "id", "left_anti")
        self._store(rows.withColumn("batch", lit(batch)), label)

    def rows(self, cells: Iterable[int] | None = None) -> DataFrame:
        """Return the stored rows with ``batch``, ``cell``, ``sq_distance`` and ``shelf``.

        If ``cells`` is given, filter to those cells and scan only their partitions.
        """
        df = self._vectors.read()
        if cells is None:
            return df
        cell_filter = is_in("cell", cells)
        partition_ids = (
            self.cells.to_frame().filter(cell_filter).select("shelf").toArrow()["shelf"]
        )
        return df.filter(is_in("shelf", partition_ids.unique()) & cell_filter)

    def search(
        self,
        queries: DataFrame,
        k: int = 3,
        probes: int = DEFAULT_PROBES,
        columns: Sequence[str] = ("id",),
        pairing: JoinStrategy = BROADCAST_QUERIES,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within its ``probes`` nearest cells.

        Results are ranked by squared distance and include ``columns``, which also break ties in the
        order given. At least ``k`` cells are probed, so there are ``k`` results if the index has
        that many rows. Probing every cell gives an exact search.
        """
        probes_df = self.cells.probe(queries, max(probes, k))
        corpus_df = self.rows().select(*columns, "vector", "cell", "shelf")
        return nearest(
            probes_df, corpus_df, k, SQUARED_DISTANCE, ties=columns, pairing=pairing
        )

    def discard(self) -> list[str]:
        """Delete this run's files in all generations and return the directories of earlier runs."""
        generations = [
            IvfIndex(self._spark, self._path, n) for n in self._generations()
        ]
        tables = (
            table
            for index in generations
            for table in (index._vectors, index._centroids)
        )
        return [path for table in tables for path in table.discard_all()]

    def _generations(self) -> list[int]:
        """Return all generation numbers, including incomplete generations, newest first."""
        names = Folder(self._spark, self._path).children()
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def _fill(self, cells: Cells, rows: DataFrame, label: str = "") -> "IvfIndex":
        self.cells = cells
        self._centroids.replace(cells.to_frame().hint("rebalance"))
        self._store(rows, label)
        return self

    def _store(self, rows: DataFrame, label: str) -> None:
        assigned_df = self.cells.assign(rows)
        partition_cols = ["shelf"] if self.cells else []
        if label:
            self._vectors.append_compacting(
                assigned_df, label, partition_cols, _rebalance_and_sort
            )
        else:
            self._vectors.append(
                _rebalance_and_sort(assigned_df), partition_by=partition_cols
            )


def _rebalance_and_sort(assigned_df: DataFrame) -> DataFrame:
    # Unlike a repartition, a rebalance splits a partition that is too large for one task.
    return assigned_df.hint("rebalance", "shelf").sortWithinPartitions("shelf", "cell")


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, probes: int
) -> np.ndarray:
    return (
        SQUARED_DISTANCE.floor(points, centroids).argsort()[:, :probes].astype(np.int32)
    )


def _assign_cell_partitions(cell_sizes: np.ndarray, shelf_rows: int) -> np.ndarray:
    partition_ids = []
    partition_id = 0
    partition_size = 0
    for cell_size in cell_sizes:
        if partition_size and partition_size + cell_size > shelf_rows:
            partition_id, partition_size = partition_id + 1, 0
        partition_ids.append(partition_id)
        partition_size += cell_size
    return np.array(partition_ids, np.int32)
