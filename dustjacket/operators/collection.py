"""A named, persistent collection of titles and cover embeddings with constraints and an index."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dustjacket.functions.vectors import DIMENSION, is_valid_vector
from dustjacket.operators.ivf import DEFAULT_PROBES, IvfIndex
from dustjacket.operators.kmeans import DEFAULT_CELLS, has_too_few_cells
from dustjacket.sources.folders import Folder
from dustjacket.sources.stored import StoredTable

log = logging.getLogger(__name__)

MAX_TITLE_LENGTH = 500
LOADED = "loaded"

_DROP_MARKER_PREFIX = "dropped-after-"


class VectorCollection:
    """A vector collection stored as ``name`` under the ``root`` directory.

    Size limits and index settings are saved in the table's column metadata, so they are available
    when the collection is reopened.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        if not re.fullmatch(r"\w+", name):
            raise ValueError(
                f"A collection name may hold letters, digits and '_': {name!r}"
            )
        self.spark = spark
        self.name = name
        self._table = StoredTable(spark, f"{root}/{name}/rows")
        self._indexes = f"{root}/{name}/indexes"

    def exists(self) -> bool:
        return self._table.exists() and not self._table.last_label().startswith(
            _DROP_MARKER_PREFIX
        )

    def rows(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"The collection {self.name} does not exist")
        return self._table.read()

    def create(
        self,
        replace: bool = False,
        dimension: int = DIMENSION,
        max_title_length: int = MAX_TITLE_LENGTH,
        index_cells: int = DEFAULT_CELLS,
        extra_fields: Sequence[StructField] = (),
    ) -> int:
        """Create an empty collection and return the number of existing rows dropped.

        Raises ``FileExistsError`` if the collection already exists, unless ``replace`` is set.
        """
        existed = self.exists()
        log.info(
            "Collection %s %s", self.name, "exists" if existed else "does not exist"
        )
        if existed and not replace:
            raise FileExistsError(f"The collection {self.name} already exists")
        dropped_count = self.rows().count() if existed else 0
        vector_meta = {
            "size_limit": dimension,
            "index_metric": "L2",
            "index_cells": index_cells,
        }
        # Each creation gets a unique version number, which also names its index directory.
        creation_version = max(self._table.versions(), default=0) + 1
        fields = [
            StructField(
                "id",
                LongType(),
                metadata={"auto_key": True, "set_up": creation_version},
            ),
            StructField(
                "title", StringType(), metadata={"size_limit": max_title_length}
            ),
            StructField(
                "image_embedding", ArrayType(FloatType()), metadata=vector_meta
            ),
        ]
        empty_df = self.spark.createDataFrame(
            [], StructType([*fields, *extra_fields])
        ).limit(0)
        self._table.replace(empty_df)
        self._discard_old_files()
        return dropped_count

    def drop(self) -> list[str]:
        """Drop the collection if it exists, and delete the files this run wrote for it.

        Returns the directories written by earlier runs, which are no longer read and can be deleted.
        """
        if self.exists():
            self._table.replace(
                self.rows().limit(0),
                f"{_DROP_MARKER_PREFIX}{self._table.versions()[-1]}",
            )
        return self._discard_old_files()

    def verdict(self) -> Column:
        """Return each row's validation status: ``loaded``, ``bad_vector`` or ``bad_title``."""
        is_valid = is_valid_vector(
            "image_embedding", self._setting("image_embedding", "size_limit")
        )
        return (
            when(~is_valid, "bad_vector")
            .when(length("title") <= self._setting("title", "size_limit"), LOADED)
            .otherwise("bad_title")
        )

    def insert(self, df: DataFrame, label: str = "") -> None:
        """Append rows with generated ids. If any row fails validation, nothing is inserted.

        Ids start above the current maximum and have gaps, so tasks do not need to coordinate.
        The insert is skipped if one with the same ``label`` has already been committed.
        """
        status = self.verdict()
        first_id = self._highest_id() + 1
        validation_error = raise_error(concat(lit(f"Refused by {self.name}: "), status))
        new_id = when(status == LOADED, monotonically_increasing_id() + first_id)
        with_ids_df = df.withColumn("id", new_id.otherwise(validation_error))
        self._table.append_compacting(with_ids_df.to(self.rows().schema), label)

    def search(
        self,
        queries: DataFrame,
        k: int = 3,
        probes: int = DEFAULT_PROBES,
        columns: Sequence[str] = ("id", "title"),
    ) -> DataFrame:
        """Search the collection's index. See ``IvfIndex.search``."""
        return self.index().search(queries, k, probes, columns)

    def index(self) -> IvfIndex:
        """Refresh the stored index and return it.

        The refresh is incremental and reads only unindexed inserts. Once the data needs more than
        twice the current number of cells, the index is rebuilt instead, so the number of rebuilds
        is logarithmic in the collection size.
        """
        index = IvfIndex(self.spark, f"{self._indexes}/{self._setting('id', 'set_up')}")
        versions = self._table.versions()
        # The label is a high-water mark: the last table version and id that were indexed.
        indexed_version, max_indexed_id = map(
            int, (index.last_label() or "0-0").split("-")
        )
        if indexed_version == versions[-1]:
            return index
        df = self._vectors(versions)
        label = f"{versions[-1]}-{self._highest_id()}"
        max_cells = self._setting("image_embedding", "index_cells")
        if not index.exists() or has_too_few_cells(df, len(index.cells), max_cells):
            return index.rebuild(
                max_cells, df.withColumn("batch", lit(self.name)), label
            )
        new_df = self._vectors(
            [version for version in versions if version > indexed_version]
        )
        index.append(new_df.filter(col("id") > max_indexed_id), self.name, label)
        return index

    def rebuild_index(self) -> IvfIndex:
        """Retrain the index centroids. Use this when inserts have left the cells unbalanced."""
        return self.index().rebuild(self._setting("image_embedding", "index_cells"))

    def _highest_id(self) -> int:
        """Return the maximum id. Ids only increase, so the latest non-empty version holds it."""
        for version in reversed(self._table.versions()):
            if max_id := self._table.read([version]).agg(F.max("id")).first()[0]:
                return max_id
        return 0

    def _vectors(self, versions: Sequence[int]) -> DataFrame:
        return self._table.read(versions).withColumnRenamed("image_embedding", "vector")

    def _discard_old_files(self) -> list[str]:
        """Delete this run's obsolete files and return the stale directories of earlier runs."""
        stale_dirs = self._table.discard_superseded()
        for name in Folder(self.spark, self._indexes).children():
            stale_dirs += IvfIndex(self.spark, f"{self._indexes}/{name}").discard()
        for path in stale_dirs:
            log.info(
                "%s is no longer part of collection %s and can be deleted",
                path,
                self.name,
            )
        return stale_dirs

    def _setting(self, field: str, name: str) -> int:
        return self.rows().schema[field].metadata[name]
