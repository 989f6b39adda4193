"""A stored table with one row per key, whose upsert cost scales with the size of the change."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dustjacket.operators.joins import bloom_semi_join, bloom_anti_join
from dustjacket.sources.scratch import materialize
from dustjacket.sources.stored import StoredTable, Transform


class KeyedTable:
    """A merge-on-read table that uses ``deduplicate`` to resolve rows with the same ``keys``.

    ``deduplicate`` must give the same result when reapplied to its own output, regardless of how
    the rows were batched. A merge appends only its own deduplicated rows and leaves existing files
    untouched. A read shuffles full rows only for duplicate keys and, while the base version is
    larger than the deltas, checks only the keys those deltas touched. The table is compacted every
    ``rewrite_every`` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        deduplicate: Transform,
        partition_by: Sequence[str] = (),
        rewrite_every: int = 32,
    ):
        self.stored = StoredTable(spark, path)
        self._keys, self._settle = keys, deduplicate
        self._partition_by = partition_by
        self._rewrite_every = rewrite_every

    def merges(self) -> int:
        """Return the 1-based number of the last merge, which must not have used a custom label."""
        return int(self.stored.last_label().removeprefix("merge-") or 0)

    def merge(
        self, df: DataFrame, label: str = "", *, is_settled: bool = False
    ) -> None:
        """Upsert the rows atomically. This is a no-op if ``label`` has already been committed.

        Set ``is_settled`` to skip the shuffle when deduplication would leave the rows unchanged.
        """
        self._store(df if is_settled else self._settle(df), label)

    def merge_made_of(
        self, source_df: DataFrame, transform: Transform, label: str = ""
    ) -> None:
        """Upsert ``transform(source_df)``, shuffling wide output rows only for duplicate keys.

        ``transform`` must map each source row to at most one deduplicated row with the same key.
        ``source_df`` is scanned three times, so it should be cheap to read.
        """
        # Spark does not reuse shuffles over cached data, so each branch would recount the keys.
        duplicate_keys_df = materialize(self._repeated_keys(source_df), "repeated-keys")
        unique_df, duplicates_df = self._split(source_df, duplicate_keys_df)
        self._store(
            transform(unique_df).unionByName(self._settle(transform(duplicates_df))),
            label,
        )

    def read(self) -> DataFrame:
        return (
            self._settled_with()
            if len(self.stored.versions()) > 1
            else self.stored.read()
        )

    def _store(self, deduplicated_df: DataFrame, label: str) -> None:
        label = label or f"merge-{self.merges() + 1}"
        if len(self.stored.versions()) < self._rewrite_every:
            self.stored.append(deduplicated_df, label, self._partition_by)
        else:
            self.stored.discard_superseded()
            try:
                compacted_df = self._settled_with(deduplicated_df.persist())
                self.stored.replace(compacted_df, label, self._partition_by)
            finally:
                deduplicated_df.unpersist()

    def _settled_with(self, *new_dfs: DataFrame) -> DataFrame:
        base_version, *delta_versions = self.stored.versions()
        df = candidates_df = reduce(
            DataFrame.unionByName,
            new_dfs,
            self.stored.read([base_version, *delta_versions]),
        )
        # Pruning unchanged keys costs a scan of the deltas, so only do it when the base is larger.
        if self.stored.size([base_version]) > self.stored.size(delta_versions):
            delta_dfs = (
                [self.stored.read(delta_versions), *new_dfs]
                if delta_versions
                else new_dfs
            )
            base_df = self.stored.read([base_version])
            changes_df = reduce(DataFrame.unionByName, delta_dfs)
            candidates_df = bloom_semi_join(
                base_df, changes_df, *self._keys
            ).unionByName(changes_df)
        unique_df, duplicates_df = self._split(df, self._repeated_keys(candidates_df))
        return unique_df.unionByName(self._settle(duplicates_df))

    def _repeated_keys(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*self._keys).agg(count("*").alias("_rows"))
        return counts_df.filter("_rows > 1").drop("_rows")

    def _split(
        self, df: DataFrame, duplicate_keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows by Bloom filter into definitely unique keys and possible duplicates."""
        keys = self._keys
        return bloom_anti_join(df, duplicate_keys_df, *keys), bloom_semi_join(
            df, duplicate_keys_df, *keys
        )
