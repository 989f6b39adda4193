"""Sinks that write a stream to a stored table exactly once, even across restarts.

Spark checkpoints each micro-batch's input offsets and replays any batch that did not finish. Writes
are idempotent: each is labelled with its batch id, so an already committed batch is skipped.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dustjacket.operators.collection import VectorCollection
from dustjacket.operators.keyed_table import KeyedTable
from dustjacket.operators.ranking import last_per_key
from dustjacket.sources.stored import StoredTable, Transform

log = logging.getLogger(__name__)

# State is unbounded, so keep it on executor disks and checkpoint changelogs to shared storage.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Sink:
    """Appends each micro-batch to a table. The stream's checkpoint is stored next to the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/table")
        self.progress = f"{path}/progress"

    def read(self) -> DataFrame:
        """Return the current contents of the sink."""
        return self.table.read()

    def has(self, label: str) -> bool:
        """Return whether the batch with this label is fully committed and can be skipped."""
        return self.table.has(label)

    def store(self, rows: DataFrame, label: str) -> None:
        self.table.append_compacting(rows, label)


class UpsertSink(Sink):
    """Upserts into a ``KeyedTable``, keeping the row with the highest ``order`` values per key.

    For large rows, pass the transform that produces them as ``make``. It must preserve the key and
    emit at most one row per input row. Its output is then shuffled only for duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        merge_every: int = 32,
        make: Transform | None = None,
    ):
        super().__init__(spark, path)
        self._make = make
        deduplicate = partial(last_per_key, keys=keys, order=order)
        self._keyed = KeyedTable(
            spark, self.table.path, keys, deduplicate, rewrite_every=merge_every
        )
        self.table = self._keyed.stored

    def read(self) -> DataFrame:
        return self._keyed.read()

    def store(self, rows: DataFrame, label: str) -> None:
        if self._make is None:
            self._keyed.merge(rows, label)
            return
        try:
            self._keyed.merge_made_of(rows.persist(), self._make, label)
        finally:
            rows.unpersist()


class CollectionSink(Sink):
    """Inserts each micro-batch into a collection and refreshes its index."""

    def __init__(self, collection: VectorCollection, path: str):
        super().__init__(collection.spark, path)
        self._collection = collection
        # Namespace the labels: other streams may have used the same batch ids on this collection.
        self._stream = sha256(path.rstrip("/").encode()).hexdigest()[:16]

    def read(self) -> DataFrame:
        return self._collection.rows()

    def store(self, rows: DataFrame, label: str) -> None:
        self._collection.insert(rows, f"{self._stream}-{label}")
        n_cells = len(self._collection.index().cells)
        log.info("After %s: %d rows in %d cells", label, self.read().count(), n_cells)


class SummarySink(Sink):
    """Overwrites a small table with ``combine`` applied to the union of its rows and each batch."""

    def __init__(self, spark: SparkSession, path: str, combine: Transform):
        super().__init__(spark, path)
        self._combine = combine

    def store(self, rows: DataFrame, label: str) -> None:
        self.table.discard_superseded()
        self.table.replace(self._combine(self.table.together_with(rows)), label)


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. ``per_batch`` transforms each micro-batch before it is written."""

    sink: Sink
    stream: DataFrame
    output_mode: str = "append"
    per_batch: Transform | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to ``DataStreamWriter``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        with _temporary_conf_defaults(self.stream.sparkSession, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.sink.progress
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.sink.has(label):
            # Stateful operators only commit their state when the batch is actually computed.
            batch.write.format("noop").mode("append").save()
        elif self.per_batch:
            try:
                self.sink.store(self.per_batch(batch.persist()), label)
            finally:
                batch.unpersist()
        else:
            self.sink.store(batch, label)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query can copy them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
