"""Replay a stored table through a streaming job, for backfills and test runs.

The table is split into batches of files that are moved into an input directory one at a time. The
job starts after each batch and stops once it has caught up, just as it would under a scheduler.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from dustjacket.sources.dump_files import stream_dump, write_dump
from dustjacket.sources.folders import Folder
from dustjacket.sources.scratch import scratch_path
from dustjacket.streaming.sinks import StreamJob

NUM_BATCHES = 3

JobFactory = Callable[[DataFrame, str], StreamJob]


def replay(
    df: DataFrame, job_factory: JobFactory, batches: int | Column = NUM_BATCHES
) -> DataFrame:
    """Replay ``df`` as Parquet files through ``job_factory(stream, path)`` and return the output.

    ``batches`` is either the number of evenly sized batches or a column that assigns each row a
    batch number from 0 to 9.
    """

    def write_parquet(
        output_df: DataFrame, path: str, partition_by: str | None = None
    ) -> None:
        output_df.write.parquet(path, partitionBy=partition_by)

    def read_stream(path: str) -> DataFrame:
        reader = df.sparkSession.readStream.schema(df.schema)
        return reader.parquet(path, recursiveFileLookup=True)

    return _replay(df, job_factory, batches, write_parquet, read_stream)


def replay_dump(
    dump: DataFrame, job_factory: JobFactory, batches: int = NUM_BATCHES
) -> DataFrame:
    """Replay ``dump`` like ``replay``, using dump files instead of Parquet."""
    return _replay(
        dump, job_factory, batches, write_dump, partial(stream_dump, dump.sparkSession)
    )


def _replay(
    df: DataFrame,
    job_factory: JobFactory,
    batches: int | Column,
    write: Callable,
    read_stream: Callable,
) -> DataFrame:
    spark = df.sparkSession
    work_dir = scratch_path(spark, "replay")
    staging_dir = f"{work_dir}/outbox"
    input_dir = f"{work_dir}/inbox"
    if isinstance(batches, int):
        batches = pmod(monotonically_increasing_id(), lit(batches))
    write(df.withColumn("delivery", batches), staging_dir, "delivery")
    partitions = [
        name
        for name in Folder(spark, staging_dir).children()
        if name.startswith("delivery=")
    ]
    if not partitions:
        partitions = ["delivery=0"]
        write(df, f"{staging_dir}/{partitions[0]}")

    Folder(spark, input_dir).create()
    job = job_factory(read_stream(input_dir), f"{work_dir}/result")
    for batch_index, name in enumerate(partitions):
        Folder(spark, f"{staging_dir}/{name}").move_to(f"{input_dir}/{batch_index}")
        job.catch_up()
    return job.sink.read()
