"""Scratch space on storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import warnings
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dustjacket.sources.folders import NewFolder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below the folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows to scratch space as Parquet and read them back.

    This truncates the lineage, lets several branches reuse an expensive computation, and gives the
    planner accurate size statistics. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    output_dir = NewFolder(spark, path)
    rows.write.parquet(path, partitionBy=partition_by)
    output_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and return them with aggregate metrics observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed, prefix), observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint in Spark's internal row format, much faster than ``materialize`` for vectors."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    on_cluster = not sc.master.startswith("local")
    if configured_dir:
        if on_cluster and configured_dir.startswith("file:"):
            warnings.warn(
                f"{configured_dir} must be mounted on every machine of the cluster"
            )
        return configured_dir
    if on_cluster:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="dustjacket-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
