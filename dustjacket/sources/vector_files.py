"""Read stored cover vectors from a CSV export or a Parquet corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dustjacket.functions.columns import evaluate_once
from dustjacket.functions.vectors import parse_vector
from dustjacket.operators.ranking import add_deterministic_id
from dustjacket.sources.csv_files import read_csv


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export as string columns plus a numeric ``export_id``.

    If the files have no ID column, IDs are assigned deterministically from row content, so they
    do not depend on the file layout.
    """
    export = read_csv(spark, path)
    if "export_id" in export.columns:
        return export.withColumn("export_id", col("export_id").cast("bigint"))
    return add_deterministic_id(export, "export_id")


def with_parsed_vectors(export: DataFrame) -> DataFrame:
    """Parse ``image_embedding_str`` into ``image_embedding``. Invalid vectors become null."""
    return export.withColumn(
        "image_embedding", evaluate_once(parse_vector("image_embedding_str"))
    )


def read_corpus(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a searchable cover corpus with ``cover_id`` and ``image_embedding`` columns."""
    if file_format == "csv":
        df = with_parsed_vectors(read_export(spark, path)).drop("image_embedding_str")
    else:
        df = spark.read.load(path, file_format)
    id_column = "cover_id" if "cover_id" in df.columns else "export_id"
    return df.withColumn("cover_id", col(id_column).cast("bigint")).drop("export_id")
