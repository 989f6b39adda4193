"""Schemas and reader for the input tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.sources.folders import Folder

SCHEMAS = {
    "edition_dump": """record_type string, record_key string, revision string,
        last_modified string, json_column string""",
    "edition_changes": """change_id bigint, received_at timestamp_ntz, record_type string,
        record_key string, revision int, last_modified timestamp_ntz, json_column string""",
    "cover_responses": """response_id bigint, image_url string, fetched_at timestamp_ntz,
        http_status int, content_type string, body binary""",
    "cover_vectors": """cover_id bigint, edition_key string, isbn_single string, title string,
        description string, image_url string, image_embedding array<float>""",
    "embedding_export": """export_id bigint, title string, publish_date string,
        edition_key string, subjects string, description string, genres string,
        number_of_pages string, languages string, isbn_single string, image_url string,
        image_embedding_str string""",
    "search_requests": """request_id bigint, requested_at timestamp_ntz, search_criterion string,
        query_text string, top_k int""",
    "query_sentences": "query_id bigint, sentence string",
    "query_images": "query_url string, body binary",
    "query_vectors": "probe_id bigint, query_embedding array<float>",
    "text_weights": "token string, weights array<float>",
    "image_weights": "feature string, grid_x int, grid_y int, channel string, weights array<float>",
}

# Smallest split size Spark uses when dividing a file between tasks.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared.

    Set ``spread`` for jobs with expensive per-row work: a table too small for its scan to use
    every core is repartitioned across all cores. Large tables are never repartitioned.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread and Folder(spark, path).size() < parallelism * _MIN_SPLIT_BYTES // 2:
        return df.repartition(parallelism, df.columns[0])
    return df
