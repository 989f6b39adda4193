"""Spark SQL functions for cover URLs and embeddings."""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from dustjacket.functions.isbn import COVER_URL, split_template
from dustjacket.operators.image_encoder import ImageEncoder, encode_images
from dustjacket.sources.cover_service import LiveService, ResponseLog


def register_cover_functions(
    spark: SparkSession,
    source: ResponseLog | LiveService,
    encoder: ImageEncoder,
    template: str = COVER_URL,
) -> None:
    """Register the following SQL functions in the Spark session.

    - ``get_image_url(isbn)``: the cover URL; null for a null or empty ISBN.
    - ``encode_cover(body)``: the image embedding; an empty array (never null) for unusable images.
    - ``get_image_embedding(url)``: ``encode_cover`` applied to the source's response for the URL.

    With a response log, ``get_image_embedding`` uses a subquery that Spark plans as a join. This
    shuffles the response bodies, so filter the log to the required URLs with ``narrowed_to`` first.
    """

    @arrow_udf("array<float>")
    def encode_cover(bodies: pa.Array) -> pa.Array:
        _, vectors = encode_images((body.as_py() for body in bodies), encoder)
        return vectors.fill_null([])

    spark.udf.register("encode_cover", encode_cover)
    prefix, suffix = map(_string_literal, split_template(template))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION get_image_url(isbn STRING) RETURNS STRING
        RETURN concat({prefix}, nullif(isbn, ''), {suffix})
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION get_image_embedding(url STRING) RETURNS ARRAY<FLOAT>
        RETURN encode_cover({_register_body_lookup(spark, source)})
    """)


def _register_body_lookup(
    spark: SparkSession, source: ResponseLog | LiveService
) -> str:
    """Register the source's temp view or UDF and return a SQL expression for the body at ``url``."""
    if isinstance(source, ResponseLog):
        source.responses.createOrReplaceTempView("cover_response_log")
        return """(SELECT max_by(body, struct(fetched_at, response_id))
                   FROM cover_response_log WHERE image_url = url)"""

    @arrow_udf("binary")
    def download_cover(urls: pa.Array) -> pa.Array:
        responses = source.download_all(urls.to_pylist())
        return pa.array([response.body for response in responses], pa.binary())

    spark.udf.register("download_cover", download_cover)
    return "download_cover(url)"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
