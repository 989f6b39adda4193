"""Queries that download, decode and embed cover images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from dustjacket.functions.isbn import COVER_URL
from dustjacket.operators.editions import listed_isbns
from dustjacket.operators.image_encoder import ImageEncoder
from dustjacket.operators.pictures import inspect_pictures
from dustjacket.plans import cover_reports, covers, selection
from dustjacket.queries import inputs
from dustjacket.sources.cover_service import LiveService, ResponseLog
from dustjacket.sources.scratch import materialize, scratch_path
from dustjacket.sources.stored import StoredTable, write_table
from dustjacket.sources.tables import read_table

COVER_URL_SETTING = "spark.dustjacket.coverUrl"

COVER_VECTOR_PER_ISBN = """
    SELECT isbn_single, image_url, get_image_embedding(image_url) AS image_embedding
    FROM (
        SELECT isbn_single, get_image_url(isbn_single) AS image_url
        FROM (SELECT DISTINCT isbn_single FROM {listings})
    )
"""


def fetch_covers(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the selected editions' covers from the response log and store them."""
    editions = inputs.selected(spark, folder)
    source = inputs.responses(spark, folder)
    return covers.fetch_covers(editions, source, scratch_path(spark, "bodies"))


def fetch_covers_live(spark: SparkSession, folder: str) -> DataFrame:
    """Download the selected editions' covers over HTTP and store them.

    The service's URL template is read from the ``spark.dustjacket.coverUrl`` config key.
    """
    url_template = spark.conf.get(COVER_URL_SETTING, COVER_URL)
    return covers.fetch_covers(
        inputs.selected(spark, folder),
        LiveService(),
        scratch_path(spark, "bodies"),
        url_template,
    )


def decode_cover_images(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response body and report the size and mean colour of valid images."""
    responses = read_table(spark, folder, "cover_responses", spread=True)
    # Duplicates are rare, so decoding them is cheaper than shuffling every body to deduplicate.
    return (
        inspect_pictures(responses.select("response_id", "body"))
        .drop("body")
        .distinct()
    )


def embed_images(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the latest image for each cover URL."""
    return covers.embed_latest_images(
        inputs.responses(spark, folder), inputs.image_encoder(spark, folder)
    )


def embed_covers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the selected editions to CSV shards, embed their covers and export to CSV."""
    return _shards_to_export(spark, folder, require_both=True)


def embed_covers_either_list(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ``embed_covers`` pipeline, including editions with only one type of ISBN list."""
    return _shards_to_export(spark, folder, require_both=False)


def fetch_embed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store covers once, embed them across an interrupted and a resumed run, and export them."""
    work_dir = scratch_path(spark, "cover-stages")
    encoder = inputs.image_encoder(spark, folder)
    editions = write_table(
        selection.selection(inputs.dump(spark, folder)), f"{work_dir}/selection"
    )
    covers.fetch_covers(editions, inputs.responses(spark, folder), f"{work_dir}/bodies")
    response_log = ResponseLog(spark.read.parquet(f"{work_dir}/bodies"))
    embeddings = _embed_with_restart(
        editions, response_log, encoder, f"{work_dir}/vectors"
    )
    return covers.export_covers(
        covers.join_stored_embeddings(editions, embeddings), f"{work_dir}/export"
    )


def resume_cover_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and resume an embedding run, and return the stored result for each cover URL."""
    editions = inputs.selected(spark, folder)
    source = inputs.responses(spark, folder)
    encoder = inputs.image_encoder(spark, folder)
    path = scratch_path(spark, "embedded-covers")
    return _embed_with_restart(editions, source, encoder, path)


def sql_cover_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cover URL and embedding for the selected editions' ISBNs with SQL functions."""
    listings = inputs.selected(spark, folder).select(
        explode(listed_isbns()).alias("isbn_single")
    )
    listings = materialize(listings, "listings")
    inputs.register_functions_for(spark, folder, listings)
    return spark.sql(COVER_VECTOR_PER_ISBN, listings=listings)


def cover_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report the selected editions' cover embedding coverage by year, with reasons for gaps."""
    return cover_reports.coverage_by_year(
        inputs.selected(spark, folder), inputs.responses(spark, folder)
    )


def embedding_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selected editions' ISBNs that have no embedding yet, with the reason for each."""
    editions = inputs.selected(spark, folder)
    corpus = inputs.corpus(spark, folder)
    return cover_reports.find_embedding_backlog(
        editions, corpus, inputs.responses(spark, folder)
    )


def stock_cover_images(spark: SparkSession, folder: str) -> DataFrame:
    """Find images that are served for three or more distinct titles."""
    responses = read_table(spark, folder, "cover_responses")
    return cover_reports.find_stock_images(inputs.dump(spark, folder), responses)


def _shards_to_export(
    spark: SparkSession, folder: str, require_both: bool
) -> DataFrame:
    shards_path = scratch_path(spark, "selection")
    editions = selection.write_selection(
        inputs.dump(spark, folder), shards_path, shards=None
    )
    source = inputs.responses(spark, folder)
    encoder = inputs.image_encoder(spark, folder)
    embeddings = covers.embed_covers(
        editions, source, encoder, require_both, numbered=True
    )
    return covers.export_covers(embeddings, scratch_path(spark, "cover-export")).drop(
        "export_id"
    )


def _embed_with_restart(
    editions: DataFrame, source: ResponseLog, encoder: ImageEncoder, path: str
) -> DataFrame:
    spark = editions.sparkSession
    covers.embed_in_chunks(
        editions, source, encoder, StoredTable(spark, path), 2, stop_after=1
    )
    return covers.embed_in_chunks(
        editions, source, encoder, StoredTable(spark, path), 1
    )
