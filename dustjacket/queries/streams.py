"""Queries that run each streaming job by replaying a full table in micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dustjacket.plans.indexing import describe_cells
from dustjacket.queries import inputs
from dustjacket.sources.tables import read_table
from dustjacket.streaming import jobs
from dustjacket.streaming.replay import replay, replay_dump


def stream_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of English editions and fiction by year as dump files arrive."""
    return replay_dump(read_table(spark, folder, "edition_dump"), jobs.year_counts)


def stream_select_fiction(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue each change that meets the selection criteria exactly once."""
    return replay(inputs.changes(spark, folder), jobs.embedding_queue)


def stream_edition_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert changes and return the latest state of each changed record."""
    return replay(inputs.changes(spark, folder), jobs.edition_states)


def stream_embed_covers(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the latest valid image for each URL."""
    job = partial(jobs.cover_vectors, encoder=inputs.image_encoder(spark, folder))
    return replay(read_table(spark, folder, "cover_responses", spread=True), job).drop(
        "fetched_at"
    )


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cover download timeouts, throttling and server errors by hour."""
    return replay(read_table(spark, folder, "cover_responses"), jobs.fetch_health)


def stream_grow_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus into an empty collection in uneven batches and describe its index cells."""
    corpus = inputs.corpus(spark, folder)
    collection = inputs.new_collection(spark)
    collection.create()
    bounds = corpus.approxQuantile("cover_id", [0.05, 0.7], 0.001)
    batch_id = sum(((col("cover_id") > bound).cast("int") for bound in bounds), lit(0))
    replay(corpus, partial(jobs.growing_collection, collection=collection), batch_id)
    return describe_cells(collection.index())


def stream_saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top 15 covers for each saved sentence as the corpus streams in."""
    job = partial(jobs.saved_searches, queries=inputs.sentences(spark, folder))
    return replay(inputs.corpus(spark, folder), job)


def stream_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles of the three nearest covers for each text request."""
    corpus = inputs.corpus(spark, folder)
    encoder = inputs.text_encoder(spark, folder)
    job = partial(jobs.text_answers, corpus=corpus, encoder=encoder)
    return replay(read_table(spark, folder, "search_requests"), job)
