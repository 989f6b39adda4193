"""Queries for exact search and search quality evaluation."""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.functions.json_text import plain_description
from dustjacket.plans import end_to_end, quality, search
from dustjacket.queries import inputs
from dustjacket.sources.scratch import scratch_path
from dustjacket.sources.stored import write_table
from dustjacket.sources.tables import read_table


def search_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 covers per sentence after deduplicating and skipping the first hit."""
    return search.search_covers(
        inputs.sentences(spark, folder), inputs.corpus(spark, folder), 15
    )


def search_by_image(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top four covers per image after deduplicating and skipping the first hit."""
    images = read_table(spark, folder, "query_images")
    queries = search.build_image_queries(images, inputs.image_encoder(spark, folder))
    return search.search_covers(queries, inputs.corpus(spark, folder))


def search_without_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return hits 2-5 per sentence without deduplication, with plain-text descriptions."""
    hits = search.search_covers(
        inputs.sentences(spark, folder),
        inputs.corpus(spark, folder),
        merge_copies=False,
    )
    return hits.withColumn("description", plain_description("description"))


def search_within_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 recent fiction editions per sentence by cover similarity."""
    corpus = inputs.corpus(spark, folder)
    editions = inputs.selected(spark, folder)
    return search.search_editions(inputs.sentences(spark, folder), corpus, editions)


def search_covers_and_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 books per sentence by combined cover and description similarity."""
    encoder = inputs.text_encoder(spark, folder)
    queries = search.build_sentence_queries(
        read_table(spark, folder, "query_sentences"), encoder
    )
    corpus = inputs.corpus(spark, folder, spread=True)
    return search.search_covers_and_descriptions(queries, corpus, encoder)


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits for each logged text or image search request."""
    return search.answer_requests(
        read_table(spark, folder, "search_requests"),
        read_table(spark, folder, "query_images"),
        inputs.corpus(spark, folder),
        inputs.text_encoder(spark, folder),
        inputs.image_encoder(spark, folder),
    )


def store_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of 15 hits for each distinct logged text and each query image."""
    queries = search.build_batch_queries(
        read_table(spark, folder, "search_requests"),
        read_table(spark, folder, "query_images"),
        inputs.text_encoder(spark, folder),
        inputs.image_encoder(spark, folder),
    )
    hits = search.search_covers(queries, inputs.corpus(spark, folder), 15)
    return write_table(hits, scratch_path(spark, "search-results"))


def cosine_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all (query vector, cover) pairs with a cosine similarity of at least 0.65."""
    return search.search_covers_by_threshold(
        inputs.probes(spark, folder), inputs.corpus(spark, folder)
    )


def exact_l2_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query vector's three exact nearest covers by L2 distance."""
    return search.closest_covers(
        inputs.probes(spark, folder), inputs.corpus(spark, folder)
    )


def dump_to_search(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dump files, embed their covers and return 15 hits per sentence in one run."""
    return end_to_end.dump_to_search(
        inputs.round_trip_dump(spark, folder),
        read_table(spark, folder, "query_sentences"),
        inputs.responses(spark, folder),
        inputs.image_encoder(spark, folder),
        inputs.text_encoder(spark, folder),
        scratch_path(spark, "stages"),
    )


def metric_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the cosine and L2 rankings for each sentence."""
    return quality.compute_metric_agreement(
        inputs.sentences(spark, folder), inputs.corpus(spark, folder)
    )


def subject_search_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Search for each common subject by name and compute the fraction of hits that list it."""
    return quality.compute_subject_precision(
        inputs.corpus(spark, folder),
        inputs.dump(spark, folder),
        inputs.text_encoder(spark, folder),
    )
