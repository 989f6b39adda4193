"""Shared query inputs, read from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.functions.isbn import cover_url
from dustjacket.operators.collection import VectorCollection
from dustjacket.operators.editions import ISBN_FIELDS, select_editions
from dustjacket.operators.image_encoder import GridImageEncoder
from dustjacket.operators.ivf import IvfIndex
from dustjacket.operators.text_encoder import MeanTokenEncoder
from dustjacket.plans.indexing import select_indexable_rows
from dustjacket.plans.search import build_sentence_queries, build_vector_queries
from dustjacket.plans.sql_functions import register_cover_functions
from dustjacket.sources.cover_service import ResponseLog
from dustjacket.sources.csv_files import VECTORS_PER_FILE, read_csv, write_csv
from dustjacket.sources.dump_files import read_dump, write_dump
from dustjacket.sources.scratch import scratch_path
from dustjacket.sources.tables import read_table
from dustjacket.sources.vector_files import with_parsed_vectors


def dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edition_dump")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edition_changes")


def corpus(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    return read_table(spark, folder, "cover_vectors", spread)


def responses(spark: SparkSession, folder: str) -> ResponseLog:
    return ResponseLog(read_table(spark, folder, "cover_responses"))


def export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embedding_export", spread=True)


def load_exported_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return with_parsed_vectors(export(spark, folder))


def round_trip_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dump in its published TSV format and read it back."""
    path = scratch_path(spark, "dump")
    write_dump(dump(spark, folder), path)
    return read_dump(spark, path)


def round_trip_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the embedding export in its CSV delivery format and read it back."""
    export_df = export(spark, folder)
    path = scratch_path(spark, "export")
    write_csv(export_df, path, rows_per_file=VECTORS_PER_FILE)
    return read_csv(spark, path, export_df.schema)


def selected(spark: SparkSession, folder: str) -> DataFrame:
    """Select recent English fiction from the dump, with key, year and ISBN fields."""
    return select_editions(dump(spark, folder), "edition_key", *ISBN_FIELDS)


def image_encoder(spark: SparkSession, folder: str) -> GridImageEncoder:
    return GridImageEncoder.from_table(read_table(spark, folder, "image_weights"))


def text_encoder(spark: SparkSession, folder: str) -> MeanTokenEncoder:
    return MeanTokenEncoder(read_table(spark, folder, "text_weights"))


def register_functions_for(
    spark: SparkSession, folder: str, listings: DataFrame
) -> None:
    """Register the cover SQL functions using the logged responses for ``listings.isbn_single``."""
    urls = listings.select(cover_url("isbn_single").alias("image_url"))
    response_log = responses(spark, folder).narrowed_to(urls)
    register_cover_functions(spark, response_log, image_encoder(spark, folder))


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the saved sentences as search queries."""
    query_sentences = read_table(spark, folder, "query_sentences")
    return build_sentence_queries(query_sentences, text_encoder(spark, folder))


def probes(spark: SparkSession, folder: str) -> DataFrame:
    """Build search queries from vectors precomputed by callers."""
    return build_vector_queries(read_table(spark, folder, "query_vectors"))


def new_collection(spark: SparkSession) -> VectorCollection:
    """Return a handle to a collection in scratch space without creating it."""
    return VectorCollection(spark, scratch_path(spark, "collections"), "covers")


def build_cover_index(spark: SparkSession, folder: str) -> IvfIndex:
    """Build a new IVF index of the corpus in scratch space."""
    indexable_rows = select_indexable_rows(corpus(spark, folder))
    return IvfIndex(spark, scratch_path(spark, "index")).build(indexable_rows)
