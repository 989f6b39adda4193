"""Individual steps of the cover and search jobs, each run as a query over full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_distinct, length

from dustjacket.functions.vectors import cosine, is_valid_vector, norm, squared_distance
from dustjacket.kernels.metrics import SQUARED_DISTANCE
from dustjacket.operators.ivf import Cells
from dustjacket.operators.joins import lookup_join
from dustjacket.operators.neighbours import (
    as_corpus,
    collect_in_rank_order,
    format_titles,
    range_search,
)
from dustjacket.operators.pictures import decode_pictures, inspect_pictures, is_usable
from dustjacket.operators.ranking import first_per_key, last_per_key
from dustjacket.plans import indexing, search
from dustjacket.plans.corpus import PAIR_KEYS
from dustjacket.plans.covers import export_covers
from dustjacket.queries import inputs
from dustjacket.sources.csv_files import VECTORS_PER_FILE, write_csv
from dustjacket.sources.scratch import checkpoint, scratch_path
from dustjacket.sources.tables import read_table
from dustjacket.sources.vector_files import read_corpus

CURRENT_VECTOR_SIZE_PER_ISBN = """
    SELECT isbn_single, image_url, size(get_image_embedding(image_url)) AS n_values
    FROM (SELECT DISTINCT isbn_single, get_image_url(isbn_single) AS image_url FROM {corpus})
"""


def corpus_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download result for each corpus row with a URL, fetching each URL once."""
    covers = inputs.corpus(spark, data_dir).select("cover_id", "image_url").dropna()
    fetched = inputs.responses(spark, data_dir).fetch(
        covers, lambda df: df.withColumn("n_bytes", length("body"))
    )
    responses = fetched.select("image_url", "http_status", "n_bytes", "error")
    return lookup_join(covers, responses, "image_url")


def current_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RGB pixels for each URL whose latest response body can be decoded."""
    decoded = inputs.responses(spark, data_dir).latest(decode_pictures)
    return decoded.select("image_url", "width", "height", "rgb").dropna(subset="rgb")


def usable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose latest response is a valid image other than the 1x1 placeholder."""
    images = inputs.responses(spark, data_dir).latest(inspect_pictures)
    return images.filter(is_usable()).select("image_url", "width", "height")


def corpus_isbns_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image URL and current embedding size for each corpus ISBN, using Spark SQL."""
    corpus = inputs.corpus(spark, data_dir)
    inputs.register_functions_for(spark, data_dir, corpus)
    return spark.sql(CURRENT_VECTOR_SIZE_PER_ISBN, corpus=corpus)


def embedded_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding size for each cover whose embedding is neither null nor empty."""
    covers = inputs.corpus(spark, data_dir).withColumn(
        "n_values", array_size("image_embedding")
    )
    return covers.filter(col("n_values") > 0).select("cover_id", "n_values")


def vector_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the norm of each valid vector after serializing it to text and parsing it back."""
    covers = inputs.corpus(spark, data_dir, spread=True).filter(
        is_valid_vector("image_embedding")
    )
    reloaded = export_covers(
        covers.select("cover_id", "image_embedding"), scratch_path(spark, "text")
    )
    return reloaded.select("cover_id", norm("image_embedding").alias("norm"))


def export_as_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export as a corpus. ``norm`` is null where the text is not a valid vector."""
    path = scratch_path(spark, "export")
    write_csv(inputs.export(spark, data_dir), path, rows_per_file=VECTORS_PER_FILE)
    corpus = read_corpus(spark, path, "csv")
    return corpus.select(
        "cover_id", "title", "image_url", norm("image_embedding").alias("norm")
    )


def populated_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and size of a new collection loaded with corpus rows within its limits."""
    collection = inputs.new_collection(spark)
    collection.create()
    indexing.insert_within_limits(collection, inputs.corpus(spark, data_dir))
    return indexing.describe_collection(collection)


def ids_after_two_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct IDs per title after inserting the corpus, then the export, in a collection."""
    collection = inputs.new_collection(spark)
    collection.create()
    indexing.insert_within_limits(collection, inputs.corpus(spark, data_dir))
    indexing.insert_within_limits(
        collection, inputs.load_exported_vectors(spark, data_dir)
    )
    return collection.rows().groupBy("title").agg(count_distinct("id").alias("ids"))


def export_titles_near_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the exported vectors and return the top three titles for each query sentence."""
    export = inputs.load_exported_vectors(spark, data_dir)
    collection = inputs.new_collection(spark)
    collection.create(extra_fields=[export.schema["export_id"]])
    indexing.insert_within_limits(collection, export)
    sentences = read_table(spark, data_dir, "query_sentences")
    encoder = inputs.text_encoder(spark, data_dir)
    return indexing.search_titles(collection, sentences, encoder, id_column="export_id")


def export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each exported vector to an IVF cell, using centroids trained on the corpus."""
    cells = Cells.learn(
        checkpoint(indexing.select_indexable_rows(inputs.corpus(spark, data_dir)))
    )
    assignments = cells.assign(
        as_corpus(inputs.load_exported_vectors(spark, data_dir), "export_id")
    )
    return assignments.select("export_id", "cell", "sq_distance")


def export_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity between stored and exported vectors per edition and ISBN."""
    return _join_stored_and_exported_vectors(spark, data_dir).select(
        *PAIR_KEYS, cosine("old", "new").alias("cos_sim")
    )


def export_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squared distance between stored and exported vectors per edition and ISBN."""
    pairs = _join_stored_and_exported_vectors(spark, data_dir)
    return pairs.select(*PAIR_KEYS, squared_distance("old", "new").alias("sq_distance"))


def covers_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (query vector, cover) pairs with a squared distance of at most 50."""
    covers = as_corpus(inputs.corpus(spark, data_dir), "cover_id")
    pairs = range_search(inputs.probes(spark, data_dir), covers, 50, SQUARED_DISTANCE)
    return pairs.withColumnRenamed("score", "sq_distance")


def deduplicated_similar_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return covers that meet the similarity threshold, deduplicated by query, title and score."""
    pairs = search.search_covers_by_threshold(
        inputs.probes(spark, data_dir), inputs.corpus(spark, data_dir)
    )
    return first_per_key(pairs, ["probe_id", "title", "cos_sim"], ["cover_id"])


def get_top_covers_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three covers by cosine similarity for each query vector."""
    query_vectors = inputs.probes(spark, data_dir)
    corpus = inputs.corpus(spark, data_dir)
    return search.search_covers(
        query_vectors, corpus, 3, skip=0, merge_copies=False, columns=()
    )


def get_runners_up_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most similar covers for each query vector, skipping the top match."""
    query_vectors = inputs.probes(spark, data_dir)
    corpus = inputs.corpus(spark, data_dir)
    return search.search_covers(
        query_vectors, corpus, 4, skip=1, merge_copies=False, columns=()
    )


def get_nearest_titles_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the titles of the three nearest titled covers for each query vector."""
    titled_covers = inputs.corpus(spark, data_dir).dropna(subset="title")
    hits = search.closest_covers(inputs.probes(spark, data_dir), titled_covers)
    return hits.groupBy("probe_id").agg(
        format_titles(collect_in_rank_order("title")).alias("titles")
    )


def _join_stored_and_exported_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the latest valid corpus and export vectors on edition and ISBN."""

    def get_latest_vectors(
        df: DataFrame, id_column: str, output_column: str
    ) -> DataFrame:
        latest = last_per_key(
            as_corpus(df, *PAIR_KEYS, id_column), PAIR_KEYS, [id_column]
        )
        return latest.select(*PAIR_KEYS, col("vector").alias(output_column))

    stored = get_latest_vectors(inputs.corpus(spark, data_dir), "cover_id", "old")
    exported = get_latest_vectors(
        inputs.load_exported_vectors(spark, data_dir), "export_id", "new"
    )
    return stored.join(exported.hint("merge"), list(PAIR_KEYS))
