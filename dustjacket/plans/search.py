"""Exact similarity search over covers by text, image or vector.

Corpus rows without a valid vector are excluded, and queries without one return no results. Ties
are broken by ``cover_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    when,
)

from dustjacket.functions.columns import fingerprint
from dustjacket.functions.json_text import plain_description
from dustjacket.functions.vectors import DIMENSION, cosine
from dustjacket.kernels.metrics import SQUARED_DISTANCE, MeanOfTwoCosines
from dustjacket.operators.image_encoder import ImageEncoder, embed_pictures
from dustjacket.operators.joins import lookup_join, filter_by_ids
from dustjacket.operators.neighbours import (
    as_queries,
    nearest,
    get_query_keys,
    searchable,
    range_search,
)
from dustjacket.operators.text_encoder import TextEncoder
from dustjacket.sources.scratch import materialize, materialize_with_metrics

# Deduplication key: a book listed under several ISBNs yields rows with the same title and score.
COPIES = ("title", "score")
DEFAULT_HITS = 4

_WIDEST_BAND = 4096


def build_sentence_queries(
    sentences: DataFrame, encoder: TextEncoder, text: str = "sentence"
) -> DataFrame:
    """Embed ``text`` into queries keyed by the other columns, dropping rows with no embedding."""
    keys = [name for name in sentences.columns if name != text]
    return as_queries(encoder.embed(sentences, text, "query_vector"), *keys)


def build_image_queries(pictures: DataFrame, encoder: ImageEncoder) -> DataFrame:
    """Embed ``body`` into queries keyed by the other columns, dropping unusable images."""
    keys = [name for name in pictures.columns if name != "body"]
    return as_queries(embed_pictures(pictures, encoder, "query_vector"), *keys)


def build_vector_queries(probes: DataFrame) -> DataFrame:
    """Build queries from precomputed embeddings, keyed by ``probe_id``."""
    return as_queries(probes, "probe_id", vector="query_embedding")


def search_covers(
    queries: DataFrame,
    corpus: DataFrame,
    hits: int | str = DEFAULT_HITS,
    skip: int = 1,
    merge_copies: bool = True,
    columns: tuple[str, ...] = ("title", "description", "image_url"),
) -> DataFrame:
    """Return the top covers for each query by ``cos_sim``, omitting the first ``skip`` results.

    Deduplication happens before the offset is applied, so duplicates do not occupy ranks.
    """
    candidates = searchable(corpus, "cover_id", *columns)
    results = nearest(
        queries, candidates, hits, skip=skip, distinct=COPIES if merge_copies else ()
    )
    return results.withColumnRenamed("score", "cos_sim")


def closest_covers(queries: DataFrame, corpus: DataFrame, hits: int = 3) -> DataFrame:
    """Return each query's exact nearest neighbours by ``sq_distance``, including duplicates."""
    results = nearest(
        queries, searchable(corpus, "cover_id", "title"), hits, SQUARED_DISTANCE
    )
    return results.withColumnRenamed("score", "sq_distance")


def search_covers_by_threshold(
    queries: DataFrame, corpus: DataFrame, min_cosine: float = 0.65
) -> DataFrame:
    """Return all query-cover pairs whose ``cos_sim`` is at least ``min_cosine``."""
    pairs = range_search(queries, searchable(corpus, "cover_id", "title"), min_cosine)
    return pairs.withColumnRenamed("score", "cos_sim")


def search_editions(
    queries: DataFrame, corpus: DataFrame, editions: DataFrame, hits: int = 15
) -> DataFrame:
    """Search within the given editions, keeping only the best-scoring cover per edition."""
    keys = editions.select("edition_key").dropna().distinct()
    cover_ids = lookup_join(
        corpus.select("edition_key", "cover_id"), keys, "edition_key", "left_semi"
    )
    covers = filter_by_ids(corpus, cover_ids, "cover_id")
    candidates = searchable(covers, "edition_key", "cover_id", "title")
    results = nearest(queries, candidates, hits, distinct=["edition_key"])
    return results.withColumnRenamed("score", "cos_sim")


def search_covers_and_descriptions(
    queries: DataFrame, corpus: DataFrame, encoder: TextEncoder, hits: int = 15
) -> DataFrame:
    """Rank books by ``score``, the mean of ``cover_sim`` and ``description_sim``.

    Books without a description embedding are ranked by cover similarity only.
    """
    keys = get_query_keys(queries)
    covers = searchable(corpus, "cover_id", "title", "description")
    books = encoder.embed(
        covers, plain_description("description"), "text_vector"
    ).select(
        "cover_id",
        "title",
        col("text_vector").isNotNull().alias("described"),
        concat("vector", coalesce("text_vector", "vector")).alias("vector"),
    )
    results = nearest(
        queries, books, hits, MeanOfTwoCosines(), distinct=COPIES, keep_vector=True
    )

    def score_slice(start: int) -> Column:
        return cosine("query_vector", F.slice("vector", start, DIMENSION))

    return results.join(queries.hint("merge"), keys).select(
        *keys,
        "rank",
        "cover_id",
        "title",
        score_slice(1).alias("cover_sim"),
        when(col("described"), score_slice(DIMENSION + 1)).alias("description_sim"),
        "score",
    )


def is_text_request() -> Column:
    """Return whether a request's criterion is text or null; anything else is an image search."""
    return coalesce(col("search_criterion").rlike(r"(?i)\Atext\z"), lit(True))


def answer_requests(
    requests: DataFrame,
    pictures: DataFrame,
    corpus: DataFrame,
    text_encoder: TextEncoder,
    image_encoder: ImageEncoder,
) -> DataFrame:
    """Return the ``top_k`` results for each distinct logged request.

    Requests with the same query are encoded and searched once, using their largest ``top_k``.
    Results are joined back by rank bucket, so each request matches at most ``2 * top_k`` rows.
    """
    valid_requests = requests.select(
        "request_id",
        "query_text",
        is_text_request().alias("by_text"),
        fingerprint(is_text_request(), "query_text").alias("question"),
        coalesce("top_k", lit(DEFAULT_HITS)).alias("top_k"),
    ).filter(col("top_k") > 0)
    max_top_k = F.max("top_k").alias("depth")
    distinct_queries = valid_requests.groupBy("question", "by_text", "query_text").agg(
        max_top_k
    )
    text_queries = distinct_queries.filter("by_text").select(
        "question", "depth", "query_text"
    )
    pictures = pictures.withColumnRenamed("query_url", "query_text")
    image_queries = distinct_queries.filter("NOT by_text").join(pictures, "query_text")
    queries = build_sentence_queries(
        text_queries, text_encoder, "query_text"
    ).unionByName(
        build_image_queries(
            image_queries.select("question", "depth", "body"), image_encoder
        )
    )
    results = search_covers(
        queries, corpus, hits="depth", columns=("title", "image_url")
    )
    results, metrics = materialize_with_metrics(
        results.withColumn("band", _rank_band(col("rank"))),
        "hits",
        deepest=F.max("rank"),
    )
    last_bucket = _rank_band(least("top_k", lit(metrics["deepest"] or 1)))
    distinct_requests = materialize(
        valid_requests.select("request_id", "question", "top_k").distinct(), "requests"
    )
    request_buckets = distinct_requests.withColumn(
        "band", explode(sequence(lit(1), last_bucket))
    )
    return (
        lookup_join(request_buckets, results, ["question", "band"], "inner")
        .filter(col("rank") <= col("top_k"))
        .select("request_id", "rank", "cover_id", "title", "image_url", "cos_sim")
    )


def build_batch_queries(
    requests: DataFrame,
    pictures: DataFrame,
    text_encoder: TextEncoder,
    image_encoder: ImageEncoder,
) -> DataFrame:
    """Build a query per distinct logged text and per image, keyed by ``kind`` and ``query_text``."""
    texts = requests.filter(is_text_request()).select(
        lit("text").alias("kind"), "query_text"
    )
    texts = texts.distinct().withColumn("sentence", col("query_text"))
    images = pictures.selectExpr("'image' AS kind", "query_url AS query_text", "body")
    return build_sentence_queries(texts, text_encoder).unionByName(
        build_image_queries(images, image_encoder)
    )


def _rank_band(rank: Column) -> Column:
    """Return a rank's bucket. Bucket widths double up to ``_WIDEST_BAND``, then stay constant."""
    bit_length = length(F.bin(least(rank, lit(_WIDEST_BAND - 1))))
    return bit_length + floor(rank / _WIDEST_BAND).cast("int")
