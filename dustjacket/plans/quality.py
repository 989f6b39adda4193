"""Evaluate search and corpus quality, and tag covers with subjects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    try_divide,
    when,
)

from dustjacket.functions.batched import batched_cosine
from dustjacket.functions.json_text import plain_description
from dustjacket.kernels.metrics import CosineOrDistance
from dustjacket.operators.editions import distinct_subjects, with_fields
from dustjacket.operators.joins import bloom_semi_join
from dustjacket.operators.neighbours import (
    as_corpus,
    as_queries,
    rank_target_by_distance,
    collect_in_rank_order,
    nearest,
    get_query_keys,
    searchable,
)
from dustjacket.operators.pairing import BROADCAST_CORPUS
from dustjacket.operators.text_encoder import TextEncoder
from dustjacket.plans.search import build_sentence_queries
from dustjacket.sources.scratch import materialize, materialize_with_metrics

COMMON_SUBJECT_MIN_PERCENT = 1


def embed_descriptions(corpus: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and the ``text_embedding`` of each row's plain description."""
    return encoder.embed(corpus, plain_description("description"), "text_embedding")


def get_covers_with_text_embeddings(
    corpus: DataFrame, encoder: TextEncoder, *columns: str
) -> DataFrame:
    """Return the rows that have both a valid cover ``vector`` and a ``text_embedding``."""
    covers = as_corpus(corpus.dropna(subset="description"), *columns, "description")
    pairs = embed_descriptions(covers, encoder).filter(
        col("text_embedding").isNotNull()
    )
    return pairs.select(*columns, "vector", "text_embedding")


def score_description_similarity(
    corpus: DataFrame, encoder: TextEncoder, min_cosine: float = 0.5
) -> DataFrame:
    """Score cover-description similarity, flagging covers below ``min_cosine`` as ``suspect``."""
    columns = ("cover_id", "edition_key", "title")
    return (
        get_covers_with_text_embeddings(corpus, encoder, *columns)
        .select(*columns, batched_cosine("vector", "text_embedding").alias("cos_sim"))
        .withColumn("suspect", col("cos_sim") < min_cosine)
    )


def compute_metric_agreement(
    queries: DataFrame, corpus: DataFrame, k: int = 15
) -> DataFrame:
    """Compare each query's rankings by cosine similarity and by squared distance.

    ``shared`` counts the covers in the top ``k`` of both, and ``l2_rank_of_best_cosine`` is the
    rank of the top cosine hit in the full distance ranking. One pass over the corpus finds both
    top-k lists, and a second computes that rank.
    """
    keys = get_query_keys(queries)
    queries = materialize(queries, "queries")
    covers = searchable(corpus, "cover_id")
    queries_by_metric = queries.withColumn(
        "by_cosine", explode(lit([False, True]))
    ).withColumn(
        "query_vector", array_append("query_vector", col("by_cosine").cast("float"))
    )
    hits = nearest(queries_by_metric, covers, k, CosineOrDistance(), keep_vector=True)
    hits = materialize(hits, "hits")
    cosine_hits = hits.filter("by_cosine")
    l2_hits = hits.filter("NOT by_cosine")
    targets = cosine_hits.filter(col("rank") == 1).select(
        *keys, col("cover_id").alias("mark_id"), col("vector").alias("mark_vector")
    )

    def collect_ids(metric_hits: DataFrame, name: str) -> DataFrame:
        return metric_hits.groupBy(*keys).agg(
            collect_in_rank_order("cover_id").alias(name)
        )

    overlap = coalesce(array_size(array_intersect("cosine_ids", "l2_ids")), lit(0))
    return (
        queries.join(collect_ids(cosine_hits, "cosine_ids"), keys, "left")
        .join(collect_ids(l2_hits, "l2_ids"), keys, "left")
        .join(
            rank_target_by_distance(queries.join(targets, keys), covers, "cover_id"),
            keys,
            "left",
        )
        .select(
            *keys,
            get("cosine_ids", 0).alias("best_cosine_id"),
            get("l2_ids", 0).alias("best_l2_id"),
            overlap.alias("shared"),
            col("rank").alias("l2_rank_of_best_cosine"),
        )
    )


def tag_covers(
    corpus: DataFrame, dump: DataFrame, encoder: TextEncoder, num_tags: int = 3
) -> DataFrame:
    """Tag each cover with the common subjects whose name embeddings are closest by ``cos_sim``."""
    covers = as_queries(corpus, "cover_id", vector="image_embedding")
    subjects = _build_common_subject_queries(_get_subject_lists(dump), encoder)
    subjects = subjects.withColumnRenamed("query_vector", "vector")
    hits = nearest(
        covers, subjects, num_tags, ties=["subject"], pairing=BROADCAST_CORPUS
    )
    return hits.withColumnRenamed("score", "cos_sim")


def compute_subject_precision(
    corpus: DataFrame, dump: DataFrame, encoder: TextEncoder, k: int = 15
) -> DataFrame:
    """Compute precision@k per common subject. A hit is relevant if its edition lists the subject."""
    subject_lists = materialize(
        _get_subject_lists(dump, "edition_key"), "subject-lists"
    )
    subjects = _build_common_subject_queries(subject_lists, encoder)
    hits = nearest(subjects, searchable(corpus, "cover_id", "edition_key"), k)
    hits = materialize(hits, "hits")
    relevance_labels = (
        bloom_semi_join(subject_lists, hits, "edition_key")
        .select("edition_key", explode("listed").alias("subject"))
        .distinct()
        .withColumn("is_relevant", lit(True))
    )
    return (
        subjects.select("subject")
        .join(
            hits.join(relevance_labels, ["edition_key", "subject"], "left"),
            "subject",
            "left",
        )
        .groupBy("subject")
        .agg(
            count("rank").cast("int").alias("hits"),
            count("is_relevant").cast("int").alias("relevant"),
            try_divide(count("is_relevant"), count("rank")).alias("hit_precision"),
            F.min(when(col("is_relevant"), col("rank"))).alias("first_relevant_rank"),
        )
    )


def _get_subject_lists(dump: DataFrame, *fields: str) -> DataFrame:
    editions = with_fields(dump, "subjects", *fields)
    return editions.select(*fields, distinct_subjects().alias("listed"))


def _build_common_subject_queries(
    subject_lists: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Build queries for subjects in at least ``COMMON_SUBJECT_MIN_PERCENT`` percent of the lists."""
    # Append a null subject to every list to compute the total in the same pass.
    subject = explode(array_append("listed", None)).alias("subject")
    counts, metrics = materialize_with_metrics(
        subject_lists.select(subject).groupBy("subject").count(),
        "subjects",
        lists=F.max("count"),
    )
    total = metrics["lists"] or 0
    common = counts.dropna().filter(
        col("count") * 100 >= COMMON_SUBJECT_MIN_PERCENT * total
    )
    return build_sentence_queries(
        common.select("subject", col("subject").alias("sentence")), encoder
    )
