"""Streaming jobs. None uses a watermark, so late rows are always processed.

As a result, jobs that deduplicate redelivered rows keep every id they have seen in state.
"""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    length,
    lit,
    min_by,
    to_date,
)

from dustjacket.functions.columns import fingerprint
from dustjacket.functions.text import contains_term
from dustjacket.operators.collection import LOADED, MAX_TITLE_LENGTH, VectorCollection
from dustjacket.operators.editions import (
    RECENT_FICTION,
    Criteria,
    filter_by_language,
    select_editions,
    with_fields,
)
from dustjacket.operators.image_encoder import ImageEncoder, embed_pictures
from dustjacket.operators.joins import bloom_semi_join, lookup_join
from dustjacket.operators.neighbours import collect_in_rank_order, format_titles
from dustjacket.operators.pictures import is_usable
from dustjacket.operators.ranking import first_per_key, top_k
from dustjacket.operators.text_encoder import TextEncoder
from dustjacket.operators.versions import is_edition, version_rejection_reason
from dustjacket.plans.search import (
    is_text_request,
    closest_covers,
    search_covers,
    build_sentence_queries,
)
from dustjacket.sources.cover_service import (
    MIN_SERVER_ERROR_STATUS,
    RESPONSE_ORDER,
    HTTP_TOO_MANY_REQUESTS,
)
from dustjacket.sources.stored import StoredTable
from dustjacket.streaming.sinks import (
    CollectionSink,
    Sink,
    StreamJob,
    SummarySink,
    UpsertSink,
)

_NOT_FOUND = 404


def year_counts(dump: DataFrame, path: str) -> StreamJob:
    """Maintain per-year counts of English ``editions`` and of the ``fiction`` subset."""
    is_fiction = contains_term("subjects", "fiction")
    counts = (
        filter_by_language(dump, "publish_date", "subjects")
        .groupBy("year")
        .agg(count("*").alias("editions"), count_if(is_fiction).alias("fiction"))
    )
    sink = UpsertSink(dump.sparkSession, path, ["year"], ["editions"])
    return StreamJob(sink, counts, "update")


def embedding_queue(
    changes: DataFrame, path: str, criteria: Criteria = RECENT_FICTION
) -> StreamJob:
    """Append changes that match ``criteria`` to a queue, deduplicated by ``change_id``."""
    eligible = select_editions(
        changes.filter(is_edition()), "title", criteria=criteria
    ).select("change_id", "record_key", "revision", "title", "number_of_pages", "year")
    sink = Sink(changes.sparkSession, path)
    return StreamJob(sink, eligible.dropDuplicates(["change_id"]))


def edition_states(changes: DataFrame, path: str) -> StreamJob:
    """Upsert the latest state of each changed record.

    Deleted and redirected records remain as tombstones (``live`` is false), so a late-arriving
    change cannot restore them.
    """
    states = (
        with_fields(changes, "title")
        .filter(version_rejection_reason().isNull())
        .select(
            "record_key", "change_id", "revision", is_edition().alias("live"), "title"
        )
    )
    sink = UpsertSink(
        changes.sparkSession, path, ["record_key"], ["revision", "change_id"]
    )
    return StreamJob(sink, states)


def cover_vectors(responses: DataFrame, path: str, encoder: ImageEncoder) -> StreamJob:
    """Upsert the embedding of each URL's latest usable image. Failed fetches never overwrite it."""

    def embed_batch(batch: DataFrame) -> DataFrame:
        usable = embed_pictures(batch, encoder).filter(is_usable())
        return usable.select("image_url", *RESPONSE_ORDER, "image_embedding")

    sink = UpsertSink(
        responses.sparkSession, path, ["image_url"], RESPONSE_ORDER, make=embed_batch
    )
    return StreamJob(sink, responses.select("image_url", *RESPONSE_ORDER, "body"))


def fetch_health(responses: DataFrame, path: str) -> StreamJob:
    """Maintain hourly response, failure and byte counts, deduplicated by ``response_id``."""
    status = col("http_status")
    hourly_metrics = (
        responses.select(
            "response_id",
            "http_status",
            to_date("fetched_at").alias("fetch_day"),
            hour("fetched_at").alias("fetch_hour"),
            coalesce(length("body"), lit(0)).alias("n_bytes"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("fetch_day", "fetch_hour")
        .agg(
            count("*").alias("responses"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            count_if(status == _NOT_FOUND).alias("not_found"),
            count_if(status >= MIN_SERVER_ERROR_STATUS).alias("server_errors"),
            F.sum("n_bytes").alias("body_bytes"),
        )
    )
    sink = UpsertSink(
        responses.sparkSession, path, ["fetch_day", "fetch_hour"], ["responses"]
    )
    return StreamJob(sink, hourly_metrics, "update")


def growing_collection(
    covers: DataFrame, path: str, collection: VectorCollection
) -> StreamJob:
    """Insert valid covers into a collection, adding index cells as the collection grows."""
    valid_covers = covers.filter(collection.verdict() == LOADED)
    return StreamJob(CollectionSink(collection, path), valid_covers)


def saved_searches(
    covers: DataFrame, path: str, queries: DataFrame, hits: int = 15
) -> StreamJob:
    """Incrementally maintain the top ``hits`` covers for each ``query_id``.

    Only new covers are scored. An evicted cover can never re-enter the top k, so the current
    results are the only state required.
    """

    def select_top_hits(candidates: DataFrame) -> DataFrame:
        deduplicated = first_per_key(
            candidates, ["query_id", "title", "cos_sim"], ["cover_id"]
        )
        return top_k(deduplicated, ["query_id"], [desc("cos_sim"), "cover_id"], hits)

    def search_batch(batch: DataFrame) -> DataFrame:
        return search_covers(queries, batch, hits, skip=0, columns=("title",))

    sink = SummarySink(covers.sparkSession, path, select_top_hits)
    return StreamJob(sink, covers, per_batch=search_batch)


def text_answers(
    requests: DataFrame,
    path: str,
    corpus: DataFrame,
    encoder: TextEncoder,
    hits: int = 3,
) -> StreamJob:
    """Append one row per text request with the nearest covers' ``titles`` and the top cover's id.

    Results are cached by query text, so the corpus is searched only for batches with a cache miss.
    The cache is invalidated when the job starts on a corpus with different input files.
    """
    valid_covers = corpus.filter(length("title") <= MAX_TITLE_LENGTH)
    cache_version = sha256(
        repr((hits, sorted(corpus.inputFiles()))).encode()
    ).hexdigest()[:16]
    cache_table = StoredTable(requests.sparkSession, f"{path}/answers/{cache_version}")

    def search_corpus(queries: DataFrame) -> DataFrame:
        matches = closest_covers(
            build_sentence_queries(queries, encoder, "query_text"), valid_covers, hits
        )
        results = matches.groupBy("question").agg(
            min_by("cover_id", "rank").alias("best_cover_id"),
            collect_in_rank_order("title").alias("titles"),
        )
        return queries.join(results, "question", "left").select(
            "question", "best_cover_id", format_titles(col("titles")).alias("titles")
        )

    def process_batch(batch: DataFrame) -> DataFrame:
        queries = batch.select("question", "query_text").distinct()
        if cache_table.exists():
            queries = queries.join(cache_table.read(), "question", "left_anti")
        if not cache_table.exists() or not queries.isEmpty():
            cache_table.append_compacting(search_corpus(queries))
        results = bloom_semi_join(cache_table.read(), batch, "question")
        return lookup_join(batch, results, "question").drop("question", "query_text")

    text_requests = requests.filter(is_text_request()).select(
        "request_id", "query_text", fingerprint("query_text").alias("question")
    )
    sink = Sink(requests.sparkSession, path)
    return StreamJob(
        sink, text_requests.dropDuplicates(["request_id"]), per_batch=process_batch
    )
