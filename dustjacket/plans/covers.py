"""Compute cover embeddings for selected editions, fetching and encoding each distinct URL once."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from dustjacket.functions.isbn import COVER_URL
from dustjacket.functions.vectors import format_vector
from dustjacket.operators.editions import explode_isbns
from dustjacket.operators.image_encoder import ImageEncoder, embed_pictures
from dustjacket.operators.joins import ROWS_PER_SLICE, lookup_join
from dustjacket.operators.pictures import is_usable
from dustjacket.operators.ranking import last_per_key, add_deterministic_id
from dustjacket.sources.cover_service import CoverSource, ResponseLog, Transform
from dustjacket.sources.csv_files import VECTORS_PER_FILE, read_csv, write_csv
from dustjacket.sources.scratch import materialize, materialize_with_metrics
from dustjacket.sources.stored import StoredTable, write_table

log = logging.getLogger(__name__)

DEFAULT_CHUNKS = 16
COVER_COLUMNS = (
    "title",
    "publish_date",
    "edition_key",
    "subjects",
    "description",
    "genres",
    "number_of_pages",
    "languages",
    "isbn_single",
    "image_url",
)


def fetch_covers(
    editions: DataFrame, source: CoverSource, output: str, template: str = COVER_URL
) -> DataFrame:
    """Download the editions' covers to a new table and return response metadata for each URL.

    Downstream stages read the table as a ``ResponseLog``.
    """
    listings = explode_isbns(editions, template=template)
    urls = materialize(
        listings.groupBy("image_url").agg(count("*").alias("listings")), "urls"
    )
    audit_columns = {
        "response_id": monotonically_increasing_id(),
        "fetched_at": localtimestamp(),
    }
    response_metadata = write_table(
        source.fetch(urls).withColumns(audit_columns), output
    ).select(
        "image_url",
        "http_status",
        length("body").cast("bigint").alias("n_bytes"),
        sha2("body", 256).alias("body_sha256"),
        "error",
    )
    return urls.join(response_metadata, "image_url")


def with_cover_vectors(
    df: DataFrame,
    source: CoverSource,
    encoder: ImageEncoder,
    output: str = "image_embedding",
) -> DataFrame:
    """Add the embedding for each row's ``image_url``, dropping rows without a usable image.

    The input DataFrame is evaluated more than once.
    """
    embedded = source.fetch(df, partial(embed_pictures, encoder=encoder, output=output))
    vectors = embedded.filter(is_usable()).select("image_url", output)
    return lookup_join(df, vectors, "image_url", "inner", holds_vectors=True)


def embed_covers(
    editions: DataFrame,
    source: CoverSource,
    encoder: ImageEncoder,
    require_both: bool = True,
    template: str = COVER_URL,
    numbered: bool = False,
) -> DataFrame:
    """Return one row per edition and ISBN that has a usable cover, with its ``image_embedding``.

    ``require_both`` excludes editions that are missing either ISBN list. ``numbered`` adds the
    same ``export_id`` as ``join_stored_embeddings``.
    """
    listings = _build_listings(editions, require_both, template, numbered)
    covers = with_cover_vectors(listings, source, encoder)
    return covers.select(*listings.columns, "image_embedding")


def join_stored_embeddings(
    editions: DataFrame,
    embeddings: DataFrame,
    require_both: bool = True,
    template: str = COVER_URL,
) -> DataFrame:
    """Build the ``embed_covers`` output from the embeddings stored by ``embed_in_chunks``.

    ``export_id`` is unique and independent of input order. Raises ``ValueError`` if any URL has
    not been processed yet, since its rows would otherwise be dropped silently.
    """
    listings = _build_listings(editions, require_both, template, numbered=True)
    # A single aggregation finds both the missing URLs and the skewed join keys that need salting.
    url_stats = (
        listings.select("image_url", lit(False).alias("stored"))
        .unionByName(embeddings.select("image_url", lit(True).alias("stored")))
        .groupBy("image_url")
        .agg(count_if(~col("stored")).alias("count"), bool_or("stored").alias("stored"))
    )
    is_missing = ~col("stored")
    is_skewed = col("count") > ROWS_PER_SLICE
    skewed_urls, metrics = materialize_with_metrics(
        url_stats.filter(is_missing | is_skewed),
        "hot-urls",
        missing=count_if(is_missing),
    )
    if missing_count := metrics["missing"]:
        raise ValueError(f"{missing_count} cover URLs are yet to be embedded")
    vectors = embeddings.select("image_url", "image_embedding").dropna()
    covers = lookup_join(
        listings,
        vectors,
        "image_url",
        "inner",
        holds_vectors=True,
        key_counts=skewed_urls,
    )
    return covers.select(*listings.columns, "image_embedding")


def export_covers(covers: DataFrame, output: str) -> DataFrame:
    """Write covers as CSV with the vector in ``image_embedding_str``, and read them back."""
    serialized = covers.withColumn(
        "image_embedding_str", format_vector("image_embedding")
    )
    serialized = serialized.drop("image_embedding")
    write_csv(serialized, output, rows_per_file=VECTORS_PER_FILE)
    vector = split("image_embedding_str", ",").cast("array<float>")
    exported = read_csv(covers.sparkSession, output, serialized.schema)
    return exported.withColumn("image_embedding", vector).select(*covers.columns)


def embed_latest_images(responses: ResponseLog, encoder: ImageEncoder) -> DataFrame:
    """Return the embedding for each URL whose latest response is a usable image."""
    embedded = responses.latest(partial(embed_pictures, encoder=encoder)).filter(
        is_usable()
    )
    return embedded.select("image_url", "response_id", "image_embedding")


def embed_in_chunks(
    editions: DataFrame,
    source: CoverSource,
    encoder: ImageEncoder,
    embeddings_table: StoredTable,
    num_chunks: int = DEFAULT_CHUNKS,
    stop_after: int | None = None,
    template: str = COVER_URL,
) -> DataFrame:
    """Embed cover URLs not yet in ``embeddings_table``, appending each chunk as it completes.

    Failures are stored with their ``outcome`` so they are not retried. ``stop_after`` limits the
    number of chunks processed, and an interrupted run loses at most the chunk in progress.
    Returns all rows stored so far, each with the ``run_number`` that wrote it.
    """
    urls = _find_pending_urls(
        explode_isbns(editions, template=template).select("image_url"), embeddings_table
    )
    url_hash = shiftrightunsigned(xxhash64("image_url"), 2)
    metric_exprs = {"low": F.min(url_hash), "high": F.max(url_hash)}
    if isinstance(source, ResponseLog):
        urls = source.locate(urls)
        metric_exprs["repeated"] = count_if(col("n_responses") > 1)
    pending, metrics = materialize_with_metrics(urls, "pending", **metric_exprs)
    if metrics["low"] is None and embeddings_table.exists():
        return embeddings_table.read()

    # Split the observed hash range so that neither the first nor the last chunk is empty.
    min_hash = metrics["low"] or 0
    max_hash = metrics["high"] or 0
    chunk_width = (max_hash - min_hash) // num_chunks + 1
    chunk_expr = call_function("div", url_hash - min_hash, lit(chunk_width))
    chunk_ids = range((max_hash - min_hash) // chunk_width + 1)[:stop_after]
    transform = partial(embed_pictures, encoder=encoder)
    has_duplicates = bool(metrics.get("repeated"))
    fetch_chunk = _make_chunk_fetcher(
        source, pending, chunk_expr, transform, len(chunk_ids), has_duplicates
    )
    outcome = when(is_usable(), "embedded").otherwise(col("outcome")).alias("outcome")
    run_number = _get_last_run_number(embeddings_table) + 1
    for chunk_id in chunk_ids:
        run_column = lit(run_number).alias("run_number")
        embeddings_table.append(
            fetch_chunk(chunk_id).select(
                "image_url", outcome, "image_embedding", run_column
            )
        )
        log.info("Run %d stored chunk %d of %d", run_number, chunk_id + 1, num_chunks)
    return embeddings_table.read()


def _find_pending_urls(urls: DataFrame, embeddings_table: StoredTable) -> DataFrame:
    """Deduplicate the URLs and exclude those already stored, in a single aggregation."""
    if not embeddings_table.exists():
        return urls.distinct()
    stored_urls = embeddings_table.read().select("image_url", "run_number")
    all_urls = urls.unionByName(stored_urls, allowMissingColumns=True)
    last_runs = last_per_key(all_urls, ["image_url"], ["run_number"])
    return last_runs.filter(isnull("run_number")).select("image_url")


def _get_last_run_number(embeddings_table: StoredTable) -> int:
    """Return the highest stored run number, or 0 if there is none.

    Chunks are appended sequentially, so one row of the latest non-empty chunk is enough.
    """
    for version in reversed(embeddings_table.versions()):
        if row := embeddings_table.read([version]).select("run_number").first():
            return row.run_number
    return 0


def _make_chunk_fetcher(
    source: CoverSource,
    urls: DataFrame,
    chunk_expr: Column,
    transform: Transform,
    num_chunks: int,
    has_duplicates: bool,
) -> Callable[[int], DataFrame]:
    """Return a function that fetches a chunk by ID.

    A ``ResponseLog`` is scanned only once: when fetching multiple chunks, the response bodies are
    staged first, partitioned by chunk.
    """
    if not isinstance(source, ResponseLog):
        return lambda chunk_id: source.fetch(
            urls.filter(chunk_expr == chunk_id), transform
        )
    responses = source.narrowed_to(urls).responses.withColumn("chunk", chunk_expr)
    staged = (
        materialize(responses, "bodies", partition_by="chunk")
        if num_chunks > 1
        else responses
    )

    def fetch_staged_chunk(chunk_id: int) -> DataFrame:
        bodies = staged.filter(col("chunk") == chunk_id)
        return ResponseLog(bodies, is_settled=True, may_repeat=has_duplicates).latest(
            transform
        )

    return fetch_staged_chunk


def _build_listings(
    editions: DataFrame, require_both: bool, template: str, numbered: bool
) -> DataFrame:
    listings = explode_isbns(editions, require_both, template).select(*COVER_COLUMNS)
    if not numbered:
        return materialize(listings, "listings")
    return add_deterministic_id(listings, "export_id").select(
        "export_id", *COVER_COLUMNS
    )
