"""Reports on cover embedding coverage, the embedding backlog and stock images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode_outer,
    sha2,
    when,
)

from dustjacket.functions.columns import fingerprint
from dustjacket.functions.isbn import COVER_URL, cover_url
from dustjacket.functions.vectors import is_valid_vector
from dustjacket.operators.editions import (
    ISBN_FIELDS,
    edition_isbns,
    explode_isbns,
    has_both_isbn_lists,
    with_fields,
)
from dustjacket.operators.joins import bloom_semi_join, lookup_join
from dustjacket.operators.pictures import inspect_pictures, is_usable
from dustjacket.operators.ranking import last_per_key
from dustjacket.sources.cover_service import (
    MIN_SERVER_ERROR_STATUS,
    RESPONSE_ORDER,
    HTTP_TOO_MANY_REQUESTS,
    CoverSource,
    ResponseLog,
)
from dustjacket.sources.scratch import materialize


def coverage_by_year(
    editions: DataFrame, source: CoverSource, template: str = COVER_URL
) -> DataFrame:
    """Count the ``selected`` editions per year, by the first reason they cannot be embedded.

    The reasons are ``no_isbn``, ``no_cover`` and ``one_list`` (only one of the two ISBN lists).
    All other editions count as ``embedded``.
    """
    # Pre-aggregate so that editions with the same relevant attributes are classified only once.
    edition_groups = editions.groupBy(
        "year",
        has_both_isbn_lists().alias("both_lists"),
        edition_isbns().alias("isbns"),
    ).count()
    cover_urls = materialize(
        edition_groups.withColumn("isbn", explode_outer("isbns")).select(
            "year",
            "both_lists",
            "count",
            fingerprint("isbns").alias("kind"),
            cover_url("isbn", template).alias("image_url"),
        ),
        "listings",
    )
    images = source.fetch(cover_urls, inspect_pictures)
    category = (
        when(count("image_url") == 0, "no_isbn")
        .when(~bool_or(is_usable()), "no_cover")
        .when(~col("both_lists"), "one_list")
        .otherwise("embedded")
    )
    classified = (
        lookup_join(cover_urls, images.select("image_url", "outcome"), "image_url")
        .groupBy("year", "both_lists", "kind", "count")
        .agg(category.alias("fate"))
    )
    category_counts = (
        F.sum(when(col("fate") == name, col("count")).otherwise(0)).alias(name)
        for name in ("no_isbn", "no_cover", "one_list", "embedded")
    )
    return classified.groupBy("year").agg(
        F.sum("count").alias("selected"), *category_counts
    )


def find_embedding_backlog(
    editions: DataFrame,
    corpus: DataFrame,
    responses: ResponseLog,
    template: str = COVER_URL,
) -> DataFrame:
    """Return the (edition, ISBN) pairs that have no valid vector in the corpus, with their state.

    The ``state`` is ``unfetched``, ``ready`` (to embed), ``retry`` (transient failure) or
    ``no_cover``.
    """
    join_keys = ["edition_key", "isbn_single"]
    embedded = (
        corpus.filter(is_valid_vector("image_embedding")).select(*join_keys).distinct()
    )
    isbn_rows = explode_isbns(editions, template=template)
    catalog_pairs = isbn_rows.select(*join_keys, "image_url").dropna().distinct()
    backlog = materialize(
        catalog_pairs.join(embedded, join_keys, "left_anti"), "waiting"
    )
    status = col("http_status")
    state = (
        when(col("response_id").isNull(), "unfetched")
        .when(is_usable(), "ready")
        .when(
            status.isNull()
            | (status == HTTP_TOO_MANY_REQUESTS)
            | (status >= MIN_SERVER_ERROR_STATUS),
            "retry",
        )
        .otherwise("no_cover")
    )
    images = responses.fetch(backlog, inspect_pictures)
    states = images.select("image_url", state.alias("state"))
    return lookup_join(backlog, states, "image_url").select(
        *join_keys, "image_url", "state"
    )


def find_stock_images(
    dump: DataFrame,
    responses: DataFrame,
    min_titles: int = 3,
    template: str = COVER_URL,
) -> DataFrame:
    """Find usable, byte-identical images served for at least ``min_titles`` distinct titles.

    Images are grouped by SHA-256 digest, and only one copy of each qualifying image is decoded.
    """
    hashed = responses.withColumn("body_sha256", sha2("body", 256))
    latest_responses = last_per_key(
        hashed.select("image_url", *RESPONSE_ORDER, "body_sha256"),
        ["image_url"],
        RESPONSE_ORDER,
    ).dropna(subset="body_sha256")
    isbn_rows = explode_isbns(
        with_fields(dump, "title", *ISBN_FIELDS), template=template
    )
    url_titles = materialize(isbn_rows.select("image_url", "title"), "links")
    shared_images = materialize(
        lookup_join(url_titles, latest_responses, "image_url", "inner")
        .groupBy("body_sha256")
        .agg(
            count_distinct("title").alias("titles"),
            count_distinct("image_url").alias("urls"),
            F.min("image_url").alias("first_url"),
        )
        .filter(col("titles") >= min_titles),
        "shared",
    )
    candidates = bloom_semi_join(
        hashed.select("body_sha256", "body"), shared_images, "body_sha256"
    )
    bodies = candidates.distinct().join(shared_images, "body_sha256", "left_semi")
    dimensions = (
        inspect_pictures(bodies)
        .filter(is_usable())
        .select("body_sha256", "width", "height")
    )
    return shared_images.join(dimensions, "body_sha256")
