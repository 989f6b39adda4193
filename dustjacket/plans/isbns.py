"""Assess the quality of the catalog's ISBNs as lookup keys for covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    inline,
    posexplode,
    struct,
)

from dustjacket.functions.columns import evaluate_once
from dustjacket.functions.isbn import COVER_URL, check_isbn, combine_isbns, cover_url
from dustjacket.functions.json_text import json_list
from dustjacket.operators.editions import ISBN_FIELDS, edition_isbns, with_fields
from dustjacket.operators.graph import connected_components
from dustjacket.operators.joins import lookup_join
from dustjacket.sources.scratch import materialize


def list_isbns(dump: DataFrame, template: str = COVER_URL) -> DataFrame:
    """Return one row per listed ISBN, unvalidated, with its position and cover URL."""
    isbn_lists = struct(*(json_list(name).alias(name) for name in ISBN_FIELDS))
    return (
        with_fields(dump, "edition_key", *ISBN_FIELDS)
        .select("edition_key", inline(array(isbn_lists)))
        .select(
            "*", posexplode(combine_isbns(*ISBN_FIELDS)).alias("index", "isbn_single")
        )
        .select(
            "edition_key",
            (col("index") + 1).alias("position"),
            "isbn_single",
            cover_url("isbn_single", template).alias("image_url"),
            (col("isbn_13").isNotNull() & col("isbn_10").isNotNull()).alias(
                "both_lists"
            ),
        )
    )


def audit_isbns(dump: DataFrame) -> DataFrame:
    """Return each raw ISBN's validity, canonical form, and listing and edition counts."""
    return (
        with_fields(dump, "edition_key", *ISBN_FIELDS)
        .select("edition_key", explode(edition_isbns()).alias("isbn_single"))
        .groupBy("isbn_single")
        .agg(
            count("*").alias("listings"),
            count_distinct("edition_key").alias("editions"),
        )
        .withColumn("check", evaluate_once(check_isbn("isbn_single")))
        .select("isbn_single", "check.*", "listings", "editions")
    )


def group_editions_by_isbn(dump: DataFrame) -> DataFrame:
    """Group editions by shared ISBNs, returning each one's ``group_key`` and ``group_size``.

    The group key is the group's minimum edition key. To avoid a pairwise join, each edition is
    linked to the hub (minimum edition key) of each of its ISBNs, so a placeholder ISBN adds only
    one edge per edition. Only editions with multiple hubs merge groups, so connected components
    runs on a small graph of hubs.
    """
    listings = materialize(
        with_fields(dump, "edition_key", *ISBN_FIELDS)
        .dropna(subset="edition_key")
        .select("edition_key", explode_outer(edition_isbns()).alias("isbn")),
        "listings",
    )
    hubs = listings.dropna().groupBy("isbn").agg(F.min("edition_key").alias("hub"))
    edges = materialize(
        lookup_join(listings, hubs, "isbn")
        .select("edition_key", coalesce("hub", "edition_key").alias("node"))
        .distinct(),
        "ties",
    )
    min_hubs = edges.groupBy("edition_key").agg(F.min("node").alias("parent"))
    components = connected_components(
        lookup_join(edges, min_hubs, "edition_key").drop("edition_key")
    )
    members = materialize(
        lookup_join(
            min_hubs.withColumnRenamed("parent", "node"), components, "node"
        ).select("edition_key", coalesce("parent", "node").alias("group_key")),
        "members",
    )
    sizes = members.groupBy("group_key").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes, "group_key").select(
        "edition_key", "group_key", "group_size"
    )
