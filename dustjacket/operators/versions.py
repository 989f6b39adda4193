"""Resolve the current version of each catalog record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from dustjacket.functions.text import revision_number
from dustjacket.operators.editions import parse_editions
from dustjacket.operators.joins import bloom_semi_join
from dustjacket.operators.ranking import last_per_key

EDITION_TYPE = "/type/edition"
REDIRECT_TYPE = "/type/redirect"

# The highest version is current. Dump rows have a null change_id, so a change takes precedence at
# the same revision. The last two columns are only deterministic tie-breakers between dump rows.
VERSION_ORDER = ("revision", "change_id", "json_column", "record_type")


def normalize_dump(dump: DataFrame) -> DataFrame:
    """Convert dump rows to the change log schema. ``revision_text`` holds the raw revision."""
    return dump.select(
        "record_key",
        revision_number("revision").alias("revision"),
        lit(None).cast("bigint").alias("change_id"),
        "json_column",
        "record_type",
        col("revision").alias("revision_text"),
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Convert change log rows to the schema returned by ``normalize_dump``."""
    revision_text = col("revision").cast("string").alias("revision_text")
    return changes.select("record_key", *VERSION_ORDER, revision_text)


def version_rejection_reason() -> Column:
    """Return the reason a parsed record is not a valid version, or null if it is valid."""
    return (
        when(col("record_key").isNull(), "no_key")
        .when(col("revision").isNull(), "bad_revision")
        .when(~col("well_formed"), "bad_payload")
    )


def is_edition() -> Column:
    """Return whether the record is a live edition, not a deletion or redirect. Never null."""
    return col("record_type").eqNullSafe(EDITION_TYPE)


def get_all_versions(dump: DataFrame, changes: DataFrame, *fields: str) -> DataFrame:
    """Return the valid rows from the dump and the change log, with the given payload fields."""
    records = normalize_dump(dump).unionByName(normalize_changes(changes))
    versions = parse_editions(records, *fields).filter(
        version_rejection_reason().isNull()
    )
    return versions.drop("revision_text", "well_formed")


def prefilter_changed_keys(dump: DataFrame, changes: DataFrame) -> DataFrame:
    """Bloom-filter the dump to changed keys without a shuffle. May include false positives."""
    return bloom_semi_join(dump, changes, "record_key")


def get_current_records(dump: DataFrame, changes: DataFrame, *fields: str) -> DataFrame:
    """Return the latest version of each ``record_key``, which may be a deletion or redirect."""
    return last_per_key(
        get_all_versions(dump, changes, *fields), ["record_key"], VERSION_ORDER
    )
