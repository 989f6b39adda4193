"""Catalog maintenance: validation, the typed editions table, merges and redirect resolution."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from dustjacket.functions.columns import fingerprint
from dustjacket.functions.json_text import json_list, plain_description
from dustjacket.functions.text import calendar_date, revision_number
from dustjacket.operators.editions import EDITION_FIELDS, parse_editions, with_fields
from dustjacket.operators.graph import follow_pointers
from dustjacket.operators.joins import lookup_join
from dustjacket.operators.keyed_table import KeyedTable
from dustjacket.operators.versions import (
    REDIRECT_TYPE,
    VERSION_ORDER,
    normalize_changes,
    get_current_records,
    normalize_dump,
    is_edition,
    version_rejection_reason,
)
from dustjacket.sources.dump_files import DUMP_COLUMNS
from dustjacket.sources.quarantine import (
    PARTITION_COLUMN,
    split_by_partition,
    with_partition_column,
    write_with_quarantine,
)
from dustjacket.sources.scratch import materialize

log = logging.getLogger(__name__)

_CONTENT_COLUMNS = (*VERSION_ORDER, "revision_text", "reason")


class ValidatedDump(NamedTuple):
    accepted: DataFrame
    quarantine: DataFrame
    rows_per_reason: dict[str, int]


def validate_dump(dump: DataFrame, output: str) -> ValidatedDump:
    """Write valid edition records and quarantine all other lines with their first failed check.

    Duplicate lines and keys are allowed.
    """
    reason = (
        when(coalesce("record_key", lit("")) == "", "no_key")
        .when(revision_number("revision").isNull(), "bad_revision")
        .when(calendar_date("last_modified").isNull(), "bad_date")
        .when(~col("well_formed"), "bad_payload")
        .when(~col("edition_key").eqNullSafe(col("record_key")), "key_mismatch")
        .when(~is_edition(), "not_edition")
    )
    validated = with_fields(dump, "edition_key").select(
        *DUMP_COLUMNS, reason.alias("reason")
    )
    accepted, quarantine = write_with_quarantine(
        validated, col("reason").isNull(), output
    )
    rows_per_reason = dict(sorted(quarantine.groupBy("reason").count().collect()))
    log.info("Quarantined lines per reason: %s", rows_per_reason)
    return ValidatedDump(accepted.drop("reason"), quarantine, rows_per_reason)


def parse_typed_editions(dump: DataFrame) -> DataFrame:
    """Parse each dump line into a typed row. A malformed payload yields a row of nulls."""
    return parse_editions(dump, *EDITION_FIELDS).select(
        "edition_key",
        "title",
        json_list("isbn_10").alias("isbn_10"),
        json_list("isbn_13").alias("isbn_13"),
        "publish_date",
        "year",
        json_list("subjects").alias("subjects"),
        plain_description("description").alias("description"),
        json_list("genres").alias("genres"),
        "number_of_pages",
        "languages",
    )


class EditionStore:
    """Stores the current version of each record, along with quarantined rows.

    Deletions and redirects are retained as tombstones, so a late-arriving older edit cannot
    restore an edition. Merges are idempotent, and each one writes its own accepted and rejected
    rows in a single write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, ["record_key"], _deduplicate_records, [PARTITION_COLUMN]
        )

    def load_dump(self, dump: DataFrame) -> None:
        self._merge(normalize_dump(dump))

    def merge_changes(self, changes: DataFrame) -> None:
        self._merge(normalize_changes(changes))

    def editions(self) -> DataFrame:
        """Return the live editions with an ``action`` of ``kept``, ``updated`` or ``inserted``."""
        action = (
            when(col("change_id").isNull(), "kept")
            .when(col("in_dump"), "updated")
            .otherwise("inserted")
        )
        live_editions = split_by_partition(self._table.read()).accepted.filter(
            is_edition()
        )
        return live_editions.select(
            "record_key", "revision", action.alias("action"), "json_column"
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rows rejected as invalid versions, with their ``reason``."""
        return split_by_partition(self._table.read()).quarantine

    def _merge(self, records: DataFrame) -> None:
        validated = with_fields(records).withColumns(
            {"reason": version_rejection_reason(), "in_dump": col("change_id").isNull()}
        )
        updates = validated.select("record_key", *_CONTENT_COLUMNS, "in_dump")
        self._table.merge(with_partition_column(updates, isnull("reason")))


def _deduplicate_records(rows: DataFrame) -> DataFrame:
    # Group rejected rows by content so that only exact duplicates are removed.
    rejected_key = when(isnotnull("reason"), fingerprint(*_CONTENT_COLUMNS))
    return (
        rows.groupBy(PARTITION_COLUMN, "record_key", rejected_key)
        .agg(
            F.max(struct(*_CONTENT_COLUMNS)).alias("winner"),
            F.max("in_dump").alias("in_dump"),
        )
        .select("record_key", "winner.*", "in_dump", PARTITION_COLUMN)
    )


def resolve_redirects(
    dump: DataFrame, changes: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Resolve each redirect to its final target and count the ``covers`` still using the old key.

    The ``outcome`` is ``edition``, ``withdrawn``, ``missing`` or ``cycle``. Only the first two
    have a ``target_key`` and a number of ``hops``.
    """
    is_redirect = col("record_type").eqNullSafe(REDIRECT_TYPE)
    records = materialize(
        get_current_records(dump, changes, "location").select(
            "record_key", "record_type", "location"
        ),
        "records",
    )
    redirects = records.filter(is_redirect).select(
        col("record_key").alias("node"), col("location").alias("target")
    )
    targets = records.select(
        col("record_key").alias("target"), "record_type", lit(True).alias("known")
    )
    outcome = (
        when(col("known").isNull(), "missing")
        .when(is_edition(), "edition")
        .when(~is_redirect, "withdrawn")
    )
    first_hops = lookup_join(redirects, targets, "target").select(
        "node", "target", lit(1).alias("hops"), outcome.alias("outcome")
    )
    cover_counts = corpus.groupBy(col("edition_key").alias("node")).count()
    is_resolved = col("outcome").isin("edition", "withdrawn")
    return (
        follow_pointers(first_hops)
        .join(cover_counts, "node", "left")
        .select(
            col("node").alias("record_key"),
            coalesce("outcome", lit("cycle")).alias("outcome"),
            when(is_resolved, col("target")).alias("target_key"),
            when(is_resolved, col("hops")).alias("hops"),
            coalesce("count", lit(0)).alias("covers"),
        )
    )
