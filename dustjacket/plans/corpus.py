"""Search corpus maintenance: import, export, validation, merging, pruning and re-embedding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_distinct,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from dustjacket.functions.batched import batched_cosine, batched_squared_distance_from
from dustjacket.functions.columns import fingerprint
from dustjacket.functions.json_text import plain_description
from dustjacket.functions.vectors import (
    format_vector,
    is_valid_vector,
    norm,
    vector_status,
)
from dustjacket.operators.editions import ISBN_FIELDS, edition_isbns
from dustjacket.operators.image_encoder import ImageEncoder
from dustjacket.operators.joins import broadcast_if_small, lookup_join
from dustjacket.operators.keyed_table import KeyedTable
from dustjacket.operators.versions import get_current_records, is_edition
from dustjacket.plans.covers import with_cover_vectors
from dustjacket.sources.cover_service import CoverSource
from dustjacket.sources.csv_files import VECTORS_PER_FILE, read_csv, write_csv
from dustjacket.sources.quarantine import (
    PARTITION_COLUMN,
    split_by_partition,
    with_partition_column,
    write_with_quarantine,
)
from dustjacket.sources.scratch import materialize_with_metrics
from dustjacket.sources.stored import StoredTable, write_table
from dustjacket.sources.vector_files import with_parsed_vectors

PAIR_KEYS = ("edition_key", "isbn_single")
DETAIL_COLUMNS = ("title", "description", "image_url")

_CONTENT_COLUMNS = ("export_id", *DETAIL_COLUMNS, "image_embedding", "reason")


def import_export(export: DataFrame, output: str) -> DataFrame:
    """Write exported rows as a typed corpus with plain-text descriptions, and return it.

    Rows without a valid vector are quarantined, with the raw vector string in ``bad_vector``.
    """
    is_valid = col("image_embedding").isNotNull()
    parsed = with_parsed_vectors(export).select(
        "export_id",
        *PAIR_KEYS,
        "title",
        plain_description("description").alias("description"),
        "image_url",
        "image_embedding",
        when(~is_valid, col("image_embedding_str")).alias("bad_vector"),
    )
    return write_with_quarantine(parsed, is_valid, output).accepted.drop("bad_vector")


def export_corpus(corpus: DataFrame, output: str) -> DataFrame:
    """Write the corpus as CSV with vectors serialized to strings, and return the rows read back.

    Rows whose vector is null, empty or contains a null cannot be serialized and are skipped.
    """
    n_values = array_size("image_embedding")
    is_serializable = (n_values > 0) & ~exists("image_embedding", isnull)
    export_df = corpus.filter(is_serializable).select(
        "cover_id",
        *PAIR_KEYS,
        *DETAIL_COLUMNS,
        n_values.alias("n_values"),
        format_vector("image_embedding").alias("image_embedding_str"),
    )
    write_csv(export_df, output, rows_per_file=VECTORS_PER_FILE)
    return read_csv(corpus.sparkSession, output, export_df.schema)


def validate_vectors(corpus: DataFrame, output: str) -> DataFrame:
    """Write the searchable rows, quarantine the rest, and return each row's validation status."""
    is_searchable = col("status").isin("ok", "zero")
    validated = corpus.withColumn(
        "status", vector_status("image_embedding")
    ).withColumns(
        {
            "n_values": array_size("image_embedding"),
            "norm": when(is_searchable, norm("image_embedding")),
        }
    )
    accepted, quarantine = write_with_quarantine(validated, is_searchable, output)
    return accepted.unionByName(quarantine).select(
        "cover_id", "status", "n_values", "norm", is_searchable.alias("searchable")
    )


def deduplicate_corpus(corpus: DataFrame, output: str) -> DataFrame:
    """Write one row per distinct title and valid vector, keeping the lowest ``cover_id``.

    Each output row includes the number of ``copies`` and distinct ``editions`` in its group.
    Duplicates are matched by fingerprint, so the aggregation does not shuffle vectors.
    """
    groups = (
        corpus.filter(is_valid_vector("image_embedding"))
        .groupBy(fingerprint("title", "image_embedding").alias("content"))
        .agg(
            F.min("cover_id").alias("cover_id"),
            count("*").alias("copies"),
            count_distinct("edition_key").alias("editions"),
        )
        .drop("content")
    )
    deduplicated = corpus.drop("copies", "editions").join(
        broadcast_if_small(groups), "cover_id"
    )
    return write_table(deduplicated, output)


class CoverVectorStore:
    """Stores a corpus with one vector per (edition, ISBN) pair, along with quarantined rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, PAIR_KEYS, _deduplicate_pairs, [PARTITION_COLUMN]
        )

    def merge_corpus(self, corpus: DataFrame) -> None:
        """Upsert the valid row with the highest ``cover_id`` for each pair."""
        self._merge(corpus.withColumn("export_id", lit(None).cast("bigint")))

    def merge_export(self, export: DataFrame) -> None:
        """Upsert the valid row with the highest ``export_id`` for each pair.

        Existing pairs keep their ``cover_id``.
        """
        self._merge(
            with_parsed_vectors(export).withColumn("cover_id", lit(None).cast("bigint"))
        )

    def vectors(self) -> DataFrame:
        """Return each pair and the last merge's ``action``: ``inserted``, ``updated`` or ``kept``."""
        last_merge_id = self._table.merges()
        action = (
            when(col("last_merge") < last_merge_id, "kept")
            .when(col("first_merge") < last_merge_id, "updated")
            .otherwise("inserted")
        )
        pairs = split_by_partition(self._table.read()).accepted
        return pairs.select(
            *PAIR_KEYS, action.alias("action"), "cover_id", *_CONTENT_COLUMNS
        ).drop("reason")

    def rejected(self) -> DataFrame:
        """Return the quarantined rows, with a ``reason`` of ``no_pair`` or ``bad_vector``."""
        return split_by_partition(self._table.read()).quarantine.drop(
            "first_merge", "last_merge"
        )

    def _merge(self, rows: DataFrame) -> None:
        has_null_key = isnull("edition_key") | isnull("isbn_single")
        reason = when(has_null_key, "no_pair").when(
            ~is_valid_vector("image_embedding"), "bad_vector"
        )
        updates = rows.withColumn("reason", reason).select(
            *PAIR_KEYS, "cover_id", *_CONTENT_COLUMNS
        )
        merge_id = lit(self._table.merges() + 1)
        updates = updates.withColumns({"first_merge": merge_id, "last_merge": merge_id})
        self._table.merge(with_partition_column(updates, isnull("reason")))


def _deduplicate_pairs(rows: DataFrame) -> DataFrame:
    precedence = struct("last_merge", "export_id", "cover_id")
    # Group rejected rows by content so that only exact duplicates are removed.
    rejected_key = when(isnotnull("reason"), fingerprint("cover_id", *_CONTENT_COLUMNS))
    return (
        rows.groupBy(PARTITION_COLUMN, *PAIR_KEYS, rejected_key)
        .agg(
            F.min("first_merge").alias("first_merge"),
            F.max("last_merge").alias("last_merge"),
            F.max("cover_id").alias("cover_id"),
            max_by(struct(*_CONTENT_COLUMNS), precedence).alias("winner"),
        )
        .select(
            *PAIR_KEYS,
            "first_merge",
            "last_merge",
            "cover_id",
            "winner.*",
            PARTITION_COLUMN,
        )
    )


def prune_stale(corpus: StoredTable, dump: DataFrame, changes: DataFrame) -> DataFrame:
    """Delete and return the rows whose edition or ISBN is no longer in the catalog.

    Each returned row has a ``reason`` of ``unknown_edition``, ``withdrawn`` or ``isbn_gone``.
    """
    catalog = get_current_records(dump, changes, *ISBN_FIELDS).select(
        col("record_key").alias("edition_key"),
        is_edition().alias("live"),
        edition_isbns().alias("isbns"),
    )
    reason = (
        when(col("live").isNull(), "unknown_edition")
        .when(~col("live"), "withdrawn")
        .when(
            ~array_contains("isbns", col("isbn_single")).eqNullSafe(True), "isbn_gone"
        )
    )
    corpus_df = corpus.read()
    joined = lookup_join(
        corpus_df.select("cover_id", *PAIR_KEYS), catalog, "edition_key"
    )
    stale, metrics = materialize_with_metrics(
        joined.select("cover_id", *PAIR_KEYS, reason.alias("reason")).dropna(
            subset="reason"
        ),
        "stale",
        rows=count("*"),
    )
    if metrics["rows"]:
        corpus.replace(corpus_df.join(stale, "cover_id", "left_anti"))
    return stale


def reembed(
    corpus: DataFrame, source: CoverSource, encoder: ImageEncoder, output: str
) -> DataFrame:
    """Write a new corpus embedded with a different image model, and report each vector's drift.

    Rows without a usable image are omitted from it and reported with ``status`` ``no_picture``.
    """
    old_embedding = when(is_valid_vector("image_embedding"), col("image_embedding"))
    reembedded = with_cover_vectors(corpus, source, encoder, output="new").withColumns(
        {
            "new_norm": sqrt(batched_squared_distance_from("new")),
            "cos_old_new": batched_cosine(old_embedding, "new"),
        }
    )
    updated = reembedded.withColumn("image_embedding", col("new"))
    new_corpus = write_table(
        updated.select(*corpus.columns, "new_norm", "cos_old_new"), output
    )
    status = when(col("new_norm").isNull(), "no_picture").otherwise("replaced")
    return (
        corpus.select("cover_id")
        .join(new_corpus, "cover_id", "left")
        .select("cover_id", status.alias("status"), "new_norm", "cos_old_new")
    )
