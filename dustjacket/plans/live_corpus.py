"""A search corpus synced incrementally with the catalog, at a cost proportional to the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from dustjacket.functions.isbn import COVER_URL
from dustjacket.functions.json_text import plain_description
from dustjacket.operators.editions import (
    CRITERIA_FIELDS,
    ISBN_FIELDS,
    RECENT_FICTION,
    Criteria,
    explode_isbns,
)
from dustjacket.operators.image_encoder import ImageEncoder
from dustjacket.operators.joins import bloom_semi_join, lookup_join
from dustjacket.operators.keyed_table import KeyedTable
from dustjacket.operators.ranking import last_per_key
from dustjacket.operators.versions import (
    get_current_records,
    prefilter_changed_keys,
    is_edition,
)
from dustjacket.plans.covers import with_cover_vectors
from dustjacket.sources.cover_service import CoverSource, ResponseLog
from dustjacket.sources.scratch import materialize, materialize_with_metrics
from dustjacket.sources.tables import SCHEMAS

ENTRY_KEYS = ["record_key", "isbn_single"]
DISPLAY_COLUMNS = ("title", "description")


class LiveCorpus:
    """A search corpus with one entry per selected current record and ISBN with a usable cover."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        criteria: Criteria = RECENT_FICTION,
        template: str = COVER_URL,
    ):
        self._criteria = criteria
        self._template = template
        self._table = KeyedTable(spark, path, ENTRY_KEYS, _settle)

    def exists(self) -> bool:
        return self._table.stored.exists()

    def rows(self) -> DataFrame:
        """Return the active entries for search. ``cover_id`` is a hash of record key and ISBN."""
        active = self._table.read().dropna(subset="image_embedding").drop("update")
        return active.withColumn("cover_id", xxhash64(*ENTRY_KEYS))

    def build(
        self, dump: DataFrame, source: CoverSource, encoder: ImageEncoder
    ) -> None:
        """Build and store the initial corpus from the dump, with no changes applied."""
        if self.exists():
            raise FileExistsError(
                f"A corpus is already stored at {self._table.stored.path}"
            )
        no_changes = dump.sparkSession.createDataFrame(
            [], SCHEMAS["edition_changes"]
        ).limit(0)
        entries = materialize(self._entries(dump, no_changes), "entries")
        self._merge(with_cover_vectors(entries, source, encoder))

    def update(
        self,
        dump: DataFrame,
        changes: DataFrame,
        source: CoverSource,
        encoder: ImageEncoder,
    ) -> DataFrame:
        """Apply all ``changes`` since the dump, merging only the changed entries in a single write.

        Returns those entries with an ``action`` of ``added``, ``updated`` or ``removed``. URLs with
        a stored embedding are not downloaded or encoded again.
        """
        stored = self.rows()
        # Both sides use the same prefilter, so its false positives cancel out in the diff.
        new_entries = self._entries(prefilter_changed_keys(dump, changes), changes)
        old_entries = prefilter_changed_keys(stored, changes).select(
            *ENTRY_KEYS, struct(*DISPLAY_COLUMNS).alias("old")
        )
        action = (
            when(isnull("old"), "added")
            .when(isnull("image_url"), "removed")
            .when(~col("old").eqNullSafe(struct(*DISPLAY_COLUMNS)), "updated")
        )
        compared = (
            new_entries.join(old_entries, ENTRY_KEYS, "full")
            .withColumn("action", action)
            .drop("old")
        )
        diff = materialize(compared.dropna(subset="action"), "differences")

        upserts = diff.dropna(subset="image_url")
        stored_embeddings = bloom_semi_join(stored, upserts, "image_url").select(
            "image_url", "image_embedding"
        )
        stored_embeddings = stored_embeddings.dropDuplicates(["image_url"])
        enriched = lookup_join(diff, stored_embeddings, "image_url", holds_vectors=True)
        needs_embedding = isnotnull("image_url") & isnull("image_embedding")
        enriched = materialize(
            enriched.withColumn("is_new", needs_embedding), "looked-up"
        )

        ready_to_merge = enriched.filter(~col("is_new")).drop("is_new")
        to_embed = enriched.filter("is_new").drop("is_new", "image_embedding")
        if isinstance(source, ResponseLog):
            source = source.excerpt(to_embed)
        delta, metrics = materialize_with_metrics(
            with_cover_vectors(to_embed, source, encoder).unionByName(ready_to_merge),
            "delta",
            entries=count("*"),
        )
        if metrics["entries"]:
            self._merge(delta.drop("action"))
        return delta.select(*ENTRY_KEYS, "action")

    def _entries(self, dump: DataFrame, changes: DataFrame) -> DataFrame:
        records = get_current_records(
            dump, changes, *CRITERIA_FIELDS, *ISBN_FIELDS, *DISPLAY_COLUMNS
        )
        selected = records.filter(is_edition() & self._criteria.passes())
        selected = selected.withColumn("description", plain_description("description"))
        listings = explode_isbns(selected, template=self._template)
        return listings.select(*ENTRY_KEYS, *DISPLAY_COLUMNS, "image_url").distinct()

    def _merge(self, entries: DataFrame) -> None:
        """Upsert entries, which must have unique keys. A null embedding is a tombstone."""
        versioned = entries.withColumn("update", lit(self._table.merges() + 1))
        self._table.merge(versioned, is_settled=True)


def _settle(entries: DataFrame) -> DataFrame:
    return last_per_key(entries, ENTRY_KEYS, ["update"])
