"""Queries over the dump and its change log."""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.plans import catalog, isbns, profiles, selection, sketches
from dustjacket.queries import inputs
from dustjacket.sources.dump_files import cast_envelope_columns
from dustjacket.sources.scratch import scratch_path
from dustjacket.sources.stored import write_table


def scan_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dump files into typed records, replacing invalid values with nulls."""
    return cast_envelope_columns(inputs.round_trip_dump(spark, folder))


def validate_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Return dump rows that are not valid edition records, with the quarantine reason."""
    output = scratch_path(spark, "validated-dump")
    return catalog.validate_dump(inputs.dump(spark, folder), output).quarantine


def build_edition_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON payloads and write them to a typed editions table."""
    editions = catalog.parse_typed_editions(inputs.dump(spark, folder))
    return write_table(editions, scratch_path(spark, "editions"))


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the payload fields by JSON type and frequency."""
    return profiles.profile_payload_fields(inputs.dump(spark, folder))


def merge_edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log into the stored dump and return the active editions."""
    store = catalog.EditionStore(spark, scratch_path(spark, "catalog"))
    store.load_dump(inputs.dump(spark, folder))
    store.merge_changes(inputs.changes(spark, folder))
    return store.editions()


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each redirect to its final target and count covers that reference the redirect."""
    return catalog.resolve_redirects(
        inputs.dump(spark, folder),
        inputs.changes(spark, folder),
        inputs.corpus(spark, folder),
    )


def profile_catalog_years(spark: SparkSession, folder: str) -> DataFrame:
    """Count English editions in the dump files by publication year and write a CSV report."""
    dump = inputs.round_trip_dump(spark, folder)
    return profiles.write_year_report(dump, scratch_path(spark, "year-report"))


def profile_catalog_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Count and rank the subjects of English editions in the dump files."""
    return profiles.rank_subjects(inputs.round_trip_dump(spark, folder))


def top_subjects_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten subjects of English editions for each year."""
    return profiles.top_subjects_by_year(inputs.dump(spark, folder))


def language_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count all editions and fiction editions by language and year, with language subtotals."""
    return profiles.profile_by_language_and_year(inputs.dump(spark, folder))


def subject_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find subject pairs that co-occur in at least three English editions."""
    return profiles.find_subject_pairs(inputs.dump(spark, folder))


def approx_catalog_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct titles, ISBNs and subjects of English editions, per year and overall."""
    return sketches.estimate_catalog_cardinalities(inputs.dump(spark, folder))


def approx_page_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate page count quantiles of English editions for each year."""
    return sketches.estimate_page_quantiles(inputs.dump(spark, folder))


def approx_frequent_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Find subjects that account for at least 0.1% of all occurrences, with estimated counts."""
    return sketches.find_frequent_subjects(inputs.dump(spark, folder))


def select_recent_fiction(spark: SparkSession, folder: str) -> DataFrame:
    """Select recent English fiction for adults from the dump files and write 500 CSV shards."""
    dump = inputs.round_trip_dump(spark, folder)
    return selection.write_selection(dump, scratch_path(spark, "selection"))


def selection_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that pass each selection filter, cumulatively and independently."""
    return selection.compute_funnel(inputs.dump(spark, folder))


def subject_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the subjects that match the selection's substring filters."""
    return selection.audit_terms(inputs.dump(spark, folder))


def selection_threshold_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count selected editions and cover downloads for 25 page and year threshold pairs."""
    return selection.compute_threshold_grid(inputs.dump(spark, folder))


def refresh_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selection records that the change log adds, removes or updates."""
    return selection.diff_selection(
        inputs.dump(spark, folder), inputs.changes(spark, folder)
    )


def list_edition_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listed ISBN with its position and cover URL."""
    return isbns.list_isbns(inputs.dump(spark, folder))


def audit_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the validity, canonical form and edition count of each distinct ISBN."""
    return isbns.audit_isbns(inputs.dump(spark, folder))


def isbn_edition_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of editions linked by shared ISBNs."""
    return isbns.group_editions_by_isbn(inputs.dump(spark, folder))
