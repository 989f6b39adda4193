"""Individual steps of the catalog jobs, each run on a full table for inspection in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, desc, explode, posexplode, regexp_extract

from dustjacket.functions.json_text import json_list, json_map, plain_description
from dustjacket.functions.text import whole_number
from dustjacket.operators.editions import (
    CRITERIA_FIELDS,
    EDITION_FIELDS,
    ISBN_FIELDS,
    RECENT_FICTION,
    explode_isbns,
    listed_isbns,
    parse_editions,
    select_editions,
    with_fields,
)
from dustjacket.plans import profiles
from dustjacket.plans.covers import COVER_COLUMNS
from dustjacket.plans.selection import SHARDS, selection
from dustjacket.queries import inputs
from dustjacket.sources.csv_files import read_csv, write_csv
from dustjacket.sources.scratch import scratch_path


def edition_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ten payload fields used by the jobs as strings."""
    return _fields(spark, folder, *EDITION_FIELDS)


def payload_members(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each JSON payload into its top-level keys and string values."""
    members = explode(json_map("json_column")).alias("member", "value")
    return inputs.dump(spark, folder).select("record_key", members)


def genre_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each ``genres`` array into its elements and their zero-based positions."""
    elements = posexplode(json_list("genres")).alias("position", "genre")
    return _fields(spark, folder, "edition_key", "genres").select(
        "edition_key", elements
    )


def publication_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each free-text publication date with its parsed year."""
    editions = parse_editions(inputs.dump(spark, folder), "edition_key", "publish_date")
    return editions.select("edition_key", "publish_date", "year")


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw page count with its parsed integer value."""
    editions = _fields(spark, folder, "edition_key", "number_of_pages")
    return editions.withColumn("pages", whole_number("number_of_pages"))


def plain_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each description as plain text."""
    editions = _fields(spark, folder, "edition_key", "description")
    return editions.withColumn("description", plain_description("description"))


def combined_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each record's ISBNs with ``|``, with and without requiring both ISBN lists."""
    return _fields(spark, folder, "edition_key", *ISBN_FIELDS).select(
        "edition_key",
        array_join(listed_isbns(), "|", "").alias("from_either"),
        array_join(listed_isbns(require_both=True), "|", "").alias("from_both"),
    )


def selected_isbns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per selected edition and ISBN."""
    return explode_isbns(inputs.selected(spark, folder)).select(
        "edition_key", "isbn_single"
    )


def cover_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cover URL for each distinct ISBN."""
    listings = explode_isbns(_fields(spark, folder, *ISBN_FIELDS))
    return listings.select("isbn_single", "image_url").distinct()


def cover_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the embedding job's input columns for each selected edition and ISBN."""
    return explode_isbns(selection(inputs.dump(spark, folder))).select(*COVER_COLUMNS)


def english_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return editions whose languages include English."""
    return _filter_editions(spark, folder, "english").select("edition_key", "languages")


def adult_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return editions with non-null subjects that mention neither "juvenile" nor "children"."""
    return _filter_editions(spark, folder, "not_juvenile", "not_children").select(
        "edition_key", "subjects"
    )


def fiction_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return editions whose subjects mention fiction."""
    return _filter_editions(spark, folder, "fiction").select("edition_key", "subjects")


def long_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return editions with at least 100 pages."""
    return _filter_editions(spark, folder, "min_pages").select(
        "edition_key", "number_of_pages"
    )


def recent_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return editions published in 2010 or later."""
    return _filter_editions(spark, folder, "min_year").select("edition_key", "year")


def selection_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that meet all selection criteria."""
    return select_editions(inputs.dump(spark, folder)).groupBy().count()


def subject_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per English edition and listed subject."""
    return profiles.explode_subjects(inputs.dump(spark, folder), "edition_key")


def subject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each subject across English editions."""
    return profiles.count_by_subject(inputs.dump(spark, folder))


def subjects_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subject counts in descending order."""
    return subject_counts(spark, folder).orderBy(desc("count"), "subject")


def year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count English editions by publication year."""
    return profiles.count_by_year(inputs.dump(spark, folder))


def year_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 years with the most English editions."""
    return (
        year_counts(spark, folder)
        .orderBy(desc("count"), "year")
        .limit(profiles.PREVIEW_ROWS)
    )


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the counts by year and by subject into one table."""
    return profiles.profile_catalog(inputs.dump(spark, folder))


def fields_through_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the edition fields through CSV."""
    editions = edition_fields(spark, folder)
    path = scratch_path(spark, "fields")
    write_csv(editions, path)
    return read_csv(spark, path)


def selection_with_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Read the selection's titles, page counts and years back from CSV with schema inference."""
    path = scratch_path(spark, "selection")
    write_csv(selection(inputs.dump(spark, folder)), path)
    editions = read_csv(spark, path, infer_types=True)
    return editions.select("edition_key", "title", "number_of_pages", "year")


def shard_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Write all editions to 500 CSV shards and count the rows in each."""
    editions = edition_fields(spark, folder)
    path = scratch_path(spark, "shards")
    write_csv(editions, path, SHARDS)
    sharded_editions = read_csv(spark, path, editions.schema)
    shard_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return sharded_editions.groupBy(shard_id.alias("shard")).count()


def _fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return with_fields(inputs.dump(spark, folder), *fields).select(*fields)


def _filter_editions(spark: SparkSession, folder: str, *filter_names: str) -> DataFrame:
    editions = parse_editions(
        inputs.dump(spark, folder), "edition_key", *CRITERIA_FIELDS
    )
    for name in filter_names:
        editions = editions.filter(RECENT_FICTION.tests()[name])
    return editions
