"""Select the editions whose covers are embedded, and report on the selection filters."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate, product
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from dustjacket.functions.columns import evaluate_once
from dustjacket.functions.text import contains_term
from dustjacket.operators.editions import (
    CRITERIA_FIELDS,
    EDITION_FIELDS,
    ISBN_FIELDS,
    RECENT_FICTION,
    Criteria,
    distinct_subjects,
    edition_isbns,
    filter_by_language,
    parse_editions,
    select_editions,
)
from dustjacket.operators.versions import (
    VERSION_ORDER,
    get_all_versions,
    prefilter_changed_keys,
    is_edition,
)
from dustjacket.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

SELECTION_SCHEMA = """title string, isbn_10 string, isbn_13 string, publish_date string,
    edition_key string, subjects string, description string, genres string, number_of_pages int,
    languages string, year int"""
SHARDS = 500
PAGE_THRESHOLDS = (1, 50, 100, 200, 400)
YEAR_THRESHOLDS = (1900, 1990, 2000, 2010, 2020)


def selection(dump: DataFrame, criteria: Criteria = RECENT_FICTION) -> DataFrame:
    """Return one row per dump line that meets the criteria, preserving duplicates."""
    return select_editions(dump, *EDITION_FIELDS, criteria=criteria).select(
        *EDITION_FIELDS, "year"
    )


def write_selection(
    dump: DataFrame,
    output: str,
    criteria: Criteria = RECENT_FICTION,
    shards: int | None = SHARDS,
) -> DataFrame:
    """Write the selection to a new folder as balanced CSV shards, log its size and read it back."""
    row_count = write_csv(selection(dump, criteria), output, shards)
    log.info("Selected %d editions", row_count)
    return read_selection(dump.sparkSession, output)


def read_selection(spark: SparkSession, path: str) -> DataFrame:
    """Read the editions written by ``write_selection``."""
    return read_csv(spark, path, SELECTION_SCHEMA)


def compute_funnel(dump: DataFrame, criteria: Criteria = RECENT_FICTION) -> DataFrame:
    """Count rows passing each filter cumulatively (``remaining``) and independently (``alone``)."""
    predicates = {"all": lit(True), **criteria.tests()}
    editions = parse_editions(dump, *CRITERIA_FIELDS)
    filter_results = editions.select(array(*predicates.values()).alias("passed"))
    pass_flags = [col("passed")[stage] for stage in range(len(predicates))]
    stages = (
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("test_name"),
            count_if(cumulative_flag).alias("remaining"),
            count_if(pass_flags[stage]).alias("alone"),
        )
        for stage, (name, cumulative_flag) in enumerate(
            zip(predicates, accumulate(pass_flags, and_))
        )
    )
    return filter_results.agg(array(*stages).alias("stages")).select(inline("stages"))


def audit_terms(dump: DataFrame, criteria: Criteria = RECENT_FICTION) -> DataFrame:
    """Report the subjects that match each filter term, to help identify false positives.

    ``sole_cause`` counts the editions in which no other subject contains the term.
    """
    editions = filter_by_language(dump, "subjects", language=criteria.language)

    def match_subjects(term: str):
        matches = F.filter("listed", lambda subject: contains_term(subject, term))
        return struct(lit(term).alias("term"), matches.alias("found"))

    terms = (*criteria.required_terms, *criteria.excluded_terms)
    counts = (
        editions.select(evaluate_once(distinct_subjects()).alias("listed"))
        .select(inline(array(*map(match_subjects, terms))))
        .select(
            "term", size("found").alias("causes"), explode("found").alias("subject")
        )
        .groupBy("term", "subject")
        .agg(
            count("*").alias("editions"),
            count_if(col("causes") == 1).alias("sole_cause"),
        )
    )
    whole_word_checks = (
        when(col("term") == term, contains_term("subject", term, whole_word=True))
        for term in terms
    )
    whole_word = coalesce(*whole_word_checks).alias("whole_word")
    return counts.select("term", "subject", whole_word, "editions", "sole_cause")


def compute_threshold_grid(
    dump: DataFrame,
    criteria: Criteria = RECENT_FICTION,
    page_thresholds: Sequence[int] = PAGE_THRESHOLDS,
    year_thresholds: Sequence[int] = YEAR_THRESHOLDS,
) -> DataFrame:
    """Count ``editions`` and distinct cover ``downloads`` for each page and year threshold pair.

    The pairs that an edition satisfies are encoded as a bitmask, so each ISBN is shuffled once
    instead of once per pair.
    """
    grid = list(product(page_thresholds, year_thresholds))
    if not 0 < len(grid) < 64:
        raise ValueError(f"The grid must have 1 to 63 combinations, not {len(grid)}")
    relaxed_criteria = replace(
        criteria, min_pages=min(page_thresholds), min_year=min(year_thresholds)
    )

    bitmask_expr = " + ".join(
        f"if(number_of_pages >= {pages:d} AND year >= {year:d}, {1 << bit}L, 0L)"
        for bit, (pages, year) in enumerate(grid)
    )
    # A null ISBN is a sentinel for the edition itself. These rows are counted per bitmask.
    is_edition_row = col("isbn").isNull()
    bitmasks = (
        select_editions(dump, *ISBN_FIELDS, criteria=relaxed_criteria)
        .withColumn("bits", expr(bitmask_expr))
        .withColumn("isbn", explode(array_append(edition_isbns(), None)))
        .groupBy("isbn", when(is_edition_row, col("bits")))
        .agg(bit_or("bits").alias("bits"), count_if(is_edition_row).alias("editions"))
    )
    cells = (
        struct(
            lit(pages).alias("min_pages"),
            lit(year).alias("min_year"),
            expr(f"coalesce(sum(editions * getbit(bits, {bit})), 0) AS editions"),
            expr(
                f"count_if(isbn IS NOT NULL AND getbit(bits, {bit}) = 1) AS downloads"
            ),
        )
        for bit, (pages, year) in enumerate(grid)
    )
    return bitmasks.agg(array(*cells).alias("cells")).select(inline("cells"))


def diff_selection(
    dump: DataFrame, changes: DataFrame, criteria: Criteria = RECENT_FICTION
) -> DataFrame:
    """Return records that ``entered``, ``left`` or ``changed`` in the selection since the dump.

    Only title or ISBN list updates count as changes, since no other field requires re-embedding.
    """
    prefiltered_dump = prefilter_changed_keys(dump, changes)
    versions = get_all_versions(
        prefiltered_dump, changes, *CRITERIA_FIELDS, "title", *ISBN_FIELDS
    )
    version = struct(
        *VERSION_ORDER,
        (is_edition() & criteria.passes()).alias("selected"),
        struct("title", *ISBN_FIELDS).alias("content"),
    )
    records = (
        versions.select("record_key", version.alias("version"))
        .groupBy("record_key")
        .agg(
            F.max(when(col("version.change_id").isNull(), col("version"))).alias("old"),
            F.max(when(col("version.change_id").isNotNull(), col("version"))).alias(
                "edit"
            ),
        )
        .withColumn("new", greatest("old", "edit"))
    )
    was_selected = col("old.selected").eqNullSafe(True)
    is_selected = col("new.selected").eqNullSafe(True)
    change_type = (
        when(is_selected & ~was_selected, "entered")
        .when(was_selected & ~is_selected, "left")
        .when(
            was_selected & ~col("old.content").eqNullSafe(col("new.content")), "changed"
        )
    )
    return records.select(
        "record_key",
        change_type.alias("movement"),
        col("old.revision").alias("old_revision"),
        col("new.revision").alias("new_revision"),
        col("new.content.title").alias("title"),
    ).dropna(subset="movement")
