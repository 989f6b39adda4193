"""Exact profiles of the catalog: years, subjects, languages and payload fields.

The dump is not deduplicated, so counts include duplicate lines and older revisions of a record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from dustjacket.functions.columns import let
from dustjacket.functions.json_text import json_list, member_shapes
from dustjacket.functions.text import language_codes, contains_term
from dustjacket.operators.cooccurrence import frequent_pairs
from dustjacket.operators.editions import (
    ENGLISH,
    distinct_subjects,
    filter_by_language,
    parse_editions,
)
from dustjacket.operators.ranking import rank_by_count, top_k
from dustjacket.sources.csv_files import read_csv, write_csv
from dustjacket.sources.scratch import materialize, materialize_with_metrics

UNKNOWN_LANGUAGE = "?"
PREVIEW_ROWS = 20


def count_by_year(dump: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Count the language's editions per ``year``, grouping undated editions under null."""
    return (
        filter_by_language(dump, "publish_date", language=language)
        .groupBy("year")
        .count()
    )


def write_year_report(
    dump: DataFrame, output: str, language: str = ENGLISH
) -> DataFrame:
    """Write ``count_by_year`` as CSV to a new directory, show a preview and return the report."""
    counts = count_by_year(dump, language)
    write_csv(counts, output)
    report = read_csv(dump.sparkSession, output, counts.schema)
    report.orderBy("year").show(PREVIEW_ROWS)
    return report


def explode_subjects(
    dump: DataFrame, *fields: str, language: str = ENGLISH
) -> DataFrame:
    """Explode each edition's subjects into one row per raw ``subject``, keeping ``fields``."""
    editions = filter_by_language(dump, "subjects", *fields, language=language)
    return editions.select(*fields, explode(json_list("subjects")).alias("subject"))


def count_by_subject(dump: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Count the occurrences of each ``subject``, including duplicates within an edition."""
    return explode_subjects(dump, language=language).groupBy("subject").count()


def rank_subjects(dump: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Return ``count_by_subject`` with a ``rank`` column. Tied counts share a rank."""
    return rank_by_count(materialize(count_by_subject(dump, language), "subjects"))


def profile_catalog(dump: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Count by year and by subject in one pass, returning ``dimension``, ``value`` and ``count``."""
    subjects = coalesce(json_list("subjects"), array())
    values = concat(array(col("year").cast("string")), subjects)
    dimension = when(col("position") == 0, "year").otherwise("subject")
    return (
        filter_by_language(dump, "publish_date", "subjects", language=language)
        .select(posexplode(values).alias("position", "value"))
        .groupBy(dimension.alias("dimension"), "value")
        .count()
    )


def top_subjects_by_year(
    dump: DataFrame, k: int = 10, language: str = ENGLISH
) -> DataFrame:
    """Return the top ``k`` subjects per year, with their ``share`` of that year's editions."""
    dated = filter_by_language(
        dump, "publish_date", "subjects", language=language
    ).dropna(subset="year")
    # Append a null subject to every edition to compute the yearly totals in the same pass.
    subjects = explode(array_append(distinct_subjects(), None)).alias("subject")
    per_subject = dated.select("year", subjects).groupBy("year", "subject")
    counts = materialize(per_subject.agg(count("*").alias("editions")), "subjects")
    # Years have four digits, so there are at most 10,000 totals to broadcast.
    totals = counts.filter(isnull("subject")).select(
        "year", col("editions").alias("total")
    )
    top_subjects = top_k(
        counts.dropna(subset="subject"), ["year"], [desc("editions"), "subject"], k
    )
    share = (col("editions") / col("total")).alias("share")
    return top_subjects.join(broadcast(totals), "year").select(
        "year", "rank", "subject", "editions", share
    )


def profile_by_language_and_year(dump: DataFrame) -> DataFrame:
    """Count all editions and fiction editions by language and year, with per-language subtotals."""
    codes = let(
        language_codes("languages"),
        lambda parsed: when(size(parsed) > 0, parsed).otherwise(
            array(lit(UNKNOWN_LANGUAGE))
        ),
    )
    per_year = (
        parse_editions(dump, "languages", "publish_date", "subjects")
        .select("year", "subjects", explode(codes).alias("language"))
        .groupBy("language", "year")
        .agg(
            count("*").alias("editions"),
            count_if(contains_term("subjects", "fiction")).alias("fiction"),
        )
    )
    grouping_sets = [["language", "year"], ["language"]]
    with_totals = per_year.groupingSets(grouping_sets, "language", "year").agg(
        (grouping("year") == 1).alias("is_total"),
        F.sum("editions").alias("editions"),
        F.sum("fiction").alias("fiction"),
    )
    return with_totals.select("language", "is_total", "year", "editions", "fiction")


def find_subject_pairs(
    dump: DataFrame, min_support: int = 3, language: str = ENGLISH
) -> DataFrame:
    """Return subject pairs that co-occur in at least ``min_support`` editions, with their lift."""
    editions = filter_by_language(dump, "subjects", language=language)
    pairs = frequent_pairs(
        editions.select(distinct_subjects().alias("items")), min_support
    )
    return pairs.withColumnsRenamed({"first": "subject_a", "second": "subject_b"})


def profile_payload_fields(dump: DataFrame) -> DataFrame:
    """Return the count and share of well-formed payloads for each field and JSON shape."""
    # Append a null entry to every payload to compute the total in the same pass.
    entries = inline(array_append(member_shapes("json_column"), None))
    counts, metrics = materialize_with_metrics(
        dump.select(entries)
        .groupBy("member", "shape")
        .agg(count("*").alias("records")),
        "members",
        payloads=F.max(when(col("member").isNull(), col("records"))),
    )
    share = col("records") / lit(metrics["payloads"]).cast("bigint")
    return counts.dropna(subset="member").withColumn("share", share)
