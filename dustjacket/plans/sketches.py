"""Approximate data profiling. Tasks shuffle fixed-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from dustjacket.functions.json_text import json_list
from dustjacket.operators.editions import (
    ENGLISH,
    ISBN_FIELDS,
    distinct_subjects,
    edition_isbns,
    filter_by_language,
    with_fields,
)

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_MERGE_TASKS = 512
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_catalog_cardinalities(
    dump: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Count editions and estimate distinct titles, ISBNs and subjects, per year and overall."""
    fields = ("titles", "isbns", "subjects")
    zipped_values = arrays_zip(
        array("title").alias("titles"),
        edition_isbns().alias("isbns"),
        distinct_subjects().alias("subjects"),
    )

    def build_hll_sketch(field: str) -> Column:
        # Hash the values so that empty strings are counted; the sketch would otherwise ignore them.
        value = col("values")[field]
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_agg(hashed, _HLL_PRECISION).alias(field)

    per_year = (
        filter_by_language(
            dump, "publish_date", "title", "subjects", *ISBN_FIELDS, language=language
        )
        .select("year", posexplode(zipped_values).alias("position", "values"))
        .groupBy("year")
        .agg(
            count_if(col("position") == 0).alias("editions"),
            *map(build_hll_sketch, fields),
        )
    )
    # Add a placeholder row so that the grand total is returned even when there are no editions.
    rollup_rows = per_year.withColumn(
        "is_total", explode(lit([False, True]))
    ).unionByName(
        dump.sparkSession.sql("SELECT true AS is_total, 0L AS editions"),
        allowMissingColumns=True,
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(field, True)).alias(field) for field in fields
    )
    return rollup_rows.groupBy(
        "is_total", when(~col("is_total"), col("year")).alias("year")
    ).agg(F.sum("editions").alias("editions"), *estimates)


def estimate_page_quantiles(
    dump: DataFrame, rank_error: float = 0.001, language: str = ENGLISH
) -> DataFrame:
    """Count editions with a page count per year and estimate its quantiles within ``rank_error``."""
    probabilities = list(_QUANTILES.values())
    accuracy = int(1 / rank_error)
    quantiles = percentile_approx("number_of_pages", probabilities, accuracy)
    per_year = (
        filter_by_language(dump, "publish_date", "number_of_pages", language=language)
        .dropna(subset="number_of_pages")
        .groupBy("year")
        .agg(count("*").alias("editions"), quantiles.alias("quantiles"))
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return per_year.select("year", "editions", *quantile_columns)


def find_frequent_subjects(dump: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find subjects that account for at least ``min_share`` of occurrences across all languages.

    The error in each ``estimate`` is less than ``min_share / 4`` times the exact ``total``, so
    there are no false negatives and no subject with a share below ``min_share / 2`` is reported.
    """
    # A frequent-items sketch with M counters has an error of at most 3.5 / M of the total.
    num_counters = int(16 / min_share)
    top_k = int(2 / min_share)
    occurrences = with_fields(dump, "subjects").select(
        explode(array_compact(json_list("subjects"))).alias("subject")
    )
    # Merge in two stages so that no single task receives the sketches of every partition.
    partial_sketches = occurrences.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        expr(f"approx_top_k_accumulate(subject, {num_counters})").alias("sketch"),
        count("*").alias("occurrences"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {num_counters})"
    summary = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("leaders"),
        F.sum("occurrences").alias("total"),
    )
    top_subjects = summary.select(
        inline("leaders").alias("subject", "estimate"), "total"
    )
    return top_subjects.filter(col("estimate") >= 0.75 * min_share * col("total"))
