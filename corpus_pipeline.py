"""Build training token shards from raw documents in five materialized stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with every column unchanged, including any extra columns.
Every stage reads the full document text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.llm.decontamination import drop_contaminated
from dustjacket.llm.jaccard import drop_near_duplicates
from dustjacket.llm.language import drop_unidentified, fit_language_model
from dustjacket.llm.mixing import mix_sources
from dustjacket.llm.queries import SOURCE_WEIGHTS, store_and_verify
from dustjacket.sources.scratch import materialize
from dustjacket.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents that clearly match no language.

    Null, empty and letter-free texts are dropped. A null ``lang`` alone does not drop a row.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping each group's lowest ID.

    Documents with no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row at most twice with the same ID.

    Rows with no source are treated as a separate source. A source with no words yields no rows.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return each row's location.

    A null or empty text is stored as just the end-of-document token ID.
    """
    return store_and_verify(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
