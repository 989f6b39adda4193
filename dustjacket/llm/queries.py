"""Queries that run the operators on a data directory, as functions of ``(spark, data_dir)``.

The directory holds the ``documents``, ``benchmark``, ``labels`` and ``embeddings`` Parquet tables.
The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from dustjacket.llm.credentials import find_credentials
from dustjacket.llm.decontamination import find_benchmark_overlap
from dustjacket.llm.jaccard import jaccard_components
from dustjacket.llm.language import fit_language_model, identify_languages
from dustjacket.llm.likelihood import fit_text_model, score_texts
from dustjacket.llm.mixing import plan_mix
from dustjacket.llm.quality import fit_quality_model, score_quality
from dustjacket.llm.token_counts import count_tokens
from dustjacket.llm.token_shards import write_token_shards
from dustjacket.llm.vector_search import top_inner_products
from dustjacket.sources.scratch import scratch_path
from dustjacket.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIN_QUALITY = 0.3
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 1024
QUERY_SAMPLE_INTERVAL = 50


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: overlapping words and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    planned = plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of high-confidence matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: ~span.linked)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_text_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the token shards and a checksum of its token ids."""
    return store_and_verify(read_table(spark, data_dir, "documents"))


def store_and_verify(docs: DataFrame) -> DataFrame:
    """Write token shards to a new directory in the shared scratch space and read them back."""
    path = scratch_path(docs.sparkSession, "token-shards")
    stored = write_token_shards(docs, path, _tokenizer_file(), END_ID).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    return count_tokens(_read_documents(spark, data_dir), _tokenizer_file()).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantised inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return jaccard_components(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using a reproducible hash of ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
