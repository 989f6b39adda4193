"""Train and evaluate models on the catalog and the corpus.

Editions whose key ends in 0 or 5 are held out for testing. Splitting by edition prevents an
edition's covers from leaking between the train and test sets.
"""

import logging
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat_ws,
    exp,
    explode_outer,
    lit,
    right,
    when,
)

from dustjacket.functions.batched import batched_cosine, batched_squared_distance_from
from dustjacket.functions.json_text import plain_description
from dustjacket.functions.text import contains_term
from dustjacket.operators.editions import with_fields
from dustjacket.operators.joins import lookup_join
from dustjacket.operators.linear import (
    linear_discriminant,
    principal_components,
    ridge_regression,
)
from dustjacket.operators.moments import compute_moments
from dustjacket.operators.naive_bayes import hash_words, score_documents
from dustjacket.operators.neighbours import as_corpus
from dustjacket.operators.text_encoder import TextEncoder
from dustjacket.plans.quality import get_covers_with_text_embeddings
from dustjacket.sources.scratch import checkpoint, materialize, materialize_with_metrics

log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Scored rows (``label``, ``split`` and ``score``) and the ROC AUC on the test set.

    ``test_auc`` is None unless the test set contains both classes.
    """

    rows: DataFrame
    test_auc: float | None


def predict_fiction_from_covers(corpus: DataFrame, dump: DataFrame) -> ScoringResult:
    """Predict each cover's probability of being fiction with a linear discriminant on its vector."""
    labels = (
        with_fields(dump, "edition_key", "subjects")
        .groupBy("edition_key")
        .agg(bool_or(contains_term("subjects", "fiction")).alias("label"))
    )
    vectors = corpus.select("cover_id", "edition_key", "image_embedding")
    labelled = lookup_join(vectors, labels, "edition_key")
    covers = checkpoint(as_corpus(labelled, "cover_id", "label", _labelled_split()))
    train = covers.filter(_is_in_split("train")).withColumn(
        "target", array(col("label").cast("int"))
    )
    moments = compute_moments(train, "vector", "target")
    log_odds = linear_discriminant(moments)("vector")[0] if moments else lit(0)
    return _evaluate(
        covers.withColumn("score", 1 / (1 + exp(-log_odds))).drop("vector")
    )


def predict_audience_from_text(dump: DataFrame) -> ScoringResult:
    """Score how likely each edition is to be a children's book from its titles and descriptions."""
    is_for_children = contains_term("subjects", "juvenile") | contains_term(
        "subjects", "children"
    )
    words = hash_words(concat_ws(" ", "title", plain_description("description")))
    editions = (
        with_fields(dump, "edition_key", "title", "description", "subjects")
        .dropna(subset="edition_key")
        .withColumn("label", is_for_children)
        .withColumn("word", explode_outer(words))
        .groupBy("edition_key")
        .agg(bool_or("label").alias("label"), collect_set("word").alias("words"))
        .select("*", _labelled_split())
    )
    return _evaluate(
        score_documents(materialize(editions, "editions"), _is_in_split("train"))
    )


def reduce_vectors(
    corpus: DataFrame, model_output: str, dimensions: int = 64
) -> DataFrame:
    """Reduce the centred cover vectors with PCA and save the projection.

    ``sq_length`` is the centred vector's squared norm before the projection.
    """
    covers = as_corpus(corpus, "cover_id")
    reduced = lit(None).cast("array<double>")
    sq_length = lit(None).cast("double")
    if moments := compute_moments(covers, "vector"):
        projection = principal_components(moments, dimensions)
        projection.save(corpus.sparkSession, model_output)
        reduced = projection("vector")
        sq_length = batched_squared_distance_from("vector", moments.mean_x)
    return covers.select(
        "cover_id", reduced.alias("reduced"), sq_length.alias("sq_length")
    )


def fit_text_to_cover_map(
    corpus: DataFrame, encoder: TextEncoder, model_output: str, penalty: float = 100
) -> DataFrame:
    """Fit and save a ridge regression from description vectors to cover vectors.

    Returns the cosine similarity of each cover-description pair before and after the mapping.
    """
    pairs = get_covers_with_text_embeddings(corpus, encoder, "cover_id", "edition_key")
    pairs = pairs.withColumn("split", _split())
    mapped = lit(None).cast("array<double>")
    if moments := compute_moments(
        pairs.filter(_is_in_split("train")), "text_embedding", "vector"
    ):
        mapping = ridge_regression(moments, penalty)
        mapping.save(corpus.sparkSession, model_output)
        mapped = mapping("text_embedding")
    return pairs.select(
        "cover_id",
        "split",
        batched_cosine("text_embedding", "vector").alias("cos_before"),
        batched_cosine(mapped, "vector").alias("cos_after"),
    )


def _split() -> Column:
    return when(right("edition_key", lit(1)).isin("0", "5"), "test").otherwise("train")


def _labelled_split() -> Column:
    return when(col("label").isNull(), "unlabelled").otherwise(_split()).alias("split")


def _is_in_split(split: str) -> Column:
    return col("split") == split


def _evaluate(scored: DataFrame) -> ScoringResult:
    test_labels = collect_set(when(_is_in_split("test"), col("label")))
    scored, metrics = materialize_with_metrics(scored, "scores", labels=test_labels)
    auc = None
    if len(metrics["labels"]) == 2:
        test = scored.filter(_is_in_split("test")).select(
            "score", col("label").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test)
    log.info("Area under the ROC curve on the test rows: %s", auc)
    return ScoringResult(scored, auc)
