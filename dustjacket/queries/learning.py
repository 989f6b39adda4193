"""Queries that fit a model and apply it to every row."""

from pyspark.sql import DataFrame, SparkSession

from dustjacket.plans import learning
from dustjacket.queries import inputs
from dustjacket.sources.scratch import scratch_path


def learn_fiction_from_covers(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each cover's probability of being fiction from its embedding alone."""
    corpus = inputs.corpus(spark, folder)
    dump = inputs.dump(spark, folder)
    return learning.predict_fiction_from_covers(corpus, dump).rows


def learn_audience_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each edition's probability of being a children's book from title and description."""
    return learning.predict_audience_from_text(inputs.dump(spark, folder)).rows


def reduce_cover_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Project each cover embedding onto the top 64 principal components."""
    corpus = inputs.corpus(spark, folder, spread=True)
    return learning.reduce_vectors(corpus, scratch_path(spark, "projection"))


def learn_text_to_cover_map(spark: SparkSession, folder: str) -> DataFrame:
    """Score each description against its cover before and after applying a fitted linear map."""
    corpus = inputs.corpus(spark, folder, spread=True)
    encoder = inputs.text_encoder(spark, folder)
    return learning.fit_text_to_cover_map(
        corpus, encoder, scratch_path(spark, "text-map")
    )
