"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample and has only a few thousand weights, so it is serialized
in the task closure. Inference needs no shuffle and uses every byte of each text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from dustjacket.llm.kernels.byte_network import ByteNetwork
from dustjacket.llm.sampling import draw_sample, text_keys
from dustjacket.llm.tasks import (
    add_fields,
    to_utf8_bytes,
    pack_columns,
    apply_text_kernel,
)

UNDETERMINED = "und"
MIN_SCORE = 0.4


class LanguageModel(NamedTuple):
    """A network and the language of each class. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    filters_per_width: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    The training sample is limited to ``max_rows`` texts and ``max_bytes``. Rows with no language or
    no letters are excluded, and duplicate rows count once. Increase ``filters_per_width`` and
    ``steps`` for more than about a dozen languages.
    """
    docs_with_letters = docs.filter(_has_letter())
    labelled_keys = text_keys(docs_with_letters, col("lang").alias("label"))
    sample = draw_sample(docs_with_letters, labelled_keys, max_rows, max_bytes)
    if not len(sample.labels):
        return LanguageModel((), None)
    languages, class_ids = np.unique(sample.labels, return_inverse=True)
    network = ByteNetwork(len(languages), filters_per_width, seed)
    network.train(to_utf8_bytes(sample.texts), class_ids, steps)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's mean probability over the text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Identical texts get identical
    results, regardless of length.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict(texts: list[bytes]) -> dict:
        probabilities = model.network.predict(texts)
        scores = np.minimum(probabilities.max(axis=1), 1).round(4)
        class_ids = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        return {
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(class_ids),
            "score": scores,
        }

    text_col = when(_has_letter(), col("text"))
    return add_fields(
        docs, apply_text_kernel(predict, "lang_pred string, score double", text_col)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving the schema.

    A model with no languages cannot score texts, so only texts with no letters are dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    scored = identify_languages(
        pack_columns(docs_with_letters, "text").toDF("row", "text"), model
    )
    return scored.filter(col("score") >= min_score).select("row.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
