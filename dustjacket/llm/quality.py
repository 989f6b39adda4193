"""NBSVM quality classifier: a support vector machine on n-grams scaled by naive Bayes ratios.

The model is fitted on a bounded sample. Its two tables have a fixed size of 4 MB each and are
broadcast, so scoring does not shuffle the corpus.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dustjacket.kernels.arrays import cumcount
from dustjacket.llm.kernels.nbsvm import Machine, fit_sigmoid, ngram_indicators, sigmoid
from dustjacket.llm.kernels.ragged import Ragged
from dustjacket.llm.sampling import draw_sample, text_keys
from dustjacket.llm.tasks import (
    add_fields,
    broadcast_model,
    apply_text_kernel,
    iter_text_batches,
)

_CALIBRATION_HOLDOUT_INTERVAL = 5


class QualityModel(NamedTuple):
    """A fitted SVM and the linear calibration that maps its margins to log odds."""

    machine: Machine
    slope: float
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 5000,
    max_bytes: int = 16 << 20,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a binary classifier on column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    The sample is limited to ``max_rows`` texts and ``max_bytes``, with balanced classes where
    possible. A fifth of it is held out to calibrate probabilities to the true class proportions.

    Labels other than 0 or 1, null ids and unmatched labels are ignored, and texts are deduplicated
    per label. With no training data, the model scores 0.5 for any text that contains words.
    """
    valid_labels = labels.select("doc_id", col(label).alias("label")).filter(
        col("label").isin(0, 1)
    )
    labelled = (
        text_keys(docs, "doc_id").distinct().join(valid_labels.distinct(), "doc_id")
    )
    sample = draw_sample(docs, labelled, max_rows, max_bytes)

    feature_batches = [
        ngram_indicators(texts) for _, texts in iter_text_batches(sample.texts)
    ]
    features = Ragged.from_lengths(
        np.concatenate(
            [np.zeros(0, np.int32), *(batch.values for batch in feature_batches)]
        ),
        np.concatenate(
            [np.zeros(0, np.int64), *(batch.lengths for batch in feature_batches)]
        ),
    )
    positive = sample.labels == 1
    held_out = (
        cumcount(positive) % _CALIBRATION_HOLDOUT_INTERVAL
        == _CALIBRATION_HOLDOUT_INTERVAL - 1
    )
    svm = Machine.fit(
        features.take(np.flatnonzero(~held_out)), positive[~held_out], cost, seed
    )
    margins = svm.margins(features.take(np.flatnonzero(held_out)))
    return QualityModel(
        svm, *fit_sigmoid(margins, positive[held_out], sample.weights[held_out])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 based only on the full text.

    Null texts and texts with no words score 0. Identical texts get identical scores at any length.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: list[bytes]) -> dict:
        svm, slope, intercept = model_broadcast.value
        features = ngram_indicators(texts)
        probabilities = sigmoid(slope * svm.margins(features) + intercept)
        return {"score": probabilities * (features.lengths > 0)}

    return add_fields(docs, apply_text_kernel(score_batch, "score double"))
