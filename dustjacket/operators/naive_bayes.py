"""A binary naive Bayes classifier over sets of hashed words."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    when,
)

from dustjacket.functions.columns import ColumnOrName

# Caps the size of the broadcast model and of each document's word set.
WORD_BUCKETS = 1 << 20
# Additive smoothing: a pseudo-count added to every word, equally for both classes.
_SMOOTHING_ALPHA = 5


def hash_words(text: ColumnOrName) -> Column:
    """Lowercase and tokenize text in any script, and return each word's hash bucket."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: pmod(F.hash(word), lit(WORD_BUCKETS)))


def score_documents(documents_df: DataFrame, is_training: Column) -> DataFrame:
    """Replace ``words`` with ``score``, the predicted probability that ``label`` is true.

    Documents must be distinct, and only the labels of training rows are used. Words in a document
    are highly correlated, so their summed log-likelihood ratios are damped by the square root of
    the word count.
    """
    label = col("label")
    word_count = size("words")
    train_df = documents_df.filter(is_training)
    totals = train_df.agg(
        count_if(label),
        count_if(~label),
        F.sum(when(label, word_count)),
        F.sum(when(~label, word_count)),
    ).first()
    n_pos_docs, n_neg_docs, n_pos_words, n_neg_words = (
        (total or 0) + 1 for total in totals
    )

    pos_fraction = n_pos_words / (n_pos_words + n_neg_words)
    pos_freq = count_if(label) / pos_fraction
    neg_freq = count_if(~label) / (1 - pos_fraction)
    likelihood_ratio = (pos_freq + _SMOOTHING_ALPHA) / (neg_freq + _SMOOTHING_ALPHA)
    # Decimal sums are order-independent, so identical texts get identical scores.
    weights_df = (
        train_df.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(log(likelihood_ratio).cast("decimal(8, 6)").alias("weight"))
    )
    evidence = coalesce(F.sum("weight"), lit(0)).cast("double") / sqrt(
        count("weight") + 1
    )
    log_odds = math.log(n_pos_docs / n_neg_docs) + evidence
    return (
        documents_df.withColumn("word", explode_outer("words"))
        .join(broadcast(weights_df), "word", "left")
        .groupBy(*documents_df.drop("words").columns)
        .agg((1 / (1 + exp(-log_odds))).alias("score"))
    )
