"""A smoothed unigram model over the full vocabulary, used as the baseline for other language models."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.batches import flat_map_texts
from stridelake.llm.weights import sum_ngram_weights
from stridelake.llm.words import Words
from stridelake.scratch import materialize_result, materialize

SMOOTHING = 0.5

# Larger chunks pre-aggregate more repeated words, so fewer rows are returned to Spark.
_CHUNK_BYTES = 8 << 20


def _count_unigrams(texts: list[bytes]) -> dict:
    keys, counts = np.unique(Words(texts).tokens()[0], return_counts=True)
    return {"key": keys.view(np.int64), "count": counts}


@materialize_result
def score_unigrams(
    docs: DataFrame, training: DataFrame, *carried: Column | str
) -> DataFrame:
    """Score each ``text`` using unigram counts from ``training``. Tokens are ASCII-lowercased words plus an end marker.

    Returns the ``carried`` columns, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score`` (the log10 probability). All out-of-vocabulary tokens share a single smoothing pseudocount.
    """
    partial_counts = flat_map_texts(
        training, _count_unigrams, "key bigint, count bigint", _CHUNK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    vocab_size, total_tokens = counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    oov_log_prob = math.log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
    weights = counts.withColumns(
        {"weight": F.log10(F.col("count") / SMOOTHING + 1), "frequency": F.col("count")}
    )
    n_tokens = F.col("n_words") + 1
    score_cols = {
        "n_tokens": n_tokens,
        "n_known": F.col("n_found"),
        "train_tokens": F.lit(total_tokens).cast("bigint"),
        "base_score": F.col("weight") + n_tokens * oov_log_prob,
    }
    return (
        sum_ngram_weights(docs, weights, Words.tokens, *carried)
        .withColumns(score_cols)
        .drop("n_words", "n_found", "weight")
    )
