"""Classify document quality by perplexity under an n-gram model of trusted text, with a per-language quantile cutoff.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998), expressed so that the log probability of a
text is a sum of n-gram weights: an observed n-gram contributes its gain over backing off, an observed context
contributes its backoff weight, and anything unseen contributes zero.

A full weight table would be several times larger than the trusted corpus, so weights are stored only for unigrams and
n-grams with high-frequency contexts. The rest are computed from the corpus, stripe by stripe, at scoring time
(:mod:`ngram_counts`). Scores are the same either way.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.batches import to_utf8_bytes
from stridelake.llm.ngram_counts import Discounts, count_ngrams, sum_local_weights
from stridelake.llm.ngram_stripes import (
    EMPTY_CONTEXT,
    StripePartitioner,
    hash_ngrams,
    ngrams,
    plan_stripes,
)
from stridelake.llm.weights import bloom_filter_condition, sum_ngram_weights
from stridelake.llm.word_codes import encode_texts
from stridelake.llm.words import BEGIN, Words
from stridelake.scratch import materialize_result, materialize
from stridelake.session import session_settings

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_ENTRY_COLUMNS = ("key", "weight", "frequency")

# Number of perplexity bins per power of ten. Binning bounds the size of each language's histogram.
_STEPS = 1000


@dataclass(frozen=True)
class NgramModel:
    """A trained Kneser-Ney language model.

    ``weights`` has ``key``, ``weight`` and ``frequency`` per shared n-gram. Other weights are derived from ``texts``,
    which is encoded with :mod:`word_codes`. Every token also adds ``unknown``, the out-of-vocabulary log probability.
    """

    order: int
    weights: DataFrame
    unknown: float
    texts: DataFrame
    stripes: StripePartitioner
    discounts: Discounts


def _shared_keys(
    stripes: StripePartitioner, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared n-gram keys and bitwise-inverted context keys of a batch, and each text's offsets into them."""
    tokens, bounds = words.tokens(padding=stripes.order - 1)
    grams = ngrams(tokens, stripes.order)
    depths = stripes.place(grams)[1] * (grams[0] != BEGIN)
    positions = [np.flatnonzero(depths > 0)]
    keys = [grams[0].take(positions[0])]
    for n in range(2, stripes.order + 1):
        ngram_positions = np.flatnonzero(depths >= n)
        positions += [ngram_positions, ngram_positions]
        keys += [
            hash_ngrams(grams[:n, ngram_positions]),
            ~hash_ngrams(grams[1:n, ngram_positions]),
        ]
    positions = np.concatenate(positions)
    sort_order = np.argsort(positions, kind="stable")
    return np.concatenate(keys).take(sort_order), np.searchsorted(
        positions, bounds, sorter=sort_order
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the three discounts from the number of n-grams seen exactly one, two, three and four times."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _estimate_order_discounts(
    shared_counts: DataFrame, n: int, local_histogram: dict[tuple[int, int], int]
) -> tuple[float, float, float]:
    histogram = shared_counts.agg(
        *(
            F.count_if(F.col("adjusted") == count) + local_histogram.get((n, count), 0)
            for count in range(1, 5)
        )
    )
    return estimate_discounts(*histogram.first())


def _with_discount(
    counts: DataFrame, discounts: tuple[float, float, float]
) -> DataFrame:
    d1, d2, d3_plus = discounts
    discount = (
        F.when(F.col("adjusted") == 1, d1)
        .when(F.col("adjusted") == 2, d2)
        .otherwise(d3_plus)
    )
    return counts.withColumn("discount", discount)


def _interpolate(
    grams: DataFrame, n: int, total: Column, backoff_probability: Column
) -> DataFrame:
    probability = (F.col("adjusted") - F.col("discount")) / total + backoff_probability
    # Among singleton n-grams, those with a high backoff probability are the most likely to recur.
    frequency = F.col("count") - 1 + total * backoff_probability
    entries = grams.select(
        f"gram_{n}",
        F.log10(probability / backoff_probability),
        frequency,
        probability,
        "stripes",
    )
    return entries.toDF(*_ENTRY_COLUMNS, "probability", "stripes")


def _compute_weights(counts: list[DataFrame], discounts: Discounts) -> DataFrame:
    unigrams, *higher_orders = map(_with_discount, counts, discounts)
    vocab_size, total, discount_mass = unigrams.agg(
        F.count("*"), F.sum("adjusted"), F.sum("discount")
    ).first()
    oov_probability = discount_mass / total / (vocab_size + 1) if vocab_size else 1.0
    lower_order = _interpolate(unigrams, 1, F.lit(total), F.lit(oov_probability))
    empty_context_entry = unigrams.sparkSession.range(1).select(
        *map(F.lit, (EMPTY_CONTEXT, math.log10(oov_probability), 1.0))
    )
    weight_tables = [lower_order, empty_context_entry.toDF(*_ENTRY_COLUMNS)]
    for n, grams in enumerate(higher_orders, start=2):
        contexts = materialize(
            grams.groupBy(f"context_{n}").agg(
                F.sum("adjusted").alias("total"),
                (F.sum("discount") / F.sum("adjusted")).alias("backoff"),
                F.sum("count").alias("uses"),
            )
        )
        suffixes = lower_order.select(
            F.col("key").alias(f"gram_{n - 1}"), "probability"
        )
        joined = grams.join(F.broadcast(contexts), f"context_{n}").join(
            suffixes, f"gram_{n - 1}"
        )
        lower_order = materialize(
            _interpolate(
                joined, n, F.col("total"), F.col("backoff") * F.col("probability")
            )
        )
        backoffs = contexts.select(
            F.bitwise_not(f"context_{n}"),
            F.log10("backoff"),
            F.col("uses") - 1 + oov_probability,
        )
        weight_tables += [lower_order, backoffs.toDF(*_ENTRY_COLUMNS)]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), weight_tables
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all documents labelled high quality and not toxic, with no row limit."""
    trusted_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    # Cast ids to the tables' common type before hashing. The Bloom filter only serves to reduce the join input.
    key = F.xxhash64(
        F.col("doc_id").cast(
            trusted_ids.union(docs.select("doc_id")).schema[0].dataType
        )
    )
    return docs.filter(
        bloom_filter_condition(key, trusted_ids.select(key.alias("key")))
    ).join(trusted_ids, "doc_id", "left_semi")


@materialize_result
def _distinct_texts(docs: DataFrame) -> DataFrame:
    return docs.select("text").dropna().distinct()


def train_ngram_model(trusted_docs: DataFrame, order: int = 3) -> NgramModel:
    """Train a model on the distinct non-null values of ``text``, with no limit on corpus size.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. N-grams are identified by
    64-bit hashes. If the corpus is empty, every document has perplexity 1.
    """
    stripes, discounts = None, []

    @materialize_result
    def encode_corpus(trusted_docs: DataFrame) -> DataFrame:
        nonlocal stripes
        with session_settings(
            trusted_docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            distinct_texts = _distinct_texts(trusted_docs)
        stripes = plan_stripes(distinct_texts, order)
        return encode_texts(distinct_texts, stripes.vocabulary, order - 1)

    @materialize_result
    def estimate_weights(texts: DataFrame) -> DataFrame:
        counts, local_histogram = count_ngrams(texts, stripes)
        discounts.extend(
            _estimate_order_discounts(table, n, local_histogram)
            for n, table in enumerate(counts, start=1)
        )
        return _compute_weights(counts, discounts)

    texts = encode_corpus(trusted_docs)
    weights = estimate_weights(texts)
    oov_log_probability = weights.filter(F.col("key") == EMPTY_CONTEXT).first()[
        "weight"
    ]
    return NgramModel(order, weights, oov_log_probability, texts, stripes, discounts)


def _row_hash() -> Column:
    """Return a hash shared by rows that must score the same. Including the id avoids skew from duplicate texts."""
    return F.xxhash64(to_utf8_bytes("text"), "doc_id").alias("row_hash")


@materialize_result
def _sum_stripe_weights(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Sum the stripe-local n-gram weights into ``own`` for each :func:`_row_hash` that has any."""
    encoded_docs = materialize(
        encode_texts(docs, model.stripes.vocabulary, model.order - 1, _row_hash())
    )
    local_weights = sum_local_weights(
        encoded_docs, model.texts, model.stripes, model.discounts, model.weights
    )
    return (
        encoded_docs.join(local_weights, "owner")
        .groupBy("row_hash")
        .agg(F.first("weight").alias("own"))
    )


@materialize_result
def compute_perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``log10_probability`` and ``perplexity`` for each document.

    An empty text is scored as a single end token.
    """
    local_weights = _sum_stripe_weights(docs, model)
    shared_weights = sum_ngram_weights(
        docs,
        model.weights,
        partial(_shared_keys, model.stripes),
        "doc_id",
        "lang",
        _row_hash(),
    )
    n_tokens = F.col("n_words") + 1
    log_probability = F.col("weight") + F.zeroifnull("own") + n_tokens * model.unknown
    return shared_weights.join(local_weights, "row_hash", "left").select(
        "doc_id",
        "lang",
        n_tokens.alias("n_tokens"),
        log_probability.alias("log10_probability"),
        F.pow(10.0, -log_probability / n_tokens).alias("perplexity"),
    )


def classify_by_perplexity(
    docs: DataFrame, model: NgramModel, quantile: float = 0.9
) -> DataFrame:
    """Return the output of :func:`compute_perplexities` with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the ``quantile`` of the perplexities of all documents in that language, rounded up by less than
    0.25%; tied documents get the same result. Documents with a null language form their own group.
    """
    scored = compute_perplexities(docs, model).withColumns(
        {"language": F.struct("lang"), "step": F.ceil(F.log10("perplexity") * _STEPS)}
    )
    cutoff = F.expr(f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY step)")
    cutoffs = materialize(scored.groupBy("language").agg(cutoff.alias("limit")))
    result_columns = {
        "threshold": F.pow(10.0, F.col("limit") / _STEPS),
        "kept": F.col("step") <= F.col("limit"),
    }
    return (
        scored.join(cutoffs, "language")
        .withColumns(result_columns)
        .drop("language", "step", "limit")
    )
