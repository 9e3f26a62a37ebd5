"""Sum n-gram weights per document using a lookup table of any size.

The table stays distributed and is joined on the n-gram hash. Two bounded-size broadcasts reduce join size and skew:
the most frequent n-grams, which would be hot keys, are looked up map-side, and a Bloom filter drops n-grams that
are definitely not in the table. Neither optimisation changes the results.
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import group_sums, build_list_array
from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.words import Words
from stridelake.scratch import materialize_result, materialize

# Returns the concatenated n-gram hashes for a batch of texts, and each text's bounds in that array.
type KeysOf = Callable[[Words], tuple[np.ndarray, np.ndarray]]

# Session config for the maximum number of n-grams to broadcast (16 bytes each).
BROADCAST_NGRAMS_CONF = "spark.stridelake.llm.broadcastNgrams"
_DEFAULT_BROADCAST_NGRAMS = "1000000"
_LEVELS_PER_DOUBLING = 4

# Maximum Bloom filter size in 64-bit words. A key's low bits select three bits to set; its high bits select the word.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18

# Weights are summed as fixed-point multiples of this unit, so results do not depend on summation order.
WEIGHT_UNIT = 2.0**-32


def _select_broadcast_ngrams(table: DataFrame) -> tuple[Column, int]:
    """Return a predicate for the most frequent n-grams that fit the broadcast limit, and the number excluded."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_NGRAMS_CONF, _DEFAULT_BROADCAST_NGRAMS)
    )
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("frequency"))
    histogram = sorted(table.groupBy(bucket).count().collect(), reverse=True)
    excluded = [
        row
        for row, total in zip(histogram, accumulate(size for _, size in histogram))
        if total > limit
    ]
    return bucket > excluded[0][0] if excluded else F.lit(True), sum(
        size for _, size in excluded
    )


def _build_bloom_filter(table: DataFrame, num_keys: int) -> np.ndarray:
    bitset = np.zeros(min(num_keys // 4 + 1, _BLOOM_FILTER_WORDS), np.int64)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    word_index = F.shiftrightunsigned("key", _WORD_SHIFT) % len(bitset)
    word_masks = (
        table.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset.view(np.uint64)


def _bloom_might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = bitset[((keys >> _WORD_SHIFT) % len(bitset)).view(np.int64)]
    return (
        np.bitwise_and.reduce(
            [bits >> ((keys >> shift) & 63) for shift in _BLOOM_FILTER_SHIFTS]
        )
        & 1
        == 1
    )


def bloom_filter_condition(key: Column, table: DataFrame) -> Column:
    """Return a predicate testing if a 64-bit hash is a ``key`` of ``table``, with rare false positives and no false negatives."""
    bloom = table.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(table, table.count())
    )

    @F.arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(
            _bloom_might_contain(bloom.value, keys.to_numpy().view(np.uint64))
        )

    return might_contain(key)


@materialize_result
def sum_ngram_weights(
    docs: DataFrame, table: DataFrame, keys_of: KeysOf, *carried: Column | str
) -> DataFrame:
    """Sum the n-gram weights of each ``text`` using a materialized table of ``key``, ``weight`` and ``frequency``.

    ``frequency`` is any positive estimate of how often the n-gram occurs. Returns the ``carried`` columns, ``n_words``,
    ``n_found`` (n-gram occurrences matched in the table) and ``weight`` (their total weight).
    """
    in_head, tail_size = _select_broadcast_ngrams(table)
    lookup_cols = "key", F.round(F.col("weight") / WEIGHT_UNIT).cast("bigint").alias(
        "units"
    )
    head = table.where(in_head).select(*lookup_cols).toArrow()
    tail = table.where(~in_head).select(*lookup_cols)
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(head["key"].to_numpy()),
            np.append(head["units"].to_numpy(), 0),
            _build_bloom_filter(tail, tail_size),
        )
    )

    def look_up_ngrams(texts: list[bytes]) -> dict:
        head_keys, head_units, bloom = lookup_broadcast.value
        words = Words(texts)
        keys, bounds = keys_of(words)
        head_indices = head_keys.get_indexer(keys.view(np.int64))
        misses = np.flatnonzero(head_indices < 0)
        candidates = misses[_bloom_might_contain(bloom, keys[misses])]
        return {
            "n_words": words.counts,
            "n_found": group_sums(head_indices >= 0, bounds),
            "units": group_sums(head_units[head_indices], bounds),
            "asked": build_list_array(
                np.searchsorted(bounds, candidates, "right") - 1,
                len(texts),
                keys[candidates].view(np.int64),
            ),
        }

    map_side_result = map_texts_to_struct(
        look_up_ngrams,
        "n_words bigint, n_found bigint, units bigint, asked array<bigint>",
        "text",
    )
    partial_sums = docs.select(
        F.struct(*carried).alias("carried"), map_side_result.alias("local")
    ).select("carried", "local.*")
    # Materialize the non-deterministic row ids before using them, so a task retry cannot change them.
    partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    tail_sums = (
        partial_sums.select("row", F.explode("asked").alias("key"))
        .join(tail, "key")
        .groupBy("row")
        .agg(F.count("*").alias("more_found"), F.sum("units").alias("more_units"))
    )
    return partial_sums.join(tail_sums, "row", "left").select(
        "carried.*",
        "n_words",
        (F.col("n_found") + F.zeroifnull("more_found")).alias("n_found"),
        ((F.col("units") + F.zeroifnull("more_units")) * WEIGHT_UNIT).alias("weight"),
    )
