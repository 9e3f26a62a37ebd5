"""Per-stripe n-gram counting and weighting for a Kneser-Ney model.

A stripe holds all occurrences of its local n-grams, those whose context is not a hot key, so it computes their counts
and weights independently. Their shortest suffixes are shared with other stripes: each stripe emits partial counts for
these and receives their global probabilities.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import group_sums, build_list_array, run_bounds
from stridelake.llm.ngram_stripes import (
    Dealt,
    Parcels,
    StripePartitioner,
    iter_stripes,
    scatter_to_stripes,
    repartition_by_stripe,
    hash_ngrams,
    ngrams,
    map_stripes,
)
from stridelake.llm.weights import WEIGHT_UNIT
from stridelake.llm.word_codes import BEGIN_CODE, TokenBlock, iter_token_blocks
from stridelake.scratch import materialize

# Discounts for counts of 1, 2 and 3+, for each order starting at unigrams.
type Discounts = Sequence[tuple[float, float, float]]

# Payload kinds: training n-grams with counts, shared keys with probabilities, query n-grams with owners.
_COUNTED, _SHARED, _ASKED = range(3)

# Sentinel source for a partial count that comes from a higher-order shared n-gram rather than a stripe.
_NO_STRIPE = -1


class _NgramLevel(NamedTuple):
    """Distinct n-grams of one order. Below the highest order, ``adjusted`` is the continuation count."""

    grams: np.ndarray
    adjusted: np.ndarray
    counts: np.ndarray


def key_columns(order: int) -> dict[str, slice]:
    """Map the key column names for an n-gram's suffixes and their contexts to the word slices they cover."""
    gram_columns = {f"gram_{n}": slice(n) for n in range(1, order + 1)}
    return gram_columns | {f"context_{n}": slice(1, n) for n in range(2, order + 1)}


def _factorize_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group identical n-grams, returning each n-gram's group ID and one representative index per group."""
    group_ids, keys = pd.factorize(hash_ngrams(grams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[group_ids] = np.arange(len(group_ids))
    return group_ids, unique_idx


def _iter_pass_ngrams(
    stripes: StripePartitioner,
    stripe_range: range,
    batches: Iterable[pa.RecordBatch],
    max_depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's stripe IDs, word codes and owners for n-grams in ``stripe_range`` up to ``max_depth``."""
    stripe_by_rank = stripes.homes()
    offsets = np.arange(stripes.order)[::-1, None]
    for owners, bounds, codes in iter_token_blocks(batches):
        ranks = ngrams(codes.small, stripes.order)
        stripe_ids = stripe_by_rank.take(ranks[1 % stripes.order], mode="clip")
        unassigned = np.flatnonzero(stripe_ids == stripes.count)
        assigned_ids, depths = stripes.place(
            stripes.vocabulary.hashes(codes.at(unassigned + offsets))
        )
        stripe_ids[unassigned] = np.where(
            depths <= max_depth, assigned_ids, stripes.count
        )
        selected = np.flatnonzero(
            (stripe_ids >= stripe_range.start)
            & (stripe_ids < stripe_range.stop)
            & (ranks[0] != BEGIN_CODE)
        )
        yield stripe_ids.take(selected), codes.at(selected + offsets), owners.repeat(
            np.diff(np.searchsorted(selected, bounds))
        )


def _blocks_for_pass(
    texts: DataFrame, stripes: StripePartitioner, stripe_range: range
) -> DataFrame:
    """Select the token blocks, coalescing more for smaller stripe ranges so each task can fill its payloads."""
    blocks_df = texts.select(*TokenBlock._fields)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return blocks_df.coalesce(
        max(
            blocks_df.rdd.getNumPartitions() * len(stripe_range) // stripes.count,
            parallelism,
        )
    )


def _scatter_training_ngrams(
    texts: DataFrame, stripes: StripePartitioner, stripe_range: range
) -> DataFrame:
    def emit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Dealt]:
        for stripe_ids, grams, _ in _iter_pass_ngrams(
            stripes, stripe_range, batches, stripes.order
        ):
            group_ids, unique_idx = _factorize_ngrams(grams)
            yield stripe_ids.take(unique_idx), np.vstack(
                [grams.take(unique_idx, axis=1), np.bincount(group_ids).view(np.uint64)]
            )

    return scatter_to_stripes(
        _blocks_for_pass(texts, stripes, stripe_range), emit_counts, _COUNTED
    )


def _scatter_shared_ngrams(shared_df: DataFrame, stripe_range: range) -> DataFrame:
    def emit_probabilities(batches: Iterable[pa.RecordBatch]) -> Iterator[Dealt]:
        for batch in batches:
            stripe_ids, *value_columns = (column.to_numpy() for column in batch.columns)
            yield stripe_ids, np.stack(
                [values.view(np.uint64) for values in value_columns]
            )

    exploded_df = shared_df.select(
        F.explode("stripes").alias("stripe"), "key", "probability"
    )
    return scatter_to_stripes(
        exploded_df.where(
            F.col("stripe").between(stripe_range.start, stripe_range.stop - 1)
        ),
        emit_probabilities,
        _SHARED,
    )


def _scatter_query_ngrams(
    docs: DataFrame, stripes: StripePartitioner, stripe_range: range
) -> DataFrame:
    def emit_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[Dealt]:
        for stripe_ids, grams, owners in _iter_pass_ngrams(
            stripes, stripe_range, batches, stripes.order - 1
        ):
            yield stripe_ids, np.vstack([grams, owners])

    return scatter_to_stripes(
        _blocks_for_pass(docs, stripes, stripe_range), emit_queries, _ASKED, rising=True
    )


def _iter_levels(
    stripes: StripePartitioner, ngram_counts: np.ndarray
) -> Iterator[tuple[_NgramLevel, _NgramLevel]]:
    """Yield a stripe's local and shared n-grams for each order, highest first."""
    grams, adjusted, counts = (
        stripes.vocabulary.hashes(ngram_counts[:-1]),
        ngram_counts[-1],
        ngram_counts[-1],
    )
    depths = stripes.place(grams)[1]
    for n in range(stripes.order, 0, -1):
        group_ids, unique_idx = _factorize_ngrams(grams[:n])
        sums = (
            np.bincount(group_ids, values).astype(np.int64)
            for values in (adjusted, counts)
        )
        level, depths = (grams[:n].take(unique_idx, axis=1), *sums), depths.take(
            unique_idx
        )
        local, shared = (
            _NgramLevel(*(field.compress(mask, axis=-1) for field in level))
            for mask in (depths < n, depths == n)
        )
        yield local, shared
        grams, adjusted, counts, depths = (
            local.grams,
            np.ones_like(local.counts),
            local.counts,
            depths[depths < n],
        )


def _partition_partial_counts(
    stripes: StripePartitioner,
    n: int,
    source_stripe: int,
    adjusted: np.ndarray,
    counts: np.ndarray,
    keys: Sequence[np.ndarray],
) -> Dealt:
    """Partition partial counts by n-gram into the stripes for order ``n``. ``keys`` follows :func:`key_columns`.

    Each order has its own ``stripes.count`` stripes. Order zero is reserved for the counts of counts of local n-grams,
    which are keyed only by n-gram order.
    """
    partial_counts = np.zeros(
        (3 + len(key_columns(stripes.order)), len(counts)), np.int64
    )
    for row, values in enumerate((source_stripe, adjusted, counts, *keys)):
        partial_counts[row] = values
    target_stripe = (
        stripes.stripe_of(keys[n - 1].view(np.uint64)) if n else source_stripe
    )
    return np.full(len(counts), n * stripes.count) + target_stripe, partial_counts.view(
        np.uint64
    )


def _count_stripes(
    stripes: StripePartitioner, batches: Iterable[pa.RecordBatch]
) -> Iterator[Dealt]:
    for stripe_id, parcels in iter_stripes(batches):
        for local, shared in _iter_levels(
            stripes, np.hstack([values for _, values in parcels])
        ):
            n, count_values = len(local.grams), np.arange(1, 5)
            keys = [
                hash_ngrams(shared.grams[word_slice])
                for word_slice in key_columns(n).values()
            ]
            yield _partition_partial_counts(
                stripes, n, stripe_id, shared.adjusted, shared.counts, keys
            )
            counts_of_counts = (local.adjusted == count_values[:, None]).sum(axis=1)
            yield _partition_partial_counts(
                stripes,
                0,
                stripe_id,
                count_values,
                counts_of_counts,
                [np.full(len(count_values), n)],
            )


def _unpack_tallies(parcels: Parcels) -> Iterator[dict]:
    for _, partial_counts in parcels:
        yield dict(zip(("adjusted", "count", "n"), partial_counts[1:].view(np.int64)))


def _suffix_partial_counts(
    higher_order_df: DataFrame, stripes: StripePartitioner, n: int
) -> DataFrame:
    """Return the partial counts that shared n-grams of order ``n + 1`` contribute to their suffixes."""

    def emit_partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Dealt]:
        for batch in batches:
            counts, *keys = (column.to_numpy() for column in batch.columns)
            yield _partition_partial_counts(
                stripes, n, _NO_STRIPE, np.ones_like(counts), counts, keys
            )

    return scatter_to_stripes(
        higher_order_df.select("count", *key_columns(n)), emit_partial_counts, _COUNTED
    )


def _sum_partial_counts(n: int, parcels: Parcels) -> Iterator[dict]:
    source_stripes, adjusted, counts, *keys = np.hstack(
        [values for _, values in parcels]
    ).view(np.int64)
    group_ids, unique_idx = _factorize_ngrams(keys[n - 1][None])
    source_idx = np.flatnonzero(source_stripes != _NO_STRIPE)
    source_idx = source_idx.take(np.argsort(group_ids.take(source_idx)))
    yield {name: key.take(unique_idx) for name, key in zip(key_columns(n), keys)} | {
        "adjusted": np.bincount(group_ids, adjusted).astype(np.int64),
        "count": np.bincount(group_ids, counts).astype(np.int64),
        "stripes": build_list_array(
            group_ids.take(source_idx), len(unique_idx), source_stripes.take(source_idx)
        ),
    }


def count_ngrams(
    texts: DataFrame, stripes: StripePartitioner
) -> tuple[list[DataFrame], dict[tuple[int, int], int]]:
    """Count the n-grams of all encoded ``texts``.

    Returns one DataFrame of shared n-grams per order, starting at unigrams, with their :func:`key_columns`,
    ``adjusted`` count, raw ``count`` and source ``stripes``. Also returns the number of local n-grams, keyed by order
    and adjusted count (1 to 4).
    """
    pass_dfs = (
        materialize(
            scatter_to_stripes(
                repartition_by_stripe(
                    _scatter_training_ngrams(texts, stripes, stripe_range)
                ),
                partial(_count_stripes, stripes),
                _COUNTED,
            )
        )
        for stripe_range in stripes.passes(texts)
    )
    partial_counts_df = reduce(DataFrame.union, pass_dfs)
    order_col = F.floor(F.col("stripe") / stripes.count)
    shared_dfs = []
    for n in range(stripes.order, 0, -1):
        payloads_df = partial_counts_df.where(order_col == n)
        if shared_dfs:
            payloads_df = payloads_df.union(
                _suffix_partial_counts(shared_dfs[0], stripes, n)
            )
        ddl = ", ".join(
            f"{name} bigint" for name in (*key_columns(n), "adjusted", "count")
        )
        shared_dfs.insert(
            0,
            materialize(
                map_stripes(
                    payloads_df,
                    partial(_sum_partial_counts, n),
                    f"{ddl}, stripes array<bigint>",
                )
            ),
        )
    tallies_df = map_stripes(
        partial_counts_df.where(order_col == 0),
        _unpack_tallies,
        "n bigint, adjusted bigint, count bigint",
    )
    counts_of_counts = tallies_df.groupBy("n", "adjusted").sum("count").collect()
    return shared_dfs, {
        (n, adjusted): num_ngrams for n, adjusted, num_ngrams in counts_of_counts
    }


def _look_up(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorized lookup from hashes to values that returns zero for misses. ``keys`` must be unique.

    Most hashes are resolved by their low bits alone, which is faster than an index lookup for each.
    """
    mask = (1 << (4 * len(keys)).bit_length()) - 1
    key_idx = np.arange(len(keys), dtype=np.int32)
    slots = (keys & mask).view(np.int64)
    hash_table = np.full(mask + 1, -1, np.int32)
    hash_table[slots] = key_idx
    overflow = np.flatnonzero(hash_table.take(slots) != key_idx)
    overflow_index, overflow = pd.Index(keys.take(overflow)), np.append(overflow, -1)
    keys, values = np.pad(keys, (0, 1)), np.pad(values, (0, 1))

    def get_values(hashes: np.ndarray) -> np.ndarray:
        positions = hash_table.take((hashes & mask).view(np.int64)).astype(np.int64)
        collisions = np.flatnonzero((positions >= 0) & (keys.take(positions) != hashes))
        positions[collisions] = overflow.take(
            overflow_index.get_indexer(hashes.take(collisions))
        )
        return values.take(positions)

    return get_values


def _local_weight_tables(
    stripes: StripePartitioner,
    discounts: Discounts,
    ngram_counts: np.ndarray,
    shared: np.ndarray,
) -> Iterator[tuple[slice, Callable[[np.ndarray], np.ndarray]]]:
    """Yield pairs of an n-gram word slice and a lookup from its hash to a weight in multiples of ``WEIGHT_UNIT``."""
    keys = shared[0]
    probabilities = shared[1].view(np.float64)
    for (grams, adjusted, _), _ in reversed(
        list(_iter_levels(stripes, ngram_counts))[:-1]
    ):
        n, local_keys = len(grams), hash_ngrams(grams)
        discount = np.take(discounts[n - 1], adjusted - 1, mode="clip")
        context_ids, contexts = pd.factorize(hash_ngrams(grams[1:]))
        totals = np.bincount(context_ids, adjusted)
        backoffs = np.bincount(context_ids, discount) / totals
        backoff_probability = backoffs[context_ids] * _look_up(keys, probabilities)(
            hash_ngrams(grams[:-1])
        )
        probability = (adjusted - discount) / totals[context_ids] + backoff_probability
        gains = probability / backoff_probability
        for word_slice, lookup_keys, factors in (
            (slice(1, n), contexts, backoffs),
            (slice(n), local_keys, gains),
        ):
            yield word_slice, _look_up(
                lookup_keys, np.round(np.log10(factors) / WEIGHT_UNIT).astype(np.int64)
            )
        keys = np.append(keys, local_keys)
        probabilities = np.append(probabilities, probability)


def _score_stripe(
    stripes: StripePartitioner, discounts: Discounts, parcels: Parcels
) -> Iterator[dict]:
    model_arrays = []
    for kind, group in groupby(parcels, itemgetter(0)):
        if kind != _ASKED:
            model_arrays.append(np.hstack([values for _, values in group]))
        elif model_arrays:
            weight_tables = list(
                _local_weight_tables(stripes, discounts, *model_arrays)
            )
            for _, queries in group:
                grams = stripes.vocabulary.hashes(queries[:-1])
                units = sum(
                    get_units(hash_ngrams(grams[word_slice]))
                    for word_slice, get_units in weight_tables
                )
                bounds = run_bounds(queries[-1])
                yield {
                    "owner": queries[-1, bounds[:-1]].view(np.int64),
                    "units": group_sums(units, bounds),
                }


def sum_local_weights(
    docs: DataFrame,
    texts: DataFrame,
    stripes: StripePartitioner,
    discounts: Discounts,
    shared_df: DataFrame,
) -> DataFrame:
    """Return the total ``weight`` of stripe-local n-grams for each ``owner`` in the encoded ``docs`` that has any.

    Counts come from the encoded ``texts``. ``shared_df`` provides the ``key``, ``probability`` and ``stripes`` of the
    shared n-grams.
    """
    kernel = partial(_score_stripe, stripes, discounts)
    pass_dfs = []
    for stripe_range in stripes.passes(
        docs.select("n_bytes").union(texts.select("n_bytes"))
    ):
        payload_dfs = (
            _scatter_training_ngrams(texts, stripes, stripe_range),
            _scatter_shared_ngrams(shared_df, stripe_range),
            _scatter_query_ngrams(docs, stripes, stripe_range),
        )
        scores_df = map_stripes(
            reduce(DataFrame.union, payload_dfs), kernel, "owner bigint, units bigint"
        )
        # Skip map-side aggregation, since a task rarely has more than one score for the same text.
        pass_dfs.append(
            materialize(_sum_units_by_owner(scores_df.repartition("owner")))
        )
    return _sum_units_by_owner(reduce(DataFrame.union, pass_dfs)).select(
        "owner", (F.col("units") * WEIGHT_UNIT).alias("weight")
    )


def _sum_units_by_owner(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy("owner").agg(F.sum("units").alias("units"))
