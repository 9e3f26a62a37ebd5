"""Partition n-grams into stripes so that one task processes all n-grams with the same context.

An n-gram is partitioned by its second-to-last word. If that word is a hot key (frequent enough to fill more than one
stripe), the key is extended with the preceding word, and so on. N-grams are shuffled as compressed payloads (parcels),
one range of stripes per pass.

A set of n-grams is an array of word hashes with one column per n-gram and the last words in the first row. Payloads
store the more compact :mod:`word_codes` instead of hashes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import GOLDEN_GAMMA, mix64, run_bounds
from stridelake.llm.batches import arrow_schema, to_record_batch, flat_map_texts
from stridelake.llm.word_codes import Vocabulary, pack, build_vocabulary, unpack
from stridelake.llm.words import BEGIN, Words
from stridelake.scratch import materialize_result, scratch_scope

# (stripe IDs, values), where values is a uint64 array with one stripe ID per column.
type Dealt = tuple[np.ndarray, np.ndarray]

# The (kind, values) payloads of one stripe, sorted by kind.
type Parcels = Iterable[tuple[int, np.ndarray]]

# Session config for the bytes of text that trigger each additional pass, up to _MOST_PASSES.
PASS_BYTES_CONFIG_KEY = "spark.stridelake.llm.ngramPassBytes"
_DEFAULT_PASS_SIZE, _MOST_PASSES = "100000000", 8

_STRIPE_TOKENS = 1 << 19
_STRIPES_PER_CORE = 2 * _MOST_PASSES

# Key of the empty context, which precedes every token.
EMPTY_CONTEXT = 0

# Each text chunk reports all its words, but longer contexts only if they occur at least this often. These statistics
# only determine the hot keys and which words get short codes, so they do not affect the n-gram counts.
_MIN_REPORTED_COUNT = 4

# Flush payloads once a task has buffered this many n-grams.
_MAX_BUFFERED_NGRAMS = 1 << 20


def ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-grams of texts padded with ``order - 1`` ``BEGIN`` tokens. Those ending in ``BEGIN`` are padding."""
    return sliding_window_view(tokens, order).T[::-1]


def hash_ngrams(words: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes into one hash per n-gram."""
    return reduce(lambda acc, word: mix64(acc * GOLDEN_GAMMA + word), words)


@dataclass(frozen=True)
class StripePartitioner:
    """Partitions n-grams of ``order`` words into ``count`` stripes. ``crowded`` holds the hot context keys."""

    order: int
    count: int
    crowded: pd.Index
    vocabulary: Vocabulary

    def _crowded_places(self, keys: np.ndarray) -> np.ndarray:
        prefix_filter = np.zeros(1 << 16, bool)
        prefix_filter[self.crowded.to_numpy() >> 48] = True
        candidates = np.flatnonzero(prefix_filter.take((keys >> 48).view(np.int64)))
        return candidates[self.crowded.get_indexer(keys.take(candidates)) >= 0]

    def stripe_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * self.count >> 32).astype(np.min_scalar_type(self.count))

    def place(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's stripe ID and depth (the length of its longest suffix that other stripes may share)."""
        keys = grams[1 % self.order].copy()
        depths = np.ones(grams.shape[1], np.int16)
        hot_idx = self._crowded_places(keys)
        for n in range(2, self.order + 1):
            keys[hot_idx] = extended_keys = hash_ngrams(
                [keys.take(hot_idx), grams[n % self.order].take(hot_idx)]
            )
            depths[hot_idx] = n
            hot_idx = hot_idx.take(self._crowded_places(extended_keys))
        return self.stripe_of(keys), depths

    def homes(self) -> np.ndarray:
        """Return stripe IDs indexed by the rank of the second-to-last word, with a final entry for unranked words.

        The sentinel ``count`` means the word alone does not determine the stripe, so :meth:`place` is required.
        """
        words = self.vocabulary.ranked.value.to_numpy()
        stripe_by_rank = np.full(
            len(words) + 1, self.count, np.min_scalar_type(self.count)
        )
        if self.order > 1:
            stripe_by_rank[:-1] = self.stripe_of(words)
            stripe_by_rank[self._crowded_places(words)] = self.count
        return stripe_by_rank

    def passes(self, texts: DataFrame) -> list[range]:
        """Split the stripes into one range per shuffle pass over the encoded ``texts``, to limit disk usage."""
        total_bytes = texts.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
        num_passes = min(
            total_bytes
            // int(
                texts.sparkSession.conf.get(PASS_BYTES_CONFIG_KEY, _DEFAULT_PASS_SIZE)
            )
            + 1,
            _MOST_PASSES,
        )
        return [
            range(self.count * i // num_passes, self.count * (i + 1) // num_passes)
            for i in range(num_passes)
        ]


def _find_frequent_contexts(order: int, texts: list[bytes]) -> dict:
    grams = ngrams(Words(texts).tokens(padding=order - 1)[0], order)
    is_valid = grams[0] != BEGIN
    words, frequencies = np.unique(grams[1 % order][is_valid], return_counts=True)
    keys = [words, np.array([EMPTY_CONTEXT], np.uint64)]
    counts = [frequencies, [is_valid.sum()]]
    for n in range(3, order + 1):
        contexts, frequencies = np.unique(
            hash_ngrams(grams[1:n])[is_valid], return_counts=True
        )
        keys.append(contexts[frequencies >= _MIN_REPORTED_COUNT])
        counts.append(frequencies[frequencies >= _MIN_REPORTED_COUNT])
    keys = np.concatenate(keys).view(np.int64)
    return {
        "key": keys,
        "is_word": np.arange(len(keys)) < len(words),
        "count": np.concatenate(counts),
    }


@materialize_result
def _context_counts(texts: DataFrame, order: int) -> DataFrame:
    partial_counts_df = flat_map_texts(
        texts,
        partial(_find_frequent_contexts, order),
        "key bigint, is_word boolean, count bigint",
    )
    return partial_counts_df.groupBy("key", "is_word").agg(
        F.sum("count").alias("count")
    )


def plan_stripes(texts: DataFrame, order: int) -> StripePartitioner:
    """Build a partitioner for ``text`` with enough stripes to fit each in a task's memory and keep all cores busy."""
    with scratch_scope():
        counts_df = _context_counts(texts, order)
        is_empty_context = F.col("key") == EMPTY_CONTEXT
        num_tokens = (
            counts_df.where(is_empty_context)
            .agg(F.zeroifnull(F.sum("count")))
            .first()[0]
        )
        num_stripes = max(
            num_tokens // _STRIPE_TOKENS,
            _STRIPES_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism,
        )
        hot_keys = counts_df.where(
            ~is_empty_context & (F.col("count") > num_tokens / num_stripes)
        ).toArrow()["key"]
        vocabulary = build_vocabulary(counts_df.where("is_word"))
    return StripePartitioner(
        order, num_stripes, pd.Index(hot_keys.to_numpy().view(np.uint64)), vocabulary
    )


def _serialize_payloads(
    buffers: dict[int, list[np.ndarray]], rising: bool
) -> Iterator[pa.RecordBatch]:
    while buffers:
        stripe_id, chunks = buffers.popitem()
        values = np.hstack(chunks)
        if rising:
            values[-1, 1:] = np.diff(values[-1])
        yield pa.record_batch(
            {"stripe": [stripe_id], "height": [len(values)], "packed": [pack(values)]}
        )


def scatter_to_stripes(
    df: DataFrame,
    kernel: Callable[[Iterable[pa.RecordBatch]], Iterable[Dealt]],
    kind: int,
    rising: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to each partition's batches and pack its output into per-stripe payloads, preserving order.

    Set ``rising`` to delta-encode the last row of each array, which saves space if it mostly increases in small steps.
    """

    def emit_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, num_buffered = defaultdict(list), 0
        for stripe_ids, values in kernel(batches):
            sort_idx = np.argsort(stripe_ids, kind="stable")
            stripe_ids = stripe_ids.take(sort_idx)
            values = values.take(sort_idx, axis=1)
            for start, end in pairwise(run_bounds(stripe_ids).tolist()):
                buffers[int(stripe_ids[start])].append(values[:, start:end])
            num_buffered += len(stripe_ids)
            if num_buffered >= _MAX_BUFFERED_NGRAMS:
                yield from _serialize_payloads(buffers, rising)
                num_buffered = 0
        yield from _serialize_payloads(buffers, rising)

    payloads_df = df.mapInArrow(
        emit_payloads, "stripe bigint, height bigint, packed array<binary>"
    )
    return payloads_df.withColumns({"kind": F.lit(kind), "rising": F.lit(rising)})


def _deserialize_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        metadata = (
            batch[name].to_pylist() for name in ("stripe", "kind", "height", "rising")
        )
        for stripe_id, kind, height, is_delta_encoded, packed in zip(
            *metadata, batch["packed"]
        ):
            values = unpack(packed.as_py()).at().reshape(height, -1)
            if is_delta_encoded:
                values[-1] = np.cumsum(values[-1])
            yield stripe_id, kind, values


def repartition_by_stripe(payloads_df: DataFrame) -> DataFrame:
    """Repartition payloads by stripe and sort them for a kernel that reads them with :func:`iter_stripes`."""
    return payloads_df.repartition("stripe").sortWithinPartitions("stripe", "kind")


def iter_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Parcels]]:
    """Yield each stripe ID in a partition with a lazy iterator over its payloads."""
    for stripe_id, group in groupby(_deserialize_payloads(batches), itemgetter(0)):
        yield stripe_id, map(itemgetter(1, 2), group)


def map_stripes(
    payloads_df: DataFrame, kernel: Callable[[Parcels], Iterable[Mapping]], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each stripe's payloads and return a DataFrame with schema ``ddl``."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, payloads in iter_stripes(batches):
            for columns in kernel(payloads):
                yield to_record_batch(columns, schema)

    return repartition_by_stripe(payloads_df).mapInArrow(process_partition, ddl)
