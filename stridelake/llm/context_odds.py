"""Per-bit odds of the byte that follows a context, scalable to any number of contexts.

A key holds a context hash in its upper 56 bits and the following byte in its lower 8. Each key seen in training has an
entry: the key and the log odds of the byte's eight bits, each conditioned on the preceding bits, quantized in steps of
1/8 and packed into one uint64. A context's entries also determine the odds of bytes never seen after it.

The most frequent contexts are broadcast because they would be hot keys in a join. The rest stay in a partitioned table
and are looked up with a join. A context has the same odds either way.
"""

from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, run_bounds
from stridelake.llm.batches import to_utf8_bytes, release_memory
from stridelake.scratch import materialize_result

# Sorted distinct keys and their occurrence counts.
type Tally = tuple[np.ndarray, np.ndarray]

# Counts the keys of every byte in a batch of texts, yielding tallies of bounded size.
type TalliesOf = Callable[[pa.Array], Iterable[Tally]]

_PSEUDO_COUNT = 0.1
_ENTRY_BYTES = 16

# Tallies are merged once this many new keys are buffered. A task emits the merged tally when it reaches this size.
_MAX_BUFFERED_KEYS = 1 << 21
_LEAST_STRIPES, _STRIPES_PER_PARTITION = 256, 4

# Batch size for key lookups, chosen to fit in a core's cache.
_KEYS_PER_SLICE = 1 << 14

# The rare-context filter is a byte table indexed by hash prefix. Its index has this many more bits than a slot index.
_RARE_FILTER_BITS = 3

# Contexts of similar frequency are bucketed by hash so that the broadcast can be filled close to its limit.
_LEVELS_PER_DOUBLING, _LOTS_PER_LEVEL = 4, 256

# Number of leading bits that two bytes share, indexed by their XOR.
_COMMON_PREFIX_BITS = np.array(
    [8 - difference.bit_length() for difference in range(256)], np.int8
)


def merge_tallies(tallies: list[Tally]) -> Tally:
    keys, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    counts = counts.take(order)
    starts = run_bounds(keys)[:-1]
    return keys.take(starts), np.add.reduceat(counts, starts)


def _merge_tallies_buffered(
    tallies: Iterable[Tally], flush_threshold: float = np.inf
) -> Iterator[Tally]:
    """Merge tallies incrementally, flushing whenever the merged tally has at least ``flush_threshold`` keys."""
    buffered, num_new_keys = [], 0
    for tally in tallies:
        buffered.append(tally)
        num_new_keys += len(tally[0])
        if num_new_keys >= _MAX_BUFFERED_KEYS:
            buffered = [merge_tallies(buffered)]
            num_new_keys = 0
            if len(buffered[0][0]) >= flush_threshold:
                yield buffered.pop()
    if buffered:
        yield merge_tallies(buffered)


def tally_of(held: list[np.ndarray]) -> Tally:
    keys = np.concatenate(held, axis=None)
    held.clear()
    keys.sort()
    bounds = run_bounds(keys)
    return keys.take(bounds[:-1]), np.diff(bounds)


def sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> Tally:
    grouped = (
        pa.table({"key": keys, "count": counts})
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return merge_tallies([(grouped["key"].to_numpy(), grouped["count_sum"].to_numpy())])


def _count_keys(
    tallies_of: TalliesOf, stripes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one task's key counts, range-partitioned into stripes so that no context spans two stripes."""
    tallies = (tally for batch in batches for tally in tallies_of(batch["text"]))
    for keys, counts in _merge_tallies_buffered(tallies, _MAX_BUFFERED_KEYS):
        stripe_ids = ((keys >> 32) * stripes >> 32).view(np.int64)
        bounds = run_bounds(stripe_ids).tolist()
        for span in map(slice, bounds, bounds[1:]):
            offsets = pa.array([0, span.stop - span.start], pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, values[span].view(np.int64))
                for values in (keys, counts)
            ]
            yield pa.record_batch(
                [stripe_ids[span][:1], *lists], ["stripe", "keys", "counts"]
            )


def _log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    cumulative_counts = sizes_to_bounds(counts)
    quantized = np.empty((len(keys), 8), np.int8)

    def count_by_prefix(prefix_bits: int) -> np.ndarray:
        bounds = run_bounds(keys >> (8 - prefix_bits))
        return np.diff(cumulative_counts[bounds]).repeat(np.diff(bounds))

    count = count_by_prefix(0)
    for bit in range(8):
        total, count = count, count_by_prefix(bit + 1)
        quantized[:, bit] = np.round(
            8 * np.log((count + _PSEUDO_COUNT) / (total - count + _PSEUDO_COUNT))
        ).clip(-127, 127)
    return quantized.view(np.uint64).ravel()


def _aggregate_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies = (
        (
            batch["keys"].flatten().to_numpy().view(np.uint64),
            batch["counts"].flatten().to_numpy(),
        )
        for batch in batches
    )
    for keys, counts in _merge_tallies_buffered(tallies):
        bounds = run_bounds(keys >> 8)
        entries = np.stack([keys, _log_odds(keys, counts)], axis=1)
        buffers = [
            None,
            pa.py_buffer((bounds * _ENTRY_BYTES).astype(np.int32)),
            pa.py_buffer(entries.tobytes()),
        ]
        yield pa.record_batch(
            {
                "context": (keys[bounds[:-1]] >> 8).view(np.int64),
                "frequency": np.add.reduceat(counts, bounds[:-1]),
                "entries": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
            }
        )


@materialize_result
def _count_contexts(docs: DataFrame, tallies_of: TalliesOf) -> DataFrame:
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_keys = partial(
        _count_keys,
        tallies_of,
        max(_LEAST_STRIPES, _STRIPES_PER_PARTITION * num_partitions),
    )
    return (
        docs.select(to_utf8_bytes("text").alias("text"))
        .mapInArrow(
            count_keys, "stripe bigint, keys array<bigint>, counts array<bigint>"
        )
        .groupBy("stripe")
        .applyInArrow(
            _aggregate_stripe, "context bigint, frequency bigint, entries binary"
        )
    )


def _unpack_entries(entries: pa.Array) -> np.ndarray:
    """Unpack binary context entries into an array with one (key, odds) row per entry."""
    if not len(entries):
        return np.empty((0, 2), np.uint64)
    entries = entries.cast(pa.large_binary())
    _, offsets, data = entries.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [entries.offset, entries.offset + len(entries)]
    ].tolist()
    return np.frombuffer(data[start:end], np.uint64).reshape(-1, 2)


class _ContextEntries:
    """All entries for a set of distinct contexts, sorted by key."""

    def __init__(self, parts: list[np.ndarray]):
        self.keys = np.concatenate(
            [np.empty(0, np.uint64), *(entries[:, 0] for entries in parts)]
        )
        self.keys.sort()
        self.odds = np.empty_like(self.keys)
        for entries in parts:
            self.odds[np.searchsorted(self.keys, entries[:, 0])] = entries[:, 1]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the odds of ``keys`` and the indices of keys with a missing context, which get even odds."""
        if not len(self.keys):
            return np.zeros_like(keys), np.arange(len(keys))
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self.keys[:-1], keys.take(order))
        odds = self.odds.take(positions)
        unseen = np.flatnonzero(self.keys.take(positions) != keys)

        # An unseen byte takes the log odds of the closest seen byte over their common prefix, the negated log odds at
        # the first differing bit, and even odds after that.
        keys, upper = keys[unseen], positions[unseen]
        closest = upper - ((self.keys[upper - 1] ^ keys) < (self.keys[upper] ^ keys))
        difference = self.keys[closest] ^ keys
        prefix_bits = np.where(
            difference < 256, _COMMON_PREFIX_BITS[difference.astype(np.uint8)], -1
        )[:, None]
        signs = (np.arange(8) < prefix_bits).astype(np.int8) - (
            np.arange(8) == prefix_bits
        )
        odds[unseen] = (self.odds[closest].view(np.int8) * signs.ravel()).view(
            np.uint64
        )
        return odds, unseen[difference >= 256]


def _key_slices(keys: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _KEYS_PER_SLICE)
        for start in range(0, len(keys), _KEYS_PER_SLICE)
    )


class FrequentContexts:
    """Broadcast lookup table of frequent contexts.

    A direct-mapped cache holds the most likely entry for each slot, so most keys avoid a binary search.
    ``rare_filter`` is indexed by a key's leading bits and flags whether any rare context has that prefix.
    """

    def __init__(self, contexts: pa.Table, rare_filter: np.ndarray, slot_bits: int):
        batches = contexts.to_batches()
        self._shift = 64 - slot_bits
        parts = [_unpack_entries(batch["entries"]) for batch in batches]
        self._entries = _ContextEntries(parts)
        self._marks = rare_filter
        self._slots = np.zeros((1 << slot_bits, 2), np.uint64)
        max_counts = np.zeros(1 << slot_bits, np.float32)
        for batch, entries in zip(batches, parts):
            expected_counts = (
                batch["frequency"]
                .to_numpy()
                .astype(np.float32)
                .repeat(batch["size"].to_numpy())
            )
            for quantized in entries.view(np.int8)[:, 8:].T:
                expected_counts /= 1 + np.exp(quantized / np.float32(-8))
            slots = self._slots_of(entries[:, 0])
            np.maximum.at(max_counts, slots, expected_counts)
            is_most_likely = expected_counts == max_counts[slots]
            self._slots[slots[is_most_likely]] = entries[is_most_likely]

    def __setstate__(self, state: dict) -> None:
        # Copy the arrays: NumPy requests huge pages, which speed up random reads, only for arrays it allocates itself.
        self.__dict__ = deepcopy(state)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> self._shift).view(np.int64)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the odds of ``keys`` and the indices of keys with a missing context, which get even odds."""
        odds = np.empty_like(keys)
        is_miss = np.empty(len(keys), bool)
        for span in _key_slices(keys):
            cached = self._slots.take(self._slots_of(keys[span]), axis=0, mode="wrap")
            odds[span], is_miss[span] = cached[:, 1], cached[:, 0] != keys[span]
        cache_misses = np.flatnonzero(is_miss)
        odds[cache_misses], missing = self._entries.find(keys.take(cache_misses))
        return odds, cache_misses[missing]

    def absent(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of ``keys`` whose context is not in the broadcast and may be in the rare table."""
        prefixes = (
            (keys[span] >> self._shift - _RARE_FILTER_BITS).view(np.int64)
            for span in _key_slices(keys)
        )
        candidates = np.flatnonzero(
            np.concatenate([self._marks.take(bits, mode="wrap") for bits in prefixes])
        )
        return candidates[self._find(keys.take(candidates))[1]]

    def odds(self, keys: np.ndarray, rare_entries: pa.Array) -> np.ndarray:
        """Return the odds of a 2-D array of ``keys``, falling back to ``rare_entries`` for rare contexts."""
        odds, missing = self._find(keys.ravel())
        odds[missing] = _ContextEntries([_unpack_entries(rare_entries.unique())]).find(
            keys.take(missing)
        )[0]
        return odds.reshape(keys.shape)


@dataclass(frozen=True)
class ContextOdds:
    """Fitted odds: ``table`` holds every ``context`` and its ``entries``, split into ``frequent`` and ``rare``."""

    table: DataFrame
    frequent: Broadcast
    rare: DataFrame


def _frequent_context_filter(table: DataFrame, limit: int) -> Column:
    """Return a predicate that selects the most frequent contexts, up to a total of ``limit`` entries."""
    level = (
        F.floor(_LEVELS_PER_DOUBLING * F.log2("frequency")) * _LOTS_PER_LEVEL
        + F.col("context") % _LOTS_PER_LEVEL
    )
    levels = sorted(table.groupBy(level).agg(F.sum("size")).collect(), reverse=True)
    excluded = [
        value
        for (value, _), total in zip(levels, accumulate(size for _, size in levels))
        if total > limit
    ]
    return level > excluded[0] if excluded else F.lit(True)


def _marks(contexts: DataFrame, bits: int) -> np.ndarray:
    """Build a boolean filter that flags, for each prefix of length ``bits``, whether any ``context`` starts with it."""
    prefixes = contexts.select(F.shiftright("context", 56 - bits).alias("mark"))
    masks = F.bit_or(F.expr("shiftleft(1L, int(mark & 63))")).alias("mask")
    nonzero = prefixes.groupBy(F.shiftright("mark", 6)).agg(masks).toArrow()
    bitmap = np.zeros(1 << bits - 6, "<i8")
    bitmap[nonzero[0].to_numpy()] = nonzero["mask"].to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def fit_context_odds(
    docs: DataFrame, tallies_of: TalliesOf, slot_bits: int
) -> ContextOdds:
    """Fit odds from the key counts of ``text``.

    The broadcast has ``2 ** slot_bits`` cache slots and up to four times as many entries.
    """
    table = _count_contexts(docs, tallies_of).withColumn(
        "size", (F.length("entries") / _ENTRY_BYTES).cast("smallint")
    )
    is_frequent = _frequent_context_filter(table, 4 << slot_bits)
    rare = table.filter(~is_frequent).select("context", "entries")
    rare_filter = _marks(rare, slot_bits + _RARE_FILTER_BITS)
    frequent = FrequentContexts(
        table.filter(is_frequent).drop("context").toArrow(), rare_filter, slot_bits
    )
    release_memory()
    return ContextOdds(table, docs.sparkSession.sparkContext.broadcast(frequent), rare)
