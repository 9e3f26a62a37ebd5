"""Near-duplicate detection with SimHash (Charikar, 2002), using bit planes to compare 64 fingerprints at a time.

Two fingerprints within the Hamming radius agree on whole blocks of bits (Manku et al., 2007), so bucketing the
distinct fingerprints by every combination of such blocks finds all matching pairs. The fingerprint itself is the only
approximation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stridelake.llm.arrays import expand_ranges, group_sums, slices_by_cost
from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.identity import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    with_document_key,
)
from stridelake.llm.tiles import split_into_tiles, link_within_tiles
from stridelake.llm.words import Words
from stridelake.operators.components import connected_components
from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize_result, materialize

_SEED = 42
_NUM_LANES = 64
_LOWER_LANE_MASKS = np.array(
    [(1 << lane) - 1 for lane in range(_NUM_LANES + 1)], np.uint64
)

# Number of fingerprint-to-block comparisons per vectorized batch.
_COMPARISONS_PER_BATCH = 1 << 14

# Cost model assumption: comparing a fingerprint with a bucket of this size costs as much as shuffling one more copy.
_MEMBERS_PER_COPY = 1000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``shingle_words`` and ``radius`` define a match; the others only affect performance.

    Fingerprints are split into bit blocks, all but ``radius`` of which form a bucket key. More blocks give smaller
    buckets but more replication: 15 copies with 21-bit keys at two blocks per key, 35 with 27-bit keys at three, and
    70 with 32-bit keys at four.
    """

    shingle_words: int = 4
    radius: int = 4
    min_key_blocks: int = 2
    slice_size: int = 4096

    def key_blocks(self, num_fingerprints: int) -> int:
        """Return the number of blocks per key with the lowest estimated cost. Fixed keys would scale quadratically."""

        def estimate_cost(key_blocks: int) -> float:
            num_blocks = self.radius + key_blocks
            bucket_size = num_fingerprints / 2 ** (64 * key_blocks / num_blocks)
            return math.comb(num_blocks, key_blocks) * (
                1 + bucket_size / _MEMBERS_PER_COPY
            )

        return min(
            range(self.min_key_blocks, self.min_key_blocks + 64), key=estimate_cost
        )

    def key_masks(self, num_fingerprints: int) -> list[int]:
        key_blocks = self.key_blocks(num_fingerprints)
        num_blocks = self.radius + key_blocks
        block_masks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        masks = [
            sum(combination) for combination in combinations(block_masks, key_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> dict:
    words = Words([b" ".join(text.split()) for text in texts])
    starts, lengths = words.windows_or_whole(shingle_words)
    data = words.data
    spans = zip(
        words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )
    bounds = np.searchsorted(starts, words.bounds)
    bit_counts = np.stack(
        [group_sums((hashes.view(np.int64) >> bit) & 1, bounds) for bit in range(64)],
        axis=1,
    )
    return {
        "fingerprint": _pack_bits(2 * bit_counts > np.diff(bounds)[:, None]).view(
            np.int64
        )
    }


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as a bigint. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts_to_struct(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint", text
    )["fingerprint"]


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints: lane ``l`` of ``planes[p, b]`` is bit ``p`` of fingerprint ``64b + l``."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _NUM_LANES))
    ).reshape(-1, _NUM_LANES, 64)
    return _pack_bits(blocks.transpose(2, 0, 1)).reshape(64, -1)


def _find_lanes_within_radius(
    radius: int,
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of one block, returning the probe index and lane of every match.

    The 64 Hamming distances accumulate in bit-sliced counters, initialized so that they overflow when the radius is
    exceeded. A comparison exits early once all of its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _LOWER_LANE_MASKS[_NUM_LANES * (initial_count >> i & 1)])
        for i in range(width)
    ]
    probe_idx = np.arange(len(probes))
    for bit in range(0, 64, 2):
        even_diff, odd_diff = (
            planes[plane, blocks] ^ -((probes >> plane) & 1) for plane in (bit, bit + 1)
        )
        # Add both planes to the lowest counter bit with a carry-save adder, then propagate the carry.
        partial_sum = even_diff ^ odd_diff
        counter_bits[0], carry = counter_bits[0] ^ partial_sum, (
            even_diff & odd_diff
        ) | (counter_bits[0] & partial_sum)
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            probe_idx, probes, blocks, lane_masks, *counter_bits = (
                array[active]
                for array in (probe_idx, probes, blocks, lane_masks, *counter_bits)
            )
    match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
    return probe_idx[match_idx], lane_idx


def find_pairs_within_radius(
    radius: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs within each tile whose ``node`` fingerprints differ in at most ``radius`` bits."""
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    next_row = np.arange(1, len(fingerprints) + 1)
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    block_counts = np.where(
        next_row < tile_end,
        (tile_end - 1) // _NUM_LANES - next_row // _NUM_LANES + 1,
        0,
    )
    for batch_slice in slices_by_cost(block_counts, _COMPARISONS_PER_BATCH):
        row_idx, block_idx = expand_ranges(
            next_row[batch_slice] // _NUM_LANES, block_counts[batch_slice]
        )
        row_idx += batch_slice.start
        start_mask, end_mask = (
            _LOWER_LANE_MASKS[
                np.clip(limit[row_idx] - block_idx * _NUM_LANES, 0, _NUM_LANES)
            ]
            for limit in (next_row, tile_end)
        )
        match_idx, lane_idx = _find_lanes_within_radius(
            radius, fingerprints[row_idx], planes, block_idx, end_mask & ~start_mask
        )
        yield row_idx[match_idx], block_idx[match_idx] * _NUM_LANES + lane_idx


def fingerprint_components(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map distinct ``node`` fingerprints to their component's minimum as ``parent``, omitting the minimum itself."""
    masks = settings.key_masks(fingerprints.count())
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select(
        F.explode(buckets).alias("bucket"), "node", F.lit(True).alias("probe")
    )
    edges = link_within_tiles(
        split_into_tiles(members, settings.slice_size),
        partial(find_pairs_within_radius, settings.radius),
    )
    return connected_components(edges)


@materialize_result
def simhash_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's minimum id, null only if all of its ids are
    null), ``is_first`` (true for the group's representative) and the document key. Texts with no words have
    fingerprint zero and are matched like any other.
    """
    node = fingerprint("text", settings.shingle_words).alias("node")
    fingerprints = materialize(docs.select("doc_id", *document_key(), node))
    distinct_nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    with_parents = distinct_nodes.join(
        fingerprint_components(distinct_nodes, settings), "node", "left"
    )
    members = materialize(
        with_parents.withColumn("parent", F.coalesce("parent", "node"))
    )
    representatives = members.groupBy("parent").agg(F.min("first").alias("first"))
    groups = join_skewed(members.drop("first"), representatives, ["parent"])
    return join_skewed(fingerprints, groups.drop("parent"), ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id") == F.col("first")).alias("is_first"),
        *DOCUMENT_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group, dropping any duplicates of that row."""
    representative_keys = (
        simhash_groups(docs, settings).filter("is_first").select(*DOCUMENT_KEY_COLUMNS)
    )
    return (
        with_document_key(docs)
        .join(representative_keys, DOCUMENT_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .select("row.*")
    )
