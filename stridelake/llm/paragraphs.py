"""Detect near-duplicate paragraphs using MinHash LSH, exact Jaccard verification and connected components.

Identical paragraphs are deduplicated before comparison. Each bucket's members are verified against a single hub, which
resolves a highly similar group of any size in linear time. Members left outside the hub's component are then verified
against every member, so no candidate pair that could merge two components is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    expand_ranges,
    group_sums,
    build_list_array,
    mix64,
    window_hashes,
)
from stridelake.llm.tiles import split_into_tiles, link_within_tiles
from stridelake.llm.words import Words
from stridelake.operators.components import connected_components
from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize_result, materialize

SKETCHES_DDL = (
    "array<struct<node: bigint, start: int, end: int, buckets: array<bigint>>>"
)

# Number of distinct shingles per matrix product when counting overlaps.
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class LshConfig:
    """LSH settings for linking paragraphs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair at exactly the threshold collides with probability at least ``recall``; more similar pairs are more likely
    to collide. ``slice_size`` only controls how the work is split.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    slice_size: int = 512

    def tune(self) -> tuple[int, int]:
        """Return (bands, rows per band) meeting the target recall, maximizing rows to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            band_match_prob = self.threshold**rows_per_band
            num_bands = (
                math.ceil(math.log1p(-self.recall) / math.log1p(-band_match_prob))
                if band_match_prob < 1
                else 1
            )
            if num_bands * rows_per_band <= self.max_hashes:
                return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_long_lines(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of lines with at least ``min_words`` words."""
    line_bounds = words.line_bounds()
    long_idx = np.flatnonzero(np.diff(line_bounds) >= min_words)
    return line_bounds[long_idx], line_bounds[long_idx + 1]


def sketch_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, banding: LshConfig
) -> pa.ListArray:
    """Return the content hash, word offsets and per-band buckets of each span with at least one shingle, per text."""
    has_shingle = ends - starts >= banding.shingle_words
    starts = starts[has_shingle]
    ends = ends[has_shingle]
    sizes = ends - starts - banding.shingle_words + 1
    shingles = window_hashes(words.hashes, banding.shingle_words)[
        expand_ranges(starts, sizes)[1]
    ]
    bounds = sizes_to_bounds(sizes)
    num_bands, rows_per_band = banding.tune()
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    shingles_u32 = shingles.astype(np.uint32)
    signature = np.stack(
        [
            np.minimum.reduceat(shingles_u32 * multiplier, bounds[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )
    buckets = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        buckets = mix64(buckets * GOLDEN_GAMMA + signature[:, row::rows_per_band])
    text_idx = words.owners[starts]
    fields = {
        "node": group_sums(shingles, bounds, np.uint64).view(np.int64),
        "start": starts - words.bounds[text_idx],
        "end": ends - words.bounds[text_idx],
        "buckets": build_list_array(
            np.arange(buckets.size) // num_bands,
            len(starts),
            buckets.ravel().view(np.int64),
        ),
    }
    return build_list_array(text_idx, len(words.counts), fields)


@materialize_result
def find_bucket_collisions(distinct: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` for multi-node buckets, given ``node``, ``copies`` and ``buckets``.

    A paragraph with exact duplicates is preferred as the hub, since it is likely the source of the other members.
    """
    members_df = distinct.select(F.explode("buckets").alias("bucket"), "node", "copies")
    hub = F.coalesce(F.min(F.when(F.col("copies") > 1, F.col("node"))), F.min("node"))
    hubs_df = (
        members_df.groupBy("bucket")
        .agg(hub.alias("hub"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return join_skewed(members_df.drop("copies"), hubs_df.drop("members"), ["bucket"])


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other set by multiplying incidence matrices."""
    _, columns, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[columns] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(frequencies > 1)[columns[is_shared]] - 1
    overlaps = np.zeros((len(probes), len(sizes)))
    num_shared = np.count_nonzero(frequencies > 1)
    for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_PRODUCT, num_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[probes] @ incidence.T
    return overlaps


def find_similar_sets(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingles = rows["shingles"].values.to_numpy()
    offsets = rows["shingles"].offsets.to_numpy()
    is_probe = rows["probe"].to_numpy(zero_copy_only=False)
    all_sizes = np.diff(offsets)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        probes = np.flatnonzero(is_probe[start:end])
        sizes = all_sizes[start:end]
        overlaps = _count_shared_shingles(
            shingles[offsets[start] : offsets[end]], sizes, probes
        )
        probe_idx, member_idx = np.nonzero(
            overlaps / (sizes[probes, None] + sizes - overlaps) >= threshold
        )
        yield start + probes[probe_idx], start + member_idx


@materialize_result
def _verify_candidate_edges(
    members: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    tiles_df = split_into_tiles(materialize(members), banding.slice_size)
    return link_within_tiles(
        tiles_df.join(shingles, "node"), partial(find_similar_sets, banding.threshold)
    )


@materialize_result
def paragraph_components(
    colliding: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Verify :func:`find_bucket_collisions` candidates on each ``node``'s ``shingles`` and find connected components.

    Returns a row for every node except its component's minimum node, which is reported as ``parent``.
    """
    hub_candidates_df = colliding.select(
        F.col("hub").alias("bucket"), "node", F.expr("node = hub").alias("probe")
    )
    hub_components_df = connected_components(
        _verify_candidate_edges(hub_candidates_df.distinct(), shingles, banding)
    )
    labeled_df = colliding.join(hub_components_df, "node", "left").join(
        hub_components_df.toDF("hub", "hub_parent"), "hub", "left"
    )
    is_unmatched = F.coalesce("parent", "node") != F.coalesce("hub_parent", "hub")
    members_df = materialize(
        labeled_df.select("bucket", "node", is_unmatched.alias("probe"))
    )
    unresolved_df = (
        members_df.groupBy("bucket")
        .agg((F.bool_or("probe") & (F.count("*") > 2)).alias("open"))
        .filter("open")
    )
    extra_edges_df = _verify_candidate_edges(
        join_skewed(members_df, unresolved_df.drop("open"), ["bucket"]),
        shingles,
        banding,
    )
    return connected_components(hub_components_df.unionByName(extra_edges_df))
