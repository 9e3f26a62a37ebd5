"""Pairwise comparison of bucket members in bounded-size tiles. Pairs are formed inside tasks and never shuffled."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import run_bounds
from stridelake.operators.components import label_components
from stridelake.operators.lookups import join_skewed

# Takes a batch of complete tiles and their boundary offsets, and yields (left, right) row indices of matching pairs.
type Matcher = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

# Buffered matches are contracted to a spanning forest whenever the buffer reaches this size.
_MAX_BUFFERED_MATCHES = 1 << 20


def split_into_tiles(members: DataFrame, slice_size: int) -> DataFrame:
    """Replace ``bucket`` with ``tile`` so that each ``probe`` shares a tile with every ``node`` in its bucket.

    A bucket of up to ``slice_size`` members is a single tile. In larger buckets, probes and members are
    hash-partitioned into slices of about that size, with one tile per pair of probe slice and member slice.
    """
    slice_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("slices"),
        F.ceil(F.count_if("probe") / slice_size).alias("probe_slices"),
    )
    with_slice_counts = join_skewed(
        members, slice_counts.filter(F.col("slices") > 1), ["bucket"], "left"
    )
    num_slices, num_probe_slices = (
        F.greatest(name, F.lit(1)) for name in ("slices", "probe_slices")
    )

    def build_tile_ids(num_own_slices, num_other_slices):
        own_slice = F.pmod(F.xxhash64("node"), num_own_slices) + 1
        other_slices = F.sequence(F.lit(1), num_other_slices)
        return F.transform(
            other_slices,
            lambda other: F.xxhash64(
                "bucket", F.least(own_slice, other), F.greatest(own_slice, other)
            ),
        )

    member_tiles = build_tile_ids(num_slices, num_probe_slices)
    tiles = (
        F.when(F.col("slices").isNull(), F.array("bucket"))
        .when(
            F.col("probe"),
            F.array_union(member_tiles, build_tile_ids(num_probe_slices, num_slices)),
        )
        .otherwise(member_tiles)
    )
    return with_slice_counts.select(F.explode(tiles).alias("tile"), "node", "probe")


def _repartition_by_tile(tiled: DataFrame) -> DataFrame:
    return tiled.repartition("tile").sortWithinPartitions("tile", "node")


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        last_tile_start = run_bounds(rows["tile"].to_numpy())[-2]
        if last_tile_start:
            yield rows[:last_tile_start]
        buffer = [rows[last_tile_start:]]
    yield from buffer


def _buffer_matches(
    matches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for match in matches:
        buffer.append(match)
        num_buffered += len(match[0])
        if num_buffered >= _MAX_BUFFERED_MATCHES:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def link_within_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connectivity as the matches, at most one per row of ``tiled``."""

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches):
            nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _buffer_matches(
                matcher(rows, run_bounds(rows["tile"].to_numpy()))
            ):
                roots = label_components(
                    roots[node_idx[left]], roots[node_idx[right]], len(nodes)
                )[roots]
            has_parent = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
            )

    return _repartition_by_tile(tiled).mapInArrow(
        build_edges, "node bigint, parent bigint"
    )


def find_later_matches_within_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each ``node`` that directly matches one with a lower ``rank``, at most once per row of ``tiled``."""

    def find_later_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches):
            ranks = rows["rank"].to_numpy()
            has_earlier_match = np.zeros(len(rows), bool)
            for left, right in _buffer_matches(
                matcher(rows, run_bounds(rows["tile"].to_numpy()))
            ):
                has_earlier_match[
                    np.where(ranks[left] > ranks[right], left, right)[
                        ranks[left] != ranks[right]
                    ]
                ] = True
            yield pa.record_batch({"node": rows["node"].to_numpy()[has_earlier_match]})

    return _repartition_by_tile(tiled).mapInArrow(find_later_nodes, "node bigint")
