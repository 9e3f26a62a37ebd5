"""Near-duplicate detection for passages that are split across short lines.

Runs of adjacent short lines use the same sketching and LSH banding as paragraphs. Because runs overlap, transitive
clustering would chain through a document and pull in unique text. A run is therefore a duplicate only if it directly
matches an earlier passage.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import run_bounds
from stridelake.llm.paragraphs import LshConfig, find_similar_sets
from stridelake.llm.tiles import split_into_tiles, find_later_matches_within_tiles
from stridelake.llm.words import Words
from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize_result, materialize


def find_short_line_runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of lines that each have under ``min_words`` words but reach it in total.

    Includes each maximal sequence of short lines and, within it, the shortest runs starting or ending at each line.
    """
    line_bounds = words.line_bounds()
    starts, ends = line_bounds[:-1], line_bounds[1:]
    is_short = ends - starts < min_words
    segment_bounds = run_bounds(is_short, words.owners[starts])
    segment_starts, segment_ends = (
        line_bounds[indices].repeat(np.diff(segment_bounds))
        for indices in (segment_bounds[:-1], segment_bounds[1:])
    )
    forward_ends = line_bounds.take(
        np.searchsorted(line_bounds, starts + min_words), mode="clip"
    )
    backward_starts = line_bounds.take(
        np.searchsorted(line_bounds, ends - min_words, "right") - 1, mode="clip"
    )
    runs = np.array(
        [
            [segment_starts, starts, np.maximum(backward_starts, segment_starts)],
            [segment_ends, np.minimum(forward_ends, segment_ends), ends],
        ]
    )
    run_starts, run_ends = runs[:, is_short & (runs[1] - runs[0] >= min_words)]
    return np.divmod(
        np.unique(run_starts * (len(words) + 1) + run_ends), len(words) + 1
    )


@materialize_result
def find_run_collisions(sketches: DataFrame) -> DataFrame:
    """Find the LSH buckets in which a run collides with a different, earlier node.

    Expects ``rank``, ``node``, ``buckets`` and ``is_run``. Returns ``bucket``, ``node``, the node's minimum ``rank``,
    the bucket's earliest node as ``hub``, and a ``later_run`` flag for runs ranked after the hub.
    """
    members = sketches.select(
        F.explode("buckets").alias("bucket"), "node", "rank", "is_run"
    )
    run_rank = F.when(F.col("is_run"), F.col("rank"))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg((F.min("rank") < F.max(run_rank)).alias("shared"))
        .filter("shared")
    )
    distinct_members = join_skewed(
        members, candidate_buckets.drop("shared"), ["bucket"]
    ).groupBy("bucket", "node")
    distinct_members = materialize(
        distinct_members.agg(
            F.min("rank").alias("rank"), F.min(run_rank).alias("run_rank")
        )
    )
    hubs = distinct_members.groupBy("bucket").agg(
        F.min(F.struct("rank", "node")).alias("hub"),
        F.max("run_rank").alias("last"),
        F.count("*").alias("members"),
    )
    hubs = hubs.filter("members > 1 AND hub.rank < last").select("bucket", "hub")
    is_later_run = F.coalesce(
        F.col("run_rank") > F.col("hub.rank"), F.lit(False)
    ).alias("later_run")
    members_with_hub = join_skewed(distinct_members, hubs, ["bucket"])
    return members_with_hub.select(
        "bucket", "node", "rank", F.col("hub.node").alias("hub"), is_later_run
    )


@materialize_result
def _verify_later_duplicates(
    members: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    tiles = split_into_tiles(materialize(members), banding.slice_size)
    return find_later_matches_within_tiles(
        tiles.join(shingles, "node"), partial(find_similar_sets, banding.threshold)
    ).distinct()


@materialize_result
def find_near_duplicate_nodes(
    colliding: DataFrame, shingles: DataFrame, banding: LshConfig
) -> DataFrame:
    """Verify the candidates from :func:`find_run_collisions` and return near duplicates of earlier nodes.

    Members are first compared with their hub. Runs that remain unmatched are then compared with every member of their
    bucket, so the result includes all near-duplicate runs among the candidates.
    """
    shingles = materialize(
        shingles.join(colliding.select("node", "rank").distinct(), "node")
    )
    hub_groups = colliding.select(
        F.col("hub").alias("bucket"), "node", F.expr("node = hub").alias("probe")
    )
    hub_matches = _verify_later_duplicates(hub_groups.distinct(), shingles, banding)
    flagged_candidates = colliding.join(
        hub_matches.withColumn("settled", F.lit(True)), "node", "left"
    )
    members = materialize(
        flagged_candidates.select(
            "bucket", "node", F.expr("later_run AND settled IS NULL").alias("probe")
        )
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.bool_or("probe") & (F.count("*") > 2)).alias("open"))
        .filter("open")
    )
    pairwise_matches = _verify_later_duplicates(
        join_skewed(members, unresolved_buckets.drop("open"), ["bucket"]),
        shingles,
        banding,
    )
    return hub_matches.union(pairwise_matches).distinct()
