"""Detect word windows that appear verbatim in an earlier document, at any offset.

Shuffling every window would move many times the corpus size. Instead, each window gets an anchor, the minimum hash of
its shorter n-grams (winnowing; Schleimer et al., 2003), and consecutive windows with the same anchor are shuffled as one
run. Identical windows have identical anchors, so only runs with a recurring anchor are candidates. Identical runs are
matched as a whole, and only those that share an anchor but differ are compared window by window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    group_sums,
    build_list_array,
    run_bounds,
    sliding_reduce,
    window_hashes,
)
from stridelake.llm.identity import DOCUMENT_KEY_COLUMNS
from stridelake.llm.words import Words
from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize_result, materialize

RUNS_DDL = "array<struct<anchor: bigint, content: bigint, start: int, end: int>>"


def find_anchored_runs(words: Words, window: int) -> pa.ListArray:
    """Return each text's runs of windows, with their anchor, content hash and word offsets."""
    ngram_size = max(2 * window // 5, 1)
    starts = words.window_starts(window)
    anchors = sliding_reduce(
        window_hashes(words.hashes, ngram_size), window - ngram_size + 1, np.minimum
    )[starts]
    bounds = run_bounds(anchors, words.owners[starts])
    run_starts = starts[bounds[:-1]]
    text_idx = words.owners[run_starts]
    fields = {
        "anchor": anchors[bounds[:-1]].view(np.int64),
        "content": group_sums(
            window_hashes(words.hashes, window)[starts], bounds, np.uint64
        ).view(np.int64),
        "start": run_starts - words.bounds[text_idx],
        "end": run_starts - words.bounds[text_idx] + np.diff(bounds) + window - 1,
    }
    return build_list_array(text_idx, len(words.counts), fields)


@materialize_result
def find_recurring_runs(runs: DataFrame) -> DataFrame:
    """Return the document key, ``start``, ``end`` and ``is_copy`` of runs that may contain a repeated window.

    ``is_copy`` marks runs that appear in full in an earlier document. Check the rest with :func:`find_repeated_windows`.
    """
    shared_anchors_df = (
        runs.groupBy("anchor")
        .agg((F.min("rank") < F.max("rank")).alias("recurs"))
        .filter("recurs")
    )
    recurring_df = materialize(
        join_skewed(runs, shared_anchors_df.drop("recurs"), ["anchor"])
    )
    variants_df = materialize(
        recurring_df.groupBy("anchor", "content").agg(F.min("rank").alias("first_rank"))
    )
    anchor_flags_df = variants_df.groupBy("anchor").agg(
        (F.count("*") > 1).alias("differs")
    )
    annotated_df = join_skewed(
        recurring_df,
        join_skewed(variants_df, anchor_flags_df, ["anchor"]),
        ["anchor", "content"],
    )
    is_copy = F.col("rank") > F.col("first_rank")
    return annotated_df.filter(is_copy | F.col("differs")).select(
        *DOCUMENT_KEY_COLUMNS, "start", "end", is_copy.alias("is_copy")
    )


@materialize_result
def find_repeated_windows(runs: DataFrame, window: int) -> DataFrame:
    """Return the spans covered by windows seen in an earlier document, given runs with their window ``hashes``."""
    windows_df = runs.select(
        *DOCUMENT_KEY_COLUMNS, "start", F.posexplode("hashes").alias("offset", "hash")
    )
    rank_bounds_df = windows_df.groupBy("hash").agg(
        F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank")
    )
    shared_hashes_df = rank_bounds_df.filter(
        F.col("first_rank") < F.col("last_rank")
    ).drop("last_rank")
    duplicates_df = join_skewed(windows_df, shared_hashes_df, ["hash"]).filter(
        F.col("rank") > F.col("first_rank")
    )
    start = F.col("start") + F.col("offset")
    # Windows that start less than one window length apart overlap, so they merge into a contiguous span.
    span_groups = duplicates_df.groupBy(
        *DOCUMENT_KEY_COLUMNS, F.floor(start / window).alias("stretch")
    )
    return span_groups.agg(
        F.min(start).alias("start"), (F.max(start) + window).alias("end")
    ).drop("stretch")
