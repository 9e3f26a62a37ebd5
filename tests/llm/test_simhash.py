import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stridelake.llm.simhash import (
    SimHashConfig,
    find_pairs_within_radius,
    drop_near_duplicates,
    fingerprint_components,
    simhash_groups,
)
from stridelake.llm.tiles import split_into_tiles
from tests.llm.corpus import (
    replace_words,
    sorted_rows,
    reference_connected_components,
    make_documents_df,
    edge_case_rows,
    reference_tokenize,
    generate_text,
    ngrams,
)


def reference_fingerprint(text):
    words = reference_tokenize(text)
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in ngrams(words, min(4, len(words) or 1))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_fingerprint_chains(seed, num_chains, chain_length):
    """Generate chains of fingerprints, each differing from its predecessor in up to six bits."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(num_chains):
        fingerprint = rng.getrandbits(64)
        for _ in range(chain_length):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(fingerprint)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_per_tile(radius):
    fingerprints = make_fingerprint_chains(radius, 3, 110)
    fingerprints += fingerprints[-1:]
    bounds = [0, 1, 3, 64, 200, len(fingerprints)]
    actual = find_pairs_within_radius(
        radius, pa.record_batch({"node": fingerprints}), np.array(bounds)
    )
    assert sorted(
        pair for left, right in actual for pair in zip(left.tolist(), right.tolist())
    ) == [
        (left, right)
        for start, end in zip(bounds, bounds[1:])
        for left in range(start, end)
        for right in range(left + 1, end)
        if hamming_distance(fingerprints[left], fingerprints[right]) <= radius
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(min_key_blocks=1, slice_size=2),
        SimHashConfig(min_key_blocks=4),
    ],
)
def test_components_match_reference_regardless_of_bucketing(spark, settings):
    fingerprints = make_fingerprint_chains(1, 12, 30)
    groups = reference_connected_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 4
    )
    components_df = fingerprint_components(
        spark.createDataFrame(pa.table({"node": fingerprints})), settings
    )
    assert sorted_rows(components_df) == sorted_rows(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


@pytest.mark.parametrize(
    ("prints", "copies"), [(0, 15), (10**9, 15), (10**10, 35), (10**12, 70)]
)
def test_key_masks_scale_with_corpus_to_bound_bucket_size(prints, copies):
    masks = SimHashConfig().key_masks(prints)
    assert len(masks) == copies
    assert np.mean([prints / 2 ** hamming_distance(mask, 0) for mask in masks]) < 500


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    members_df = spark.range(2000).select(
        F.lit(7).cast("bigint").alias("bucket"), F.col("id").alias("node")
    )
    tile_sizes_df = (
        split_into_tiles(members_df.withColumn("probe", F.lit(True)), 100)
        .groupBy("tile")
        .count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 300


def test_grouping_and_deduplication_match_reference(spark):
    original = generate_text("original", 1500)
    near_duplicates = [
        (i, replace_words(original, *range(0, 40 * i, 40))) for i in range(12)
    ]
    rows = [
        *near_duplicates,
        (50, original.upper()),
        (None, original),
        (51, generate_text("unrelated", 500)),
        *edge_case_rows(),
    ]
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_connected_components(
        fingerprints, lambda left, right: hamming_distance(left[1], right[1]) <= 4
    )
    min_ids = [
        min((doc_id for doc_id, _ in group if doc_id is not None), default=None)
        for group in groups
    ]
    assert max(len({fingerprint for _, fingerprint in group}) for group in groups) > 2

    docs_df = make_documents_df(spark, rows, clashing=True)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash_groups(docs_df).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (*member, min_id) for group, min_id in zip(groups, min_ids) for member in group
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(zip(min_ids))
