"""Test the generic operators against plain Python references, using multi-partition inputs."""

import statistics
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.operators import dimensions, intervals, ordering, quality
from stridelake.operators.components import find_linked_groups
from stridelake.operators.lookups import (
    BROADCAST_KEYS_CONF,
    prune_to_batch,
    batch_range_filter,
)
from stridelake.operators.medians import lower_medians
from stridelake.operators.precedence import find_suppressed_items
from stridelake.session import session_settings
from tests.support import at, make_df, rows, values

pytestmark = pytest.mark.usefixtures("fine_grained")

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_bigint_df(spark, columns, data):
    names = columns.split()
    return make_df(
        spark,
        dict.fromkeys(names, "bigint"),
        (dict(zip(names, row, strict=True)) for row in data),
    )


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    keys = Random(size).sample(range(-1000, 1000), size)
    df = make_bigint_df(spark, "key", [(key,) for key in keys]).repartition(7)
    numbered_df = ordering.number_rows(df, [F.desc("key")], "number", start=2**40)
    assert rows(numbered_df, "number", "key") == list(
        enumerate(sorted(keys, reverse=True), 2**40)
    )


def test_split_window_matches_standard_window(spark):
    rng = Random(1)
    data = [
        (rng.choice([None, 1, 1, 1, 2, step]), step, rng.choice([None, *range(50)]))
        for step in range(300)
    ]
    actual = ordering.with_window_columns(
        make_bigint_df(spark, "key step value", data),
        ["key"],
        ["step"],
        before=ordering.previous_row("value"),
        after=ordering.next_row("value"),
        greatest=ordering.max_before("value"),
        total=ordering.sum_before("value"),
    ).collect()
    assert len(actual) == len(data)
    for row in actual:
        preceding = [
            value for key, step, value in data if key == row.key and step < row.step
        ]
        following = [
            value for key, step, value in data if key == row.key and step > row.step
        ]
        non_null = [value for value in preceding if value is not None]
        assert row.before == ((preceding[-1],) if preceding else None)
        assert row.after == ((following[0],) if following else None)
        assert (row.greatest, row.total) == (max(non_null, default=None), sum(non_null))


def test_split_window_distributes_skewed_key_across_blocks(spark):
    df = spark.range(30_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    hot_key_df = ordering.SplitWindow(df, ["key"], ["id"]).rows.filter(
        F.col("key").isNull()
    )
    block_sizes = values(hot_key_df.groupBy("_block").count(), "count")
    assert sum(block_sizes) == 10_000 and max(block_sizes) < 4_000


@few_examples
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 8)), min_size=12, max_size=30)
)
def test_blocks_match_connected_components_of_overlapping_intervals(spark, spans):
    data = [
        (1, index, start, start + length) for index, (start, length) in enumerate(spans)
    ]
    components = reference_connected_components(
        (a[1], b[1]) for a, b in combinations(data, 2) if a[2] < b[3] and b[2] < a[3]
    )
    df = make_bigint_df(spark, "key id start end", data)
    blocks_df = intervals.with_block_start(
        df, ["key"], "start", "end", ["id"], keep_lone=False
    )
    expected = sorted(
        (index, min(spans[member][0] for member in members))
        for index, members in components.items()
    )
    assert rows(blocks_df, "id", "block_start") == expected


def test_session_gap_boundary_is_inclusive(spark):
    def at_second(offset):
        return at("2024-12-31 23:59") + timedelta(seconds=offset)

    events = [
        {"key": 1, "at": at_second(offset)} for offset in (0, 30, 30, 90, 151)
    ] + [{"key": 2, "at": at_second(120)}]
    df = make_df(spark, {"key": "int", "at": "timestamp_ntz"}, events)
    assert rows(intervals.sessionize_events(df, "at", 60, ["key"])) == [
        (1, at_second(0), at_second(150), 4),
        (1, at_second(151), at_second(211), 1),
        (2, at_second(120), at_second(180), 1),
    ]
    assert rows(intervals.sessionize_events(df, "at", 60)) == [
        (at_second(0), at_second(211), 6)
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.none() | st.integers(0, 12)),
        min_size=20,
        max_size=60,
    )
)
def test_lower_medians(spark, data):
    non_null_by_key = {
        key: [value for row_key, value in data if row_key == key and value is not None]
        for key, _ in data
    }
    expected = sorted(
        (key, statistics.median_low(group))
        for key, group in non_null_by_key.items()
        if group
    )
    assert (
        rows(lower_medians(make_bigint_df(spark, "key value", data), ["key"], "value"))
        == expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [
        *pairwise(rng.sample(range(600), 600)),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(150)),
    ]
    memberships_df = make_bigint_df(
        spark,
        "member link",
        [(node, index) for index, edge in enumerate(edges) for node in edge],
    )
    components = reference_connected_components(edges)
    expected = sorted(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )
    assert rows(find_linked_groups(memberships_df, "member", ["link"])) == expected


@pytest.mark.parametrize(
    "claims",
    [
        [(0, item, item - 1) for item in range(1, 2000)],
        [
            (item % 3, item, rival)
            for item in range(1, 40)
            for rival in Random(item).choices(range(item), k=2)
        ],
    ],
    ids=["long chain", "tangle across clusters"],
)
def test_suppressed_items_match_sequential_greedy_reference(spark, claims):
    expected = set()
    for _, item, rival in sorted(claims, key=lambda conflict: conflict[1]):
        if rival not in expected:
            expected.add(item)
    suppressed_df = find_suppressed_items(
        make_bigint_df(spark, "cluster item rival", claims),
        claims_per_task=len(claims) // 4,
    )
    assert values(suppressed_df, "item") == sorted(expected)


@few_examples
@given(
    st.lists(
        st.sampled_from([None, "", "a", "A", "a ", "é", "é"]), min_size=5, max_size=20
    )
)
def test_dimension_ids_are_assigned_in_first_seen_order(spark, labels):
    sheet_df = make_df(
        spark,
        {"row_no": "bigint", "bu": "string"},
        ({"row_no": n, "bu": bu} for n, bu in enumerate(labels)),
    )
    units_df = dimensions.build_dimensions(
        dimensions.distinct_labels(sheet_df.repartition(3), {"units": "bu"})
    )
    unique_labels = list(dict.fromkeys(labels))
    expected = [
        (row_no, unique_labels.index(label) + 1) for row_no, label in enumerate(labels)
    ]
    assert (
        rows(
            dimensions.encode_dimension(sheet_df, units_df, "bu", "id_bu"),
            "row_no",
            "id_bu",
        )
        == expected
    )


def test_constraint_violations(spark):
    df = make_bigint_df(
        spark,
        "id parent needed",
        [(1, 7, 0), (2, None, 0), (2, 8, None), (None, 8, 0), (3, 7, 0)],
    )
    constraints = quality.Constraints("id", ("needed",), {"parent": ("parents", "key")})
    parent_tables = {"parents": make_bigint_df(spark, "key", [(7,)])}
    existing_df = make_bigint_df(spark, "id", [(3,), (9,)])
    assert rows(
        quality.constraint_violations(df, constraints, parent_tables, existing_df)
    ) == [
        ("null_value", "id", None, 1),
        ("null_value", "needed", None, 1),
        ("repeated_key", "id", 2, 2),
        ("stored_key", "id", 3, 1),
        ("unknown_parent", "parent", 8, 2),
    ]


@pytest.mark.parametrize(
    ("batch", "passed"),
    [([2, 4], [2, 3, 4]), ([None, 5], [None, 5]), ([None], [None]), ([], [])],
)
def test_batch_range_filter(spark, batch, passed):
    df = make_bigint_df(spark, "value", [(value,) for value in (None, 1, 2, 3, 4, 5)])
    range_filter = batch_range_filter(
        make_bigint_df(spark, "value", [(value,) for value in batch]), "value"
    )
    assert values(df.filter(range_filter), "value") == passed


@pytest.mark.parametrize(("months", "let_through"), [(2, 0), (33, 30)])
def test_batch_range_filter_stays_selective_with_late_rows(spark, months, let_through):
    def to_df(days):
        return make_df(
            spark,
            {"start": "timestamp_ntz"},
            ({"start": at("2020-01-01") + timedelta(day)} for day in days),
        )

    batch_df = to_df([*range(0, 31 * (months - 1), 31), 1500, 1501])
    matched = values(
        to_df(range(1600)).filter(batch_range_filter(batch_df, "start")), "start"
    )
    assert (
        set(matched) >= set(values(batch_df, "start"))
        and len(matched) == months + 1 + let_through
    )


@pytest.mark.parametrize(
    ("limit", "unfiltered"),
    [(12, []), (4, range(400, 410)), (3, [*range(9), *range(400, 410)])],
)
def test_prune_to_large_batch_filters_months_within_broadcast_limit(
    spark, limit, unfiltered
):
    def to_df(pairs):
        records = (
            {"key": key, "start": at("2020-01-01") + timedelta(day)}
            for key, day in pairs
        )
        return make_df(spark, {"start": "timestamp_ntz", "key": "bigint"}, records)

    batch = [(1, day) for day in (0, 8, *range(400, 410))]
    stored = product((1, 2), range(500))
    with session_settings(spark, {BROADCAST_KEYS_CONF: str(limit)}):
        pruned_df = prune_to_batch(
            to_df(stored), to_df(batch), ["key", "start"], "start"
        )
    assert rows(pruned_df, "start", "key") == rows(
        to_df({*batch, *product((1, 2), unfiltered)})
    )


@pytest.mark.parametrize("months", [2, 70])
def test_prune_to_large_batch_preserves_duplicates_and_null_keys(spark, months):
    def to_df(pairs):
        records = ({"key": key, "start": start} for key, start in pairs)
        return make_df(spark, {"key": "bigint", "start": "timestamp_ntz"}, records)

    starts = [
        at(f"{2020 + month // 12}-{month % 12 + 1:02d}-15") for month in range(months)
    ]
    edge_cases = [(1, starts[1]), (None, starts[1]), (1, None)]
    batch_df = to_df(
        [*product(range(9), starts[::2]), *product([1], starts[1::2]), *edge_cases]
    )
    with session_settings(spark, {BROADCAST_KEYS_CONF: str(3 * (months + 1))}):
        assert rows(
            prune_to_batch(batch_df, batch_df, ["key", "start"], "start")
        ) == rows(batch_df)
        assert (
            rows(prune_to_batch(to_df([]), batch_df, ["key", "start"], "start")) == []
        )
        assert (
            rows(prune_to_batch(batch_df, to_df([]), ["key", "start"], "start")) == []
        )
