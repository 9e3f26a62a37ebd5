"""Connected components for transitively linked records.

The algorithm alternates the large-star step of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with a partition-local contraction that does the work of their small-star step and
usually much more. Every edge points from a ``node`` to a smaller ``parent``, and no step adds edges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize

# A task contracts this many Arrow batches at a time, which bounds its memory.
_BATCHES_PER_CONTRACTION = 200


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each index below ``num_nodes`` with the smallest index in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoint_indexes = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        parents = nodes[label_components(*np.split(endpoint_indexes, 2), len(nodes))]
        has_parent = parents != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": parents[has_parent]}
        )


def _contract(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, before and after repartitioning by node.

    The first contraction leaves each node one edge per chunk, so a hot node cannot skew the shuffle. Its input
    is sorted so that a retried task produces the same chunks; mixing output from different attempts could
    lose edges.
    """
    schema = "node bigint, parent bigint"
    stars = edges.sortWithinPartitions("node", "parent").mapInArrow(
        _contract_batches, schema
    )
    return stars.repartition("node").mapInArrow(_contract_batches, schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined = join_skewed(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("role") == "node").alias("child")
    )
    return degrees.filter(F.col("child") & (F.col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one row per node, with its component's smallest node as ``parent``.

    The root nodes themselves are omitted.
    """
    edges = materialize(_contract(edges.select("node", "parent")))
    while not _is_star_forest(edges):
        edges = materialize(_contract(_large_star(edges)))
    return edges


def find_linked_groups(
    df: DataFrame, member_column: str, link_keys: Sequence[str]
) -> DataFrame:
    """Group members that are transitively linked by equal, non-null values of ``link_keys``.

    Returns ``member_column``, ``group_id`` (the smallest member) and ``group_size`` for groups of at least two.
    Members that share a key are each linked to the smallest of them rather than pairwise.
    """
    hubs = df.groupBy(*link_keys).agg(
        F.min(member_column).alias("parent"), F.max(member_column).alias("_greatest")
    )
    edges = (
        join_skewed(df, hubs.filter(F.col("parent") != F.col("_greatest")), link_keys)
        .select(F.col(member_column).alias("node"), "parent")
        .filter(F.col("node") != F.col("parent"))
    )
    components = connected_components(edges)
    group_sizes = components.groupBy("parent").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = join_skewed(components, group_sizes, ["parent"]).unionByName(
        group_sizes.withColumn("node", F.col("parent"))
    )
    return members.select(
        F.col("node").alias(member_column),
        F.col("parent").alias("group_id"),
        "group_size",
    )
