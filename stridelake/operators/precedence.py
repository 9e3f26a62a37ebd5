"""Parallel greedy conflict resolution, in which earlier items take precedence.

Items are evaluated in id order. An item is *suppressed* if an earlier conflicting item (its ``rival``)
is retained, and is *retained* otherwise. Because a rival may itself be suppressed, results can depend
on one another through chains of any length.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.scratch import materialize

_ROWS_PER_OUTPUT_BATCH = 10_000


def find_suppressed_items(
    conflicts: DataFrame, claims_per_task: int = 1_000_000
) -> DataFrame:
    """Return the suppressed ``item`` ids, given ``(cluster, item, rival)`` conflicts with ``rival < item``.

    Each item has one ``cluster``. It is only a partitioning hint that co-locates related items and does
    not affect the result.
    """
    conflicts = materialize(conflicts)
    # A rival with no earlier conflicts is always retained. This resolves nearly all items without leaving the JVM.
    newly_suppressed = all_suppressed = materialize(
        _with_rival_status(conflicts).filter("rival_stands").select("item").distinct()
    )
    # Drop conflicts involving suppressed items. Each pass resolves dependency chains within a partition, so one is
    # enough unless a chain crosses clusters or its cluster is split. The earliest item is always resolved.
    while not (
        remaining := _drop_claims_involving(conflicts, newly_suppressed)
    ).isEmpty():
        conflicts = materialize(remaining)
        newly_suppressed = materialize(run_suppression_pass(conflicts, claims_per_task))
        all_suppressed = all_suppressed.union(newly_suppressed)
    return all_suppressed


def run_suppression_pass(conflicts: DataFrame, claims_per_task: int) -> DataFrame:
    """Return the items suppressed in one pass. Clusters are spread over all tasks; only oversized ones are split."""
    oversized_clusters = (
        conflicts.groupBy("cluster").count().filter(F.col("count") > claims_per_task)
    )
    unsplit, partitioned_dfs = _with_rival_status(conflicts), []
    if oversized_row_count := oversized_clusters.agg(F.sum("count")).first()[0]:
        to_split, unsplit = (
            unsplit.join(oversized_clusters, "cluster", how)
            for how in ("left_semi", "left_anti")
        )
        partitioned_dfs.append(
            to_split.repartitionByRange(
                math.ceil(oversized_row_count / claims_per_task), "cluster", "item"
            )
        )
    partitioned_dfs.append(unsplit.repartition("cluster"))
    sorted_dfs = (
        df.sortWithinPartitions("item").select("item", "rival", "rival_stands")
        for df in partitioned_dfs
    )
    return reduce(
        DataFrame.union,
        (df.mapInArrow(_suppress_batches, "item bigint") for df in sorted_dfs),
    )


def _with_rival_status(conflicts: DataFrame) -> DataFrame:
    rivals_with_conflicts = conflicts.select(
        F.col("item").alias("rival"), F.lit(True).alias("contested")
    ).distinct()
    return conflicts.join(rivals_with_conflicts, "rival", "left").withColumn(
        "rival_stands", F.col("contested").isNull()
    )


def _drop_claims_involving(conflicts: DataFrame, items: DataFrame) -> DataFrame:
    return conflicts.join(items, "item", "left_anti").join(
        items.toDF("rival"), "rival", "left_anti"
    )


def _suppress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conflicts = (
        conflict
        for batch in batches
        for conflict in zip(*batch.to_pydict().values(), strict=True)
    )
    for items in batched(_iter_suppressed_items(conflicts), _ROWS_PER_OUTPUT_BATCH):
        yield pa.record_batch({"item": pa.array(items, pa.int64())})


def _iter_suppressed_items(conflicts: Iterable[tuple[int, int, bool]]) -> Iterator[int]:
    """Yield suppressed items in order. Items that depend on a rival in another partition stay unresolved."""
    is_retained: dict[int, bool] = {}
    for item, item_conflicts in groupby(conflicts, key=itemgetter(0)):
        rival_statuses = {
            rival_retained or is_retained.get(rival)
            for _, rival, rival_retained in item_conflicts
        }
        if True in rival_statuses:
            is_retained[item] = False
            yield item
        elif None not in rival_statuses:
            is_retained[item] = True
