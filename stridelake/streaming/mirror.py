"""Streaming jobs that maintain a mirror of the activity table and its aggregates from the CDC stream.

Aggregates are updated incrementally: each batch retracts the previous values of the changed activities
and adds their new values. All of these jobs are independent of message arrival order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.benefits import extra_days
from stridelake.functions.numbers import positive_or_null, total
from stridelake.functions.times import day_of
from stridelake.operators.picking import last_per_key
from stridelake.plans.benefits.snapshot import (
    count_trailing_year,
    filter_trailing_year,
    with_activity_count,
)
from stridelake.plans.changes.state import CHANGE_ORDER, get_latest_mutations
from stridelake.policy import Policy
from stridelake.schemas import ACTIVITIES, ACTIVITY_VALUES
from stridelake.scratch import materialize
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable, id_range_sql
from stridelake.sinks.store import Store
from stridelake.sources.change_log import decode_typed_changes
from stridelake.streaming.runner import (
    DEFAULT_TRIGGER,
    INITIAL_LOAD,
    BatchHandler,
    Trigger,
    start_stream,
)

_COUNTS_SCHEMA = {"id_employee": "bigint", "activity_count": "bigint"}
_TOTALS_SCHEMA = {
    "start_day": "date",
    "id_sport": "bigint",
    "scale": "bigint",
    "activity_count": "bigint",
    "metres": "double",
}
_TOTALS_KEY = ["start_day", "id_sport", "scale"]


def mirror_table(
    store: Store,
    name: str = "activity_mirror",
    value_columns: Sequence[str] = ACTIVITY_VALUES,
) -> RangePartitionedTable:
    """Return the table of the latest mutation per id. Tombstones are kept so a late upsert cannot restore a deleted row."""
    schema = {column: ACTIVITIES[column] for column in ("id", *value_columns)}
    schema |= {"deleted": "boolean", **dict.fromkeys(CHANGE_ORDER, "bigint")}
    return store.ranged(
        name, TableLayout(schema, id_range_sql("id"), ["id"], CHANGE_ORDER)
    )


def stream_mirror(
    log: DataFrame, store: Store, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Merge each micro-batch into :func:`mirror_table`."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        mirror_table(store).append(
            get_latest_mutations(decode_typed_changes(batch)), load_id
        )

    return start_stream(log, process_batch, checkpoint, trigger)


def stream_activity_counts(
    log: DataFrame,
    activities: DataFrame,
    as_of: datetime,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain each employee's trailing-year activity count, starting from a snapshot of ``activities``.

    The stored counts are only valid for that snapshot and ``as_of``. To change either, use a new store.
    """
    counts = _count_table(store)
    mirror = mirror_table(store, "counted_activities", ("id_employee", "start_date"))
    counts.append(count_trailing_year(activities, as_of), INITIAL_LOAD)
    # Seed the mirror with the counted activities as the oldest mutations, so batches never reread the snapshot.
    seed_columns = {
        "deleted": F.lit(False),
        **dict.fromkeys(CHANGE_ORDER, F.lit(None).cast("bigint")),
    }
    mirror.append(
        filter_trailing_year(activities, as_of).withColumns(seed_columns), INITIAL_LOAD
    )

    def update_counts(signed_rows: DataFrame, load_id: str) -> None:
        deltas = filter_trailing_year(signed_rows, as_of).select(
            "id_employee", F.col("sign").alias("activity_count")
        )
        counts.append(_apply_deltas(counts, deltas, ["id_employee"]), load_id)

    return start_stream(
        log, _make_delta_handler(mirror, update_counts), checkpoint, trigger
    )


def current_extra_days(employees: DataFrame, store: Store, policy: Policy) -> DataFrame:
    """Return each employee's activity count and extra days as of the last :func:`stream_activity_counts` batch."""
    employee_counts = with_activity_count(
        employees.select("id_employee"), _count_table(store).read()
    )
    return employee_counts.withColumn(
        "extra_days", extra_days("activity_count", policy)
    )


def stream_sport_totals(
    log: DataFrame, store: Store, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Maintain the count and total distance of the activities in the change log per day and sport."""
    totals = _total_table(store)

    def update_totals(signed_rows: DataFrame, load_id: str) -> None:
        # Sum distances separately by order of magnitude. In a single floating-point sum, an extreme outlier
        # would absorb the normal values, and retracting it would not recover the lost precision.
        metres = positive_or_null("distance")
        deltas = signed_rows.filter(F.col("start_date").isNotNull()).select(
            day_of("start_date").alias("start_day"),
            "id_sport",
            F.floor(F.log(1000.0, metres)).alias("scale"),
            F.col("sign").alias("activity_count"),
            (F.col("sign") * metres).alias("metres"),
        )
        updated = _apply_deltas(totals, deltas, _TOTALS_KEY)
        totals.append(
            updated.withColumn(
                "metres", F.when(F.col("activity_count") > 0, F.col("metres"))
            ),
            load_id,
        )

    mirror = mirror_table(
        store, "totalled_activities", ("id_sport", "distance", "start_date")
    )
    return start_stream(
        log, _make_delta_handler(mirror, update_totals), checkpoint, trigger
    )


def current_sport_totals(store: Store) -> DataFrame:
    """Return the totals per day and sport as of the last :func:`stream_sport_totals` batch."""
    return (
        _total_table(store)
        .read()
        .filter(F.col("activity_count") > 0)
        .groupBy("start_day", "id_sport")
        .agg(
            F.sum("activity_count").alias("activity_count"),
            (total("metres") / 1000).alias("km"),
        )
    )


def _count_table(store: Store) -> RangePartitionedTable:
    return store.ranged(
        "activity_counts",
        TableLayout(_COUNTS_SCHEMA, id_range_sql("id_employee"), ["id_employee"]),
    )


def _total_table(store: Store) -> RangePartitionedTable:
    return store.ranged(
        "daily_sport_totals",
        TableLayout(_TOTALS_SCHEMA, "year(start_day)", _TOTALS_KEY),
    )


def _apply_deltas(
    table: RangePartitionedTable, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the stored non-key columns and return the updated rows for the affected keys."""
    sums = [
        F.sum(column).alias(column) for column in deltas.columns if column not in keys
    ]
    net_deltas = materialize(deltas.groupBy(*keys).agg(*sums))
    return net_deltas.unionByName(table.lookup(net_deltas)).groupBy(*keys).agg(*sums)


def _make_delta_handler(
    mirror: RangePartitionedTable, update_aggregates: BatchHandler
) -> BatchHandler:
    """Build a batch handler that passes additions (``sign`` 1) and retractions (``sign`` -1) to ``update_aggregates``.

    Previous values are looked up in the mirror, reading only the id ranges present in the batch.
    """
    value_columns = [
        column for column in ACTIVITY_VALUES if column in mirror.layout.schema
    ]

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*value_columns, F.lit(sign).alias("sign"))

    def process_batch(batch: DataFrame, load_id: str) -> None:
        incoming = materialize(
            get_latest_mutations(decode_typed_changes(batch, value_columns))
        )
        before = materialize(mirror.lookup(incoming))
        after = last_per_key(incoming.unionByName(before), ["id"], CHANGE_ORDER)
        signed_rows = with_sign(after.filter(~F.col("deleted")), 1).union(
            with_sign(before.filter(~F.col("deleted")), -1)
        )
        # Update the mirror last, so a batch that fails between the two writes is replayed against the same state.
        update_aggregates(signed_rows, load_id)
        mirror.append(incoming, load_id)

    return process_batch
