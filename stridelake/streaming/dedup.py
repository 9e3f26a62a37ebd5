"""Deduplicate an at-least-once change stream so that each change is written exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.lookups import batch_range_filter, anti_join_null_safe
from stridelake.plans.changes.state import quarantine_malformed
from stridelake.schemas import ACTIVITIES
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable, id_range_sql
from stridelake.sinks.store import Store
from stridelake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

_CHANGE_SCHEMA = {
    "op": "string",
    "ts_ms": "bigint",
    "before_id": "bigint",
    **ACTIVITIES,
}


def distinct_change_table(store: Store) -> RangePartitionedTable:
    return store.ranged(
        "distinct_changes",
        TableLayout(_CHANGE_SCHEMA, id_range_sql("coalesce(id, before_id)")),
    )


def stream_distinct_changes(
    change_log: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append previously unseen changes and route malformed messages to the dead-letter table.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. The output table serves as
    the deduplication state instead. Duplicates share an id and ``ts_ms``, which prunes the lookup to a few files.
    """
    table = distinct_change_table(store)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        changes = quarantine_malformed(batch, store).select(*_CHANGE_SCHEMA)
        existing_changes = table.read_near(changes).filter(
            batch_range_filter(changes, "ts_ms")
        )
        table.append(
            anti_join_null_safe(
                changes.distinct(), existing_changes, list(_CHANGE_SCHEMA)
            ),
            load_id,
        )

    return start_stream(change_log, process_batch, checkpoint, trigger)
