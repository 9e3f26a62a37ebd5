"""Streaming job that appends the change data capture (CDC) log to the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.plans.lake.activity_log import LAKE_TABLE, append_changes
from stridelake.schemas import LAKE_ACTIVITIES, Schema
from stridelake.sinks.store import Store
from stridelake.sources.waiting import Loader, wait_for_table
from stridelake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream


def prepare_lake(sports: Loader, store: Store) -> None:
    """Wait, with a timeout, for the sports table to be readable, then create the lake table if it is missing."""
    wait_for_table(sports)
    store.table(LAKE_TABLE, LAKE_ACTIVITIES).create()


def stream_to_lake(
    log: DataFrame,
    sports: Loader,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    extra_fields: Schema | None = None,
) -> StreamingQuery:
    """Append one lake row per message. No watermark is set, so late data is never dropped."""
    prepare_lake(sports, store)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        append_changes(batch, sports(), store, load_id, extra_fields)

    return start_stream(log, process_batch, checkpoint, trigger)
