"""Propagate activities ingested from the feed to the data lake and the chat channel.

The feed's appends to the activity table are the streaming source, which decouples the daily and streaming
ingestion jobs from downstream consumers. Compacted or replaced appends are still read from the superseded
directories, so those must be retained until they have been consumed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.plans.feed.ingest import FEED_LOAD_PREFIX, ingest_activities
from stridelake.plans.lake.activity_log import (
    LAKE_TABLE,
    to_cdc_images,
    enrich_activities,
)
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.schemas import ACTIVITIES
from stridelake.scratch import materialize
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable, id_range_sql
from stridelake.sinks.store import Store
from stridelake.sources.services import Service
from stridelake.sources.streams import read_file_stream
from stridelake.sources.waiting import Loader
from stridelake.streaming.lake import prepare_lake
from stridelake.streaming.notifications import (
    CHANNEL,
    OUTCOME_SCHEMA,
    compose_posts,
    deliver_posts,
)
from stridelake.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)


def activity_delivery_table(store: Store) -> RangePartitionedTable:
    """Return the table that tracks the delivery status of each ingested activity's post."""
    return store.ranged(
        "activity_deliveries", TableLayout(OUTCOME_SCHEMA, id_range_sql("id"))
    )


def stream_ingested_activities(
    load_employees: Loader,
    load_sports: Loader,
    sender: Service,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    channel: str = CHANNEL,
    username: str | None = None,
) -> StreamingQuery:
    """Append each ingested activity to the lake and post it, once each. Activities from other sources are ignored."""
    prepare_lake(load_sports, store)
    deliveries = activity_delivery_table(store)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_df = materialize(
            to_cdc_images(batch).join(deliveries.read_near(batch), "id", "left_anti")
        )
        store.table(LAKE_TABLE).append(
            enrich_activities(new_df, load_sports()), load_id
        )
        deliver_posts(
            compose_posts(new_df, load_employees(), load_sports()),
            ["id"],
            deliveries,
            load_id,
            sender,
            channel,
            username,
        )

    activity_stream = read_file_stream(
        store.spark,
        store.table("activities").pattern_of_loads(FEED_LOAD_PREFIX),
        ACTIVITIES,
    )
    return start_stream(activity_stream, process_batch, checkpoint, trigger)


def ingest_and_post(
    responses: DataFrame,
    load_employees: Loader,
    load_sports: Loader,
    sender: Service,
    store: Store,
    policy: Policy = DEFAULT_POLICY,
    channel: str = CHANNEL,
    username: str | None = None,
) -> None:
    """Run the pipeline end to end: ingest the responses, then propagate all unprocessed appends to the lake and chat."""
    ingest_activities(responses, load_employees(), load_sports(), store, policy=policy)
    checkpoint = store.checkpoint("follow")
    stream_ingested_activities(
        load_employees,
        load_sports,
        sender,
        store,
        checkpoint,
        AVAILABLE_NOW_TRIGGER,
        channel,
        username,
    ).awaitTermination()
