"""Ingest the activity feed as a stream and measure the latency from the feed to the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.numbers import floor_div
from stridelake.functions.times import MICROS_PER_SECOND, epoch_micros
from stridelake.operators.lookups import batch_range_filter
from stridelake.plans.feed.ingest import ingest_activities
from stridelake.plans.feed.novelty import FEED_ORDER
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.schemas import ACTIVITIES, NATURAL_KEY
from stridelake.scratch import materialize
from stridelake.sinks.ranged import TableLayout
from stridelake.sinks.store import Store
from stridelake.sinks.tables import Table
from stridelake.sources.change_log import decode_typed_changes
from stridelake.sources.feed import parse_activities
from stridelake.sources.waiting import Loader
from stridelake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

_SOURCE_FIELDS = {
    "request_id": "bigint",
    "pos": "int",
    "log_partition": "bigint",
    "log_offset": "bigint",
    "id": "bigint",
}
_JOIN_KEY_FIELDS = {
    "id_employee": "bigint",
    "start_date": "timestamp_ntz",
    "period": "bigint",
}
_OBSERVATION_SCHEMA = {**_JOIN_KEY_FIELDS, **_SOURCE_FIELDS, "seen_micros": "bigint"}
_WEEK_SECONDS = 7 * 24 * 3600

# Compact the activity table once it has accumulated this many small appends.
_LOADS_PER_COMPACTION = 100


def stream_ingest(
    responses: DataFrame,
    load_employees: Loader,
    load_sports: Loader,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Validate each micro-batch of responses and append new activities to the activity table."""
    activities = store.table("activities")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        ingest_activities(
            batch, load_employees(), load_sports(), store, "row", policy, load_id
        )
        if len(activities.loads()) >= _LOADS_PER_COMPACTION:
            activities.fold()

    return start_stream(responses, process_batch, checkpoint, trigger)


def ingested_activities(store: Store) -> DataFrame:
    """Return the stored activities that were ingested from the feed, each with its source ``request_id``."""
    return store.read("activities", {**ACTIVITIES, "request_id": "bigint"}).filter(
        F.col("request_id").isNotNull()
    )


def latency_table(store: Store) -> Table:
    return store.table("feed_latencies", {**_SOURCE_FIELDS, "latency_s": "double"})


def stream_latencies(
    responses: DataFrame,
    change_log: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    within_seconds: int = 3600,
) -> StreamingQuery:
    """Append a latency row for each feed element and matching insert logged at most ``within_seconds`` later.

    Observations from both streams are stored in ``feed_sightings``, and each micro-batch is joined with those
    that are close in time. Unlike stream-stream join state, this table lets Spark spread the duplicates of a
    skewed activity across tasks and needs no watermark, so events may arrive in any order.
    """
    window_micros = within_seconds * MICROS_PER_SECOND
    observations = store.ranged(
        "feed_sightings",
        TableLayout(
            _OBSERVATION_SCHEMA, f"period * {within_seconds} div {_WEEK_SECONDS}"
        ),
    )

    # Bucket timestamps into window-sized periods, so an element can only match in its own period or the next.
    period = floor_div("seen_micros", window_micros)
    elements = parse_activities(responses).withColumn(
        "seen_micros", epoch_micros("fetched_at")
    )
    inserts = (
        decode_typed_changes(change_log, NATURAL_KEY)
        .filter(F.col("op") == "c")
        .withColumn("seen_micros", epoch_micros("log_ts"))
    )
    events = elements.withColumn(
        "period", F.explode(F.array(period, period + 1))
    ).unionByName(inserts.withColumn("period", period), allowMissingColumns=True)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        is_element = F.col("request_id").isNotNull()
        new_df = materialize(batch)
        stored_df = observations.read_near(new_df)
        new_elements = new_df.filter(is_element)
        new_inserts = new_df.filter(~is_element)
        all_inserts = stored_df.filter(
            ~is_element & batch_range_filter(new_elements, "period")
        ).union(new_inserts)
        stored_elements = stored_df.filter(
            is_element & batch_range_filter(new_inserts, "period")
        )
        matches = _join_within_window(new_elements, all_inserts, window_micros).union(
            _join_within_window(stored_elements, new_inserts, window_micros)
        )
        # Write observations last, so a batch that fails between the writes reads the same stored state on retry.
        latency_table(store).append(matches, load_id)
        observations.append(new_df, load_id)

    return start_stream(
        events.select(*_OBSERVATION_SCHEMA), process_batch, checkpoint, trigger
    )


def _join_within_window(
    elements: DataFrame, inserts: DataFrame, window_micros: int
) -> DataFrame:
    latency_micros = F.col("seen_micros") - F.col("fetched_micros")
    return (
        elements.select(
            *_JOIN_KEY_FIELDS, *FEED_ORDER, F.col("seen_micros").alias("fetched_micros")
        )
        .join(inserts.drop(*FEED_ORDER), list(_JOIN_KEY_FIELDS))
        .filter(latency_micros.between(0, window_micros))
        .select(
            *_SOURCE_FIELDS, (latency_micros / MICROS_PER_SECOND).alias("latency_s")
        )
    )
