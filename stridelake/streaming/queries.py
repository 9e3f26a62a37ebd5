"""Queries that run a streaming job to completion on a directory of exported tables and return its sink's contents."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.times import midnight
from stridelake.plans.benefits.snapshot import benefits_table, compute_benefits
from stridelake.plans.commute.queries import recorded_distances
from stridelake.plans.lake.activity_log import LAKE_TABLE
from stridelake.policy import DEFAULT_POLICY
from stridelake.schemas import LAKE_ACTIVITIES
from stridelake.scratch import materialize
from stridelake.sinks.chat import dry_run_sender
from stridelake.sources.change_log import ARRIVAL_ORDER, POSITION_COLUMNS
from stridelake.sources.dataset import AS_OF, Dataset
from stridelake.sources.services import Service
from stridelake.sources.streams import PacedReplay
from stridelake.streaming import (
    alerts,
    bursts,
    dedup,
    feed,
    ingested,
    lake,
    mirror,
    notifications,
    refresh,
)
from stridelake.streaming.runner import AVAILABLE_NOW_TRIGGER, ZERO_INTERVAL_TRIGGER

# Maximum post length accepted by the chat service in notification_outcomes.
MAX_POST_LENGTH = 95

# In stream_database_lookups, employees hired on or after the first date are inserted into the database on the second.
RECENT_HIRES_SINCE = date(2024, 1, 1)
RECENT_HIRES_ENTERED = date(2024, 12, 15)


def changes_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the lake and return one row per message, enriched with the sport name."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    log = data.stream("activity_changes")
    lake.stream_to_lake(
        log,
        lambda: data["sports"],
        store,
        store.checkpoint("lake"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return store.read(LAKE_TABLE, LAKE_ACTIVITIES)


def feed_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, stream the ingested activities to the lake and chat, and return each lake row with its post."""
    data = Dataset(spark, data_dir)
    store = data.working_store("activities")
    responses = data.for_parsing("feed_responses")
    ingested.ingest_and_post(
        responses,
        lambda: data["employees"],
        lambda: data["sports"],
        dry_run_sender(),
        store,
    )
    deliveries = (
        ingested.activity_delivery_table(store)
        .read()
        .select("id", "outcome", "message")
    )
    return store.read(LAKE_TABLE, LAKE_ACTIVITIES).join(deliveries, "id", "left")


def _run_deliveries(data: Dataset, sender: Service) -> DataFrame:
    store = data.working_store()
    notifications.notify(
        data.stream("activity_changes"),
        lambda: data["employees"],
        lambda: data["sports"],
        sender,
        store,
        store.checkpoint("notifier"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return notifications.delivery_table(store).read()


def activity_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications sent for the change log, using a dry-run sender that accepts every post."""
    sent = _run_deliveries(Dataset(spark, data_dir), dry_run_sender()).filter(
        F.col("outcome") == "sent"
    )
    return sent.select(*POSITION_COLUMNS, "id_employee", "channel", "message")


def notification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery outcome of each change log message, using a dry-run sender that refuses long posts."""
    deliveries = _run_deliveries(
        Dataset(spark, data_dir), dry_run_sender(MAX_POST_LENGTH)
    )
    return deliveries.select(*POSITION_COLUMNS, "outcome", "message")


def stream_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each activity in the change log, with deleted rows flagged."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    log = data.stream("activity_changes")
    mirror.stream_mirror(
        log, store, store.checkpoint("mirror"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return mirror.mirror_table(store).read().drop(*POSITION_COLUMNS)


def stream_extra_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's activity count and extra days, updated incrementally from the change log."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    log = data.stream("activity_changes")
    checkpoint = store.checkpoint("counts")
    mirror.stream_activity_counts(
        log, data["activities"], AS_OF, store, checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return mirror.current_extra_days(data["employees"], store, DEFAULT_POLICY)


def stream_daily_sport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts and kilometres per day and sport, accounting for late data, updates and deletes."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    log = data.stream("activity_changes")
    mirror.stream_sport_totals(
        log, store, store.checkpoint("totals"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return mirror.current_sport_totals(store)


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change log, regardless of how far apart the duplicates arrive."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    log = data.stream("activity_changes")
    dedup.stream_distinct_changes(
        log, store, store.checkpoint("dedup"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return dedup.distinct_change_table(store).read()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per employee who reaches the activity threshold through an insert in the change log."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    alerts.stream_alerts(
        data.replay("activity_changes", ARRIVAL_ORDER),
        data["activities"],
        lambda: data["employees"],
        DEFAULT_POLICY,
        AS_OF,
        store,
        store.checkpoint("alerts"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return alerts.alert_table(store).read()


def stream_employee_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's bursts of changes, with the time each burst closed after a one-minute inactivity gap."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    log = data.stream("activity_changes")
    bursts.stream_employee_bursts(
        log, store, store.checkpoint("bursts"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return bursts.burst_table(store).read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed in micro-batches, in request order, and return the stored rows."""
    data = Dataset(spark, data_dir)
    store = data.working_store("activities")
    responses = data.replay("feed_responses", ["request_id"])
    feed.stream_ingest(
        responses,
        lambda: data["employees"],
        lambda: data["sports"],
        store,
        store.checkpoint("feed"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return feed.ingested_activities(store)


def stream_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's latency from feed fetch to change log arrival, computed by joining the two streams."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    responses = data.stream("feed_responses")
    log = data.stream("activity_changes")
    feed.stream_latencies(
        responses, log, store, store.checkpoint("latency"), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return feed.latency_table(store).read()
