"""Post a congratulatory chat message in French for every change event that contains an activity."""

import logging
import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.flags import first_true_condition_name
from stridelake.functions.french import activity_message
from stridelake.functions.times import day_of, from_epoch_micros, whole_hours_between
from stridelake.policy import ZONE
from stridelake.scratch import split_into_batches, materialize
from stridelake.sinks.chat import send_messages
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable, id_range_sql
from stridelake.sinks.store import Store
from stridelake.sources.change_log import POSITION_COLUMNS, decode_changes
from stridelake.sources.services import Service
from stridelake.sources.waiting import Loader, wait_for_table
from stridelake.streaming.names import with_names
from stridelake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

logger = logging.getLogger(__name__)

CHANNEL = "activities"

# A backlog is sent and committed in chunks of about this many messages, so at most one chunk is resent after a failure.
POSTS_PER_COMMIT = 100_000

OUTCOME_SCHEMA = {
    "id": "bigint",
    "id_employee": "bigint",
    "id_sport": "bigint",
    "outcome": "string",
    "channel": "string",
    "message": "string",
    "error": "string",
}
_DELIVERY_SCHEMA = {
    "log_partition": "bigint",
    "log_offset": "bigint",
    "log_ts": "timestamp_ntz",
    **OUTCOME_SCHEMA,
}


def delivery_table(store: Store) -> RangePartitionedTable:
    """Return the delivery table: one row per consumed message, with ``outcome`` 'sent', 'refused' or a rejection reason."""
    return store.ranged(
        "deliveries", TableLayout(_DELIVERY_SCHEMA, id_range_sql("log_offset"))
    )


def compose_posts(
    activities: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    time_zone: str | None = ZONE,
) -> DataFrame:
    """Add either a ``message`` or a ``reject`` reason to each activity.

    Timestamps must be in epoch microseconds. The start time is read as UTC and its date is shown in ``time_zone``.
    """
    reject_rules = {
        "no_date": F.col("day").isNull() | F.col("hours").isNull(),
        "no_employee": F.col("first_name").isNull() | F.col("last_name").isNull(),
        "no_sport": F.col("sport").isNull(),
    }
    time_columns = {
        "day": day_of(from_epoch_micros("start_date", time_zone)),
        "hours": whole_hours_between("start_date", "end_date"),
    }
    message = F.when(
        F.col("reject").isNull(),
        activity_message("first_name", "last_name", "hours", "sport", "day"),
    )
    passthrough_columns = activities.drop(
        "distance", "start_date", "end_date", "comment"
    ).columns
    validated = with_names(
        activities.withColumns(time_columns), employees, sports
    ).withColumn("reject", first_true_condition_name(reject_rules))
    return validated.select(*passthrough_columns, "reject", message.alias("message"))


def deliver_posts(
    posts: DataFrame,
    key: Sequence[str],
    deliveries: RangePartitionedTable,
    load: str,
    sender: Service,
    channel: str,
    username: str | None,
) -> None:
    """Send the posts whose ``key`` is not yet in ``deliveries``, and record their outcomes."""
    committed_chunks = next(
        index for index in count() if not deliveries.recover(f"{load}-{index}")
    )
    posts = materialize(posts)
    num_commits = math.ceil(posts.count() / POSTS_PER_COMMIT)
    if not num_commits:
        return
    is_backlog = num_commits > 1
    if is_backlog:
        deliveries.fold_near(posts)
    pending = posts.join(deliveries.read_near(posts), list(key), "left_anti")
    # Sort so that each chunk touches few range partitions and rows with the same key are committed together.
    sort_columns = [F.expr(deliveries.layout.ranges), *key]
    chunks = (
        split_into_batches(pending, sort_columns, num_commits, POSTS_PER_COMMIT)
        if is_backlog
        else [pending]
    )
    for index, chunk in enumerate(chunks, committed_chunks):
        attempted = send_messages(
            chunk.filter(F.col("reject").isNull()), key, sender, channel, username
        )
        rejected = chunk.filter(F.col("reject").isNotNull()).withColumn(
            "outcome", F.col("reject")
        )
        processed = attempted.unionByName(
            rejected.coalesce(1) if is_backlog else rejected, True
        )
        outcomes = deliveries.append(processed, f"{load}-{index}", bulk=is_backlog)
        if not outcomes.filter(F.col("outcome") == "refused").isEmpty():
            logger.warning(
                "the chat service refused some posts; see %s", deliveries.folder
            )


def notify(
    log: DataFrame,
    employees: Loader,
    sports: Loader,
    sender: Service,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    channel: str = CHANNEL,
    username: str | None = None,
) -> StreamingQuery:
    """Post activity notifications and record the outcome of every message.

    Updates, snapshot reads and duplicates trigger a notification just like inserts. Refused posts are not retried,
    and messages with a recorded outcome are not reprocessed, even with a new checkpoint.
    """
    wait_for_table(employees)
    wait_for_table(sports)
    deliveries = delivery_table(store)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        after_images = decode_changes(batch).select(
            *POSITION_COLUMNS,
            "log_ts",
            "after.*",
            F.col("after").isNull().alias("no_image"),
        )
        reject_reason = F.when(F.col("no_image"), "no_image").otherwise(F.col("reject"))
        posts = (
            compose_posts(after_images, employees(), sports())
            .withColumn("reject", reject_reason)
            .drop("no_image")
        )
        deliver_posts(
            posts, POSITION_COLUMNS, deliveries, load_id, sender, channel, username
        )

    return start_stream(log, process_batch, checkpoint, trigger)
