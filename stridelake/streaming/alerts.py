"""Alert each employee once when a new activity makes them eligible for extra days off."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.lookups import get_existing_keys
from stridelake.operators.picking import top_per_key
from stridelake.plans.benefits.snapshot import count_trailing_year, filter_trailing_year
from stridelake.plans.changes.monitoring import first_inserts
from stridelake.policy import Policy
from stridelake.scratch import materialize
from stridelake.sinks.ranged import TableLayout, id_range_sql
from stridelake.sinks.store import Store
from stridelake.sinks.tables import Table
from stridelake.sources.change_log import ARRIVAL_ORDER
from stridelake.sources.waiting import Loader
from stridelake.streaming.runner import (
    DEFAULT_TRIGGER,
    INITIAL_LOAD,
    Trigger,
    start_stream,
)

_ALERT_SCHEMA = {
    "id_employee": "bigint",
    "stored_count": "bigint",
    "id": "bigint",
    "log_ts": "timestamp_ntz",
}
_PROGRESS_SCHEMA = {
    "id_employee": "bigint",
    "stored_count": "bigint",
    "activity_count": "bigint",
}


def alert_table(store: Store) -> Table:
    return store.table("threshold_alerts", _ALERT_SCHEMA)


def stream_alerts(
    change_log: DataFrame,
    activities: DataFrame,
    load_employees: Loader,
    policy: Policy,
    as_of: datetime,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append an alert for the insert that brings an employee's activity count to the threshold.

    Counts are initialized from a snapshot of ``activities`` and never decrease. Only the first insert of each id
    missing from the snapshot is counted. The log must be in arrival order, and ``as_of`` must be fixed per store.
    """
    seen_ids = store.ranged(
        "alert_seen_ids", TableLayout({"id": "bigint"}, id_range_sql("id"))
    )
    progress = store.ranged(
        "alert_progress",
        TableLayout(_PROGRESS_SCHEMA, id_range_sql("id_employee"), ["id_employee"]),
    )
    seen_ids.append(activities, INITIAL_LOAD)
    stored_counts = count_trailing_year(activities, as_of).withColumn(
        "stored_count", F.col("activity_count")
    )
    progress.append(stored_counts, INITIAL_LOAD)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        inserts = materialize(first_inserts(batch))
        existing_ids = get_existing_keys(
            seen_ids.read_near(inserts), inserts, ["id"], span="id"
        )
        new_inserts = materialize(inserts.join(existing_ids, "id", "left_anti"))
        # Write alerts, then counts, then ids, so a replayed batch resumes with its inputs unchanged.
        if not progress.recover(load_id):
            qualifying_inserts = filter_trailing_year(new_inserts, as_of)
            counts = materialize(
                qualifying_inserts.groupBy("id_employee")
                .count()
                .join(
                    progress.lookup(
                        qualifying_inserts.select("id_employee").distinct()
                    ),
                    "id_employee",
                    "left",
                )
                .fillna(0, ["stored_count", "activity_count"])
            )
            alert_table(store).append(
                _find_threshold_crossings(
                    qualifying_inserts, counts, load_employees(), policy
                ),
                load_id,
            )
            progress.append(
                counts.withColumn(
                    "activity_count", F.col("activity_count") + F.col("count")
                ),
                load_id,
            )
        seen_ids.append(new_inserts.select("id"), load_id)

    return start_stream(change_log, process_batch, checkpoint, trigger)


def _find_threshold_crossings(
    inserts: DataFrame, counts: DataFrame, employees: DataFrame, policy: Policy
) -> DataFrame:
    """Return the inserts that reach the threshold. Only an employee's first ``min_activities`` per batch can do so."""
    return (
        top_per_key(inserts, ["id_employee"], ARRIVAL_ORDER, policy.min_activities)
        .join(counts, "id_employee")
        .filter(F.col("activity_count") + F.col("place") == policy.min_activities)
        .join(employees, "id_employee", "left_semi")
        .select(*_ALERT_SCHEMA)
    )
