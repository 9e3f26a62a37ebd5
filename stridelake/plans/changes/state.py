"""Derive the state of the activity table from change messages.

A *mutation* is an upsert or a delete of one activity. For each id, the latest mutation by ``CHANGE_ORDER``
is applied regardless of arrival time, so a redelivered old version never overwrites a newer one.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import is_distinct_from, first_true_condition_name
from stridelake.functions.times import timestamp_ntz_literal
from stridelake.operators.picking import last_per_key
from stridelake.operators.quality import constraint_violations
from stridelake.schemas import ACTIVITIES, ACTIVITY_VALUES, CHANGE_LOG
from stridelake.scratch import materialize
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable, id_range_sql
from stridelake.sinks.store import CONSTRAINTS, Store
from stridelake.sources.change_log import POSITION_COLUMNS, decode_typed_changes

CHANGE_ORDER = ("ts_ms", "log_offset", "log_partition")


def dead_letter_table(store: Store) -> RangePartitionedTable:
    """Return the dead-letter table of raw malformed messages."""
    return store.ranged(
        "malformed_changes", TableLayout(CHANGE_LOG, id_range_sql("log_offset"))
    )


def quarantine_malformed(log: DataFrame, store: Store) -> DataFrame:
    """Decode the log once, write malformed messages to the dead-letter table, and return the typed changes."""
    is_malformed = F.col("kind") == "malformed"
    raw_if_malformed = {
        column: F.when(is_malformed, F.col(column))
        for column in ("msg_key", "msg_value")
    }
    messages = materialize(decode_typed_changes(log).withColumns(raw_if_malformed))
    dead_letter_table(store).append_missing(
        messages.filter(is_malformed).select(*CHANGE_LOG), POSITION_COLUMNS
    )
    return messages.filter(F.col("kind") == "change")


def extract_mutations(changes: DataFrame) -> DataFrame:
    """Extract upserts and deletes from typed changes.

    An after image with an id is a full-row upsert, regardless of ``op``. Otherwise a 'd' with
    a ``before_id`` is a delete, which has ``deleted`` set and null value columns.
    """
    is_upsert = F.col("id").isNotNull()
    return changes.filter(
        is_upsert | ((F.col("op") == "d") & F.col("before_id").isNotNull())
    ).select(
        F.coalesce("id", "before_id").alias("id"),
        *(
            F.when(is_upsert, F.col(name)).alias(name)
            for name in ACTIVITY_VALUES
            if name in changes.columns
        ),
        (~is_upsert).alias("deleted"),
        *CHANGE_ORDER,
    )


def get_latest_mutations(changes: DataFrame) -> DataFrame:
    """Return the latest mutation for each id."""
    return last_per_key(extract_mutations(changes), ["id"], CHANGE_ORDER)


def apply_mutations(activities: DataFrame, latest_mutations: DataFrame) -> DataFrame:
    """Apply one mutation per id. The activity table is not shuffled as long as the mutated ids can be broadcast."""
    unchanged = activities.join(latest_mutations.select("id"), "id", "left_anti")
    return unchanged.select(*ACTIVITIES).union(
        latest_mutations.filter(~F.col("deleted")).select(*ACTIVITIES)
    )


def merge_changes(log: DataFrame, store: Store) -> DataFrame:
    """Merge the log into the activities, overwrite the stored table, and return it. The merge is idempotent."""
    latest_mutations = materialize(
        get_latest_mutations(quarantine_malformed(log, store))
    )
    activities = store.table("activities")
    return activities.replace(apply_mutations(activities.read(), latest_mutations))


def find_post_merge_violations(
    activities: DataFrame, log: DataFrame, employees: DataFrame, sports: DataFrame
) -> DataFrame:
    """Return the constraint violations that the activity table would have after merging the log."""
    merged = apply_mutations(
        activities, materialize(get_latest_mutations(decode_typed_changes(log)))
    )
    return constraint_violations(
        merged, CONSTRAINTS["activities"], {"employees": employees, "sports": sports}
    )


def state_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct non-deleted activities from messages received by ``as_of``, with mutation counts in ``changes``."""
    mutations = extract_mutations(
        decode_typed_changes(
            log.filter(F.col("log_ts") <= timestamp_ntz_literal(as_of))
        )
    )
    latest = F.max_by(F.struct("deleted", *ACTIVITY_VALUES), F.struct(*CHANGE_ORDER))
    return (
        mutations.groupBy("id")
        .agg(latest.alias("last"), F.count("*").alias("changes"))
        .filter(~F.col("last.deleted"))
        .select(
            "id",
            *(F.col("last")[column].alias(column) for column in ACTIVITY_VALUES),
            "changes",
        )
    )


def reconcile(activities: DataFrame, log: DataFrame) -> DataFrame:
    """Return ids that differ between table and log, with a ``status`` and, if 'different', the mismatched ``fields``."""
    stored, logged = F.col("stored"), F.col("logged")
    mismatched_fields = F.concat_ws(
        ",",
        *(
            F.when(is_distinct_from(stored[name], logged[name]), name)
            for name in ACTIVITY_VALUES
        ),
    )
    status_conditions = {
        "unlogged": logged.isNull(),
        "undeleted": stored.isNotNull() & logged["deleted"],
        "missing": stored.isNull() & ~logged["deleted"],
        "different": mismatched_fields != "",
    }
    log_state = get_latest_mutations(decode_typed_changes(log)).select(
        "id", F.struct("deleted", *ACTIVITY_VALUES).alias("logged")
    )
    return (
        activities.select("id", F.struct(*ACTIVITY_VALUES).alias("stored"))
        .join(log_state, "id", "full")
        .withColumn("status", first_true_condition_name(status_conditions))
        .filter(F.col("status").isNotNull())
        .select(
            "id",
            "status",
            F.when(F.col("status") == "different", mismatched_fields).alias("fields"),
        )
    )
