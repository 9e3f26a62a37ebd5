"""Change log jobs and reports that run against a directory of exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import intervals
from stridelake.plans.changes import history, monitoring, state
from stridelake.policy import IDLE_SECONDS
from stridelake.schemas import ACTIVITIES
from stridelake.sources.change_log import POSITION_COLUMNS, decode_typed_changes
from stridelake.sources.dataset import AS_OF, Dataset


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).for_parsing("activity_changes")


def change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log message into a typed row, classified as a change, a tombstone or malformed."""
    changes = decode_typed_changes(_log(spark, data_dir))
    return changes.select(
        *POSITION_COLUMNS,
        "log_ts",
        "kind",
        "has_after",
        "op",
        "ts_ms",
        "before_id",
        *ACTIVITIES
    )


def activities_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's inserts, updates and deletes into the stored activities, and return the table."""
    return state.merge_changes(
        _log(spark, data_dir), Dataset(spark, data_dir).working_store("activities")
    )


def merged_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key, foreign key and required date violations that would exist after merging the log."""
    data = Dataset(spark, data_dir)
    return state.find_post_merge_violations(
        data["activities"], _log(spark, data_dir), data["employees"], data["sports"]
    )


def activities_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the activities from the log as of the start of the ``AS_OF`` year."""
    return state.state_as_of(_log(spark, data_dir), datetime(AS_OF.year, 1, 1))


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities that differ between the log and the operational table."""
    return state.reconcile(
        Dataset(spark, data_dir)["activities"], _log(spark, data_dir)
    )


def activity_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each logged activity with its validity interval."""
    table = Dataset(spark, data_dir).working_store().table("activity_versions")
    return table.replace(history.build_version_history(_log(spark, data_dir)))


def activity_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits to an activity's employee or start time, which can affect eligibility for extra days."""
    return history.find_reassignments(_log(spark, data_dir), AS_OF)


def change_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log."""
    return monitoring.find_offset_gaps(Dataset(spark, data_dir)["activity_changes"])


def change_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for log volume, malformed messages, duplicates and latency."""
    return monitoring.daily_health(_log(spark, data_dir))


def late_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity arrival delays, which show how long a past month's metrics keep changing."""
    return monitoring.arrival_delays(_log(spark, data_dir))


def idle_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log and return each session with the time its one-minute idle timeout elapsed."""
    sessions = intervals.sessionize_events(
        Dataset(spark, data_dir)["activity_changes"], "log_ts", IDLE_SECONDS
    )
    return sessions.withColumnRenamed("events", "messages")
