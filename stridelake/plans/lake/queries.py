"""Lake jobs that run on a directory of exported tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.times import midnight
from stridelake.plans.benefits.queries import current_benefits
from stridelake.plans.benefits.snapshot import benefits_table
from stridelake.plans.lake import activity_log, dashboards
from stridelake.policy import DEFAULT_POLICY
from stridelake.scratch import scratch_path
from stridelake.sinks.objects import ObjectStore
from stridelake.sources.change_log import ARRIVAL_ORDER
from stridelake.sources.dataset import Dataset
from stridelake.streaming.lake import stream_to_lake
from stridelake.streaming.runner import AVAILABLE_NOW_TRIGGER

# The date from which the lake ingests the elevation column added to the source table.
ELEVATION_SINCE = date(2024, 12, 15)


def _published_names(data: Dataset) -> dict[str, str]:
    store = data.working_store()
    activity_log.append_changes(
        data.for_parsing("activity_changes"), data["sports"], store
    )
    benefits_table(store).replace(current_benefits(data))
    return dashboards.publish_lake(store)


def lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the activity and benefits tables, then query them for sports by commute mode."""
    return dashboards.sports_by_commute_mode(
        spark, _published_names(Dataset(spark, data_dir))
    )


def analysis_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benefits and activity dashboard measures from the two published tables."""
    table_names = _published_names(Dataset(spark, data_dir))
    return dashboards.build_dashboard_extracts(
        spark.table(table_names["lake"]), spark.table(table_names["benefits"])
    )


def lake_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the change log in two loads, the second with ``elevation_m``, and read both with the merged schema."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    change_log = data.for_parsing("activity_changes")
    sports = data["sports"]
    is_before_cutoff = F.col("log_ts") < midnight(ELEVATION_SINCE)
    activity_log.append_changes(
        change_log.filter(is_before_cutoff), sports, store, drop_empty=True
    )
    activity_log.append_changes(
        change_log.filter(~is_before_cutoff),
        sports,
        store,
        extra_fields={"elevation_m": "bigint"},
        drop_empty=True,
    )
    return store.read(activity_log.LAKE_TABLE)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's activity log into monthly partitions, dropping empty and duplicate rows."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    change_log = data.replay("activity_changes", ARRIVAL_ORDER, batches=4)
    stream_to_lake(
        change_log,
        lambda: data["sports"],
        store,
        store.checkpoint("lake"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return activity_log.compact(store)


def object_store_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake and overwrite the benefits as ORC without directory renames, then count rows via the catalog."""
    data = Dataset(spark, data_dir)
    store = ObjectStore(spark, scratch_path(spark, "bucket"), "orc")
    change_log = data.replay("activity_changes", ARRIVAL_ORDER, batches=3)
    stream_to_lake(
        change_log,
        lambda: data["sports"],
        store,
        scratch_path(spark, "stream"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    benefits_table(store).replace(
        current_benefits(data, replace(DEFAULT_POLICY, income_percent=3))
    )
    table_names = dashboards.publish_lake(store)
    benefits_table(store).replace(current_benefits(data))
    return spark.sql(dashboards.ROWS_BY_EMPLOYEE, table_names)
