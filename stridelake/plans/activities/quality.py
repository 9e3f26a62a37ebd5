"""Data quality checks for issues in stored activities that ingestion does not catch."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import true_condition_names
from stridelake.functions.numbers import positive_or_null, is_finite
from stridelake.functions.times import positive_duration_micros, timestamp_ntz_literal
from stridelake.operators.components import find_linked_groups
from stridelake.operators.intervals import with_block_start
from stridelake.operators.medians import lower_medians
from stridelake.operators.quality import find_orphan_rows
from stridelake.plans.hr.schedule import is_scheduled_slot
from stridelake.schemas import ACTIVITIES, NATURAL_KEY, NO_SPORT
from stridelake.scratch import materialize
from stridelake.sinks.store import Store


def deduplicate(activities: DataFrame, store: Store) -> DataFrame:
    """Deduplicate activities by employee and start time, then write and return the result.

    Keeps the row with the smallest id, with the group size in ``copies``. Rows with a null employee are always kept.
    Duplicates are written to ``removed_activities``, with the retained id in ``replaced_by``.
    """
    duplicate_keys = materialize(
        activities.filter(F.col("id_employee").isNotNull())
        .groupBy(*NATURAL_KEY)
        .agg(F.min("id").alias("replaced_by"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    annotated = materialize(
        activities.join(duplicate_keys, NATURAL_KEY, "left").fillna({"copies": 1})
    )
    is_retained = F.coalesce(F.col("id") == F.col("replaced_by"), F.lit(True))
    store.table("removed_activities").append_missing(
        annotated.filter(~is_retained).select(*ACTIVITIES, "replaced_by"), ["id"]
    )
    return store.table("deduplicated_activities").replace(
        annotated.filter(is_retained).select(*ACTIVITIES, "copies")
    )


def find_overlap_blocks(activities: DataFrame) -> DataFrame:
    """Return each employee's blocks of overlapping activities. Back-to-back activities do not count as overlapping."""
    eligible = activities.filter(
        F.col("id_employee").isNotNull() & (F.col("end_date") > F.col("start_date"))
    )
    intervals = eligible.select(
        "id", "id_employee", "id_sport", "start_date", "end_date"
    )
    return (
        with_block_start(
            intervals,
            ["id_employee"],
            "start_date",
            "end_date",
            tiebreak=["id"],
            keep_lone=False,
        )
        .groupBy("id_employee", "block_start")
        .agg(
            F.max("end_date").alias("block_end"),
            F.count("*").alias("activity_count"),
            F.min("id").alias("first_id"),
            F.count_distinct("id_sport").alias("sport_count"),
        )
    )


def find_implausible_activities(
    activities: DataFrame, as_of: datetime, factor: int = 10
) -> DataFrame:
    """Return one row per activity and ``finding``. 'too_long' and 'too_far' mean over ``factor`` times the sport's median."""
    metrics = {
        "too_long": positive_duration_micros().cast("double"),
        "too_far": positive_or_null("distance"),
    }
    metric_values = activities.filter(F.col("id_sport").isNotNull()).withColumns(
        metrics
    )
    thresholds = (
        lower_medians(
            metric_values.unpivot("id_sport", list(metrics), "finding", "value"),
            ["id_sport", "finding"],
            "value",
        )
        .groupBy("id_sport")
        .agg(
            *(
                F.max(F.when(F.col("finding") == name, factor * F.col("median"))).alias(
                    name
                )
                for name in metrics
            )
        )
    )
    rules = {
        "no_duration": F.col("end_date") <= F.col("start_date"),
        "future": F.col("start_date") > timestamp_ntz_literal(as_of),
        "bad_distance": (F.col("distance") < 0) | ~is_finite("distance"),
        **{name: value > F.col(name) for name, value in metrics.items()},
    }
    return activities.join(materialize(thresholds), "id_sport", "left").select(
        "id", F.explode(true_condition_names(rules)).alias("finding"), "id_employee"
    )


def find_dangling_references(
    activities: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    transport_modes: DataFrame,
    business_units: DataFrame,
) -> DataFrame:
    """Return every foreign key value that has no matching row in its parent table."""

    def format_violations(
        table_name: str, id_column: str, foreign_key: str, orphans: DataFrame
    ) -> DataFrame:
        return orphans.select(
            F.lit(table_name).alias("table_name"),
            F.col(id_column).alias("row_id"),
            F.lit(foreign_key).alias("column_name"),
            F.col(foreign_key).alias("missing_id"),
        )

    # Find the few missing ids among the distinct employee ids to avoid shuffling the activities table.
    referenced_employee_ids = activities.select("id_employee").distinct()
    missing_employee_ids = materialize(
        find_orphan_rows(
            referenced_employee_ids, "id_employee", employees, "id_employee"
        )
    )
    employees_with_sport = employees.filter(F.col("id_sport") != NO_SPORT)
    violations = [
        format_violations(
            "activities",
            "id",
            "id_employee",
            activities.join(missing_employee_ids, "id_employee", "left_semi"),
        ),
        format_violations(
            "activities",
            "id",
            "id_sport",
            find_orphan_rows(activities, "id_sport", sports),
        ),
        format_violations(
            "employees",
            "id_employee",
            "id_sport",
            find_orphan_rows(employees_with_sport, "id_sport", sports),
        ),
        format_violations(
            "employees",
            "id_employee",
            "id_bu",
            find_orphan_rows(employees, "id_bu", business_units),
        ),
        format_violations(
            "employees",
            "id_employee",
            "id_movement_means",
            find_orphan_rows(employees, "id_movement_means", transport_modes),
        ),
    ]
    return reduce(DataFrame.union, violations)


def find_session_groups(activities: DataFrame) -> DataFrame:
    """Group employees linked by activities with the same sport, start and end, which suggest clubs or copied entries.

    Scheduled Sunday sessions are excluded because they would link all employees into one group.
    """
    session_keys = ["id_sport", "start_date", "end_date"]
    records = (
        activities.filter(~is_scheduled_slot())
        .select("id_employee", *session_keys)
        .dropna()
    )
    return find_linked_groups(records, "id_employee", session_keys)
