"""Activity version history. The number of versions per id is unbounded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import is_distinct_from
from stridelake.functions.times import year_cutoff
from stridelake.operators.ordering import (
    SplitWindow,
    next_row,
    with_window_columns,
    previous_row,
    sum_before,
)
from stridelake.plans.changes.state import CHANGE_ORDER, extract_mutations
from stridelake.schemas import ACTIVITY_VALUES
from stridelake.scratch import materialize
from stridelake.sources.change_log import POSITION_COLUMNS, decode_typed_changes


def build_version_history(change_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 activity history, with each version valid from its ``ts_ms`` to the next version or delete.

    Consecutive duplicate upserts do not create a new version.
    """
    is_deleted = F.col("deleted")
    tracked_columns = ("deleted", *ACTIVITY_VALUES)
    window = SplitWindow(
        materialize(extract_mutations(decode_typed_changes(change_log))),
        ["id"],
        CHANGE_ORDER,
    )
    with_previous = window.evaluate(
        window.rows, previous=previous_row(*tracked_columns)
    )
    versioned_changes = window.evaluate(
        with_previous.filter(
            is_deleted | is_distinct_from("previous", F.struct(*tracked_columns))
        ),
        earlier_versions=sum_before((~is_deleted).cast("int")),
        successor=next_row("ts_ms"),
    )
    return versioned_changes.filter(~is_deleted).select(
        "id",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        *ACTIVITY_VALUES,
        F.col("ts_ms").alias("valid_from_ms"),
        F.col("successor.ts_ms").alias("valid_to_ms"),
        F.col("successor").isNull().alias("is_current"),
    )


def find_reassignments(change_log: DataFrame, as_of: datetime) -> DataFrame:
    """Find updates that changed an activity's employee or start time.

    Old values come from the preceding upsert because CDC before images are usually missing. ``year_effect``
    is 1 if the update moved the activity into the trailing year, and -1 if it moved it out.
    """

    def trailing_year_indicator(start_column: str) -> Column:
        return F.when(F.col(start_column) >= year_cutoff(as_of), 1).otherwise(0)

    tracked_columns = ("id_employee", "start_date")
    mutations = materialize(
        extract_mutations(decode_typed_changes(change_log, tracked_columns))
    )
    is_reassigned = is_distinct_from(
        "old.id_employee", "id_employee"
    ) | is_distinct_from("old.start_date", "start_date")
    return (
        with_window_columns(
            mutations,
            ["id"],
            CHANGE_ORDER,
            old=previous_row("deleted", *tracked_columns),
        )
        .filter(~F.col("deleted") & ~F.col("old.deleted") & is_reassigned)
        .select(
            *POSITION_COLUMNS,
            "id",
            F.col("old.id_employee").alias("old_employee"),
            F.col("id_employee").alias("new_employee"),
            F.col("old.start_date").alias("old_start"),
            F.col("start_date").alias("new_start"),
            (
                trailing_year_indicator("start_date")
                - trailing_year_indicator("old.start_date")
            ).alias("year_effect"),
        )
    )
