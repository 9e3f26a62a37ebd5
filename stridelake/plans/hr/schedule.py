"""Scheduling of twice-monthly Sunday sessions for employees who declare a sport."""

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import (
    SUNDAY,
    at_time,
    day_of,
    month_start_of,
    nearest_sunday,
)
from stridelake.operators.ordering import assign_ids
from stridelake.operators.quality import find_orphan_rows
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.schemas import NATURAL_KEY, NO_SPORT
from stridelake.sinks.store import Store, append_rows

# Target days of the month, start and end times, and default comment for scheduled sessions.
SLOT_DAYS = (5, 20)
SLOT_START, SLOT_END = time(8), time(10)
SLOT_COMMENT = "super"


def practising_employees(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("id_sport") > NO_SPORT).select(
        "id_employee", "id_sport"
    )


def with_activity_defaults(
    df: DataFrame, policy: Policy, comment: str = SLOT_COMMENT
) -> DataFrame:
    distance = F.when(
        F.col("id_sport").isin(*policy.distance_sport_ids), policy.default_distance_m
    ).otherwise(0.0)
    return df.withColumns({"distance": distance, "comment": F.lit(comment)})


def with_calendar(
    df: DataFrame,
    anchor_date: Column,
    months: int = 12,
    days: Sequence[int] = SLOT_DAYS,
) -> DataFrame:
    """Explode each row into one row per ``slot_date`` on or before ``anchor_date``.

    Slot dates are the Sundays nearest to ``days`` in each of the last ``months`` months, including the
    anchor month. The values in ``days`` must be at least a week apart.
    """
    month_start = F.add_months(month_start_of(anchor_date), F.col("_months_ahead"))
    sundays = F.array(
        *(nearest_sunday(F.date_add(month_start, day - 1)) for day in days)
    )
    return (
        df.withColumn(
            "_months_ahead", F.explode(F.sequence(F.lit(1 - months), F.lit(0)))
        )
        .select(*df.columns, F.explode(sundays).alias("slot_date"))
        .filter(F.col("slot_date") <= anchor_date)
    )


def expand_schedule(
    employees: DataFrame, as_of: date, start: time = SLOT_START, end: time = SLOT_END
) -> DataFrame:
    """Generate one session per employee for each of the 22 to 24 scheduled Sundays up to ``as_of``."""
    timestamps = {
        "start_date": at_time("slot_date", start),
        "end_date": at_time("slot_date", end),
    }
    return (
        with_calendar(employees, F.lit(as_of)).withColumns(timestamps).drop("slot_date")
    )


def is_scheduled_slot() -> Column:
    """Return whether an activity starts and ends exactly at the scheduled times on a Sunday."""
    return _matches_slot_start() & (
        F.col("end_date") == at_time(day_of("start_date"), SLOT_END)
    )


def append_schedule(
    employees: DataFrame, order_column: str, store: Store, as_of: date, policy: Policy
) -> DataFrame:
    """Append the employees' missing sessions, assigning ids by start date and then ``order_column``."""
    existing = store.read("activities")
    existing_keys = (
        existing.filter(_matches_slot_start()).select(*NATURAL_KEY).distinct()
    )
    missing = expand_schedule(employees, as_of).join(
        existing_keys, NATURAL_KEY, "left_anti"
    )
    new_sessions = assign_ids(missing, ["start_date", order_column], existing)
    return append_rows(
        store, "activities", with_activity_defaults(new_sessions, policy)
    )


def top_up_schedule(
    store: Store, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backfill and return the missing sessions of all employees who declare a sport.

    Employees whose declared sport is not in the sports table are skipped and recorded in
    ``unknown_declared_sports``.
    """
    employees = practising_employees(store.read("employees"))
    sports = store.read("sports")
    store.table("unknown_declared_sports").append_missing(
        find_orphan_rows(employees, "id_sport", sports, "id"), employees.columns
    )
    valid_employees = employees.join(
        sports.select(F.col("id").alias("id_sport")), "id_sport", "left_semi"
    )
    return append_schedule(valid_employees, "id_employee", store, as_of, policy)


def attendance_calendar(activities: DataFrame) -> DataFrame:
    """Count each employee's activities per scheduled date, up to the date of their latest activity."""
    days = activities.filter(F.col("id_employee").isNotNull()).select(
        "id_employee", day_of("start_date").alias("day")
    )
    anchor_dates = days.groupBy("id_employee").agg(F.max("day").alias("anchor"))
    sunday_counts = (
        days.filter(F.weekday("day") == SUNDAY)
        .groupBy("id_employee", F.col("day").alias("slot_date"))
        .count()
    )
    return (
        with_calendar(anchor_dates, F.col("anchor"))
        .join(sunday_counts, ["id_employee", "slot_date"], "left")
        .select(
            "id_employee",
            "slot_date",
            "anchor",
            F.zeroifnull("count").alias("activity_count"),
        )
    )


def _matches_slot_start() -> Column:
    day = day_of("start_date")
    return (F.weekday(day) == SUNDAY) & (
        F.col("start_date") == at_time(day, SLOT_START)
    )
