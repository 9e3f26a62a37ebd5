"""Extra leave eligibility reports: progress, history, expiry and doubtful claims.

Each report reduces an employee's activities to daily or monthly counts, or to the latest N rows, before
sorting. Sort size is therefore bounded by the date range, even if one account has a third of all rows.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.benefits import extra_days
from stridelake.functions.times import (
    add_years,
    day_of,
    midnight,
    timestamp_ntz_literal,
)
from stridelake.operators.picking import top_per_key
from stridelake.plans.benefits.snapshot import (
    count_trailing_year,
    filter_trailing_year,
    with_activity_count,
)
from stridelake.policy import Policy
from stridelake.sinks.ranged import TableLayout
from stridelake.sinks.store import Store

_HISTORY_SCHEMA = {
    "id_employee": "bigint",
    "as_of": "date",
    "activity_count": "bigint",
    "extra_days": "bigint",
}


def compute_eligibility_progress(
    employees: DataFrame, activities: DataFrame, policy: Policy, as_of: datetime
) -> DataFrame:
    """Return each employee's trailing-year activity count and the number ``still_needed`` to qualify."""
    still_needed = F.greatest(policy.min_activities - F.col("activity_count"), F.lit(0))
    employees_with_counts = with_activity_count(
        employees, count_trailing_year(activities, as_of)
    )
    return employees_with_counts.select(
        "id_employee",
        "activity_count",
        still_needed.alias("still_needed"),
        "last_start",
    )


def history(
    employees: DataFrame,
    activities: DataFrame,
    policy: Policy,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Compute each employee's activity count and extra days at the start of each date in ``as_of_dates``."""
    start = F.col("start_date")

    def in_lookback_window(first_day: date, last_day: date) -> Column:
        return (start >= add_years(midnight(first_day), -1)) & (
            start < midnight(last_day)
        )

    counts = (
        activities.filter(in_lookback_window(min(as_of_dates), max(as_of_dates)))
        .groupBy("id_employee")
        .agg(
            F.array(
                *(F.count_if(in_lookback_window(day, day)) for day in as_of_dates)
            ).alias("counts")
        )
    )
    return (
        employees.join(counts, "id_employee", "left")
        .select(
            "id_employee",
            "counts",
            F.posexplode(F.lit(list(as_of_dates))).alias("index", "as_of"),
        )
        .select(
            "id_employee",
            "as_of",
            F.zeroifnull(F.get("counts", F.col("index"))).alias("activity_count"),
        )
        .withColumn("extra_days", extra_days("activity_count", policy))
    )


def backfill_history(
    employees: DataFrame,
    activities: DataFrame,
    policy: Policy,
    as_of_dates: Sequence[date],
    store: Store,
) -> DataFrame:
    """Backfill ``as_of_dates``, overwriting only those dates, and return the full history table."""
    table = store.ranged(
        "extra_days_history", TableLayout(_HISTORY_SCHEMA, "as_of", column="as_of")
    )
    table.replace_ranges(
        history(employees, activities, policy, as_of_dates), map(str, as_of_dates)
    )
    return table.read()


def compute_eligibility_periods(
    activities: DataFrame, policy: Policy, first_day: date, last_day: date
) -> DataFrame:
    """Find the periods within a date range when an employee's trailing-year activity count met the threshold.

    A running count avoids cross joining employees with dates: each activity increments it the next day and
    decrements it a year later. Periods start and end where the count crosses the threshold.
    """
    start = F.col("start_date")
    day = day_of("start_date")
    in_lookback_window = (start >= add_years(midnight(first_day), -1)) & (
        start < midnight(last_day)
    )
    entry_date = F.greatest(F.date_add(day, 1), F.lit(first_day))
    # The order of adding a year and a day matters only around 29 February, where the later date is correct.
    expiry_date = F.greatest(
        F.add_months(F.date_add(day, 1), 12), F.date_add(F.add_months(day, 12), 1)
    )
    exit_date = F.least(expiry_date, F.lit(last_day + timedelta(days=1)))
    daily_deltas = (
        activities.filter(F.col("id_employee").isNotNull() & in_lookback_window)
        .select("id_employee", entry_date.alias("enters"), exit_date.alias("leaves"))
        .unpivot("id_employee", ["enters", "leaves"], "event", "day")
        .groupBy("id_employee", "day")
        .agg(F.sum(F.when(F.col("event") == "enters", 1).otherwise(-1)).alias("step"))
    )

    employee_window = Window.partitionBy("id_employee").orderBy("day")
    is_eligible = F.col("level") >= policy.min_activities
    was_eligible = F.col("level") - F.col("step") >= policy.min_activities
    return (
        daily_deltas.withColumn("level", F.sum("step").over(employee_window))
        .filter(is_eligible != was_eligible)
        .withColumn("next_day", F.lead("day").over(employee_window))
        .filter(is_eligible)
        .select(
            "id_employee",
            F.col("day").alias("first_day"),
            F.date_sub("next_day", 1).alias("last_day"),
            F.date_diff("next_day", "day").alias("days"),
        )
    )


def compute_eligibility_expiry(
    employees: DataFrame,
    activities: DataFrame,
    policy: Policy,
    as_of: datetime,
    warning_days: int = 30,
) -> DataFrame:
    """Compute when each qualifying employee's eligibility expires if they record no further activities."""
    start_times = filter_trailing_year(activities, as_of).select(
        "id_employee", "start_date"
    )
    nth_latest_starts = (
        top_per_key(
            start_times, ["id_employee"], [F.desc("start_date")], policy.min_activities
        )
        .groupBy("id_employee")
        .agg(F.min("start_date").alias("deciding_start"))
    )
    return (
        count_trailing_year(activities, as_of)
        .filter(F.col("activity_count") >= policy.min_activities)
        .join(nth_latest_starts, "id_employee")
        .join(employees, "id_employee", "left_semi")
        .select(
            "id_employee",
            "activity_count",
            "deciding_start",
            add_years("deciding_start", 1).alias("holds_until"),
        )
        .withColumn(
            "at_risk",
            F.col("holds_until")
            < timestamp_ntz_literal(as_of + timedelta(days=warning_days)),
        )
    )


def find_doubtful_claims(
    employees: DataFrame, activities: DataFrame, policy: Policy, as_of: datetime
) -> DataFrame:
    """Find employees who qualify only because of duplicate, future-dated or zero-duration activities."""
    is_future = F.col("start_date") > timestamp_ntz_literal(as_of)
    return (
        filter_trailing_year(activities, as_of)
        .groupBy("id_employee", "start_date")
        .agg(
            F.count("*").alias("copies"),
            F.bool_or(F.col("end_date") > F.col("start_date")).alias("lasts"),
        )
        .groupBy("id_employee")
        .agg(
            F.sum("copies").alias("counted"),
            F.sum(F.when(is_future, F.col("copies")).otherwise(0)).alias("future"),
            F.count_if(~is_future & F.col("lasts")).alias("sound"),
        )
        .filter(
            (F.col("counted") >= policy.min_activities)
            & (F.col("sound") < policy.min_activities)
        )
        .join(employees, "id_employee", "left_semi")
    )
