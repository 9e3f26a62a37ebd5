"""Employee activity reports.

Activities are aggregated to one row per employee and day, week, month or sport before any join or sort,
so window partitions are bounded by the number of calendar periods, even for high-volume accounts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.french import weekly_message
from stridelake.functions.numbers import positive_or_null, trunc_div, total
from stridelake.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    positive_duration_micros,
    month_start_of,
    week_start_of,
)
from stridelake.operators.lookups import with_label
from stridelake.operators.ordering import union_in_order
from stridelake.operators.picking import top_per_key
from stridelake.plans.benefits.snapshot import filter_trailing_year
from stridelake.schemas import NO_SPORT


def _active_periods(activities: DataFrame, period: Column) -> DataFrame:
    return (
        activities.filter(F.col("id_employee").isNotNull())
        .select("id_employee", period)
        .distinct()
    )


def monthly_summary(activities: DataFrame, sports: DataFrame) -> DataFrame:
    """Aggregate activity count, participant count, kilometres and hours by month and sport."""
    summary = activities.groupBy(
        month_start_of("start_date").alias("start_month"), "id_sport"
    ).agg(
        F.count("*").alias("activity_count"),
        F.count_distinct("id_employee").alias("employee_count"),
        (total(positive_or_null("distance")) / 1000).alias("km"),
        total(positive_duration_micros() / MICROS_PER_HOUR).alias("hours"),
    )
    return with_label(summary, sports, "id_sport", "sport").select(
        "start_month",
        "id_sport",
        "sport",
        "activity_count",
        "employee_count",
        "km",
        "hours",
    )


def unit_participation(
    employees: DataFrame, activities: DataFrame, business_units: DataFrame
) -> DataFrame:
    """Compute active employees as a share of each unit's headcount, for every month in the activity date range."""
    first_month, last_month = (
        F.lit(month).cast("date")
        for month in activities.agg(
            month_start_of(F.min("start_date")), month_start_of(F.max("start_date"))
        ).first()
    )
    staff = employees.select(
        "id_employee",
        "id_bu",
        F.greatest(month_start_of("hire_date"), first_month).alias("staff_since"),
    )
    months = F.explode(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    ).alias("start_month")
    facts = union_in_order(
        staff.select("id_bu").distinct().select("id_bu", months),
        staff.filter(F.col("staff_since") <= last_month).select(
            "id_bu", F.col("staff_since").alias("start_month")
        ),
        _active_periods(activities, month_start_of("start_date").alias("start_month"))
        .join(staff, "id_employee")
        .filter(F.col("staff_since") <= F.col("start_month"))
        .select("id_bu", "start_month"),
    )
    is_hire = F.col("part_no") == 1
    is_active = F.col("part_no") == 2
    monthly_counts = (
        facts.groupBy("id_bu", "start_month")
        .agg(F.count_if(is_hire).alias("hires"), F.count_if(is_active).alias("active"))
        .withColumn(
            "staff",
            F.sum("hires").over(Window.partitionBy("id_bu").orderBy("start_month")),
        )
    )
    return with_label(monthly_counts, business_units, "id_bu", "unit").select(
        "id_bu",
        "start_month",
        "unit",
        "staff",
        "active",
        F.try_divide("active", "staff").alias("participation"),
    )


def leaderboards(
    activities: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    as_of: datetime,
    top_n: int = 10,
) -> DataFrame:
    """Return the top employees per sport in the trailing year, ranked by active days, then activity count."""
    scores = (
        filter_trailing_year(activities, as_of)
        .groupBy("id_sport", "id_employee")
        .agg(
            F.count_distinct(day_of("start_date")).alias("active_days"),
            F.count("*").alias("activity_count"),
        )
        .join(employees.select("id_employee", "first_name", "last_name"), "id_employee")
    )
    top_scores = top_per_key(
        scores,
        ["id_sport"],
        [F.desc("active_days"), F.desc("activity_count"), "id_employee"],
        top_n,
    )
    return with_label(top_scores, sports, "id_sport", "sport", how="inner").select(
        "id_sport",
        "place",
        "sport",
        "id_employee",
        "first_name",
        "last_name",
        "active_days",
        "activity_count",
    )


def streaks(activities: DataFrame) -> DataFrame:
    """Return each employee's active week count, weekly streak count and longest streak (the earliest on a tie)."""
    week_rank = F.row_number().over(Window.partitionBy("id_employee").orderBy("week"))
    return (
        _active_periods(activities, week_start_of("start_date").alias("week"))
        .withColumn("streak", F.date_sub("week", 7 * week_rank))
        .groupBy("id_employee", "streak")
        .agg(F.count("*").alias("weeks"), F.min("week").alias("since"))
        .groupBy("id_employee")
        .agg(
            F.sum("weeks").alias("active_weeks"),
            F.count("*").alias("streaks"),
            F.max("weeks").alias("longest_weeks"),
            F.min_by("since", F.struct(-F.col("weeks"), "since")).alias("longest_from"),
        )
    )


def cohort_retention(activities: DataFrame) -> DataFrame:
    """Compute monthly retention, with employees grouped into cohorts by first active month."""
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    return (
        _active_periods(activities, month_start_of("start_date").alias("month"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("id_employee")))
        .groupBy("cohort", months_since)
        .agg(F.count("*").alias("active"))
        .select("cohort", "months_since", cohort_size.alias("cohort_size"), "active")
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def compare_declared_and_practised(
    employees: DataFrame, activities: DataFrame
) -> DataFrame:
    """Return each employee's declared sport, its share of their activities, and their most recorded sport."""
    declared_sport = F.col("declared_sport")
    activity_count = F.col("count")
    sport_counts = (
        activities.filter(F.col("id_sport").isNotNull())
        .groupBy("id_employee", "id_sport")
        .count()
    )
    declared_count = total(F.when(F.col("id_sport") == declared_sport, activity_count))
    return (
        employees.select("id_employee", F.col("id_sport").alias("declared_sport"))
        .join(sport_counts, "id_employee", "left")
        .groupBy("id_employee", "declared_sport")
        .agg(
            total(activity_count).alias("activity_count"),
            F.min_by("id_sport", F.struct(-activity_count, "id_sport")).alias(
                "practised_sport"
            ),
            F.when(
                declared_sport > NO_SPORT, declared_count / F.sum(activity_count)
            ).alias("declared_share"),
        )
    )


def weekly_digests(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Build one summary in French per employee and active week, replacing per-activity posts.

    Employees with a null first or last name are skipped.
    """
    # Sum durations as decimals to avoid overflow and rounding to just under a whole hour.
    hours = trunc_div(
        total(positive_duration_micros().cast("decimal(19, 0)")), MICROS_PER_HOUR
    )
    return (
        activities.groupBy(
            "id_employee", week_start_of("start_date").alias("week_start")
        )
        .agg(F.count("*").alias("activity_count"), hours.alias("hours"))
        .join(
            employees.select("id_employee", "first_name", "last_name").dropna(),
            "id_employee",
        )
        .withColumn(
            "message", weekly_message("first_name", "last_name", "hours", "week_start")
        )
        .drop("first_name", "last_name")
    )
