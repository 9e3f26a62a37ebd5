"""Dashboard queries over the published activity and benefits tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.numbers import positive_or_null, total
from stridelake.functions.times import (
    MICROS_PER_HOUR,
    from_epoch_micros,
    month_start_of,
)
from stridelake.operators.picking import last_per_key
from stridelake.plans.benefits.snapshot import BENEFITS_TABLE
from stridelake.plans.lake.activity_log import LAKE_TABLE
from stridelake.sinks.store import Store, publish_tables

# Pre-aggregate the lake rows, so that a high-volume employee contributes only one row per sport to the join.
SPORTS_BY_COMMUTE_MODE = """
    SELECT b.movement_means,
           a.name AS sport,
           sum(a.lake_rows) AS lake_rows,
           count(*) AS employee_count,
           count_if(b.extra_days > 0) AS employees_with_extra_days
    FROM (SELECT id_employee, name, count(*) AS lake_rows FROM IDENTIFIER(:lake) GROUP BY id_employee, name) a
    JOIN IDENTIFIER(:benefits) b ON b.id_employee = a.id_employee
    GROUP BY b.movement_means, a.name
"""

BENEFITS_WITH_PRACTICE = """
    SELECT b.*, coalesce(a.lake_rows, 0) AS lake_rows, a.sport
    FROM IDENTIFIER(:benefits) b
    LEFT JOIN (SELECT id_employee, count(*) AS lake_rows, min(name) AS sport FROM IDENTIFIER(:lake) GROUP BY 1) a
           ON a.id_employee = b.id_employee
"""

ROWS_BY_EMPLOYEE = """
    SELECT id_employee, count_if(in_lake) AS lake_rows, count_if(NOT in_lake) AS benefits_rows,
           max(start_date) AS last_start, max(bonus) AS bonus, max(extra_days) AS extra_days
    FROM (SELECT id_employee, true AS in_lake, start_date, NULL AS bonus, NULL AS extra_days FROM IDENTIFIER(:lake)
          UNION ALL
          SELECT id_employee, false, NULL, bonus, extra_days FROM IDENTIFIER(:benefits))
    GROUP BY id_employee
"""


def publish_lake(store: Store, database: str | None = None) -> dict[str, str]:
    """Register the activity and benefits tables in the catalog and return their names under 'lake' and 'benefits'."""
    return dict(
        zip(
            ("lake", "benefits"),
            publish_tables(store, [LAKE_TABLE, BENEFITS_TABLE], database),
            strict=True,
        )
    )


def sports_by_commute_mode(
    spark: SparkSession, table_names: dict[str, str]
) -> DataFrame:
    """Count lake rows, employees and employees with extra days, by commute mode and sport."""
    return spark.sql(SPORTS_BY_COMMUTE_MODE, table_names)


def build_dashboard_extracts(lake: DataFrame, benefits: DataFrame) -> DataFrame:
    """Compute the dashboard measures as ``(chart, category, measure, value)`` rows.

    The 'benefits' and 'benefits_by_commute_mode' charts report recipients and costs. The 'activities',
    'activities_by_sport' and 'activities_by_month' charts deduplicate activities by id. The lake does not record
    which version of an updated activity is the latest, so the one with the latest start and end time is used.
    """
    benefit_measures = {
        "employees": F.lit(1),
        "bonus_recipients": (F.col("bonus") > 0).cast("int"),
        "bonus_cost": F.col("bonus"),
        "commute_anomalies": F.col("movement_means_anomaly").cast("int"),
        "extra_days_recipients": (F.col("extra_days") > 0).cast("int"),
        "extra_days": F.col("extra_days"),
    }
    activity_measures = {
        "logged_activities": F.lit(1),
        "km": positive_or_null("distance") / 1000,
        "hours": positive_or_null(F.try_subtract("end_date", "start_date"))
        / MICROS_PER_HOUR,
    }
    order_by = ["start_date", "end_date", "distance", "name"]
    activities = last_per_key(
        lake.filter(F.col("id").isNotNull()).select("id", *order_by), ["id"], order_by
    ).withColumns(
        {
            "sport": F.col("name"),
            "month": month_start_of(from_epoch_micros("start_date")).cast("string"),
        }
    )
    employee_benefits = benefits.withColumnRenamed("movement_means", "commute_mode")
    benefit_totals = _aggregate_chart_measures(
        employee_benefits, "benefits", ["commute_mode"], benefit_measures
    )
    return benefit_totals.union(
        _aggregate_chart_measures(
            activities, "activities", ["sport", "month"], activity_measures
        )
    )


def _aggregate_chart_measures(
    df: DataFrame, chart_prefix: str, dimensions: list[str], measures: dict[str, Column]
) -> DataFrame:
    """Sum ``measures`` overall and by each of ``dimensions``, in a single pass over ``df``."""
    pre_aggregated = df.groupBy(*dimensions).agg(
        *(total(value).alias(name) for name, value in measures.items())
    )
    chart = F.coalesce(
        *(
            F.when(F.grouping(dim) == 0, f"{chart_prefix}_by_{dim}")
            for dim in dimensions
        ),
        F.lit(chart_prefix),
    )
    totals = pre_aggregated.groupingSets(
        [[], *([dim] for dim in dimensions)], *dimensions
    ).agg(
        chart.alias("chart"),
        *(F.sum(name).cast("double").alias(name) for name in measures),
    )
    categorised = totals.withColumn("category", F.coalesce(*dimensions))
    return categorised.unpivot(
        ["chart", "category"], list(measures), "measure", "value"
    )
