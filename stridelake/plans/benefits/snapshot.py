"""Compute each employee's commute bonus, commute anomaly flag and extra days.

Activities, by far the largest input, are filtered to the trailing year at scan time and pre-aggregated
before the shuffle. All downstream steps have one row per employee or per address.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.benefits import is_commute_anomaly, commute_bonus, extra_days
from stridelake.functions.times import year_cutoff
from stridelake.operators.lookups import with_label
from stridelake.plans.commute.distances import with_commute_distance
from stridelake.policy import Policy
from stridelake.schemas import BENEFITS
from stridelake.sinks.store import Store
from stridelake.sinks.tables import Table

BENEFITS_TABLE = "benefits"


def benefits_table(store: Store) -> Table:
    return store.table(BENEFITS_TABLE, BENEFITS)


def filter_trailing_year(activities: DataFrame, as_of: datetime) -> DataFrame:
    """Keep activities from one year before ``as_of`` onward, including future-dated and duplicate rows."""
    return activities.filter(F.col("start_date") >= year_cutoff(as_of))


def count_trailing_year(activities: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``activity_count`` and ``last_start`` for each employee with activities in the trailing year."""
    by_employee = filter_trailing_year(activities, as_of).groupBy("id_employee")
    return by_employee.agg(
        F.count("*").alias("activity_count"), F.max("start_date").alias("last_start")
    )


def with_activity_count(employees: DataFrame, counts: DataFrame) -> DataFrame:
    return employees.join(counts, "id_employee", "left").withColumn(
        "activity_count", F.zeroifnull("activity_count")
    )


def with_movement_means(employees: DataFrame, movement_means: DataFrame) -> DataFrame:
    """Add the commute mode label. Employees with a null or unknown mode are ineligible and are dropped."""
    return with_label(
        employees, movement_means, "id_movement_means", "movement_means", how="inner"
    )


def assess_commutes(
    employees: DataFrame,
    movement_means: DataFrame,
    distances: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return employees covered by the scheme, with ``km``, ``bonus`` and ``movement_means_anomaly`` added.

    An anomaly only flags the commute for review; it does not cancel the bonus.
    """
    return with_commute_distance(
        with_movement_means(employees, movement_means), distances
    ).withColumns(
        {
            "bonus": commute_bonus("income", "id_movement_means", policy),
            "movement_means_anomaly": is_commute_anomaly(
                "id_movement_means", "km", policy
            ),
        }
    )


def with_extra_days(
    employees: DataFrame, activities: DataFrame, policy: Policy, as_of: datetime
) -> DataFrame:
    """Add the trailing year's ``activity_count`` and ``last_start``, and the ``extra_days`` earned."""
    employees_with_counts = with_activity_count(
        employees, count_trailing_year(activities, as_of)
    )
    return employees_with_counts.withColumn(
        "extra_days", extra_days("activity_count", policy)
    )


def drop_private_columns(employee_benefits: DataFrame) -> DataFrame:
    """Select the publishable columns, excluding income, address and commute mode id."""
    return employee_benefits.withColumnRenamed("km", "home_office_distance_km").select(
        *BENEFITS
    )


def compute_benefits(
    employees: DataFrame,
    movement_means: DataFrame,
    activities: DataFrame,
    distances: DataFrame,
    policy: Policy,
    as_of: datetime,
) -> DataFrame:
    """Compute the benefits table. ``activities`` must be a current snapshot, not a change log."""
    commuters = assess_commutes(employees, movement_means, distances, policy)
    return drop_private_columns(with_extra_days(commuters, activities, policy, as_of))


def diff_benefits(old_benefits: DataFrame, new_benefits: DataFrame) -> DataFrame:
    """Return employees who were 'added' in ``new_benefits``, or whose bonus or anomaly flag 'changed'."""

    def select_compared_values(df: DataFrame, version: str) -> DataFrame:
        values = F.struct("bonus", F.col("movement_means_anomaly").alias("anomaly"))
        return df.select("id_employee", values.alias(version))

    return (
        select_compared_values(new_benefits, "new")
        .join(select_compared_values(old_benefits, "old"), "id_employee", "left")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "id_employee",
            F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
            *(
                F.col(version)[field].alias(f"{version}_{field}")
                for field in ("bonus", "anomaly")
                for version in ("old", "new")
            ),
        )
    )
