"""Forecast which employees will qualify for the extra days, based on the benefit year to date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import add_years, day_of, seconds_to_interval, midnight
from stridelake.models.logistic import fit_logistic_regression
from stridelake.policy import Policy

_RECENT_SECONDS = 60 * 24 * 3600


def forecast_extra_days(
    employees: DataFrame,
    activities: DataFrame,
    policy: Policy,
    year_start: date,
    as_of: date,
) -> DataFrame:
    """Return each employee's year-to-date count (``so_far``) and ``probability`` of reaching the annual threshold.

    The model is trained on the previous year at the same cutoff, so no data from ``as_of`` onward leaks
    into the forecast. ``qualified`` is the actual outcome according to the available data.
    """
    ytd_count = F.col("so_far")
    recent_count = F.col("recent")
    below_threshold = ytd_count < policy.min_activities
    previous_year_df = _build_year_to_date_features(
        employees, activities, policy, year_start, as_of, years_back=1
    )
    features = [ytd_count, F.log1p(ytd_count), F.log1p(recent_count), F.col("newcomer")]
    probability = fit_logistic_regression(
        previous_year_df.filter(below_threshold), F.col("qualified"), features
    )
    return _build_year_to_date_features(
        employees, activities, policy, year_start, as_of, years_back=0
    ).select(
        "id_employee",
        "so_far",
        "qualified",
        F.when(below_threshold, probability).otherwise(1.0).alias("probability"),
    )


def _build_year_to_date_features(
    employees: DataFrame,
    activities: DataFrame,
    policy: Policy,
    year_start: date,
    as_of: date,
    years_back: int,
) -> DataFrame:
    period_start, cutoff = (
        add_years(midnight(day), -years_back) for day in (year_start, as_of)
    )
    period_end = add_years(period_start, 1)
    started_at = F.col("start_date")
    counts = (
        activities.filter((started_at >= period_start) & (started_at < period_end))
        .groupBy("id_employee")
        .agg(
            F.count_if(started_at < cutoff).alias("so_far"),
            F.count_if(
                (started_at < cutoff)
                & (started_at >= cutoff - seconds_to_interval(_RECENT_SECONDS))
            ).alias("recent"),
            F.count("*").alias("in_year"),
        )
    )
    is_new_hire = F.coalesce(
        (F.col("hire_date") >= day_of(period_start))
        & (F.col("hire_date") < day_of(cutoff)),
        F.lit(False),
    )
    return (
        employees.select("id_employee", is_new_hire.alias("newcomer"))
        .join(counts, "id_employee", "left")
        .fillna(0)
        .withColumn("qualified", F.col("in_year") >= policy.min_activities)
    )
