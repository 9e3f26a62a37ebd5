"""Run the models on a directory of exported tables. Held-out rows are used to evaluate accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.numbers import is_finite
from stridelake.models import commutes, forecast, sampling, segments, sport_imputation
from stridelake.plans.commute.distances import with_commute_distance
from stridelake.plans.commute.queries import recorded_distances
from stridelake.policy import DEFAULT_POLICY
from stridelake.scratch import materialize
from stridelake.sources.dataset import AS_OF, OFFICE, Dataset

# One in every N ids is held out from training.
EMPLOYEE_HOLDOUT = 5
ACTIVITY_HOLDOUT = 10

# Start and midpoint of the benefit year that ends at AS_OF.
YEAR_START = date(2024, 1, 24)
MIDYEAR = date(2024, 7, 24)


def commute_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the known routes and return the estimated and measured road distance for each geocoded home."""
    data = Dataset(spark, data_dir)
    distances = with_commute_distance(data["employees"], recorded_distances(data))
    is_held_out = F.col("km").isNotNull() & (
        F.col("id_employee") % EMPLOYEE_HOLDOUT == 0
    )
    homes = materialize(
        distances.filter(is_finite("lat") & is_finite("lng")).select(
            "id_employee", "lat", "lng", "km"
        )
    )
    model = commutes.DetourModel.fit(
        homes.filter(F.col("km").isNotNull() & ~is_held_out), OFFICE
    )
    return homes.select(
        "id_employee",
        "km",
        is_held_out.alias("held_out"),
        model.estimated_km().alias("estimated_km"),
    )


def commute_claim_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each transit, car, walking or cycling commuter actually walks or cycles."""
    data = Dataset(spark, data_dir)
    mode = F.col("id_movement_means")
    commuters = materialize(
        with_commute_distance(data["employees"], recorded_distances(data))
        .filter(mode.between(1, DEFAULT_POLICY.other_id) & F.col("km").isNotNull())
        .select(
            "id_employee",
            "km",
            "birth_date",
            "id_sport",
            mode.isin(DEFAULT_POLICY.walk_id, DEFAULT_POLICY.other_id).alias(
                "active_commute"
            ),
            (F.col("id_employee") % EMPLOYEE_HOLDOUT == 0).alias("held_out"),
        )
    )
    probability = commutes.fit_active_commute(
        commuters.filter(~F.col("held_out")), AS_OF
    )
    return commuters.select(
        "id_employee", "active_commute", "held_out", probability.alias("probability")
    )


def extra_days_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each employee's probability of reaching the activity threshold, as of the middle of the benefit year."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_extra_days(
        data["employees"], data["activities"], DEFAULT_POLICY, YEAR_START, MIDYEAR
    )


def missing_sport_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely sport for activities that have no sport or are held out."""
    activities = Dataset(spark, data_dir)["activities"]
    needs_prediction = F.col("id_sport").isNull() | (
        F.col("id") % ACTIVITY_HOLDOUT == 0
    )
    predictions = sport_imputation.predict_sports(
        activities.filter(~needs_prediction), activities.filter(needs_prediction)
    )
    return predictions.select("id", "id_sport", "predicted_sport")


def employee_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active employees into five segments by exercise habits."""
    return segments.segment_employees(
        Dataset(spark, data_dir)["activities"], DEFAULT_POLICY
    )


def commute_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% random sample of bonus recipients, stratified by business unit."""
    data = Dataset(spark, data_dir)
    return sampling.draw_audit_sample(
        data["employees"], data["movement_means"], DEFAULT_POLICY
    )
