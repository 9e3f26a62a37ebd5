"""Segment active employees by their exercise habits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import SATURDAY, day_of
from stridelake.policy import Policy
from stridelake.scratch import materialize


def build_activity_features(activities: DataFrame, policy: Policy) -> DataFrame:
    """Compute each employee's activity count and their shares of weekend, morning and distance-sport activities."""
    conditions = {
        "weekend_share": F.weekday(day_of("start_date")) >= SATURDAY,
        "morning_share": F.hour("start_date") < 12,
        "distance_share": F.col("id_sport").isin(*policy.distance_sport_ids),
    }
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    )
    employee_activities = activities.filter(F.col("id_employee").isNotNull())
    return employee_activities.groupBy("id_employee").agg(
        F.count("*").alias("activity_count"), *shares
    )


def segment_employees(
    activities: DataFrame, policy: Policy, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return activity features with a zero-based ``segment`` from k-means on the standardised log count and shares."""
    features_df = materialize(build_activity_features(activities, policy))
    feature_cols = [
        F.log("activity_count"),
        *(F.col(name) for name in features_df.columns if name.endswith("_share")),
    ]
    stat_exprs = (
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in feature_cols
    )
    stats = features_df.agg(*stat_exprs).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(feature_cols, stats, strict=True)
        if has_variance
    ]
    if not scaled_cols:
        return features_df.withColumn("segment", F.lit(0))
    assembled_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(assembled_df)
    return model.transform(assembled_df).drop("features")
