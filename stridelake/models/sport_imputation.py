"""Impute an activity's sport from its start hour, duration, distance and employee history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.numbers import positive_or_null
from stridelake.functions.times import MICROS_PER_MINUTE, positive_duration_micros
from stridelake.operators.lookups import join_skewed
from stridelake.scratch import materialize

# Additive smoothing pseudo-counts: one for each sport in every feature bin, and one that blends the global
# sport distribution into each employee's history.
_FEATURE_SMOOTHING = 0.1
_HISTORY_SMOOTHING = 3.0

# Number of log-scale bins for duration and distance, three per doubling. Bin 0 holds missing values.
_BINS = 64


def _feature_bins() -> Column:
    """Return the hour, duration and distance bin indexes, offset to be unique across features."""

    def log_bin(value: Column) -> Column:
        return F.least(
            F.zeroifnull(F.ceil(3 * F.log2(1 + value))), F.lit(_BINS - 1)
        ).cast("int")

    features = (
        F.hour("start_date"),
        log_bin(positive_duration_micros() / MICROS_PER_MINUTE),
        log_bin(positive_or_null("distance")),
    )
    return F.array(*(index * _BINS + feature for index, feature in enumerate(features)))


def predict_sports(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_sport`` to ``targets`` using naive Bayes trained on activities with an ``id_sport``.

    The prior is the employee's own sport distribution. Priors and likelihoods stay in DataFrames. Each activity is
    scored only against its employee's sports and the best-scoring sport among those observed in any of its bins.
    """
    binned = training.select(
        F.col("id_sport").alias("sport"), F.explode(_feature_bins()).alias("bin")
    )
    bin_counts = materialize(binned.groupBy("sport", "bin").count())
    sport_stats = materialize(
        bin_counts.groupBy("sport").agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
            F.sum(F.when(F.col("bin") < _BINS, F.col("count"))).alias("activities"),
        )
    )
    total_activities, most_common_sport = sport_stats.agg(
        F.sum("activities"), F.max(F.struct("activities", "sport"))["sport"]
    ).first()

    def select_best_sport(candidates: DataFrame, keys: list[str]) -> DataFrame:
        def add_log_likelihood(score: Column, bin_index: Column) -> Column:
            smoothed_count = (
                F.zeroifnull(F.col("counts")[bin_index]) + _FEATURE_SMOOTHING
            )
            return score + F.log(
                smoothed_count / (F.col("activities") + _BINS * _FEATURE_SMOOTHING)
            )

        log_prior = F.log(
            F.col("own")
            + _HISTORY_SMOOTHING * F.col("activities") / F.lit(total_activities)
        )
        scored_sport = F.struct(
            F.aggregate("bins", log_prior, add_log_likelihood), "sport"
        )
        return (
            candidates.join(sport_stats, "sport")
            .groupBy(*keys)
            .agg(F.max(scored_sport)["sport"].alias("sport"))
        )

    binned_targets = targets.withColumn("bins", _feature_bins())
    distinct_inputs = materialize(
        binned_targets.select("id_employee", "bins").distinct()
    )
    bin_candidates = (
        distinct_inputs.select("bins")
        .distinct()
        .withColumn("bin", F.explode("bins"))
        .join(bin_counts, "bin")
    )
    global_predictions = materialize(
        select_best_sport(bin_candidates.withColumn("own", F.lit(0)), ["bins"])
    )
    employee_sport_counts = training.groupBy(
        "id_employee", F.col("id_sport").alias("sport")
    ).agg(F.count("*").alias("own"))
    candidates = join_skewed(
        distinct_inputs, employee_sport_counts, ["id_employee"]
    ).unionByName(
        distinct_inputs.join(global_predictions, "bins").withColumn("own", F.lit(0))
    )
    join_key = F.struct("id_employee", "bins")
    best_sports = select_best_sport(candidates.withColumn("case", join_key), ["case"])
    predictions = join_skewed(
        binned_targets.withColumn("case", join_key), best_sports, ["case"], "left"
    )
    return predictions.select(
        *targets.columns,
        F.coalesce("sport", F.lit(most_common_sport)).alias("predicted_sport")
    )
