"""Approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.numbers import positive_or_null
from stridelake.functions.times import (
    MICROS_PER_MINUTE,
    positive_duration_micros,
    month_start_of,
)

# 2**14 registers give distinct counts with a standard error under 1%.
_HLL_PRECISION = 14
# Limits the relative rank error to 1/1000.
_QUANTILE_ACCURACY = 1000

_GROUPING_LEVELS = ["month_sport", "month", "sport", "all"]


def _with_start_month(activities: DataFrame) -> DataFrame:
    return activities.filter(F.col("id_employee").isNotNull()).withColumn(
        "start_month", month_start_of("start_date")
    )


def build_employee_sketches(activities: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active employees per month and sport."""
    sketch = F.hll_sketch_agg("id_employee", _HLL_PRECISION)
    return (
        _with_start_month(activities)
        .groupBy("start_month", "id_sport")
        .agg(sketch.alias("sketch"))
    )


def estimate_active_employees(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employees by month and sport, by month, by sport, and overall."""
    return (
        sketches.cube("start_month", "id_sport")
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employee_count"),
        )
        .select("level", "start_month", "id_sport", "employee_count")
    )


def estimate_quantiles(
    activities: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive durations ('minutes') and distances ('metres') for each sport."""
    measures = activities.select(
        "id_sport",
        (positive_duration_micros() / MICROS_PER_MINUTE).alias("minutes"),
        positive_or_null("distance").alias("metres"),
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("id_sport", ["minutes", "metres"], "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("id_sport", "measure")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percentile", "estimate"))
        .select("id_sport", "measure", "percentile", "n", "estimate")
    )


def find_heavy_hitters(activities: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find accounts with at least ``min_share`` of a month's activities. May include some just below it."""
    # This many counters keeps the estimation error under min_share / 10, so a threshold of 0.75 * min_share
    # gives no false negatives, and fewer than 2 / min_share accounts can reach it.
    num_counters = int(40 / min_share)
    share_threshold = 0.75 * min_share
    top_accounts = F.expr(
        f"approx_top_k(id_employee, {int(2 / min_share)}, {num_counters})"
    )
    return (
        _with_start_month(activities)
        .groupBy("start_month")
        .agg(F.count("*").alias("month_total"), top_accounts.alias("leaders"))
        .select(
            "start_month",
            "month_total",
            F.inline("leaders").alias("id_employee", "activity_count"),
        )
        .filter(F.col("activity_count") >= share_threshold * F.col("month_total"))
        .select("start_month", "id_employee", "month_total", "activity_count")
    )
