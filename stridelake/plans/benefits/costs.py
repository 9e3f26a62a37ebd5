"""Benefit cost and commute anomaly reports.

Inputs are employee rows enriched by ``snapshot.assess_commutes`` and ``snapshot.with_extra_days``.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.benefits import (
    bonus_amount,
    commute_limit_km,
    is_bonus_eligible,
    extra_days,
)
from stridelake.functions.numbers import total
from stridelake.operators.lookups import with_label
from stridelake.operators.ordering import number_rows_per_group
from stridelake.policy import Policy
from stridelake.scratch import materialize


def cost_rollup(employee_benefits: DataFrame, business_units: DataFrame) -> DataFrame:
    """Roll up headcount, bonus and leave at each ``level``: 'unit_mode', 'unit' and 'all'."""
    is_anomaly = F.col("movement_means_anomaly")
    measures = {
        "employee_count": F.count("*"),
        "with_bonus": F.count_if(F.col("bonus") > 0),
        "anomalies": F.count_if(is_anomaly),
        "bonus_total": total("bonus"),
        "anomaly_bonus": total(F.when(is_anomaly, F.col("bonus"))),
        "extra_days_total": total("extra_days"),
    }
    keys = ["id_bu", "id_movement_means"]
    unit_mode_totals = employee_benefits.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    level = (
        F.when(F.grouping_id() == 0, "unit_mode")
        .when(F.grouping_id() == 1, "unit")
        .otherwise("all")
    )
    rollup_totals = unit_mode_totals.rollup(*keys).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    return with_label(rollup_totals, business_units, "id_bu", "unit").select(
        "level", *keys, "unit", *measures
    )


def price_scenarios(
    employee_benefits: DataFrame,
    policy: Policy,
    bonus_above_ids: Sequence[int],
    income_percents: Sequence[int],
    min_activities: Sequence[int],
) -> DataFrame:
    """Compute the cost of ``policy`` for every combination of the three parameters in a single pass.

    Employees are pre-aggregated into a few buckets whose members are treated alike in every scenario.
    """

    def clamp_to_thresholds(column: str, thresholds: Sequence[int]) -> Column:
        return F.least(
            F.greatest(column, F.lit(min(thresholds) - 1)), F.lit(max(thresholds) + 1)
        ).alias(column)

    def compute_costs(scenario: Policy) -> Column:
        is_eligible = is_bonus_eligible("id_movement_means", scenario)
        bonus = bonus_amount("income", scenario)
        return F.struct(
            F.lit(scenario.bonus_above_id).alias("bonus_above_id"),
            F.lit(scenario.income_percent).alias("income_percent"),
            F.lit(scenario.min_activities).alias("min_activities"),
            total(F.when(is_eligible, F.col("employees"))).alias("bonus_employees"),
            total(F.when(is_eligible, bonus)).alias("bonus_total"),
            total(F.when(is_eligible & F.col("movement_means_anomaly"), bonus)).alias(
                "anomaly_bonus"
            ),
            total(extra_days("activity_count", scenario) * F.col("employees")).alias(
                "extra_days_total"
            ),
        )

    buckets = employee_benefits.groupBy(
        clamp_to_thresholds("id_movement_means", bonus_above_ids),
        clamp_to_thresholds("activity_count", min_activities),
        "movement_means_anomaly",
    ).agg(F.count("*").alias("employees"), F.sum("income").alias("income"))
    scenarios = (
        replace(
            policy,
            bonus_above_id=above_id,
            income_percent=percent,
            min_activities=min_count,
        )
        for above_id, percent, min_count in product(
            bonus_above_ids, income_percents, min_activities
        )
    )
    return buckets.agg(F.array(*map(compute_costs, scenarios)).alias("prices")).select(
        F.inline("prices")
    )


def rank_anomalies(commuters: DataFrame, policy: Policy) -> DataFrame:
    """Rank commute anomalies within each business unit by how far they exceed their distance limit."""
    anomalies = commuters.filter("movement_means_anomaly").select(
        "id_employee",
        "id_bu",
        "id_movement_means",
        "km",
        (F.col("km") - commute_limit_km("id_movement_means", policy)).alias(
            "excess_km"
        ),
        "bonus",
    )
    # Round to whole metres so equal excesses over different limits tie despite floating-point error.
    order_by = [F.rint(F.col("excess_km") * 1000).desc(), "id_employee"]
    return number_rows_per_group(
        materialize(anomalies), ["id_bu"], order_by, "unit_rank"
    )


def distance_bands(
    commuters: DataFrame, policy: Policy, width_km: int = 5
) -> DataFrame:
    """Compute commute mode shares per distance band, and the added bonus cost if everyone within range cycled."""
    could_switch = ~is_bonus_eligible("id_movement_means", policy) & (
        F.col("km") < policy.max_other_km
    )
    band = (F.floor(F.col("km") / width_km) * width_km).alias("band_km")
    band_mode_totals = commuters.groupBy(band, "id_movement_means").agg(
        F.count("*").alias("employee_count"),
        bonus_amount(total(F.when(could_switch, F.col("income"))), policy).alias(
            "switch_bonus"
        ),
    )
    share = F.col("employee_count") / F.sum("employee_count").over(
        Window.partitionBy("band_km")
    )
    return band_mode_totals.select(
        "band_km",
        "id_movement_means",
        "employee_count",
        share.alias("share"),
        "switch_bonus",
    )
