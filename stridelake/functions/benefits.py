"""Business rules for benefits: commute bonus, commute distance limits and extra leave."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column
from stridelake.policy import Policy


def is_bonus_eligible(mode_id: ColumnOrName, policy: Policy) -> Column:
    return as_column(mode_id) > policy.bonus_above_id


def bonus_amount(income: ColumnOrName, policy: Policy) -> Column:
    """Return the percentage of ``income`` set by the policy, unrounded."""
    return as_column(income) * (policy.income_percent / 100)


def commute_bonus(
    income: ColumnOrName, mode_id: ColumnOrName, policy: Policy
) -> Column:
    """Return the bonus for an eligible commute mode (null if the income is null), otherwise 0."""
    return F.when(
        is_bonus_eligible(mode_id, policy), bonus_amount(income, policy)
    ).otherwise(0.0)


def commute_limit_km(mode_id: ColumnOrName, policy: Policy) -> Column:
    """Return the distance at which a commute mode becomes implausible, or null if the mode has no limit."""
    mode = as_column(mode_id)
    return F.when(mode == policy.walk_id, policy.max_walk_km).when(
        mode == policy.other_id, policy.max_other_km
    )


def is_commute_anomaly(
    mode_id: ColumnOrName, km: ColumnOrName, policy: Policy
) -> Column:
    """Check whether the distance is at or above the mode's limit. Null and NaN distances return false."""
    return F.coalesce(
        ~F.isnan(km) & (as_column(km) >= commute_limit_km(mode_id, policy)),
        F.lit(False),
    )


def extra_days(activity_count: ColumnOrName, policy: Policy) -> Column:
    """Return the extra leave days earned for a trailing-year activity count."""
    return (
        F.when(as_column(activity_count) >= policy.min_activities, policy.extra_days)
        .otherwise(0)
        .cast("bigint")
    )
