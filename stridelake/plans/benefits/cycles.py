"""Jobs that ingest new data and refresh the benefits table."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.benefits import extra_days
from stridelake.plans.benefits.snapshot import (
    assess_commutes,
    benefits_table,
    diff_benefits,
    compute_benefits,
    filter_trailing_year,
)
from stridelake.plans.feed.ingest import FEED_LOAD_PREFIX, ingest_activities
from stridelake.plans.hr.upsert import upsert_employees
from stridelake.policy import Policy
from stridelake.sinks.base import LOAD
from stridelake.sinks.store import Store


def _content_hash(df: DataFrame) -> str:
    """Return a hash of the DataFrame's contents that is independent of row order."""
    hash_sum = df.agg(F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def run_daily_cycle(
    responses: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    movement_means: DataFrame,
    distances: DataFrame,
    store: Store,
    policy: Policy,
    as_of: datetime,
) -> DataFrame:
    """Append the daily feed to the activities table, then overwrite the benefits table.

    Returns the new benefits with each employee's ``new_activities`` and ``previous_extra_days``. Rows count
    as new if any run ingested them from identical responses, so a rerun reports the same figures.
    """
    feed_hash = _content_hash(responses)
    ingest_activities(
        responses,
        employees,
        sports,
        store,
        policy=policy,
        load=f"{feed_hash}-{uuid.uuid4().hex}",
    )
    activities = store.table("activities").read_with_loads()
    benefits = benefits_table(store).replace(
        compute_benefits(
            employees, movement_means, activities, distances, policy, as_of
        )
    )

    is_new = F.col(LOAD).startswith(f"{FEED_LOAD_PREFIX}{feed_hash}-")
    counts = (
        activities.filter(is_new)
        .union(filter_trailing_year(activities.filter(~is_new), as_of))
        .groupBy("id_employee")
        .agg(
            F.count_if(is_new).alias("added"),
            F.count_if(~is_new).alias("counted_before"),
        )
    )
    return benefits.join(counts, "id_employee", "left").select(
        *benefits.columns,
        F.zeroifnull("added").alias("new_activities"),
        extra_days("counted_before", policy).alias("previous_extra_days"),
    )


def run_hr_update(
    hr_sheet: DataFrame,
    sport_sheet: DataFrame,
    activities: DataFrame,
    distances: DataFrame,
    store: Store,
    policy: Policy,
    as_of: datetime,
) -> DataFrame:
    """Upsert an HR export, overwrite the benefits table, and return the employees whose benefits changed."""
    old_benefits = assess_commutes(
        store.read("employees"), store.read("movement_means"), distances, policy
    )
    employees = upsert_employees(hr_sheet, sport_sheet, store)
    new_benefits = compute_benefits(
        employees, store.read("movement_means"), activities, distances, policy, as_of
    )
    return diff_benefits(old_benefits, benefits_table(store).replace(new_benefits))
