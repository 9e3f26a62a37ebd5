"""Benefits jobs and reports, run against a directory of exported tables with the default policy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans.benefits import costs, cycles, first_start, leave, snapshot
from stridelake.plans.commute.queries import recorded_distances
from stridelake.plans.hr.sheets import parse_hr_sheet
from stridelake.plans.hr.upsert import MERGED_LABEL_TABLES
from stridelake.plans.lake.dashboards import BENEFITS_WITH_PRACTICE
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.sources import maps
from stridelake.sources.dataset import AS_OF, OFFICE, Dataset


def current_benefits(data: Dataset, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the benefits table without writing it."""
    return snapshot.compute_benefits(
        data["employees"],
        data["movement_means"],
        data["activities"],
        recorded_distances(data),
        policy,
        AS_OF,
    )


def _load_assessed_commutes(data: Dataset) -> DataFrame:
    return snapshot.assess_commutes(
        data["employees"],
        data["movement_means"],
        recorded_distances(data),
        DEFAULT_POLICY,
    )


def _load_assessed_benefits(data: Dataset) -> DataFrame:
    return snapshot.with_extra_days(
        _load_assessed_commutes(data), data["activities"], DEFAULT_POLICY, AS_OF
    )


def benefits_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each employee's commute bonus, commute anomaly flag and extra days."""
    data = Dataset(spark, data_dir)
    return snapshot.benefits_table(data.working_store()).replace(current_benefits(data))


def bootstrap_to_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the HR and sport sheets, and return the benefits with each employee's lake rows."""
    data = Dataset(spark, data_dir)
    table_names = first_start.run_first_start(
        parse_hr_sheet(data["hr_sheet"]),
        data["sport_sheet"],
        OFFICE,
        maps.recorded_geocoder(data["geocode_replies"]),
        maps.recorded_router(data["route_replies"]),
        data.working_store(),
        DEFAULT_POLICY,
        AS_OF,
        pause_seconds=0,
    )
    return spark.sql(BENEFITS_WITH_PRACTICE, table_names)


def feed_to_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, refresh the benefits table, and report who gained extra days as a result."""
    data = Dataset(spark, data_dir)
    return cycles.run_daily_cycle(
        data.for_parsing("feed_responses"),
        data["employees"],
        data["sports"],
        data["movement_means"],
        recorded_distances(data),
        data.working_store("activities"),
        DEFAULT_POLICY,
        AS_OF,
    )


def benefits_after_hr_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new HR export, refresh the benefits, and return employees whose bonus or anomaly flag changed."""
    data = Dataset(spark, data_dir)
    return cycles.run_hr_update(
        data["hr_sheet"],
        data["sport_sheet"],
        data["activities"],
        recorded_distances(data),
        data.working_store("employees", *MERGED_LABEL_TABLES),
        DEFAULT_POLICY,
        AS_OF,
    )


def benefits_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate benefit costs by business unit and commute mode, with subtotals."""
    data = Dataset(spark, data_dir)
    return costs.cost_rollup(_load_assessed_benefits(data), data["business_units"])


def benefits_policy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of 24 policy scenarios, half of which extend the bonus to employees who walk."""
    return costs.price_scenarios(
        _load_assessed_benefits(Dataset(spark, data_dir)),
        DEFAULT_POLICY,
        bonus_above_ids=(2, 3),
        income_percents=(3, 5, 7),
        min_activities=(10, 15, 20, 25),
    )


def commute_anomaly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each business unit's commute anomalies by descending excess distance, with the affected bonus."""
    return costs.rank_anomalies(
        _load_assessed_commutes(Dataset(spark, data_dir)), DEFAULT_POLICY
    )


def commute_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commute mode shares per 5 km band, and the added bonus cost if everyone within range cycled."""
    return costs.distance_bands(
        _load_assessed_commutes(Dataset(spark, data_dir)), DEFAULT_POLICY
    )


def trailing_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's trailing-year activity count and the number still needed to earn extra days."""
    data = Dataset(spark, data_dir)
    return leave.compute_eligibility_progress(
        data["employees"], data["activities"], DEFAULT_POLICY, AS_OF
    )


def extra_days_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each employee's activity count and extra days as of the start of each of the last twelve months."""
    data = Dataset(spark, data_dir)
    month_index = AS_OF.year * 12 + AS_OF.month - 1
    month_starts = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(month_index - 11, month_index + 1)
    ]
    return leave.backfill_history(
        data["employees"],
        data["activities"],
        DEFAULT_POLICY,
        month_starts,
        data.working_store(),
    )


def extra_days_eligibility_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods since the start of last year in which each employee met the activity threshold."""
    activities = Dataset(spark, data_dir)["activities"]
    return leave.compute_eligibility_periods(
        activities, DEFAULT_POLICY, date(AS_OF.year - 1, 1, 1), AS_OF.date()
    )


def extra_days_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each qualifying employee's eligibility expires if they record no further activities."""
    data = Dataset(spark, data_dir)
    return leave.compute_eligibility_expiry(
        data["employees"], data["activities"], DEFAULT_POLICY, AS_OF
    )


def extra_days_doubtful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who qualify only because of duplicate, future-dated or zero-duration activities."""
    data = Dataset(spark, data_dir)
    return leave.find_doubtful_claims(
        data["employees"], data["activities"], DEFAULT_POLICY, AS_OF
    )
