"""Activity data quality checks and reports, run against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans.activities import quality, reports, sketches
from stridelake.sources.dataset import AS_OF, Dataset


def activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activities table by employee and start time, quarantining the removed rows."""
    data = Dataset(spark, data_dir)
    return quality.deduplicate(data["activities"], data.working_store())


def activity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals in which an employee has overlapping activities."""
    return quality.find_overlap_blocks(Dataset(spark, data_dir)["activities"])


def activity_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible activities: zero-duration, future-dated, or far beyond the median for their sport."""
    return quality.find_implausible_activities(
        Dataset(spark, data_dir)["activities"], AS_OF
    )


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities and employees that reference a nonexistent employee, sport, unit or commute mode."""
    data = Dataset(spark, data_dir)
    return quality.find_dangling_references(
        data["activities"],
        data["employees"],
        data["sports"],
        data["movement_means"],
        data["business_units"],
    )


def shared_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of employees connected by identical activity records."""
    return quality.find_session_groups(Dataset(spark, data_dir)["activities"])


def sport_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity count, participant count, distance and duration by month and sport."""
    data = Dataset(spark, data_dir)
    return reports.monthly_summary(data["activities"], data["sports"])


def unit_monthly_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly participation rate of each business unit."""
    data = Dataset(spark, data_dir)
    return reports.unit_participation(
        data["employees"], data["activities"], data["business_units"]
    )


def sport_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active employees per sport in the trailing year."""
    data = Dataset(spark, data_dir)
    return reports.leaderboards(
        data["activities"], data["employees"], data["sports"], AS_OF
    )


def weekly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's streaks of consecutive active weeks."""
    return reports.streaks(Dataset(spark, data_dir)["activities"])


def activity_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, with employees grouped into cohorts by first active month."""
    return reports.cohort_retention(Dataset(spark, data_dir)["activities"])


def declared_vs_practised_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's declared sport with their most frequently recorded sport."""
    data = Dataset(spark, data_dir)
    return reports.compare_declared_and_practised(data["employees"], data["activities"])


def weekly_digest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one congratulatory message in French per employee and active week."""
    data = Dataset(spark, data_dir)
    return reports.weekly_digests(data["activities"], data["employees"])


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of active employees per month and sport, then estimate distinct counts from the sketches."""
    data = Dataset(spark, data_dir)
    table = data.working_store().table("employee_sketches")
    return sketches.estimate_active_employees(
        table.replace(sketches.build_employee_sketches(data["activities"]))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration and distance percentiles for each sport."""
    return sketches.estimate_quantiles(Dataset(spark, data_dir)["activities"])


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of a month's activities, such as shared logins or devices stuck in a loop."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir)["activities"])
