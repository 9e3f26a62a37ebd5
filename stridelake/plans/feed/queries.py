"""Feed jobs that run against a directory of exported tables, replaying recorded service responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.times import day_of
from stridelake.plans.feed import ingest, landing, novelty, validation
from stridelake.policy import DEFAULT_POLICY
from stridelake.schemas import ACTIVITY_VALUES
from stridelake.scratch import materialize
from stridelake.sources.dataset import Dataset
from stridelake.sources.feed import parse_activities, recorded_feed


def _run_days(data: Dataset) -> list[date]:
    """Return the distinct fetch dates. Collecting is safe: there is one row per day regardless of data volume."""
    return sorted(
        day
        for (day,) in data["feed_responses"]
        .select(day_of("fetched_at"))
        .distinct()
        .collect()
    )


def feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the feed for each employee and recorded day, retry failures once, and land the raw responses."""
    data = Dataset(spark, data_dir)
    service = recorded_feed(data["feed_responses"])
    return landing.land_raw_responses(
        data["employees"], _run_days(data), service, data.working_store()
    )


def feed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into one typed row per activity, and quarantine unreadable responses."""
    data = Dataset(spark, data_dir)
    elements = validation.extract_readable_elements(
        data.for_parsing("feed_responses"), data.working_store()
    )
    return elements.select(
        "request_id", "pos", "requested_employee", *ACTIVITY_VALUES, "bad_date"
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation result, with the number of its elements that fail each rule."""
    data = Dataset(spark, data_dir)
    responses = data.for_parsing("feed_responses")
    return validation.validate_and_route_responses(
        responses,
        data["employees"],
        data["sports"],
        data.working_store(),
        DEFAULT_POLICY,
    )


def _ingest(data: Dataset, mode: novelty.DedupMode) -> DataFrame:
    responses = data.for_parsing("feed_responses")
    store = data.working_store("activities")
    return ingest.ingest_activities(
        responses, data["employees"], data["sports"], store, mode
    )


def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid responses whose first activity is new, and return the appended rows."""
    return _ingest(Dataset(spark, data_dir), "first_row")


def activity_ingest_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new activity from the valid responses exactly once, and return the appended rows."""
    return _ingest(Dataset(spark, data_dir), "row")


def daily_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, land, validate and append the feed for every recorded day, and return the appended rows."""
    data = Dataset(spark, data_dir)
    service = recorded_feed(data["feed_responses"])
    store = data.working_store("activities")
    appended = ingest.fetch_and_ingest(
        data["employees"], data["sports"], _run_days(data), service, store
    )
    return appended.drop(*novelty.FEED_ORDER)


def first_row_ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities that the daily load drops or duplicates because of first-row deduplication."""
    data = Dataset(spark, data_dir)
    responses = data.for_parsing("feed_responses")
    store = data.working_store()
    elements = validation.extract_valid_elements(
        responses, data["employees"], data["sports"], store, DEFAULT_POLICY
    )
    return novelty.find_first_row_errors(elements, data["activities"])


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed elements that differ from their stored activity. The load ignores these corrections."""
    data = Dataset(spark, data_dir)
    return novelty.find_conflicts(
        materialize(parse_activities(data.for_parsing("feed_responses"))),
        data["activities"],
    )
