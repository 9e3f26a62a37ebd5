"""Daily ingestion of the activity feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stridelake.operators.ordering import assign_ids
from stridelake.plans.feed.landing import to_feed_responses, land_raw_responses
from stridelake.plans.feed.novelty import FEED_ORDER, DedupMode, filter_new_activities
from stridelake.plans.feed.validation import extract_valid_elements
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.schemas import ACTIVITIES
from stridelake.sinks.base import resolve_load_name
from stridelake.sinks.store import Store
from stridelake.sources.services import Service

# Load name prefix for feed appends, so that a stream can consume only those appends.
FEED_LOAD_PREFIX = "feed-"


def ingest_activities(
    responses: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    store: Store,
    mode: DedupMode = "first_row",
    policy: Policy = DEFAULT_POLICY,
    load: str | None = None,
) -> DataFrame:
    """Quarantine invalid responses, and append new activities from the valid ones to the stored table.

    New ids are assigned consecutively after the maximum stored id, in feed order. Returns the appended
    rows with their source ``request_id`` and ``pos``.

    The append is atomic and runs last, and later runs deduplicate against its rows, so the job is safe to
    retry after a failure at any point. A ``load`` name must identify exactly these responses, like a
    micro-batch id; rerunning with the same name returns the same rows.
    """
    activities = store.table("activities")
    existing = activities.read()
    elements = extract_valid_elements(responses, employees, sports, store, policy)
    new_activities = assign_ids(
        filter_new_activities(elements, existing, mode), FEED_ORDER, existing
    )
    return activities.append(
        new_activities.select(*ACTIVITIES, *FEED_ORDER),
        FEED_LOAD_PREFIX + resolve_load_name(load),
    )


def fetch_and_ingest(
    employees: DataFrame,
    sports: DataFrame,
    run_days: Sequence[date],
    service: Service,
    store: Store,
    mode: DedupMode = "first_row",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full pipeline: fetch the feed for every employee, land the raw responses, and ingest them."""
    responses = to_feed_responses(
        land_raw_responses(employees, run_days, service, store)
    )
    return ingest_activities(responses, employees, sports, store, mode, policy)
