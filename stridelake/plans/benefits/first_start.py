"""Initial load: build and publish the lake and benefits tables from the HR and sport sheets."""

from datetime import datetime

from pyspark.sql import DataFrame

from stridelake.plans.benefits.snapshot import benefits_table, compute_benefits
from stridelake.plans.commute.distances import update_distances
from stridelake.plans.hr.load import bootstrap
from stridelake.plans.lake.activity_log import (
    LAKE_TABLE,
    to_cdc_images,
    enrich_activities,
)
from stridelake.plans.lake.dashboards import publish_lake
from stridelake.policy import Office, Policy
from stridelake.sinks.store import Store
from stridelake.sources.maps import PAUSE_SECONDS
from stridelake.sources.services import Service


def run_first_start(
    parsed_hr_sheet: DataFrame,
    sport_sheet: DataFrame,
    office: Office,
    geocoder: Service,
    router: Service,
    store: Store,
    policy: Policy,
    as_of: datetime,
    database: str | None = None,
    pause_seconds: float = PAUSE_SECONDS,
) -> dict[str, str]:
    """Populate the six tables and the lake, compute commute distances, and publish the initial benefits.

    Returns the published SQL names. Every stage skips data already stored, so an interrupted job is safe to rerun.
    """
    activities = bootstrap(parsed_hr_sheet, sport_sheet, store, as_of.date(), policy)
    employees, movement_means, sports = map(
        store.read, ("employees", "movement_means", "sports")
    )
    store.table(LAKE_TABLE).append_missing(
        enrich_activities(to_cdc_images(activities), sports), ["id"]
    )
    distances = update_distances(
        employees, office, geocoder, router, store, pause_seconds
    )
    benefits_table(store).replace(
        compute_benefits(
            employees, movement_means, activities, distances, policy, as_of
        )
    )
    return publish_lake(store, database)
