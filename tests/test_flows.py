"""Tests that multi-stage jobs produce the same tables when rerun after a failure between stages."""

from operator import itemgetter

import pytest

from stridelake.plans.benefits.first_start import run_first_start
from stridelake.plans.hr.sheets import parse_hr_sheet
from stridelake.plans.lake.activity_log import LAKE_TABLE
from stridelake.plans.lake.dashboards import BENEFITS_WITH_PRACTICE
from stridelake.policy import DEFAULT_POLICY
from stridelake.sources import maps
from stridelake.sources.dataset import AS_OF, OFFICE, Dataset
from stridelake.streaming import ingested
from tests.support import (
    CallLog,
    assert_same_rows,
    inject_write_failure,
    delete_last_commit,
    run_reference_sql,
    values,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_ingested_activities_are_written_to_lake_and_posted_exactly_once(
    data, tmp_path
):
    store = data.working_store("activities")
    calls = CallLog(tmp_path / "posts")
    responses_df = data["feed_responses"]
    request_ids = values(responses_df, "request_id")

    def ingest_batch(batch_df):
        ingested.ingest_and_post(
            batch_df,
            lambda: data["employees"],
            lambda: data["sports"],
            calls.service(str),
            store,
        )

    ingest_batch(
        responses_df.filter(f"request_id < {request_ids[len(request_ids) // 2]}")
    )
    store.table("activities").fold()
    with inject_write_failure(LAKE_TABLE):
        ingest_batch(responses_df)
    ingest_batch(responses_df)
    delete_last_commit(store.checkpoint("follow"))
    ingest_batch(responses_df)

    deliveries_df = store.read("activity_deliveries").select("id", "outcome", "message")
    assert_same_rows(
        store.read(LAKE_TABLE).join(deliveries_df, "id"),
        run_reference_sql(data.folder, "feed_to_posts"),
    )
    assert (
        sorted(map(itemgetter("id"), calls.read()))
        == values(deliveries_df.filter("outcome = 'sent'"), "id")
        != []
    )


def test_first_start_recovers_from_failure_before_benefits_write(spark, data, store):
    services = maps.recorded_geocoder(data["geocode_replies"]), maps.recorded_router(
        data["route_replies"]
    )

    def run_job():
        sheets = parse_hr_sheet(data["hr_sheet"]), data["sport_sheet"]
        return run_first_start(
            *sheets, OFFICE, *services, store, DEFAULT_POLICY, AS_OF, pause_seconds=0
        )

    with inject_write_failure("address_lookups"):
        run_job()
    assert not store.table("benefits").exists()
    assert_same_rows(
        spark.sql(BENEFITS_WITH_PRACTICE, run_job()),
        run_reference_sql(data.folder, "bootstrap_to_benefits"),
    )
