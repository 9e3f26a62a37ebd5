import json
from random import Random

import pytest

from stridelake.plans.feed.ingest import ingest_activities
from stridelake.plans.feed.validation import (
    quarantine_table,
    extract_readable_elements,
    validate_and_route_responses,
)
from stridelake.policy import DEFAULT_POLICY
from stridelake.schemas import ACTIVITIES, EMPLOYEES, FEED_RESPONSES
from stridelake.sources.dataset import Dataset
from tests.support import (
    at,
    inject_write_failure,
    list_files,
    make_df,
    make_labels_df,
    rows,
    values,
)


def make_activity(offset_seconds, **overrides):
    start = f"2025-01-20 10:{offset_seconds // 60:02d}:{offset_seconds % 60:02d}"
    return {
        "id_employee": 1,
        "id_sport": 1,
        "start_date": start,
        "end_date": "2025-01-20 12:00:00",
        **overrides,
    }


@pytest.fixture
def ingest(spark, store):
    """Seed the store with the activity at second 0 and return a function that ingests responses (lists of elements)."""
    existing_activity = {
        "id": 100,
        "id_employee": 1,
        "start_date": at("2025-01-20 10:00"),
        "end_date": at("2025-01-20 11:00"),
    }
    store.table("activities").append(make_df(spark, ACTIVITIES, [existing_activity]))
    employees_df = make_df(spark, EMPLOYEES, [{"id_employee": 1}, {"id_employee": 2}])
    sports_df = make_labels_df(spark, {1: "Padel", 15: "Judo", 16: "Yoga"})

    def run_ingest(bodies, mode="first_row"):
        common_fields = {
            "id_employee": 1,
            "fetched_at": at("2025-01-20 22:00"),
            "http_status": 200,
        }
        responses = (
            {"request_id": request_id, "body": json.dumps(body), **common_fields}
            for request_id, body in enumerate(bodies)
        )
        inserted_df = ingest_activities(
            make_df(spark, FEED_RESPONSES, responses),
            employees_df,
            sports_df,
            store,
            mode,
        )
        return rows(inserted_df, "id", "request_id", "pos")

    return run_ingest


def test_invalid_element_quarantines_only_its_response(ingest, store):
    bodies = [
        [
            make_activity(1, id_sport=15),
            make_activity(2, id_sport=None, end_date="2025-01-19 00:00:00"),
        ],
        [make_activity(3), make_activity(4, id_sport=16)],
        [make_activity(5, id_sport=0)],
        [make_activity(6, start_date="hier")],
        [make_activity(7, end_date=None, id_employee=9)],
        [],
        {"error": "closed"},
        [make_activity(8, id_employee=2)],
    ]
    assert ingest(bodies) == [(101, 0, 0), (102, 0, 1), (103, 7, 0)]
    assert rows(quarantine_table(store).read(), "request_id", "failed_rules") == [
        (1, ["sport_out_of_range"]),
        (2, ["sport_out_of_range", "unknown_sports"]),
        (3, ["bad_dates"]),
        (4, ["missing_dates", "unknown_employees"]),
        (5, ["empty"]),
        (6, ["unreadable"]),
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("first_row", [(101, 1, 0), (102, 1, 1)]), ("row", [(101, 0, 1), (102, 1, 0)])],
)
def test_ingest_deduplicates_and_is_idempotent_after_write_failure(
    ingest, store, mode, expected
):
    bodies = [
        [make_activity(0), make_activity(1)],
        [make_activity(2), make_activity(0, id_sport=15)],
        [],
    ]
    with inject_write_failure("activities"):
        ingest(bodies, mode)
    assert ingest(bodies, mode) == expected
    files_before = list_files(store.root)
    assert ingest(bodies, mode) == []
    assert list_files(store.root) == files_before
    assert quarantine_table(store).read().count() == 1


def test_nothing_is_appended_if_quarantine_write_fails(ingest, store):
    with inject_write_failure("quarantined_responses"):
        ingest([[make_activity(1)], []])
    assert values(store.read("activities"), "id") == [100]


@pytest.mark.usefixtures("fine_grained")
def test_deduplication_matches_sequential_processing(ingest):
    rng = Random(3)
    keys_by_response = [[(1, second), (1, second + 1)] for second in range(100, 400)]
    keys_by_response += [
        [(rng.choice([1, 2]), rng.randrange(60)) for _ in range(3)] for _ in range(100)
    ]
    seen_keys, expected = {(1, 0)}, []
    for request_id, keys in enumerate(keys_by_response):
        if keys[0] not in seen_keys:
            seen_keys.update(keys)
            expected += [(request_id, pos) for pos in range(len(keys))]
    bodies = [
        [make_activity(second, id_employee=employee_id) for employee_id, second in keys]
        for keys in keys_by_response
    ]
    assert ingest(bodies) == [
        (activity_id, *source_position)
        for activity_id, source_position in enumerate(expected, start=101)
    ]


def test_every_response_is_either_accepted_or_quarantined(spark, awkward_dir, store):
    data = Dataset(spark, awkward_dir)
    validation_df = validate_and_route_responses(
        data["feed_responses"], data["employees"], data["sports"], store, DEFAULT_POLICY
    )
    accepted_df = store.read("accepted_responses")
    quarantined_df = quarantine_table(store).read().drop("failed_rules")
    assert values(accepted_df, "request_id") == values(
        validation_df.filter("verdict = 'accepted'"), "request_id"
    )
    assert rows(accepted_df.union(quarantined_df)) == rows(data["feed_responses"])

    extract_readable_elements(data["feed_responses"], store)
    unreadable_df = data["feed_responses"].join(
        validation_df.filter("verdict IN ('failed', 'unreadable')"), "request_id"
    )
    assert rows(store.read("unreadable_responses"), "request_id", "body") == rows(
        unreadable_df, "request_id", "body"
    )
