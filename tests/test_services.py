"""Test the jobs that call web services, using fake clients."""

import json
import time
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stridelake.plans.commute import distances
from stridelake.plans.feed.landing import land_raw_responses
from stridelake.schemas import EMPLOYEES
from stridelake.session import session_settings
from stridelake.sources import maps
from stridelake.sources.dataset import OFFICE
from stridelake.sources.services import Service
from tests.support import CallLog, make_df, rows


@pytest.fixture
def calls(tmp_path):
    return CallLog(tmp_path / "calls.jsonl")


def make_employees_df(spark, *addresses):
    return make_df(
        spark,
        EMPLOYEES,
        (
            {"id_employee": employee_id, "address": address}
            for employee_id, address in enumerate(addresses)
        ),
    )


def test_geocoding_deduplicates_addresses_and_retries_only_failures(
    spark, store, calls
):
    def fake_geocode(request):
        if request["address"] in ("broken", "slow"):
            raise (
                ValueError("bad gateway")
                if request["address"] == "broken"
                else TimeoutError()
            )
        return (
            [{"lat": 1.0, "lng": 2.0, "accuracy": "house"}, {"lat": 9.0, "lng": 9.0}]
            if request["address"]
            else []
        )

    employees_df = make_employees_df(spark, "home", "home", "", "broken", "slow", None)
    for _ in range(2):
        lookups_df = distances.update_lookups(
            employees_df, calls.service(fake_geocode), store
        )
    assert rows(lookups_df, "address", "outcome", "lat", "lng") == [
        ("", "not_found", None, None),
        ("broken", "failed", None, None),
        ("home", "found", 1.0, 2.0),
        ("slow", "no_reply", None, None),
    ]
    assert sorted(call["address"] for call in calls.read()) == [
        "",
        "broken",
        "broken",
        "home",
        "slow",
        "slow",
    ]


def test_route_chunks_are_throttled_and_fail_independently(spark, tmp_path):
    log_path = tmp_path / "times"

    def connect():
        def fake_route(points):
            with log_path.open("a") as log_file:
                print(json.dumps([time.monotonic(), len(points)]), file=log_file)
            if len(log_path.read_text().splitlines()) == 2:
                raise ConnectionError("over quota")
            return [
                {"status": "OK", "distance_m": int(point["lat"]) * 1500}
                for point in points
            ]

        return fake_route

    points_df = spark.range(62).select(
        F.when(F.col("id") < 60, F.col("id") * 1.0).alias("lat"),
        F.lit(0.0).alias("lng"),
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        routes = maps.fetch_routes(
            points_df, OFFICE, Service(connect, connections=1), pause_seconds=0.2
        ).collect()
    request_times, chunk_sizes = zip(
        *map(json.loads, log_path.read_text().splitlines()), strict=True
    )
    assert chunk_sizes == (25, 25, 10)
    assert all(later - earlier >= 0.2 for earlier, later in pairwise(request_times))
    assert sum(route.outcome == "failed" and route.km is None for route in routes) == 25
    assert (
        sum(route.outcome == "ok" and route.km == route.lat * 1.5 for route in routes)
        == 35
    )


def test_distances_use_geocoded_office_as_origin_and_are_cached(spark, store, calls):
    lat_by_address = {"office": 1.0, "near": 2.0, "far": 31.0}
    geocoder = calls.service(
        lambda request: [{"lat": lat_by_address[request["address"]], "lng": 0.0}]
    )
    router = calls.service(
        lambda points: [
            {"status": "OK", "distance_m": int(1000 * (p["lat"] - p["origin_lat"]))}
            for p in points
        ]
    )

    def run():
        office = distances.locate_office("office", geocoder, store)
        distances_df = distances.update_distances(
            make_employees_df(spark, "near", "far"), office, geocoder, router, store, 0
        )
        return rows(distances_df.filter("address <> 'office'"), "address", "km")

    assert run() == [("far", 30.0), ("near", 1.0)]
    first_run_calls = calls.read()
    assert run() == [("far", 30.0), ("near", 1.0)]
    assert calls.read() == first_run_calls
    with pytest.raises(LookupError):
        distances.locate_office("nowhere", geocoder, store)


def test_feed_requests_are_retried_once_and_skipped_on_rerun(spark, store, calls):
    def fake_fetch(request):
        if request["id_employee"] == 2:
            raise ConnectionError("reset")
        return {
            "http_status": 200 if request["attempt"] > request["id_employee"] else 503,
            "body": "[]",
        }

    for _ in range(2):
        landed_df = land_raw_responses(
            make_employees_df(spark, *"abcd"),
            [date(2025, 1, 20)],
            calls.service(fake_fetch),
            store,
        )
    assert rows(landed_df, "id_employee", "attempts", "http_status", "succeeded") == [
        (0, 1, 200, True),
        (1, 2, 200, True),
        (2, 2, None, False),
        (3, 2, 503, False),
    ]
    assert len(calls.read()) == 7


def test_malformed_response_fails_only_its_row(spark, store):
    geocode_responses = {
        "good": [{"lat": 1.0, "lng": 2.0}],
        "text": [{"lat": "n/a"}],
        "quota": {"error": "quota"},
    }
    lookups_df = maps.geocode(
        make_employees_df(spark, *geocode_responses),
        Service(lambda: lambda request: geocode_responses[request["address"]]),
    )
    assert dict(rows(lookups_df, "address", "outcome")) == {
        "good": "found",
        "text": "failed",
        "quota": "failed",
    }

    route_responses = [
        {"status": "OK", "distance_m": 5},
        {"status": "OK", "distance_m": "12 km"},
        {"error": "quota"},
    ]
    points_df = spark.range(3).selectExpr("double(id) AS lat", "0D AS lng")
    router = Service(
        lambda: lambda points: [route_responses[int(point["lat"])] for point in points]
    )
    routes_df = maps.fetch_routes(points_df, OFFICE, router, pause_seconds=0)
    assert rows(routes_df, "lat", "outcome") == [
        (0, "ok"),
        (1, "failed"),
        (2, "failed"),
    ]

    feed_responses = [
        {"http_status": 200, "body": "[]"},
        {"error": "quota"},
        {"http_status": 200, "body": 5},
        "busy",
    ]
    feed = Service(lambda: lambda request: feed_responses[request["id_employee"]])
    landed_df = land_raw_responses(
        make_employees_df(spark, *"abcd"), [date(2025, 1, 20)], feed, store
    )
    assert rows(landed_df, "id_employee", "succeeded") == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize(
    ("partitions", "connections"), [(1, None), (32, None), (32, 3)]
)
def test_route_rate_limit_is_independent_of_parallelism(
    spark, tmp_path, partitions, connections
):
    log_path = tmp_path / "times"

    def fake_route(points):
        with log_path.open("a") as log_file:
            log_file.write(f"{time.monotonic()}\n")

    points_df = spark.range(15).selectExpr("double(id) AS lat", "0D AS lng")
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    with session_settings(spark, shuffle_conf):
        maps.fetch_routes(
            points_df,
            OFFICE,
            Service(lambda: fake_route, connections),
            chunk=1,
            pause_seconds=0.1,
        ).collect()
    request_times = [float(line) for line in log_path.read_text().splitlines()]
    assert len(request_times) == 15 and max(request_times) - min(request_times) >= 1.2
