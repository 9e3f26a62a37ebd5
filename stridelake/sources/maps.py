"""Geocode addresses and fetch driving distances from a map service or its recorded responses.

For both sources, *lookups* are ``(address, outcome, lat, lng)`` and *routes* are ``(lat, lng, outcome, km)``.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import first_true_condition_name
from stridelake.functions.geo import route_km
from stridelake.operators.picking import last_per_key
from stridelake.policy import Office
from stridelake.sources.services import Request, Service, call_each, call_in_chunks

# Routing service limits: maximum destinations per request and minimum seconds between requests.
POINTS_PER_REQUEST = 25
PAUSE_SECONDS = 1.0

# Outcomes that are worth retrying. All others are final.
RETRYABLE_OUTCOMES = ("no_reply", "failed")


def geocode(addresses: DataFrame, service: Service) -> DataFrame:
    """Geocode each distinct non-null ``address`` once. Returns lookups with an ``error`` for failed calls.

    The client takes ``{"address": ...}`` and returns candidates ``{"lat": ..., "lng": ...}``, best match first.
    """
    requests = addresses.select("address").dropna().distinct()
    responses = call_each(requests, service, "array<struct<lat double, lng double>>")
    result_columns = _lookup_columns(
        F.get("reply", 0), F.col("error").isNotNull(), F.col("timed_out")
    )
    return responses.select("address", *result_columns, "error")


def fetch_routes(
    points: DataFrame,
    office: Office,
    service: Service,
    chunk: int = POINTS_PER_REQUEST,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch the driving route from the office to each distinct non-null point, with an ``error`` for failed calls.

    The client takes a list of ``{"origin_lat", "origin_lng", "lat", "lng"}`` and returns a list of
    ``{"status": ..., "distance_m": ...}``. Requests are rate-limited to one per ``pause_seconds`` across all tasks.
    """
    requests = (
        points.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .select("lat", "lng")
        .distinct()
    )
    requests = requests.withColumns(
        {"origin_lat": F.lit(office.lat), "origin_lng": F.lit(office.lng)}
    )
    responses = call_in_chunks(
        requests,
        service,
        "struct<status string, distance_m bigint>",
        chunk,
        pause_seconds,
    )
    result_columns = _route_columns(
        F.col("reply"), F.col("error").isNotNull(), F.col("timed_out")
    )
    return responses.select("lat", "lng", *result_columns, "error")


def recorded_lookups(geocode_replies: DataFrame) -> DataFrame:
    """Return each address's lookup from its latest recorded response, even if an older one was better."""
    result_columns = _lookup_columns(
        F.col("best"), F.col("failed"), timed_out=F.lit(False)
    )
    return _latest_geocodes(geocode_replies).select("address", *result_columns)


def recorded_routes(route_replies: DataFrame) -> DataFrame:
    """Return each point's route from its latest recorded response, even if an older one was better."""
    result_columns = _route_columns(
        F.col("element"), F.col("failed"), timed_out=F.lit(False)
    )
    return _latest_route_elements(route_replies).select("lat", "lng", *result_columns)


def recorded_geocoder(geocode_replies: DataFrame) -> Service:
    """Build a geocoder that replays recorded calls. They are joined to the requests, so need not fit in memory."""

    def client(request: Request) -> list[Any]:
        if request["failed"] is not False:
            raise _recorded_failure(request)
        return [request["best"]]

    latest = _latest_geocodes(geocode_replies)
    return Service(
        lambda: client,
        context=lambda requests: requests.join(latest, "address", "left"),
    )


def recorded_router(route_replies: DataFrame) -> Service:
    """Build a routing service that replays recorded calls, regardless of how points are batched into requests."""

    def client(requests: list[Request]) -> list[Any]:
        return [
            (
                request["element"]
                if request["failed"] is False
                else _recorded_failure(request)
            )
            for request in requests
        ]

    latest = _latest_route_elements(route_replies)
    return Service(
        lambda: client,
        context=lambda requests: requests.join(latest, ["lat", "lng"], "left"),
    )


def _recorded_failure(request: Request) -> Exception:
    return (
        ConnectionError("the recorded call failed")
        if request["failed"]
        else TimeoutError("no recorded call")
    )


def _latest_geocodes(responses: DataFrame) -> DataFrame:
    calls = responses.filter(F.col("address").isNotNull()).select(
        "address",
        "call_id",
        F.col("candidates").isNull().alias("failed"),
        F.get("candidates", 0).alias("best"),
    )
    # Aggregating each scalar separately keeps this a hash aggregation. Call ids are unique, so all come from one row.
    best = F.struct(
        F.max_by("best.lat", "call_id").alias("lat"),
        F.max_by("best.lng", "call_id").alias("lng"),
    )
    return calls.groupBy("address").agg(
        F.max_by("failed", "call_id").alias("failed"), best.alias("best")
    )


def _latest_route_elements(responses: DataFrame) -> DataFrame:
    destinations = responses.select(
        "call_id", "elements", F.posexplode("destinations").alias("pos", "point")
    ).select(
        "point.lat",
        "point.lng",
        "call_id",
        "pos",
        (F.col("pos") >= F.zeroifnull(F.array_size("elements"))).alias("failed"),
        F.get("elements", F.col("pos")).dropFields("duration_s").alias("element"),
    )
    return last_per_key(destinations, ["lat", "lng"], ["call_id", "pos"]).drop(
        "call_id", "pos"
    )


def _lookup_columns(best: Column, failed: Column, timed_out: Column) -> list[Column]:
    found = best["lat"].isNotNull() & best["lng"].isNotNull()
    outcome = first_true_condition_name(
        {"no_reply": timed_out, "failed": failed, "found": found}, "not_found"
    )
    return [
        outcome.alias("outcome"),
        F.when(found, best["lat"]).alias("lat"),
        F.when(found, best["lng"]).alias("lng"),
    ]


def _route_columns(element: Column, failed: Column, timed_out: Column) -> list[Column]:
    km = route_km(element["status"], element["distance_m"])
    outcome = first_true_condition_name(
        {"no_reply": timed_out, "failed": failed, "ok": km.isNotNull()}, "no_route"
    )
    return [outcome.alias("outcome"), km.alias("km")]
