"""Commute jobs that run against a directory of exported tables, replaying recorded map service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.plans.commute import checks, distances
from stridelake.sources import maps
from stridelake.sources.dataset import OFFICE, Dataset


def recorded_distances(data: Dataset) -> DataFrame:
    """Return the coordinates and distance of each address, based on the recorded responses."""
    lookups = maps.recorded_lookups(data["geocode_replies"])
    routes = maps.recorded_routes(data["route_replies"])
    return distances.address_distances(lookups, routes)


def address_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the office and each distinct home address once, and store the results."""
    data = Dataset(spark, data_dir)
    addresses = distances.residents_by_address(data["employees"], OFFICE.address)
    service = maps.recorded_geocoder(data["geocode_replies"])
    lookups = distances.update_lookups(addresses, service, data.working_store())
    return addresses.join(lookups, "address").select(
        "address", "outcome", "lat", "lng", "residents"
    )


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the driving distance to each distinct home location in batches of 25, and store the results."""
    data = Dataset(spark, data_dir)
    homes = distances.home_points(maps.recorded_lookups(data["geocode_replies"]))
    resident_counts = data["employees"].groupBy("address").count()
    points = (
        resident_counts.join(homes, "address")
        .groupBy("lat", "lng")
        .agg(F.sum("count").alias("residents"))
    )
    service = maps.recorded_router(data["route_replies"])
    routes = distances.update_routes(
        points, OFFICE, service, data.working_store(), pause_seconds=0
    )
    return points.join(routes, ["lat", "lng"]).select(
        "lat", "lng", "residents", "outcome", "km"
    )


def commute_distance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store the geocode and route for each home, and return each employee's coordinates and distance."""
    data = Dataset(spark, data_dir)
    geocoder = maps.recorded_geocoder(data["geocode_replies"])
    router = maps.recorded_router(data["route_replies"])
    address_distances = distances.update_distances(
        data["employees"], OFFICE, geocoder, router, data.working_store(), 0
    )
    return distances.with_commute_distance(data["employees"], address_distances).select(
        "id_employee", "lat", "lng", "km"
    )


def route_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose route distance is implausible given the straight-line distance to their home."""
    data = Dataset(spark, data_dir)
    return checks.find_implausible_routes(
        data["employees"], recorded_distances(data), OFFICE
    )


def map_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses in the employee table or the new HR export that have a pending map service call."""
    data = Dataset(spark, data_dir)
    stored, exported = (
        data[name].select("id_employee", "address")
        for name in ("employees", "hr_sheet")
    )
    lookups = maps.recorded_lookups(data["geocode_replies"])
    routes = maps.recorded_routes(data["route_replies"])
    return checks.find_pending_map_calls(stored.union(exported), lookups, routes)
