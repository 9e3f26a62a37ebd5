"""Incrementally update the stored geocoding and routing results, and join them to employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.policy import Office
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable
from stridelake.sinks.store import Store
from stridelake.sources.maps import (
    PAUSE_SECONDS,
    RETRYABLE_OUTCOMES,
    geocode,
    fetch_routes,
)
from stridelake.sources.services import Service

POINT_COLUMNS = ["lat", "lng"]

_LOOKUPS_SCHEMA = {
    "address": "string",
    "outcome": "string",
    "lat": "double",
    "lng": "double",
    "error": "string",
}
_ROUTES_SCHEMA = {
    "lat": "double",
    "lng": "double",
    "outcome": "string",
    "km": "double",
    "error": "string",
}


def lookups_table(store: Store) -> RangePartitionedTable:
    return store.ranged(
        "address_lookups", TableLayout(_LOOKUPS_SCHEMA, keys=["address"])
    )


def routes_table(store: Store, office: Office) -> RangePartitionedTable:
    """Return the routes table for an office. Each office location gets its own table."""
    return store.ranged(
        f"routes_from_{office.lat}_{office.lng}",
        TableLayout(_ROUTES_SCHEMA, keys=POINT_COLUMNS),
    )


def residents_by_address(employees: DataFrame, office_address: str) -> DataFrame:
    """Count the ``residents`` at each distinct home address and at the office address."""
    homes = employees.filter(F.col("address").isNotNull()).select(
        "address", F.lit(1).alias("resident")
    )
    office = _single_address_df(employees.sparkSession, office_address).withColumn(
        "resident", F.lit(0)
    )
    return (
        homes.union(office).groupBy("address").agg(F.sum("resident").alias("residents"))
    )


def update_lookups(addresses: DataFrame, service: Service, store: Store) -> DataFrame:
    """Geocode the addresses that have no final result in the store yet, and return all stored lookups."""
    table = lookups_table(store)
    table.append(
        geocode(
            addresses.join(_read_final_results(table), "address", "left_anti"), service
        )
    )
    return table.read()


def update_routes(
    points: DataFrame,
    office: Office,
    service: Service,
    store: Store,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch routes to the points that have no final result in the store yet, and return all stored routes."""
    table = routes_table(store, office)
    pending = points.join(_read_final_results(table), POINT_COLUMNS, "left_anti")
    table.append(fetch_routes(pending, office, service, pause_seconds=pause_seconds))
    return table.read()


def locate_office(address: str, geocoder: Service, store: Store) -> Office:
    """Geocode the office address, calling the service only if the store has no final result for it."""
    lookups = update_lookups(_single_address_df(store.spark, address), geocoder, store)
    office_row = home_points(lookups).filter(F.col("address") == address).first()
    if office_row is None:
        raise LookupError(f"the map service did not locate the office, {address!r}")
    return Office(*office_row)


def update_distances(
    employees: DataFrame,
    office: Office,
    geocoder: Service,
    router: Service,
    store: Store,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Make the pending geocoding and routing calls for these employees, and return :func:`address_distances`."""
    lookups = update_lookups(employees.select("address").distinct(), geocoder, store)
    return address_distances(
        lookups,
        update_routes(home_points(lookups), office, router, store, pause_seconds),
    )


def home_points(lookups: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``lng`` of each successfully geocoded ``address``."""
    return lookups.filter(F.col("outcome") == "found").select("address", *POINT_COLUMNS)


def address_distances(lookups: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each geocoded ``address`` with its coordinates and route ``km`` from the office (null if unknown)."""
    return home_points(lookups).join(
        routes.select(*POINT_COLUMNS, "km"), POINT_COLUMNS, "left"
    )


def with_commute_distance(employees: DataFrame, distances: DataFrame) -> DataFrame:
    """Add home coordinates and ``km`` to each employee by exact address match (null if unmatched)."""
    return employees.join(distances, "address", "left")


def _single_address_df(spark: SparkSession, address: str) -> DataFrame:
    return spark.sql("SELECT :address AS address", {"address": address})


def _read_final_results(table: RangePartitionedTable) -> DataFrame:
    return table.read().filter(~F.col("outcome").isin(*RETRYABLE_OUTCOMES))
