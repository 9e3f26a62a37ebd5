"""Detect implausible and missing map service results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import first_true_condition_name
from stridelake.functions.geo import straight_km
from stridelake.plans.commute.distances import POINT_COLUMNS
from stridelake.policy import Office
from stridelake.sources.maps import RETRYABLE_OUTCOMES


def find_implausible_routes(
    employees: DataFrame,
    distances: DataFrame,
    office: Office,
    max_detour_ratio: float = 3.0,
    tolerance_km: float = 1.0,
) -> DataFrame:
    """Return employees whose route is shorter than the straight-line distance or over ``max_detour_ratio`` times it.

    Both bounds allow a margin of ``tolerance_km``.
    """
    route_km = F.col("km")
    straight_line_km = F.col("straight_km")
    conditions = {
        "too_short": route_km < straight_line_km - tolerance_km,
        "too_long": route_km > max_detour_ratio * straight_line_km + tolerance_km,
    }
    implausible_routes = (
        distances.withColumn("straight_km", straight_km(office, "lat", "lng"))
        .withColumn("finding", first_true_condition_name(conditions))
        .filter(F.col("finding").isNotNull())
    )
    return employees.join(implausible_routes, "address").select(
        "id_employee", "km", "straight_km", "finding"
    )


def find_pending_map_calls(
    employees: DataFrame, lookups: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return employee addresses with a pending call, its type in ``need`` ('geocode' or 'route') and the ``reason``."""
    outcomes = lookups.withColumnRenamed("outcome", "lookup").join(
        routes.select(*POINT_COLUMNS, "outcome"), POINT_COLUMNS, "left"
    )
    is_geocoded = F.col("lookup").eqNullSafe("found")
    reason = F.coalesce(
        F.when(is_geocoded, F.col("outcome")).otherwise(F.col("lookup")),
        F.lit("no_reply"),
    )
    return (
        employees.filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count_distinct("id_employee").alias("people"))
        .join(outcomes, "address", "left")
        .select(
            "address",
            F.when(is_geocoded, "route").otherwise("geocode").alias("need"),
            reason.alias("reason"),
            "people",
        )
        .filter(F.col("reason").isin(*RETRYABLE_OUTCOMES))
    )
