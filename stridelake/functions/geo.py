"""Distances and bearings from the office."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column
from stridelake.policy import Office

EARTH_RADIUS_KM = 6371.0


def route_km(status: ColumnOrName, metres: ColumnOrName) -> Column:
    """Return the unrounded route distance in km if the service status is ``OK``, otherwise null."""
    return F.when(as_column(status) == "OK", as_column(metres) / 1000)


def straight_km(office: Office, lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return the great-circle distance from the office, or null if a coordinate is null or non-finite."""
    sin_half_dlat = F.sin(F.radians(as_column(lat) - office.lat) / 2)
    sin_half_dlng = F.sin(F.radians(as_column(lng) - office.lng) / 2)
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(office.lat)) * F.cos(F.radians(lat)) * sin_half_dlng**2
    )
    clamped = (
        F.when(haversine < 0, 0.0)
        .when(haversine <= 1, haversine)
        .when(haversine < 2, 1.0)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def compass_sector(
    office: Office, lat: ColumnOrName, lng: ColumnOrName, num_sectors: int
) -> Column:
    """Bucket a point's bearing from the office into ``num_sectors`` equal sectors, clockwise from north."""
    east_offset = (as_column(lng) - office.lng) * math.cos(math.radians(office.lat))
    bearing_turns = F.atan2(east_offset, as_column(lat) - office.lat) / math.tau
    return F.pmod(F.floor(bearing_turns * num_sectors), F.lit(num_sectors))
