"""Commute models: impute the distance when the map service fails, and score the plausibility of the declared mode."""

import json
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.geo import compass_sector, straight_km
from stridelake.models.logistic import fit_logistic_regression
from stridelake.policy import Office

_SECTORS = 8
_RINGS_PER_DOUBLING = 2
# Added to every distance to keep the detour factor finite for homes next to the office.
_DISTANCE_PADDING_KM = 0.25
# Histogram bin width for the log detour factor.
_DETOUR_STEP = 0.002
# Minimum number of routes for an area to get its own detour factor.
_MIN_ROUTES = 20


@dataclass(frozen=True)
class DetourModel:
    """Estimates road distance as the straight-line distance times the area's median detour factor.

    An area is a distance ring and a compass sector. Sparse areas fall back to the ring median, then to the
    global median. Medians are robust to the extreme outliers that a map service sometimes returns.
    """

    office: Office
    log_detours: dict[str, float]

    @classmethod
    def fit(cls, routes: DataFrame, office: Office) -> "DetourModel":
        """Fit the model. Rows must have a finite ``lat`` and ``lng`` and a non-null ``km``."""
        ring, sector = _ring_and_sector(office)
        detour_factor = (
            F.greatest("km", F.lit(0.0)) + _DISTANCE_PADDING_KM
        ) / _padded_straight_km(office)
        detour_bin = F.rint(F.log(detour_factor) / _DETOUR_STEP)
        # The histogram stays small: rings are bounded by the Earth's size, and bins by 64-bit distances in metres.
        histogram = routes.groupBy(
            ring.alias("ring"), sector.alias("sector"), detour_bin.alias("step")
        ).count()
        median = F.percentile("step", 0.5, F.col("count")) * _DETOUR_STEP
        areas = histogram.rollup("ring", "sector").agg(
            median.alias("log_detour"), F.sum("count").alias("routes")
        )
        reliable_areas = areas.filter(
            F.col("ring").isNull() | (F.col("routes") >= _MIN_ROUTES)
        )
        return cls(
            office,
            dict(
                reliable_areas.select(
                    F.concat_ws("/", "ring", "sector"), "log_detour"
                ).collect()
            ),
        )

    def estimated_km(self) -> Column:
        """Estimate road distance from the ``lat`` and ``lng`` columns. Returns null if there was no training data."""
        ring, sector = _ring_and_sector(self.office)
        detour_map = F.from_json(
            F.lit(json.dumps(self.log_detours)), "map<string, double>"
        )
        log_detour = F.coalesce(
            detour_map[F.concat_ws("/", ring, sector)],
            detour_map[ring.cast("string")],
            detour_map[""],
        )
        km = _padded_straight_km(self.office) * F.exp(log_detour) - _DISTANCE_PADDING_KM
        return F.when(km < 0, 0.0).otherwise(km)


def _padded_straight_km(office: Office) -> Column:
    return straight_km(office, "lat", "lng") + _DISTANCE_PADDING_KM


def _ring_and_sector(office: Office) -> tuple[Column, Column]:
    return F.floor(
        F.log2(_padded_straight_km(office)) * _RINGS_PER_DOUBLING
    ), compass_sector(office, "lat", "lng", _SECTORS)


def fit_active_commute(train_df: DataFrame, as_of: datetime) -> Column:
    """Fit a model for the probability of ``active_commute`` from an employee's ``km``, age and declared sport."""
    log_km = F.rint(10 * F.log1p(F.greatest("km", F.lit(0.0)))) / 10
    age = as_of.year - F.year("birth_date")
    age_decade = F.when(age.between(15, 80), F.floor(age / 10)).otherwise(4)
    # Hinge features let the curve drop at cycling range and flatten at distances where only false claims remain.
    hinge_features = (
        F.greatest(log_km - math.log1p(km), F.lit(0.0)) for km in (5, 15, 30)
    )
    features = [
        log_km,
        *hinge_features,
        age_decade,
        F.coalesce(F.col("id_sport") > 0, F.lit(False)),
    ]
    return fit_logistic_regression(train_df, F.col("active_commute"), features)
