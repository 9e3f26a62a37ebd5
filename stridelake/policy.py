"""Configuration for the benefits scheme."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Benefit eligibility rules and amounts.

    Attributes:
        income_percent: The commute bonus, as a percentage of yearly income.
        bonus_above_id: Commute modes with a greater id qualify for the bonus. Set to 2 to include walking.
        walk_id: The walking commute mode, flagged as an anomaly at or above ``max_walk_km``.
        other_id: The bicycle or scooter commute mode, flagged as an anomaly at or above ``max_other_km``.
        extra_days: Days of leave granted for at least ``min_activities`` in the trailing year.
        valid_sport_ids: The sports that the activity feed may report.
        distance_sport_ids: The sports whose scheduled sessions have a distance of ``default_distance_m``.
    """

    income_percent: float = 5.0
    bonus_above_id: int = 3
    walk_id: int = 3
    max_walk_km: float = 15.0
    other_id: int = 4
    max_other_km: float = 25.0
    extra_days: int = 5
    min_activities: int = 15
    valid_sport_ids: tuple[int, ...] = tuple(range(1, 16))
    distance_sport_ids: tuple[int, ...] = (4, 5, 6)
    default_distance_m: float = 10000.0


@dataclass(frozen=True)
class Office:
    """The office location used to calculate commute distances."""

    address: str
    lat: float
    lng: float


DEFAULT_POLICY = Policy()

# The company's local time zone.
ZONE = "Europe/Paris"

# Benefits are refreshed once the change stream has been idle for this long.
IDLE_SECONDS = 60

# Trigger interval for the streaming jobs.
TRIGGER_SECONDS = 10
