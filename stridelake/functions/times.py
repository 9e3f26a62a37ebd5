"""Wall-clock date and time arithmetic.

All timestamps are ``timestamp_ntz``. Several built-ins (``timestampdiff``, ``date_trunc``, ``unix_micros``) convert
through the session time zone and give wrong results around DST transitions, so these helpers use intervals.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column
from stridelake.functions.numbers import trunc_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

SATURDAY, SUNDAY = 5, 6

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MICROS_RANGE = [
    (bound - _EPOCH) // timedelta(microseconds=1)
    for bound in (datetime.min, datetime.max)
]


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock date and time as ``moment``."""
    return F.lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day``."""
    return timestamp_ntz_literal(datetime.combine(day, time.min))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return trunc_div(as_column(end) - as_column(start), F.expr(_MICROSECOND))


def positive_duration_micros(
    start: ColumnOrName = "start_date", end: ColumnOrName = "end_date"
) -> Column:
    """Return an activity's duration in microseconds if positive, otherwise null."""
    return F.when(as_column(end) > as_column(start), micros_between(start, end))


def epoch_micros(moment: ColumnOrName) -> Column:
    return micros_between(timestamp_ntz_literal(_EPOCH), moment)


def from_epoch_micros(micros: ColumnOrName, zone: str | None = None) -> Column:
    """Convert epoch microseconds to local time in ``zone`` (default UTC); null outside the years 1 to 9999."""
    micros = as_column(micros)
    utc_time = timestamp_ntz_literal(_EPOCH) + F.expr(_MICROSECOND) * F.when(
        micros.between(*_MICROS_RANGE), micros
    )
    return (
        utc_time
        if zone is None
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def from_instant(instant: ColumnOrName) -> Column:
    return from_epoch_micros(F.unix_micros(instant))


def whole_hours_between(start_micros: ColumnOrName, end_micros: ColumnOrName) -> Column:
    """Return the hours between two epoch timestamps, truncated toward zero."""
    return trunc_div(F.try_subtract(end_micros, start_micros), MICROS_PER_HOUR)


def add_years(moment: ColumnOrName, years: int) -> Column:
    """Add calendar years to a timestamp; 29 February becomes the 28th in non-leap years."""
    return as_column(moment) + F.make_ym_interval(F.lit(years))


def year_cutoff(as_of: datetime) -> Column:
    """Return the start of the trailing year: one calendar year before ``as_of``, truncated to seconds."""
    return add_years(timestamp_ntz_literal(as_of.replace(microsecond=0)), -1)


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def week_start_of(moment: ColumnOrName) -> Column:
    """Return the first day of the week (Monday)."""
    return F.date_sub(day_of(moment), F.weekday(day_of(moment)))


def month_start_of(moment: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(moment), "month")


def at_time(day: ColumnOrName, time_of_day: time) -> Column:
    since_midnight = datetime.combine(_EPOCH, time_of_day) - _EPOCH
    return as_column(day).cast("timestamp_ntz") + seconds_to_interval(
        since_midnight.total_seconds()
    )


def seconds_to_interval(seconds: float) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def nearest_sunday(day: ColumnOrName) -> Column:
    """Round a date to the nearest Sunday, at most three days away. Sundays are unchanged."""
    return F.next_day(F.date_sub(day, 4), "Sun")
