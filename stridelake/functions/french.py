"""French-language notification messages for employees."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName
from stridelake.functions.times import day_of

# French day and month names, since Spark's date formatting only supports English.
WEEKDAYS = "lundi mardi mercredi jeudi vendredi samedi dimanche".split()
MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()

# Message templates. "heures" is always plural, regardless of the count.
ACTIVITY_MESSAGE = "Bravo %s %s! Vous avez fait %d heures de %s le %s"
WEEKLY_MESSAGE = "Bravo %s %s! Vous avez fait %d heures de sport la semaine du %s"


def _word_at(words: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(words)), index)


def format_long_date_fr(timestamp: ColumnOrName) -> Column:
    """A date such as ``vendredi 1 août 2025``; null for null."""
    day = day_of(timestamp)
    parts = (
        _word_at(WEEKDAYS, F.weekday(day)),
        F.dayofmonth(day),
        _word_at(MONTHS, F.month(day) - 1),
        F.year(day),
    )
    return F.when(day.isNotNull(), F.concat_ws(" ", *parts))


def activity_message(
    first_name: ColumnOrName,
    last_name: ColumnOrName,
    hours: ColumnOrName,
    sport: ColumnOrName,
    day: ColumnOrName,
) -> Column:
    return F.format_string(
        ACTIVITY_MESSAGE, first_name, last_name, hours, sport, format_long_date_fr(day)
    )


def weekly_message(
    first_name: ColumnOrName,
    last_name: ColumnOrName,
    hours: ColumnOrName,
    week_start: ColumnOrName,
) -> Column:
    return F.format_string(
        WEEKLY_MESSAGE, first_name, last_name, hours, format_long_date_fr(week_start)
    )
