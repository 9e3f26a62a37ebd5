import math
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from stridelake.functions import french, geo, parsing, times
from stridelake.functions.numbers import floor_div, positive_or_null
from stridelake.policy import Office
from tests.support import at, make_df, epoch_micros


@pytest.fixture
def mapped(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def apply(column_fn, data_type, inputs):
        df = make_df(
            spark, {"value": data_type}, ({"value": value} for value in inputs)
        )
        return [result for (result,) in df.select(column_fn("value")).collect()]

    return apply


def test_parse_date_requires_valid_date_and_exact_format(mapped):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "1/5/1970": date(1970, 1, 5),
        "12/31/1999": date(1999, 12, 31),
    }
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "31/12/1999",
        "1/5/70",
        "2024",
    ]
    assert mapped(parsing.parse_date, "string", valid_dates) == list(
        valid_dates.values()
    )
    assert mapped(parsing.parse_date, "string", invalid_dates) == [None] * len(
        invalid_dates
    )


def test_parses_timestamps_without_time_zone(mapped):
    inputs = [
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00Z",
        "2024-03-10",
    ]
    assert mapped(parsing.parse_timestamp, "string", inputs) == [
        at("2024-03-10 02:30"),
        None,
        None,
        None,
        None,
    ]


def test_parses_spreadsheet_integers_and_serial_dates(mapped):
    inputs = ["25", "25.0", "2.5E1", "-3", "25.5", "2147483648", "NaN", "1e999", "25 j"]
    assert (
        mapped(lambda column: parsing.parse_integer(column, "int"), "string", inputs)
        == [25, 25, 25, -3] + [None] * 5
    )
    date_cells = {
        "0": date(1899, 12, 30),
        "45351.75": date(2024, 2, 29),
        "2/29/2024": date(2024, 2, 29),
        "9e9": None,
    }
    assert mapped(parsing.parse_cell_date, "string", date_cells) == list(
        date_cells.values()
    )


def test_epoch_micros_round_trip_across_dst_gaps_and_overlaps(mapped):
    timestamps = [
        at("2024-03-10 02:30:00.000001"),
        at("2024-11-03 01:30"),
        at("1969-12-31 23:59:59.5"),
        datetime.max,
    ]
    assert mapped(times.epoch_micros, "timestamp_ntz", timestamps) == [
        epoch_micros(ts) for ts in timestamps
    ]
    assert mapped(
        times.from_epoch_micros, "bigint", [*map(epoch_micros, timestamps), 2**62]
    ) == [*timestamps, None]


def test_whole_hours_between_truncates_toward_zero(mapped):
    end_micros = [
        minutes * times.MICROS_PER_MINUTE for minutes in (120, 119, 30, -30, -90)
    ]
    assert mapped(
        lambda end: times.whole_hours_between(F.lit(0), end), "bigint", end_micros
    ) == [2, 1, 0, 0, -1]


def test_year_cutoff_preserves_time_truncated_to_seconds(spark):
    cutoff = times.year_cutoff(at("2024-02-29 02:30:15.9"))
    assert spark.range(1).select(cutoff).first()[0] == at("2023-02-28 02:30:15")


def test_nearest_sunday_over_two_year_range(mapped):
    days = [date(2023, 12, 1) + timedelta(days=offset) for offset in range(730)]
    for day, sunday in zip(
        days, mapped(times.nearest_sunday, "date", days), strict=True
    ):
        assert sunday.isoweekday() == 7 and abs((sunday - day).days) <= 3


def test_at_time_on_dst_transition_date(mapped):
    assert mapped(
        lambda day: times.at_time(day, time(8, 30)), "date", [date(2024, 3, 10)]
    ) == [at("2024-03-10 08:30")]


def test_formats_french_dates_in_paris_time_zone(mapped):
    expected = {
        "2025-01-05 08:00": "dimanche 5 janvier 2025",
        "2025-06-08 21:00": "dimanche 8 juin 2025",
        "2025-06-08 22:30": "lundi 9 juin 2025",
        "2025-08-01 08:00": "vendredi 1 août 2025",
        "2024-12-31 23:30": "mercredi 1 janvier 2025",
    }

    def format_paris_date(micros):
        return french.format_long_date_fr(
            times.from_epoch_micros(micros, "Europe/Paris")
        )

    assert mapped(
        format_paris_date, "bigint", [*map(epoch_micros, expected), None]
    ) == [*expected.values(), None]


def test_activity_message(spark):
    message = french.activity_message(
        *map(F.lit, ("Ana", "100%", 1, "Padel", date(2025, 1, 5)))
    )
    assert spark.range(1).select(message).first()[0] == (
        "Bravo Ana 100%! Vous avez fait 1 heures de Padel le dimanche 5 janvier 2025"
    )


def test_straight_km_returns_great_circle_distance(mapped):
    office = Office("on the equator", 0.0, 0.0)
    distances = mapped(
        lambda lng: geo.straight_km(office, F.lit(0.0), lng),
        "double",
        [0, 90, 180, math.inf, None],
    )
    assert distances == [
        0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
        None,
    ]


def test_numeric_helpers_handle_edge_cases(mapped):
    assert (
        mapped(positive_or_null, "double", [1.5, 0.0, -1.0, math.nan, math.inf, None])
        == [1.5] + [None] * 5
    )
    assert mapped(
        lambda value: floor_div(value, 10), "bigint", [-11, -10, -1, 0, 19]
    ) == [-2, -1, -1, 0, 1]
