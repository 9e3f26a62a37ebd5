"""Strict date and number parsers for string columns. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_US_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})"
_NUMBER_PATTERN = r"[+-]?\d+(\.\d*)?([eE][+-]?\d{1,3})?"

# Excel serial dates count days from this epoch; the range covers the years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30"
_EXCEL_SERIAL_RANGE = (-693_593, 2_958_465)


def _full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date that exactly matches ``yyyy-MM-dd`` or ``M/d/yyyy``."""
    reordered = F.regexp_replace(
        _full_match_or_null(text, _US_DATE_PATTERN), _US_DATE_PATTERN, "$3-$1-$2"
    )
    return F.coalesce(_full_match_or_null(text, _ISO_DATE_PATTERN), reordered).try_cast(
        "date"
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp that exactly matches ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return _full_match_or_null(text, rf"{_ISO_DATE_PATTERN} \d\d:\d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def _parse_number(text: ColumnOrName) -> Column:
    return _full_match_or_null(text, _NUMBER_PATTERN).try_cast("decimal(38, 18)")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer that fits ``data_type``, accepting spreadsheet formats such as ``25.0`` or ``2.5E1``."""
    number = _parse_number(text)
    return F.when(number % 1 == 0, number.try_cast(data_type))


def parse_cell_date(text: ColumnOrName) -> Column:
    """Parse a spreadsheet cell as an Excel serial date (ignoring the time fraction) or a date string."""
    days = F.floor(_parse_number(text))
    serial_date = F.date_add(
        F.lit(_EXCEL_EPOCH),
        F.when(days.between(*_EXCEL_SERIAL_RANGE), days).cast("int"),
    )
    return F.coalesce(serial_date, parse_date(text))
