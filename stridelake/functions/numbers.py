"""Arithmetic helpers that handle nulls, NaN and infinities safely."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column


def trunc_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding down, so that buckets have equal width on both sides of zero."""
    dividend = as_column(dividend)
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
