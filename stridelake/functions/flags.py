"""Helpers for null-safe comparison and for labeling rows by named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as an array, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def first_true_condition_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(otherwise)
    )
