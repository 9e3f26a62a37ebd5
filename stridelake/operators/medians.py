"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.numbers import trunc_div
from stridelake.operators.ordering import SplitWindow, sum_before
from stridelake.scratch import materialize


def lower_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``median`` of each group's non-null values, using the lower middle value for even counts.

    Spark's built-in exact percentile collects a group's values in one aggregation buffer. This instead counts
    each distinct value and locates the median with a running total of the counts. Keys must not be null.
    """
    non_null = df.filter(F.col(value_column).isNotNull())
    value_counts = materialize(
        non_null.groupBy(*keys, value_column).agg(F.count("*").alias("_rows"))
    )
    median_ranks = value_counts.groupBy(*keys).agg(
        trunc_div(F.sum("_rows") + 1, 2).alias("_middle")
    )
    window = SplitWindow(value_counts, keys, [value_column])
    return (
        window.evaluate(window.rows, _below=sum_before("_rows"))
        .join(median_ranks, list(keys))
        .filter((F.col("_middle") - F.col("_below")).between(1, F.col("_rows")))
        .select(*keys, F.col(value_column).alias("median"))
    )
