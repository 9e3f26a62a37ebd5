"""Lookup joins and filters that prune a table to the keys of a batch.

Unless a size is checked here, the join strategy is left to Spark, which broadcasts a side that is under
its size threshold, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stridelake.functions.times import timestamp_ntz_literal
from stridelake.scratch import materialize

# Session config for the maximum batch size, in rows, at which the batch's keys are broadcast.
BROADCAST_KEYS_CONF = "spark.stridelake.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = "1000000"

# Maximum number of ranges in a filter. Beyond that, ranges are merged across the narrowest gaps.
_MAX_RANGES = 32


def with_label(
    df: DataFrame,
    labels: DataFrame,
    id_column: str,
    output_column: str,
    how: str = "left",
) -> DataFrame:
    """Look up ``id_column`` in a dimension table and add its label as ``output_column``."""
    return df.join(
        labels.select(F.col("id").alias(id_column), F.col("name").alias(output_column)),
        id_column,
        how,
    )


def with_exists_flag(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag_column: str
) -> DataFrame:
    """Flag whether ``column`` matches a ``parent_key`` value in ``parent``. Parent keys must be unique."""
    parent_keys = parent.select(
        F.col(parent_key).alias(column), F.lit(True).alias(flag_column)
    )
    return df.join(parent_keys, column, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a derived lookup table that has one row per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case after
    an aggregate or join on the same key. Materializing the lookup fixes that and gives Spark its actual size.
    """
    return df.join(materialize(lookup), list(keys), how)


def anti_join_null_safe(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``existing`` on ``keys``, using null-safe equality."""
    existing_keys = existing.select(F.struct(*keys).alias("_known"))
    return df.join(existing_keys, F.struct(*keys) == F.col("_known"), "left_anti")


def prune_to_batch(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], span: str
) -> DataFrame:
    """Prune a large table to the ``keys`` of a materialized batch, without a shuffle.

    Rows must pass :func:`batch_range_filter` on the key column ``span``. If the batch is small enough, its keys,
    which must be fixed-width, are also broadcast to filter the remaining rows. A larger batch still filters by key
    in months that fit within an equal share of the broadcast limit, so that a few late-arriving rows do not pull in
    the full history. The result contains every matching row, but may include false positives.
    """
    broadcast_limit = int(
        batch.sparkSession.conf.get(BROADCAST_KEYS_CONF, _DEFAULT_BROADCAST_KEYS)
    )
    periods = _collect_period_stats(batch, span)
    in_range = table.filter(_period_filter(periods, span))
    if sum(period.size for period in periods) <= broadcast_limit:
        return in_range.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")
    oversized_periods = [
        period for period in periods if period.size * len(periods) > broadcast_limit
    ]
    if oversized_periods == periods:
        return in_range
    skip_key_filter = reduce(
        Column.__or__,
        (F.col(key).isNull() for key in keys),
        _period_filter(oversized_periods, span),
    )
    batch_keys = (
        batch.filter(~skip_key_filter)
        .select(*keys)
        .distinct()
        .withColumn("_wanted", F.lit(True))
    )
    joined = in_range.join(F.broadcast(batch_keys), list(keys), "left")
    return joined.filter(skip_key_filter | F.col("_wanted")).select(table.columns)


def get_existing_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], span: str
) -> DataFrame:
    """Return the distinct keys from :func:`prune_to_batch`, for the batch to anti-join against.

    Spark cannot split a skewed partition on the right side of an anti-join, so the keys are deduplicated first.
    """
    return prune_to_batch(table.select(*keys), batch, keys, span).distinct()


def batch_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a range predicate that covers every value of an integer or timestamp column in ``batch``.

    On a large stored table, this enables file skipping based on min/max statistics. Timestamps get one
    range per month in the batch, so a late-arriving row does not force a scan of all the months in between.
    """
    return _period_filter(_collect_period_stats(batch, column), column)


def _collect_period_stats(batch: DataFrame, column: str) -> list[Row]:
    """Collect the batch's row counts and min/max values per month. An integer column forms a single period."""
    value = F.col(column)
    is_integer = isinstance(batch.schema[column].dataType, IntegralType)
    period_keys = [] if is_integer else [F.year(value), F.month(value)]
    agg_exprs = {
        "size": F.count("*"),
        "present": F.count(value),
        "least": F.min(value),
        "greatest": F.max(value),
    }
    return (
        batch.groupBy(*period_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .collect()
    )


def _period_filter(periods: Sequence[Row], column: str) -> Column:
    value = F.col(column)
    to_literal = (
        F.lit
        if any(isinstance(row.least, int) for row in periods)
        else timestamp_ntz_literal
    )
    ranges = _coalesce_ranges(
        sorted((row.least, row.greatest) for row in periods if row.present)
    )
    predicates = [
        value.between(to_literal(lower), to_literal(upper)) for lower, upper in ranges
    ]
    if any(row.present < row.size for row in periods):
        predicates.append(value.isNull())
    return reduce(Column.__or__, predicates, F.lit(False))


def _coalesce_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted, disjoint ranges into at most ``_MAX_RANGES`` covering ranges."""
    if len(ranges) <= _MAX_RANGES:
        return ranges
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    return list(
        batched(
            [ranges[0][0], *chain.from_iterable(sorted(widest_gaps)), ranges[-1][1]], 2
        )
    )
