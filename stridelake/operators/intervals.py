"""Merge overlapping time intervals into blocks, and sessionize events."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.numbers import floor_div
from stridelake.functions.times import (
    MICROS_PER_SECOND,
    seconds_to_interval,
    epoch_micros,
)
from stridelake.operators.ordering import SplitWindow, max_before, next_row


def with_block_start(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    tiebreak: Sequence[str] = (),
    touching: bool = False,
    keep_lone: bool = True,
) -> DataFrame:
    """Add ``block_start``, the earliest start in each block of connected intervals (gaps and islands).

    Intervals with the same key are connected if they overlap, directly or transitively. With ``touching``,
    they are also connected if one starts exactly when another ends. No self-join is needed: an interval starts
    a new block when all earlier ones have ended. ``tiebreak`` lets rows with equal starts spread across tasks.
    If ``keep_lone`` is false, isolated intervals are dropped.
    """
    starts_within = operator.le if touching else operator.lt
    continues_block = starts_within(F.col(start_column), F.col("_reach"))
    window = SplitWindow(df, keys, [start_column, *tiebreak])
    if keep_lone:
        with_max_end = window.evaluate(window.rows, _reach=max_before(end_column))
    else:
        with_max_end = window.evaluate(
            window.rows, _reach=max_before(end_column), _next=next_row(start_column)
        )
        with_max_end = with_max_end.filter(
            continues_block
            | starts_within(F.col("_next")[start_column], F.col(end_column))
        )
    new_block_start = F.when(continues_block, None).otherwise(F.col(start_column))
    with_previous_start = window.evaluate(
        with_max_end, _opened=max_before(new_block_start)
    )
    return with_previous_start.select(
        *df.columns, F.coalesce(new_block_start, "_opened").alias("block_start")
    )


def sessionize_events(
    events: DataFrame,
    time_column: str,
    gap_seconds: float,
    keys: Sequence[str] = (),
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session: ``burst_start``, ``idle_at``, the ``events`` count and ``sum_columns`` totals.

    A session spans gaps of up to ``gap_seconds`` and becomes idle that long after its last event.
    Events in one time bucket of that length always share a session, so they are pre-aggregated. The
    sort then scales with the time range covered rather than the event volume.
    """
    time_bucket = floor_div(
        epoch_micros(time_column), int(gap_seconds * MICROS_PER_SECOND)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("events", *sum_columns)]
    buckets = (
        events.withColumn("events", F.lit(1))
        .groupBy(*keys, time_bucket.alias("cell"))
        .agg(
            F.min(time_column).alias("first_at"),
            (F.max(time_column) + seconds_to_interval(gap_seconds)).alias("idle_at"),
            *sum_exprs
        )
    )
    return (
        with_block_start(buckets, keys, "first_at", "idle_at", touching=True)
        .groupBy(*keys, F.col("block_start").alias("burst_start"))
        .agg(F.max("idle_at").alias("idle_at"), *sum_exprs)
    )
