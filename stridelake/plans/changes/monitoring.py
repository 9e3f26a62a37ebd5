"""Change log monitoring: offset gaps, malformed and duplicate messages, latency and idle periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.numbers import floor_div, total
from stridelake.functions.times import day_of, epoch_micros, month_start_of
from stridelake.operators.picking import first_per_key
from stridelake.sources.change_log import ARRIVAL_ORDER, decode_typed_changes

_OFFSETS_PER_BUCKET = 1 << 16

_OPERATIONS = {"inserts": "c", "snapshot_reads": "r", "updates": "u", "deletes": "d"}


def find_offset_gaps(
    log: DataFrame, offsets_per_bucket: int = _OFFSETS_PER_BUCKET
) -> DataFrame:
    """Return the missing offset ranges in each log partition, with the arrival times before and after each gap.

    A log has few partitions, each far too large for one task. Consecutive offsets are therefore compared
    within offset buckets first, and then across bucket boundaries.
    """
    messages = log.withColumn("stretch", floor_div("log_offset", offsets_per_bucket))
    bucket_bounds = messages.groupBy("log_partition", "stretch").agg(
        F.min("log_offset").alias("log_offset"),
        F.min_by("log_ts", "log_offset").alias("log_ts"),
        F.max("log_offset").alias("last_offset"),
        F.max_by("log_ts", "log_offset").alias("last_ts"),
    )
    gaps_within_buckets = _gaps_before(
        messages, ["log_partition", "stretch"], "log_offset", "log_ts"
    )
    return gaps_within_buckets.union(
        _gaps_before(bucket_bounds, ["log_partition"], "last_offset", "last_ts")
    )


def _gaps_before(
    offset_ranges: DataFrame,
    partition_cols: list[str],
    last_offset_col: str,
    last_ts_col: str,
) -> DataFrame:
    """Return the gaps between each row's ``log_offset`` and the previous row's ``last_offset_col``."""
    window = Window.partitionBy(*partition_cols).orderBy("log_offset")
    prev_offset = F.lag(last_offset_col).over(window)
    current_offset = F.col("log_offset")
    return offset_ranges.select(
        "log_partition",
        (prev_offset + 1).alias("first_lost"),
        (current_offset - 1).alias("last_lost"),
        (current_offset - prev_offset - 1).alias("lost"),
        F.lag(last_ts_col).over(window).alias("before_ts"),
        F.col("log_ts").alias("after_ts"),
    ).filter(F.col("lost") > 0)


def daily_health(log: DataFrame) -> DataFrame:
    """Return message counts by operation and kind, duplicate counts and the maximum delay per arrival day.

    ``repeats`` counts changes whose payload was already seen on any day. Payloads are compared by SHA-256
    digest to avoid shuffling them, and are pre-aggregated per day before being compared across days.
    """
    copies, kind = F.col("copies"), F.col("kind")
    digest = F.when(kind == "change", F.unhex(F.sha2("msg_value", 256)))
    delay_ms = F.try_subtract(floor_div(epoch_micros("log_ts"), 1000), F.col("ts_ms"))
    payload_counts = (
        decode_typed_changes(log, values=())
        .groupBy(
            digest.alias("digest"), day_of("log_ts").alias("log_day"), "kind", "op"
        )
        .agg(F.count("*").alias("copies"), F.max(delay_ms).alias("delay"))
        .withColumn("first_day", F.min("log_day").over(Window.partitionBy("digest")))
    )
    count_exprs = {
        "messages": copies,
        **{
            name: F.when(F.col("op") == code, copies)
            for name, code in _OPERATIONS.items()
        },
        "tombstones": F.when(kind == "tombstone", copies),
        "malformed": F.when(kind == "malformed", copies),
        "repeats": F.when(
            kind == "change",
            copies - (F.col("log_day") == F.col("first_day")).cast("int"),
        ),
    }
    return payload_counts.groupBy("log_day").agg(
        *(total(expr).alias(name) for name, expr in count_exprs.items()),
        F.max("delay").alias("max_delay_ms")
    )


def first_inserts(log: DataFrame) -> DataFrame:
    """Return the employee, start time and log position of the earliest-arriving insert for each id."""
    inserts = decode_typed_changes(log, ("id_employee", "start_date")).filter(
        (F.col("op") == "c") & F.col("id").isNotNull()
    )
    return first_per_key(
        inserts.select("id", "id_employee", "start_date", *ARRIVAL_ORDER),
        ["id"],
        ARRIVAL_ORDER,
    )


def arrival_delays(log: DataFrame) -> DataFrame:
    """Summarize the delay in days from activity start to log arrival, by start month and arrival month."""
    delay_days = F.date_diff(day_of("log_ts"), day_of("start_date"))
    return (
        first_inserts(log)
        .filter(F.col("start_date").isNotNull())
        .groupBy(
            month_start_of("start_date").alias("start_month"),
            month_start_of("log_ts").alias("arrival_month"),
        )
        .agg(
            F.count("*").alias("activity_count"),
            F.avg(delay_days).alias("mean_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
