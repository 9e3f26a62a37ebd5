"""Sessionize each employee's change events into bursts separated by an inactivity gap.

Each micro-batch is sessionized separately, then merged with overlapping or adjacent stored bursts. There is no
watermark: a late event can still extend a burst or merge two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.times import seconds_to_interval, timestamp_ntz_literal
from stridelake.operators.intervals import sessionize_events, with_block_start
from stridelake.policy import IDLE_SECONDS
from stridelake.scratch import materialize
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable
from stridelake.sinks.store import Store
from stridelake.sources.change_log import decode_changes
from stridelake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

_KEY = ["id_employee", "idle_at"]
_BURST_SCHEMA = {
    "id_employee": "bigint",
    "burst_start": "timestamp_ntz",
    "idle_at": "timestamp_ntz",
    "changes": "bigint",
}


def burst_table(store: Store) -> RangePartitionedTable:
    """Return the table of all bursts, including open ones, partitioned by the first Sunday after ``idle_at``."""
    return store.ranged(
        "employee_bursts",
        TableLayout(
            _BURST_SCHEMA, "next_day(date(idle_at), 'Sun')", _KEY, live="changes > 0"
        ),
    )


def stream_employee_bursts(
    change_log: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    idle_seconds: int = IDLE_SECONDS,
) -> StreamingQuery:
    """Incrementally update :func:`burst_table`. Change events may arrive out of order."""
    table = burst_table(store)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if table.recover(load_id):
            return
        changes = (
            decode_changes(batch, {"id_employee": "bigint"})
            .select("after.id_employee", "log_ts")
            .dropna()
        )
        new_bursts = materialize(
            sessionize_events(
                materialize(changes), "log_ts", idle_seconds, ["id_employee"]
            ).toDF(*_BURST_SCHEMA)
        )
        if (min_start := new_bursts.agg(F.min("burst_start")).first()[0]) is None:
            return
        recent = table.read_ranges(
            week for week in table.ranges() if week > min_start.date().isoformat()
        )
        candidates = recent.filter(
            F.col("idle_at") >= timestamp_ntz_literal(min_start)
        ).join(new_bursts, "id_employee", "left_semi")
        table.append(_merge_bursts(materialize(candidates), new_bursts), load_id)

    return start_stream(change_log, process_batch, checkpoint, trigger)


def _merge_bursts(stored_bursts: DataFrame, new_bursts: DataFrame) -> DataFrame:
    """Merge stored and new bursts, adding a tombstone (``changes = 0``) for each superseded stored ``idle_at``."""
    blocks = with_block_start(
        stored_bursts.unionByName(new_bursts),
        ["id_employee"],
        "burst_start",
        "idle_at",
        touching=True,
    )
    merged = blocks.groupBy(
        "id_employee", F.col("block_start").alias("burst_start")
    ).agg(F.max("idle_at").alias("idle_at"), F.sum("changes").alias("changes"))
    grouped = merged.unionByName(
        stored_bursts.select(*_KEY), allowMissingColumns=True
    ).groupBy(*_KEY)
    return grouped.agg(
        F.max("burst_start").alias("burst_start"),
        F.zeroifnull(F.max("changes")).alias("changes"),
    )


def finished_bursts(store: Store, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return the bursts that closed before the latest change arrived. Safe to call while the stream is running."""
    bursts = burst_table(store).read()
    latest_change = bursts.agg(F.max("idle_at") - seconds_to_interval(idle_seconds))
    return bursts.filter(F.col("idle_at") < latest_change.scalar())
