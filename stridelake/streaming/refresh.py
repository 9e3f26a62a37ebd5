"""Long-running application that appends changes to the lake and recomputes benefits whenever the stream is idle."""

import math
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.times import timestamp_ntz_literal
from stridelake.plans.benefits.snapshot import benefits_table
from stridelake.plans.changes.state import apply_mutations, get_latest_mutations
from stridelake.plans.lake.activity_log import LAKE_TABLE, enrich_activities
from stridelake.policy import IDLE_SECONDS
from stridelake.scratch import materialize, scratch_scope
from stridelake.sinks.store import Store
from stridelake.sinks.tables import Table
from stridelake.sources.change_log import after_image, decode_changes, with_typed_image
from stridelake.sources.streams import PacedReplay
from stridelake.sources.waiting import Loader
from stridelake.streaming.lake import prepare_lake
from stridelake.streaming.mirror import mirror_table
from stridelake.streaming.runner import (
    DEFAULT_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Trigger,
    parse_batch_id,
    start_stream,
)

_REFRESH_LOG_SCHEMA = {
    "benefits_version": "bigint",
    "fired_at": "timestamp_ntz",
    "first_batch": "bigint",
    "last_batch": "bigint",
    "messages": "bigint",
}
_POLL_SECONDS = 0.25


class IdleTimer:
    """Debounce timer that fires once per idle period: after startup and after each burst of batches.

    It uses processing time. An event-time window would not work, because it only closes when a later
    message arrives.
    """

    def __init__(
        self, idle_seconds: float, clock: Callable[[], float] = time.monotonic
    ):
        self._idle_seconds = idle_seconds
        self._clock = clock
        self._lock = threading.Lock()
        self._batches: list[int] = []
        self.due_at: float | None = clock() + idle_seconds

    @contextmanager
    def postponed_by(self, batch_id: int) -> Iterator[None]:
        """Suspend the timer while a batch is written, and restart it once the write succeeds."""
        with self._lock:
            self.due_at = None
        yield
        with self._lock:
            self._batches.append(batch_id)
            self.due_at = self._clock() + self._idle_seconds

    def fire(self, early: bool = False) -> list[int] | None:
        """Stop the timer and return the pending batch ids if it is due, or if it is running and ``early`` is set."""
        with self._lock:
            if self.due_at is None or not (early or self._clock() >= self.due_at):
                return None
            batch_ids, self._batches, self.due_at = self._batches, [], None
            return batch_ids


def refresh_on_idle(
    query: StreamingQuery, timer: IdleTimer, refresh: Callable[[list[int]], None]
) -> None:
    """Call ``refresh`` each time the timer fires, until the query terminates. Refreshes never overlap.

    After termination no batch can reset the timer, so any pending refresh runs immediately.
    """
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            if (batch_ids := timer.fire(early=terminated)) is not None:
                refresh(batch_ids)
    finally:
        query.stop()


def refresh_log_table(store: Store) -> Table:
    """Return the table logging each refresh's benefits version, trigger time (UTC), batch range and message count."""
    return store.table("refresh_log", _REFRESH_LOG_SCHEMA)


class RefreshApplication:
    """Micro-batch and idle timer callbacks for the application. ``clock`` must return epoch seconds.

    ``benefits_of`` receives the current activities: the loaded table with the change log applied. Lake
    rows are never counted, because they include every update.
    """

    def __init__(
        self,
        sports: Loader,
        activities: Loader,
        benefits_of: Callable[[DataFrame], DataFrame],
        store: Store,
        idle_seconds: float,
        clock: Callable[[], float],
    ):
        prepare_lake(sports, store)
        self.timer = IdleTimer(idle_seconds, clock)
        self._sports = sports
        self._activities = activities
        self._benefits_of = benefits_of
        self._store, self._clock = store, clock
        self._mirror = mirror_table(store, "benefit_activities")
        self._messages: dict[int, int] = {}

    def handle(self, batch: DataFrame, load_id: str) -> None:
        with self.timer.postponed_by(parse_batch_id(load_id)):
            changes = materialize(decode_changes(batch).drop("msg_key", "msg_value"))
            self._store.table(LAKE_TABLE).append(
                enrich_activities(after_image(changes), self._sports()), load_id
            )
            self._mirror.append(
                get_latest_mutations(with_typed_image(changes)), load_id
            )
            self._messages[parse_batch_id(load_id)] = changes.count()

    def refresh(self, batch_ids: list[int]) -> None:
        fired_at = datetime.fromtimestamp(self._clock(), UTC)
        benefits = benefits_table(self._store)
        with scratch_scope():
            benefits.replace(
                self._benefits_of(
                    apply_mutations(self._activities(), self._mirror.read())
                )
            )
        batch_stats = (
            min(batch_ids, default=None),
            max(batch_ids, default=None),
            sum(map(self._messages.pop, batch_ids)),
        )
        values = (
            F.lit(benefits.version()),
            timestamp_ntz_literal(fired_at),
            *map(F.lit, batch_stats),
        )
        columns = (
            value.cast(dtype).alias(name)
            for value, (name, dtype) in zip(values, _REFRESH_LOG_SCHEMA.items())
        )
        refresh_log_table(self._store).append(
            self._store.spark.range(1, numPartitions=1).select(*columns)
        )


def run_application(
    log: DataFrame,
    sports: Loader,
    activities: Loader,
    benefits_of: Callable[[DataFrame], DataFrame],
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    idle_seconds: float = IDLE_SECONDS,
) -> None:
    """Append the change log to the lake and overwrite the benefits table in each idle period, until the stream ends."""
    application = RefreshApplication(
        sports, activities, benefits_of, store, idle_seconds, time.time
    )
    refresh_on_idle(
        start_stream(log, application.handle, checkpoint, trigger),
        application.timer,
        application.refresh,
    )


def replay_application(
    log: DataFrame,
    batch_times: Sequence[datetime],
    sports: Loader,
    activities: Loader,
    benefits_of: Callable[[DataFrame], DataFrame],
    store: Store,
    idle_seconds: float = IDLE_SECONDS,
) -> None:
    """Replay a recorded log through the application in a new store, triggering micro-batches at ``batch_times`` (UTC).

    The stream, timer, lake and refreshes are real; only the clock is simulated. Each batch reads the messages that
    arrived by its trigger time, so the last one bounds the run. A batch exactly at the timer's deadline resets the timer.
    """
    if not (trigger_times := sorted(set(batch_times))):
        return
    earlier_triggers = F.filter(
        F.array(*map(timestamp_ntz_literal, trigger_times)),
        lambda ts: ts < F.col("log_ts"),
    )
    replay = PacedReplay(log, F.size(earlier_triggers))
    epoch_seconds = [ts.replace(tzinfo=UTC).timestamp() for ts in trigger_times]
    now = epoch_seconds[0]
    application = RefreshApplication(
        sports, activities, benefits_of, store, idle_seconds, lambda: now
    )
    query = start_stream(
        replay.stream,
        application.handle,
        store.checkpoint("replay"),
        ZERO_INTERVAL_TRIGGER,
    )
    try:
        for batch_index, trigger_time in enumerate([*epoch_seconds, math.inf]):
            if (
                application.timer.due_at is not None
                and application.timer.due_at < trigger_time
            ):
                now = application.timer.due_at
                application.refresh(application.timer.fire())
            if (now := trigger_time) < math.inf:
                replay.release(batch_index, query)
    finally:
        query.stop()
