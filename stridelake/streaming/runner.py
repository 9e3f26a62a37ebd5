"""Helpers for running a ``foreachBatch`` handler on a stream."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.documents import repartition_for_parsing
from stridelake.policy import TRIGGER_SECONDS
from stridelake.scratch import scratch_scope

# Called with a micro-batch and its load id.
BatchHandler = Callable[[DataFrame, str], None]

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, Any]

DEFAULT_TRIGGER: Trigger = {"processingTime": f"{TRIGGER_SECONDS} seconds"}
ZERO_INTERVAL_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Fixed load id for a streaming table's seed data, so that a restart does not write it again.
INITIAL_LOAD = "first"


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Call ``handler(batch, load_id)`` for every non-empty micro-batch of a stateless stream.

    ``load_id`` identifies the batch. It is stable across replays and unique across checkpoints, whose
    batch ids all start at 0. Writing with this id makes a handler idempotent.
    """
    query_id: Future[str] = Future()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            with scratch_scope():
                handler(
                    repartition_for_parsing(batch),
                    f"{query_id.result()}-{batch_id:010d}",
                )

    writer = stream.writeStream.foreachBatch(on_batch)
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query_id.set_result(query.id)
    return query


def parse_batch_id(load_id: str) -> int:
    return int(load_id.rpartition("-")[2])
