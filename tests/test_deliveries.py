"""Tests that delivering a backlog of posts scales linearly and records the same results as a small batch."""

from dataclasses import replace
from itertools import count
from operator import itemgetter

import pytest

from stridelake.sinks.chat import dry_run_sender
from stridelake.sources.change_log import POSITION_COLUMNS
from stridelake.streaming import notifications
from tests.support import CallLog, make_df, rows, values

POST_SCHEMA = {
    "log_partition": "bigint",
    "log_offset": "bigint",
    "log_ts": "timestamp_ntz",
    "id": "bigint",
    "id_employee": "bigint",
    "id_sport": "bigint",
    "reject": "string",
    "message": "string",
}


def make_post(offset, **changes):
    # Synthetic chat post.
    return {"log_partition": 0, "log_offset": offset, "message": "Bravo", **changes}


@pytest.fixture
def deliveries(store):
    return notifications.delivery_table(store)


@pytest.fixture
def deliver(spark, deliveries, monkeypatch):
    """Return a function that delivers one batch of posts in chunks of about ten."""
    monkeypatch.setattr(notifications, "POSTS_PER_COMMIT", 10)

    def deliver_batch(posts, load_id="batch", sender=None):
        batch_df = make_df(spark, POST_SCHEMA, posts)
        notifications.deliver_posts(
            batch_df,
            POSITION_COLUMNS,
            deliveries,
            load_id,
            sender or dry_run_sender(5),
            "run",
            None,
        )

    return deliver_batch


def test_each_chunk_reads_only_its_own_posts_in_parallel(
    spark, deliver, deliveries, monkeypatch
):
    original_send = notifications.send_messages
    read_offsets = []
    task_counts = []

    def spy_send(chunk_df, *args):
        read_offsets.extend(
            values(spark.read.parquet(*chunk_df.inputFiles()), "log_offset")
        )
        task_counts.append(
            len(
                set(values(chunk_df.selectExpr("spark_partition_id() AS task"), "task"))
            )
        )
        return original_send(chunk_df, *args)

    monkeypatch.setattr(notifications, "send_messages", spy_send)
    deliver(map(make_post, range(30)))
    assert (
        sorted(read_offsets)
        == values(deliveries.read(), "log_offset")
        == list(range(30))
    )
    assert len(task_counts) == 3 and min(task_counts) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_chunk_does_not_write_to_every_range_partition(deliver, deliveries):
    deliver(
        make_post(range_index * 2**20 + offset, log_partition=offset % 2)
        for offset in range(10)
        for range_index in range(4)
    )
    assert len(deliveries.ranges()) == 4
    assert len(deliveries.folder.matching("part=*/version=*/load=*")) < 8


@pytest.mark.parametrize("later", [1, 20], ids=["small batch", "backlog"])
def test_backlog_is_compacted_once_by_next_batch(deliver, deliveries, later):
    deliveries.layout = replace(deliveries.layout, max_loads=2)
    offsets = [None, None, 0, *range(40)]
    deliver(map(make_post, offsets))
    assert deliveries.superseded() == []
    deliver(map(make_post, range(39, 40 + later)), "later")
    assert len(deliveries.superseded()) == 1
    assert values(deliveries.read(), "log_offset") == [*offsets, *range(40, 40 + later)]


def test_backlog_preserves_duplicates_null_keys_rejects_and_refusals(
    deliver, deliveries
):
    deliver([], "empty")
    assert not deliveries.exists()
    deliver([make_post(0), make_post(None)], "earlier")
    edge_cases = [
        make_post(None),
        make_post(None),
        make_post(20, message="Bravo Ana"),
        make_post(21, message=None, reject="no_sport"),
    ]
    deliver([*map(make_post, range(12)), *edge_cases, *map(make_post, range(12))])
    deliver(map(make_post, range(12)), "repeat")
    expected_sent = [
        (offset, "sent")
        for offset in (None, None, None, 0, *sorted([*range(1, 12)] * 2))
    ]
    assert rows(deliveries.read(), "log_offset", "outcome") == [
        *expected_sent,
        (20, "refused"),
        (21, "no_sport"),
    ]


def test_retry_after_failure_between_chunks_preserves_duplicate_posts(
    deliver, deliveries, tmp_path, monkeypatch
):
    calls = CallLog(tmp_path / "posts.jsonl")
    original_send = notifications.send_messages
    chunk_counter = count()

    def fail_second_chunk(*args):
        if next(chunk_counter) == 1:
            raise OSError("stopped on purpose")
        return original_send(*args)

    offsets = [*range(7)] * 4
    monkeypatch.setattr(notifications, "send_messages", fail_second_chunk)
    with pytest.raises(OSError, match="stopped on purpose"):
        deliver(map(make_post, offsets), sender=calls.service(str))
    deliver(map(make_post, offsets), sender=calls.service(str))
    posted_offsets = sorted(map(itemgetter("log_offset"), calls.read()))
    assert posted_offsets == values(deliveries.read(), "log_offset") == sorted(offsets)
