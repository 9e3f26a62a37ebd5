"""Test that streaming jobs produce consistent results across micro-batch boundaries, failures and replays."""

import json
import threading
import time
from itertools import batched, count
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from stridelake.plans.benefits.snapshot import benefits_table
from stridelake.plans.changes.state import dead_letter_table
from stridelake.plans.lake.activity_log import LAKE_TABLE
from stridelake.policy import DEFAULT_POLICY
from stridelake.schemas import ACTIVITIES, CHANGE_LOG, EMPLOYEES, FEED_RESPONSES
from stridelake.sources.change_log import ARRIVAL_ORDER, POSITION_COLUMNS
from stridelake.sources.dataset import AS_OF, Dataset
from stridelake.sources.streams import read_file_stream, replay_in_order
from stridelake.streaming import (
    alerts,
    bursts,
    dedup,
    feed,
    lake,
    mirror,
    notifications,
    refresh,
)
from stridelake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    start_stream,
)
from tests.support import (
    CallLog,
    arrow_table,
    assert_same_rows,
    at,
    make_change_payload,
    inject_write_failure,
    delete_last_commit,
    make_df,
    make_labels_df,
    make_log_records,
    epoch_micros,
    read_records,
    rows,
    run_reference_sql,
    values,
)

IMAGE = {
    "id": 1,
    "id_employee": 7,
    "id_sport": 4,
    "start_date": epoch_micros("2025-01-05 08:00"),
}
IMAGE["end_date"] = epoch_micros("2025-01-05 10:00")


class LandingFolder:
    """A landing directory where tests write Parquet files for a file stream source."""

    def __init__(self, spark, folder, schema=CHANGE_LOG):
        self._folder = folder
        self._schema = schema
        self._files = 0
        folder.mkdir()
        self.stream = read_file_stream(spark, str(folder), schema)

    def drop(self, records):
        self._files += 1
        pq.write_table(arrow_table(self._schema, records), self._folder / "_incoming")
        (self._folder / "_incoming").rename(self._folder / f"{self._files}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.fixture
def checkpoint(store):
    return store.checkpoint("job")


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def shuffled_log(awkward_dir):
    return read_records(awkward_dir, "activity_changes")


@pytest.fixture
def ordered_log(shuffled_log):
    return sorted(shuffled_log, key=itemgetter(*ARRIVAL_ORDER))


def run_with_failures(inbox, records, start_query, checkpoint, failing_tables=()):
    """Process the records in three batches.

    The second batch hits a write failure on each of ``failing_tables``, completes, and is then replayed in full.
    """
    for batch_index, batch in enumerate(batched(records, len(records) // 3 + 1)):
        inbox.drop(batch)
        if batch_index == 1:
            for table_name in failing_tables:
                with inject_write_failure(table_name):
                    start_query().awaitTermination()
            start_query().awaitTermination()
            delete_last_commit(checkpoint)
        start_query().awaitTermination()


def test_replay_preserves_order_across_batches(spark, checkpoint, tmp_path):
    batches = []
    source_path = str(tmp_path / "recording")
    spark.range(1000).repartition(5).write.parquet(source_path)
    stream = replay_in_order(spark, source_path, {"id": "bigint"}, ["id"], batches=4)
    query = start_stream(
        stream,
        lambda batch_df, _: batches.append(values(batch_df, "id")),
        checkpoint,
        AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()
    assert len(batches) == 4 and sum(batches, []) == list(range(1000))


def test_lake(data, shuffled_log, inbox, store, checkpoint):
    def start_query():
        return lake.stream_to_lake(
            inbox.stream,
            lambda: data["sports"],
            store,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )

    run_with_failures(inbox, shuffled_log, start_query, checkpoint, [LAKE_TABLE])
    assert_same_rows(
        store.read(LAKE_TABLE), run_reference_sql(data.folder, "changes_to_lake")
    )


def test_lake_waits_for_sports_table_reloads_it_and_skips_empty_batches(
    spark, inbox, store, checkpoint
):
    sports_table = store.table("sports")
    threading.Timer(0.3, sports_table.create).start()
    query = lake.stream_to_lake(
        inbox.stream,
        sports_table.read_existing,
        store,
        checkpoint,
        ZERO_INTERVAL_TRIGGER,
    )
    try:
        for records in (make_log_records([make_change_payload("c", IMAGE)]), []):
            inbox.drop(records)
            query.processAllAvailable()
        sports_table.append(make_labels_df(spark, {4: "Course"}))
        inbox.drop(make_log_records([make_change_payload("u", IMAGE)], first_offset=1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(LAKE_TABLE), "name") == [None, "Course"]
    assert (
        len(
            [
                load_id
                for load_id in store.table(LAKE_TABLE).loads()
                if load_id.startswith(query.id)
            ]
        )
        == 2
    )


def test_notifier_is_idempotent_across_checkpoints(
    data, ordered_log, inbox, store, checkpoint, tmp_path
):
    def fake_post(request):
        if len(request["message"]) > 95:
            raise ValueError("too long")

    calls = CallLog(tmp_path / "posts.jsonl")

    def start_query(checkpoint_dir=checkpoint):
        inputs = (inbox.stream, lambda: data["employees"], lambda: data["sports"])
        return notifications.notify(
            *inputs,
            calls.service(fake_post),
            store,
            checkpoint_dir,
            AVAILABLE_NOW_TRIGGER,
            "run",
            "bot",
        )

    run_with_failures(inbox, ordered_log, start_query, checkpoint)
    start_query(store.checkpoint("another")).awaitTermination()
    deliveries_df = notifications.delivery_table(store).read()
    expected = run_reference_sql(data.folder, "notification_outcomes")
    assert_same_rows(deliveries_df.select(expected.column_names), expected)
    assert sorted(map(itemgetter(*POSITION_COLUMNS), calls.read())) == rows(
        deliveries_df.dropna(subset="message"), *POSITION_COLUMNS
    )
    assert {(call["channel"], call["username"]) for call in calls.read()} == {
        ("run", "bot")
    }


def test_notifier_reloads_employees_between_batches(
    spark, inbox, store, checkpoint, tmp_path
):
    calls = CallLog(tmp_path / "posts.jsonl")
    employees_table = store.table("employees")
    table_readers = (employees_table.read, lambda: make_labels_df(spark, {4: "Tennis"}))
    query = notifications.notify(
        inbox.stream,
        *table_readers,
        calls.service(str),
        store,
        checkpoint,
        ZERO_INTERVAL_TRIGGER,
    )
    try:
        for offset in range(2):
            inbox.drop(make_log_records([make_change_payload("c", IMAGE)], offset))
            query.processAllAvailable()
            employees_table.replace(
                make_df(
                    spark,
                    EMPLOYEES,
                    [{"id_employee": 7, "first_name": "Ana", "last_name": "Roy"}],
                )
            )
    finally:
        query.stop()
    deliveries_df = notifications.delivery_table(store).read()
    assert rows(deliveries_df, "log_offset", "outcome") == [
        (0, "no_employee"),
        (1, "sent"),
    ]
    (call,) = calls.read()
    assert (
        call["message"]
        == "Bravo Ana Roy! Vous avez fait 2 heures de Tennis le dimanche 5 janvier 2025"
    )


def test_notifier_commits_backlog_in_chunks(
    spark, inbox, store, checkpoint, tmp_path, monkeypatch
):
    calls = CallLog(tmp_path / "posts.jsonl")
    original_send = notifications.send_messages
    chunk_counter = count()

    def fail_second_chunk(*args):
        if next(chunk_counter) == 1:
            raise OSError("stopped on purpose")
        return original_send(*args)

    def run():
        employees_df = make_df(
            spark,
            EMPLOYEES,
            [{"id_employee": 7, "first_name": "Ana", "last_name": "Roy"}],
        )
        inputs = (
            inbox.stream,
            lambda: employees_df,
            lambda: make_labels_df(spark, {4: "Tennis"}),
            calls.service(str),
        )
        notifications.notify(
            *inputs, store, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    monkeypatch.setattr(notifications, "POSTS_PER_COMMIT", 10)
    monkeypatch.setattr(notifications, "send_messages", fail_second_chunk)
    inbox.drop(make_log_records([make_change_payload("c", IMAGE)] * 20))
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    assert 0 < store.read("deliveries").count() < 20
    run()
    assert sorted(call["log_offset"] for call in calls.read()) == list(range(20))


def test_mirror(data, shuffled_log, inbox, store, checkpoint):
    def start_query():
        return mirror.stream_mirror(
            inbox.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    run_with_failures(inbox, shuffled_log, start_query, checkpoint)
    current_df = mirror.mirror_table(store).read().drop(*POSITION_COLUMNS)
    assert_same_rows(
        current_df, run_reference_sql(data.folder, "stream_activity_upsert")
    )


def test_activity_counts(data, shuffled_log, inbox, store, checkpoint):
    def start_query():
        return mirror.stream_activity_counts(
            inbox.stream,
            data["activities"],
            AS_OF,
            store,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )

    run_with_failures(
        inbox,
        shuffled_log,
        start_query,
        checkpoint,
        ["activity_counts", "counted_activities"],
    )
    current_df = mirror.current_extra_days(data["employees"], store, DEFAULT_POLICY)
    assert_same_rows(current_df, run_reference_sql(data.folder, "stream_extra_days"))


def test_sport_totals(data, shuffled_log, inbox, store, checkpoint):
    def start_query():
        return mirror.stream_sport_totals(
            inbox.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    run_with_failures(
        inbox, shuffled_log, start_query, checkpoint, ["totalled_activities"]
    )
    assert_same_rows(
        mirror.current_sport_totals(store),
        run_reference_sql(data.folder, "stream_daily_sport_totals"),
    )


def test_retracting_extreme_distance_restores_total(inbox, store, checkpoint):
    inserts = [
        make_change_payload("c", IMAGE | {"distance": 1234.5}, 1),
        make_change_payload("c", IMAGE | {"id": 2, "distance": 1e300}, 1),
    ]
    for records in (
        make_log_records(inserts),
        make_log_records([make_change_payload("d", ts_ms=2, before=2)], first_offset=2),
    ):
        inbox.drop(records)
        mirror.stream_sport_totals(
            inbox.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert rows(mirror.current_sport_totals(store), "activity_count", "km") == [
        (1, 1.2345)
    ]


def test_change_deduplication(data, shuffled_log, inbox, store, checkpoint):
    def start_query():
        return dedup.stream_distinct_changes(
            inbox.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    run_with_failures(
        inbox, shuffled_log, start_query, checkpoint, ["distinct_changes"]
    )
    assert_same_rows(
        dedup.distinct_change_table(store).read(),
        run_reference_sql(data.folder, "stream_change_dedup"),
    )
    kinds = run_reference_sql(data.folder, "change_decode")["kind"].to_pylist()
    assert dead_letter_table(store).read().count() == kinds.count("malformed")


def test_alerts(data, ordered_log, inbox, store, checkpoint):
    def start_query():
        inputs = (inbox.stream, data["activities"], lambda: data["employees"])
        return alerts.stream_alerts(
            *inputs, DEFAULT_POLICY, AS_OF, store, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    run_with_failures(
        inbox,
        ordered_log,
        start_query,
        checkpoint,
        ["alert_progress", "alert_seen_ids"],
    )
    assert_same_rows(
        alerts.alert_table(store).read(),
        run_reference_sql(data.folder, "stream_threshold_alerts"),
    )


def test_employee_bursts_with_out_of_order_events(
    data, shuffled_log, inbox, store, checkpoint
):
    def start_query():
        return bursts.stream_employee_bursts(
            inbox.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    run_with_failures(inbox, shuffled_log, start_query, checkpoint)
    expected = run_reference_sql(data.folder, "stream_employee_idle")
    assert_same_rows(store.read("employee_bursts"), expected)
    assert 0 < bursts.finished_bursts(store).count() < expected.num_rows


def test_event_at_session_gap_boundary_extends_open_burst_after_restart(
    inbox, store, checkpoint
):
    for second in (0, 60):
        inbox.drop(
            make_log_records([make_change_payload("c", IMAGE)], first_offset=second)
        )
        bursts.stream_employee_bursts(
            inbox.stream, store, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert rows(bursts.burst_table(store).read()) == [
        (7, at("2025-01-01 00:00"), at("2025-01-01 00:02"), 2)
    ]


def test_feed_ingest(spark, data, tmp_path, checkpoint):
    store = data.working_store("activities")
    inbox = LandingFolder(spark, tmp_path / "responses", FEED_RESPONSES)

    def start_query():
        table_readers = (lambda: data["employees"], lambda: data["sports"])
        return feed.stream_ingest(
            inbox.stream, *table_readers, store, checkpoint, AVAILABLE_NOW_TRIGGER
        )

    responses = sorted(
        read_records(data.folder, "feed_responses"), key=itemgetter("request_id")
    )
    run_with_failures(inbox, responses, start_query, checkpoint, ["activities"])
    assert_same_rows(
        feed.ingested_activities(store),
        run_reference_sql(data.folder, "stream_feed_ingest"),
    )


def test_latencies(spark, data, shuffled_log, inbox, store, checkpoint, tmp_path):
    response_inbox = LandingFolder(spark, tmp_path / "responses", FEED_RESPONSES)
    response_batches = batched(read_records(data.folder, "feed_responses"), 120)

    def start_query():
        response_inbox.drop(next(response_batches, ()))
        return feed.stream_latencies(
            response_inbox.stream,
            inbox.stream,
            store,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )

    run_with_failures(inbox, shuffled_log, start_query, checkpoint, ["feed_latencies"])
    assert_same_rows(
        feed.latency_table(store).read(),
        run_reference_sql(data.folder, "stream_feed_latency"),
    )


@pytest.mark.parametrize("leader", ["feed", "log"])
def test_latencies_are_independent_of_stream_arrival_order(
    spark, inbox, store, checkpoint, tmp_path, leader
):
    response_inbox = LandingFolder(spark, tmp_path / "responses", FEED_RESPONSES)
    body = json.dumps([{"id_employee": 7, "start_date": "2025-01-05 08:00:00"}])
    responses = [
        {
            "request_id": request_id,
            "fetched_at": at(timestamp),
            "http_status": 200,
            "body": body,
        }
        for request_id, timestamp in enumerate(
            ["2025-01-01 00:00:01", "2025-01-06 00:00:01"]
        )
    ]
    inserts = [
        row
        for second in (0, 1, 3601, 3602, 900_000)
        for row in make_log_records([make_change_payload("c", IMAGE)], second)
    ]
    input_batches = [(response_inbox, responses), (inbox, inserts)]
    for target, records in (
        input_batches if leader == "feed" else reversed(input_batches)
    ):
        target.drop(records)
        feed.stream_latencies(
            response_inbox.stream,
            inbox.stream,
            store,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    assert rows(feed.latency_table(store).read(), "request_id", "latency_s") == [
        (0, 0.0),
        (0, 3600.0),
    ]


def test_idle_timer_fires_once_per_idle_period():
    now = 0
    timer = refresh.IdleTimer(60, clock=lambda: now)
    batches_by_fire_time = {}
    for now in range(400):
        if now in (100, 130, 190, 251):
            with timer.postponed_by(now):
                assert timer.fire(early=True) is None
        if (batch_ids := timer.fire()) is not None:
            batches_by_fire_time[now] = batch_ids
    assert batches_by_fire_time == {60: [], 250: [100, 130, 190], 311: [251]}


def test_application_refreshes_after_idle_startup_and_after_burst(
    spark, inbox, store, checkpoint
):
    def wait_for_refreshes(expected_count):
        deadline = time.monotonic() + 120
        while len(refresh.refresh_log_table(store).loads()) < expected_count:
            assert app_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    def select_employee_ids(activities_df):
        return activities_df.select("id_employee")

    inputs = (
        inbox.stream,
        lambda: make_labels_df(spark, {}),
        lambda: make_df(spark, ACTIVITIES),
        select_employee_ids,
    )
    app_thread = threading.Thread(
        target=refresh.run_application,
        args=(*inputs, store, checkpoint, ZERO_INTERVAL_TRIGGER, 1.0),
    )
    app_thread.start()
    try:
        wait_for_refreshes(1)
        inbox.drop(
            make_log_records(
                [
                    make_change_payload("c", IMAGE, 1),
                    make_change_payload("u", IMAGE | {"id_employee": 8}, 2),
                ]
            )
        )
        wait_for_refreshes(2)
        inbox.drop([])
        time.sleep(2.5)
    finally:
        for query in spark.streams.active:
            query.stop()
        app_thread.join()
    assert rows(
        refresh.refresh_log_table(store).read(), "first_batch", "last_batch"
    ) == [(None, None), (0, 0)]
    assert values(benefits_table(store).read(), "id_employee") == [8]
    assert store.read(LAKE_TABLE).count() == 2
