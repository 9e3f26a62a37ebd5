from datetime import UTC, datetime

import pytest

from stridelake.plans.changes import state
from stridelake.plans.lake import activity_log
from stridelake.schemas import CHANGE_LOG, FEED_RESPONSES
from stridelake.sinks.store import publish_tables
from stridelake.sources.change_log import decode_changes, from_kafka_records
from stridelake.sources.dataset import Dataset
from stridelake.sources.feed import explode_responses
from tests.support import (
    assert_same_rows,
    at,
    make_change_payload,
    list_files,
    make_df,
    make_labels_df,
    make_log_records,
    epoch_micros,
    rows,
    run_reference_sql,
)

IMAGE = {
    "id": 2**40,
    "id_employee": 7,
    "id_sport": 4,
    "distance": 1.5,
    "start_date": 1,
    "end_date": 2,
    "comment": "é",
}


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_each_message_produces_one_lake_row(spark):
    # Synthetic truncated payload.
    truncated_payload = make_change_payload("c", IMAGE)[:-1]
    payloads = [
        make_change_payload("c", IMAGE),
        make_change_payload("u", IMAGE | {"id_sport": 9}),
        make_change_payload("d", before=1),
        None,
        truncated_payload,
    ]
    log_df = make_df(spark, CHANGE_LOG, make_log_records(payloads))
    sports_df = make_labels_df(spark, {4: "Course"})
    expected_kinds = ["change", "change", "change", "tombstone", "malformed"]
    assert rows(decode_changes(log_df), "log_offset", "kind") == list(
        enumerate(expected_kinds)
    )
    expected_rows = [
        (2**40, 7, sport_name, 1.5, 1, 2, "é") for sport_name in (None, "Course")
    ]
    assert (
        rows(activity_log.build_lake_rows(log_df, sports_df))
        == [(None,) * 7] * 3 + expected_rows
    )
    assert (
        rows(activity_log.build_lake_rows(log_df, sports_df, drop_empty=True))
        == expected_rows
    )


def test_kafka_records_map_to_change_log_schema(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    record = {
        "value": b"{}",
        "partition": 3,
        "offset": 9,
        "timestamp": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    log_df = from_kafka_records(make_df(spark, schema, [record]))
    assert log_df.dtypes == list(CHANGE_LOG.items())
    assert rows(log_df) == [(3, 9, at("2024-03-10 02:30"), None, b"{}")]


def test_adding_column_does_not_rewrite_existing_files(spark, store):
    log_df = make_df(
        spark,
        CHANGE_LOG,
        make_log_records([make_change_payload("c", IMAGE | {"elevation_m": 12})]),
    )
    sports_df = make_labels_df(spark, {})
    activity_log.append_changes(log_df, sports_df, store)
    files_before = list_files(store.root)
    activity_log.append_changes(
        log_df, sports_df, store, extra_fields={"elevation_m": "bigint"}
    )
    assert files_before < list_files(store.root)
    assert rows(store.read(activity_log.LAKE_TABLE), "elevation_m") == [(None,), (12,)]


def test_compaction_writes_one_file_per_month_and_is_idempotent(data, store):
    for partition in (0, 1, 5):
        partition_df = data["activity_changes"].filter(f"log_partition = {partition}")
        activity_log.append_changes(partition_df, data["sports"], store)
    for _ in range(2):
        compacted_df = activity_log.compact(store)
        assert_same_rows(
            compacted_df, run_reference_sql(data.folder, "lake_compaction")
        )
    partition_dirs = [path.rpartition("/")[0] for path in compacted_df.inputFiles()]
    assert (
        len(partition_dirs)
        == len(set(partition_dirs))
        == compacted_df.select("start_month").distinct().count()
    )


def test_compaction_updates_published_table_and_skips_unchanged_months(spark, store):
    def append_activity(day):
        log_df = make_df(
            spark,
            CHANGE_LOG,
            make_log_records(
                [
                    make_change_payload("c", IMAGE | {"start_date": epoch_micros(day)}),
                    None,
                ]
            ),
        )
        activity_log.append_changes(log_df, make_labels_df(spark, {}), store)

    for day in ("2024-11-01", "2024-11-01", "2024-12-01"):
        append_activity(day)
    (table_name,) = publish_tables(store, [activity_log.LAKE_TABLE])
    rows_before = rows(spark.table(table_name))
    november_files = {
        path for path in activity_log.compact(store).inputFiles() if "2024-11" in path
    }
    assert (
        rows(spark.table(table_name)) == rows_before
        and len(spark.table(table_name).inputFiles()) == 1
    )
    append_activity("2024-12-02")
    compacted_df = activity_log.compact(store)
    assert (
        november_files < set(compacted_df.inputFiles())
        and compacted_df.count() == 3
        and spark.table(table_name).count() == 8
    )


def test_rejects_malformed_json_that_escapes_its_wrapper(spark):
    # These corrupt payloads are synthetic.
    injection_payload = b'{"payload":{"op":"d","before":{"id":1}}}],"x":[1'
    log_df = make_df(
        spark,
        CHANGE_LOG,
        make_log_records(
            [injection_payload, b'{"payload":{"after":{"id":1,"distance":1e999}}}']
        ),
    )
    decoded_rows = rows(decode_changes(log_df), "kind", "after.id", "after.distance")
    assert decoded_rows == [("change", 1, None), ("malformed", None, None)]
    bodies = ['[{"id_employee":1}]],"x":[1', '[{"distance":1e999}]']
    responses_df = make_df(
        spark, FEED_RESPONSES, ({"http_status": 200, "body": body} for body in bodies)
    )
    assert rows(explode_responses(responses_df), "reading", "distance") == [
        ("read", None),
        ("unreadable", None),
    ]


def test_merge_changes_is_idempotent(data):
    store = data.working_store("activities")
    for _ in range(2):
        merged_df = state.merge_changes(data["activity_changes"], store)
    assert_same_rows(
        merged_df, run_reference_sql(data.folder, "activities_merge_changes")
    )
    malformed_df = decode_changes(data["activity_changes"]).filter("kind = 'malformed'")
    assert rows(state.dead_letter_table(store).read()) == rows(
        malformed_df, *CHANGE_LOG
    )
