from datetime import date

import pytest
from pyspark.sql import functions as F

from stridelake.plans.changes.state import get_latest_mutations
from stridelake.plans.hr import erasure, load, schedule, sheets, upsert
from stridelake.plans.lake.activity_log import LAKE_TABLE, append_changes, compact
from stridelake.schemas import HR_SHEET, SPORT_SHEET
from stridelake.sinks.store import publish_tables
from stridelake.sources.change_log import decode_typed_changes
from stridelake.sources.dataset import AS_OF, Dataset
from stridelake.streaming.mirror import mirror_table
from tests.support import (
    assert_same_rows,
    inject_write_failure,
    list_files,
    make_df,
    rows,
    run_reference_sql,
    values,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def hr_sheet(spark, *records):
    numbered_records = (
        {"row_no": row_no, "source_file": "a.xlsx", **record}
        for row_no, record in enumerate(records)
    )
    return sheets.parse_hr_sheet(make_df(spark, HR_SHEET, numbered_records))


def sport_sheet(spark, *declared_sports):
    records = (
        {"row_no": row_no, "id_employee": employee_id, "sport": sport}
        for row_no, (employee_id, sport) in enumerate(declared_sports)
    )
    return make_df(spark, SPORT_SHEET, records)


def test_label_ids_are_assigned_in_order_of_first_appearance(spark, store):
    hr_df = hr_sheet(
        spark,
        *(
            {"id_employee": employee_id, "bu": bu}
            for employee_id, bu in enumerate(["Sales", None, "HR", "Sales"])
        )
    )
    employees_df = load.load_hr(
        hr_df, sport_sheet(spark, (0, "Tennis"), (1, None), (2, "Judo")), store
    )
    assert rows(employees_df, "id_employee", "id_bu", "id_sport") == [
        (0, 1, 1),
        (1, 2, 0),
        (2, 3, 2),
        (3, 1, None),
    ]
    assert rows(store.read("business_units")) == [(1, "Sales"), (2, None), (3, "HR")]
    assert rows(store.read("sports")) == [(1, "Tennis"), (2, "Judo")]


def test_invalid_row_rejects_entire_file_with_reasons(spark, store):
    load.load_hr(
        hr_sheet(spark, {"id_employee": 1, "income": 10}), sport_sheet(spark), store
    )
    hr_df = hr_sheet(
        spark,
        {"id_employee": 1, "income": 11},
        {"id_employee": 2},
        {"id_employee": 3, "source_file": "b.xlsx", "hire_date": "2/30/2020"},
        {"id_employee": 4, "source_file": "c.xlsx"},
    )
    employees_df = load.load_hr(
        hr_df, sport_sheet(spark, (3, "Judo"), (3, "Judo")), store
    )
    assert rows(employees_df, "id_employee", "income") == [(1, 10), (4, None)]
    assert rows(store.read("refused_hr_rows"), "id_employee", "reasons") == [
        (1, ["stored_key"]),
        (2, ["file_refused"]),
        (3, ["repeated_sport", "bad_hire_date"]),
    ]


def test_bootstrap_recovers_from_failure_and_is_idempotent(data, store):
    def run_bootstrap():
        return load.bootstrap(
            sheets.parse_hr_sheet(data["hr_sheet"]),
            data["sport_sheet"],
            store,
            AS_OF.date(),
        )

    with inject_write_failure("activities"):
        run_bootstrap()
    run_bootstrap()
    files_before = list_files(store.root)
    assert_same_rows(run_bootstrap(), run_reference_sql(data.folder, "hr_bootstrap"))
    assert list_files(store.root) == files_before


def test_upsert_is_idempotent(data):
    store = data.working_store("employees", *upsert.MERGED_LABEL_TABLES)
    merged_df = upsert.upsert_employees(data["hr_sheet"], data["sport_sheet"], store)
    files_before = list_files(store.root)
    rerun_df = upsert.upsert_employees(data["hr_sheet"], data["sport_sheet"], store)
    assert list_files(store.root) == files_before
    assert set(values(rerun_df, "action")) == {"unchanged", "absent"}
    assert rows(store.read("employees")) == rows(merged_df.drop("action"))
    reasons_df = store.read("ignored_hr_rows").select(
        F.explode("reasons").alias("reason")
    )
    assert set(values(reasons_df, "reason")) == {
        "null_key",
        "bad_birth_date",
        "bad_hire_date",
    }


@pytest.mark.parametrize(
    ("anchor", "count", "last"),
    [
        (date(2025, 1, 1), 22, date(2024, 12, 22)),
        (date(2025, 1, 5), 23, date(2025, 1, 5)),
        (date(2025, 1, 24), 24, date(2025, 1, 19)),
    ],
)
def test_calendar_ends_on_or_before_anchor_date(spark, anchor, count, last):
    sundays = values(schedule.with_calendar(spark.range(1), F.lit(anchor)), "slot_date")
    assert (len(sundays), sundays[0], sundays[-1]) == (count, date(2024, 2, 4), last)


def test_schedule_top_up_is_idempotent_and_reports_unknown_sports(data):
    store = data.working_store("sports", "employees", "activities")
    inserted_count = schedule.top_up_schedule(store, AS_OF.date()).count()
    assert schedule.top_up_schedule(store, AS_OF.date()).isEmpty()
    assert (
        store.read("activities").count() == data["activities"].count() + inserted_count
    )
    unknown_sport_df = data["employees"].filter("id_sport = 15")
    assert rows(store.read("unknown_declared_sports")) == rows(
        unknown_sport_df, "id_employee", "id_sport"
    )


def test_erasure_preserves_counts_on_retry_and_deletes_only_leavers(data):
    store = data.working_store("employees", "activities")
    append_changes(data["activity_changes"], data["sports"], store)
    employee_ids_by_table = {
        name: values(store.read(name), "id_employee")
        for name in ("employees", "activities", LAKE_TABLE)
    }
    with inject_write_failure("employees"):
        erasure.erase_leavers(data["hr_sheet"], store)
    receipts_df = erasure.erase_leavers(data["hr_sheet"], store)
    assert_same_rows(receipts_df, run_reference_sql(data.folder, "leaver_erasure"))
    leaver_ids = set(values(receipts_df, "id_employee"))
    for name, ids_before in employee_ids_by_table.items():
        assert values(store.read(name), "id_employee") == [
            employee_id for employee_id in ids_before if employee_id not in leaver_ids
        ]
    assert erasure.erase_leavers(data["hr_sheet"], store).isEmpty()


def test_erasure_covers_all_tables_and_reports_folders_to_expire(spark, data):
    store = data.working_store("employees", "activities")
    log_df = data["activity_changes"]
    append_changes(log_df, data["sports"], store)
    compact(store)
    mirror_table(store).append(get_latest_mutations(decode_typed_changes(log_df)))
    table_names = publish_tables(
        store, [LAKE_TABLE, "lake_activities_by_month", "activity_mirror"]
    )
    old_files = [
        path for name in table_names for path in spark.table(name).inputFiles()
    ]
    receipts_df = erasure.erase_leavers(data["hr_sheet"].limit(0), store)
    assert sum(values(receipts_df, "lake_rows_removed")) > 0 and set(
        values(receipts_df, "rows_left")
    ) == {0}
    for name in table_names:
        remaining_ids = values(store.read(name), "id_employee")
        assert remaining_ids == values(spark.table(name), "id_employee")
        assert set(remaining_ids).isdisjoint(values(data["employees"], "id_employee"))
    folders_to_expire = store.read("erasure_receipts").first().folders_to_expire
    assert all(
        any(folder in path for folder in folders_to_expire) for path in old_files
    )
