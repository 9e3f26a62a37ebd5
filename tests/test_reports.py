"""Test reports on small datasets against manually calculated results."""

from datetime import date

from stridelake.plans.activities import queries as activities
from stridelake.plans.changes import queries as changes
from stridelake.plans.lake import queries as lake
from tests.support import (
    at,
    make_change_payload,
    make_log_records,
    epoch_micros,
    rows,
    write_dataset,
)


def write_activity_dataset(data_dir, days_by_employee):
    starts = [
        (employee_id, at(day))
        for employee_id, days in days_by_employee.items()
        for day in days
    ]
    records = [
        {
            "id": activity_id,
            "id_employee": employee_id,
            "start_date": start,
            "end_date": start,
        }
        for activity_id, (employee_id, start) in enumerate(starts)
    ]
    return write_dataset(
        data_dir,
        activities=records,
        employees=[{"id_employee": employee_id} for employee_id in days_by_employee],
    )


def test_weekly_streaks_use_monday_week_start_and_span_year_boundary(spark, tmp_path):
    sunday_and_monday = ["2024-12-29 23:59", "2024-12-30", "2024-12-30"]
    two_mondays = ["2025-01-13", "2025-01-20"]
    data_dir = write_activity_dataset(
        tmp_path, {1: sunday_and_monday + two_mondays, 2: ["2024-05-08"]}
    )
    assert rows(activities.weekly_streaks(spark, data_dir)) == [
        (1, 4, 2, 2, date(2024, 12, 23)),
        (2, 1, 1, 1, date(2024, 5, 6)),
    ]


def test_cohort_retention_counts_each_employee_once_per_month(spark, tmp_path):
    data_dir = write_activity_dataset(
        tmp_path,
        {
            1: ["2024-01-31", "2024-03-01", "2024-03-02"],
            2: ["2024-01-01"],
            3: ["2024-03-09"],
        },
    )
    assert rows(activities.activity_cohort_retention(spark, data_dir)) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 2, 1, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1.0),
    ]


def test_version_history_skips_noop_updates_and_continues_after_delete(spark, tmp_path):
    original = {"id": 1, "comment": "a"}
    updated = {"id": 1, "comment": "b"}
    payloads = [
        make_change_payload("c", original, 10),
        make_change_payload("u", original, 15),
        make_change_payload("c", updated, 40),
        make_change_payload("u", updated, 20),
    ]
    data_dir = write_dataset(
        tmp_path,
        activity_changes=make_log_records(
            [*payloads, make_change_payload("d", ts_ms=30, before=1)]
        ),
    )
    history_df = changes.activity_version_history(spark, data_dir)
    assert rows(
        history_df, "version", "comment", "valid_from_ms", "valid_to_ms", "is_current"
    ) == [
        (1, "a", 10, 20, False),
        (2, "b", 20, 30, False),
        (3, "b", 40, None, True),
    ]


def test_dashboards_count_activity_once_despite_duplicate_updates(spark, tmp_path):
    row_image = {
        "id": 1,
        "distance": 2000.0,
        "start_date": epoch_micros("2025-01-05 08:00"),
    }
    update = make_change_payload(
        "u", row_image | {"end_date": epoch_micros("2025-01-05 11:00")}
    )
    data_dir = write_dataset(
        tmp_path,
        activity_changes=make_log_records(
            [make_change_payload("c", row_image), update, update, None]
        ),
    )
    totals_df = lake.analysis_dashboard_extracts(spark, data_dir).filter(
        "chart = 'activities'"
    )
    assert dict(rows(totals_df, "measure", "value")) == {
        "logged_activities": 1,
        "km": 2,
        "hours": 3,
    }
