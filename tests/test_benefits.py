import math
from datetime import date

from stridelake.plans.benefits import cycles, leave, snapshot
from stridelake.plans.commute.queries import recorded_distances
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.schemas import ACTIVITIES, EMPLOYEES
from stridelake.sources.dataset import AS_OF, Dataset
from tests.support import (
    assert_same_rows,
    at,
    inject_write_failure,
    make_df,
    make_labels_df,
    rows,
    run_reference_sql,
)

SUMMER, CUTOFF, JUST_BEFORE, FUTURE = map(
    at, ("2024-07-01", "2024-01-24", "2024-01-23 23:59:59", "2025-03-01")
)

# Each case: income, commute mode, distance in km, activity start times, expected (bonus, anomaly flag, extra days).
CASES = [
    (40000, 1, 80.0, [SUMMER] * 15, (0.0, False, 5)),
    (30000, 3, 14.999, [SUMMER] * 14, (0.0, False, 0)),
    (30000, 3, 15.0, [], (0.0, True, 0)),
    (30001, 4, 24.999, [SUMMER] * 14 + [CUTOFF], (1500.0500000000002, False, 5)),
    (50000, 4, 25.0, [SUMMER] * 14 + [JUST_BEFORE], (2500.0, True, 0)),
    (30000, 4, None, [FUTURE] * 15, (1500.0, False, 5)),
    (30000, 4, math.nan, [], (1500.0, False, 0)),
    (30000, 5, 90.0, [], (1500.0, False, 0)),
    (None, 4, 1.0, [], (None, False, 0)),
    (30000, 9, 1.0, [SUMMER] * 20, None),
]


def compute_case_benefits(spark, policy):
    employees, activities, distances = [], [], []
    for employee_id, (income, mode, km, start_times, _) in enumerate(CASES):
        employees.append(
            {
                "id_employee": employee_id,
                "income": income,
                "id_movement_means": mode,
                "address": str(employee_id),
            }
        )
        activities += [
            {"id_employee": employee_id, "start_date": start} for start in start_times
        ]
        distances.append({"address": str(employee_id), "km": km})
    benefits_df = snapshot.compute_benefits(
        make_df(spark, EMPLOYEES, employees),
        make_labels_df(spark, dict.fromkeys(range(1, 6))),
        make_df(spark, ACTIVITIES, activities),
        make_df(spark, {"address": "string", "km": "double"}, distances),
        policy,
        AS_OF,
    )
    assert not {"income", "address", "id_movement_means"} & set(benefits_df.columns)
    return {
        row.id_employee: (row.bonus, row.movement_means_anomaly, row.extra_days)
        for row in benefits_df.collect()
    }


def test_benefit_rules_at_boundary_values(spark):
    assert compute_case_benefits(spark, DEFAULT_POLICY) == {
        employee_id: case[-1] for employee_id, case in enumerate(CASES) if case[-1]
    }


def test_custom_policy(spark):
    policy = Policy(
        income_percent=10,
        bonus_above_id=2,
        max_walk_km=10,
        extra_days=2,
        min_activities=14,
    )
    assert compute_case_benefits(spark, policy)[1] == (3000.0, True, 2)


def test_eligibility_around_leap_days(spark):
    start_dates = ["2023-02-28", "2023-03-01", "2024-02-28", "2024-02-29"]
    activities_df = make_df(
        spark,
        ACTIVITIES,
        (
            {"id_employee": employee_id, "start_date": at(day)}
            for employee_id, day in enumerate(start_dates)
        ),
    )
    periods_df = leave.compute_eligibility_periods(
        activities_df, Policy(min_activities=1), date(2023, 1, 1), date(2026, 1, 1)
    )
    assert rows(periods_df, "id_employee", "first_day", "last_day") == [
        (0, date(2023, 3, 1), date(2024, 2, 29)),
        (1, date(2023, 3, 2), date(2024, 3, 1)),
        (2, date(2024, 2, 29), date(2025, 2, 28)),
        (3, date(2024, 3, 1), date(2025, 2, 28)),
    ]


def test_single_month_backfill_preserves_other_months(spark, store):
    employees_df = make_df(spark, EMPLOYEES, [{"id_employee": 1}])
    months = [date(2024, 8, 1), date(2024, 9, 1)]
    leave.backfill_history(
        employees_df, make_df(spark, ACTIVITIES), DEFAULT_POLICY, months, store
    )
    late_activities_df = make_df(
        spark, ACTIVITIES, [{"id_employee": 1, "start_date": SUMMER}] * 15
    )
    history_df = leave.backfill_history(
        employees_df, late_activities_df, DEFAULT_POLICY, months[1:], store
    )
    assert rows(history_df) == [(1, months[0], 0, 0), (1, months[1], 15, 5)]


def test_daily_cycle_recovers_from_failure_between_stages(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    store = dataset.working_store("activities")
    inputs = [
        dataset[name]
        for name in ("feed_responses", "employees", "sports", "movement_means")
    ]

    def run_cycle():
        return cycles.run_daily_cycle(
            *inputs, recorded_distances(dataset), store, DEFAULT_POLICY, AS_OF
        )

    with inject_write_failure("benefits"):
        run_cycle()
    stored_count = store.read("activities").count()
    assert_same_rows(run_cycle(), run_reference_sql(awkward_dir, "feed_to_benefits"))
    assert (
        store.read("activities").count() == stored_count > dataset["activities"].count()
    )


def test_daily_cycle_ingests_each_response_once_regardless_of_run_time(
    spark, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    store = dataset.working_store("activities")
    responses_df = dataset["feed_responses"]
    inputs = [dataset[name] for name in ("employees", "sports", "movement_means")]

    def run_and_count_rows(batch_df, as_of):
        cycles.run_daily_cycle(
            batch_df, *inputs, recorded_distances(dataset), store, DEFAULT_POLICY, as_of
        )
        return [
            store.read(name).count() for name in ("activities", "quarantined_responses")
        ]

    run_and_count_rows(responses_df.orderBy("request_id").limit(50), AS_OF)
    full_counts = run_and_count_rows(responses_df, AS_OF)
    assert (
        full_counts[0]
        == dataset["activities"].count()
        + run_reference_sql(awkward_dir, "activity_ingest").num_rows
    )
    assert run_and_count_rows(responses_df, AS_OF.replace(minute=5)) == full_counts
