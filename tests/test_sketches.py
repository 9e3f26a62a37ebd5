"""Test that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stridelake.functions.times import timestamp_ntz_literal
from stridelake.plans.activities import queries, sketches
from tests.support import at, read_records, rows


def activity_month(activity):
    return activity["start_date"].date().replace(day=1)


def read_activities_with_employee(data_dir):
    return [
        activity
        for activity in read_records(data_dir, "activities")
        if activity["id_employee"] is not None
    ]


def test_approx_active_employees(spark, any_dir):
    employees_by_group = defaultdict(set)
    for activity in read_activities_with_employee(any_dir):
        month = activity_month(activity)
        sport = activity["id_sport"]
        groups = [
            ("month_sport", month, sport),
            ("month", month, None),
            ("sport", None, sport),
            ("all", None, None),
        ]
        for group in groups:
            employees_by_group[group].add(activity["id_employee"])
    estimates = rows(queries.approx_active_employees(spark, any_dir))
    assert Counter(row[:3] for row in estimates) == Counter(list(employees_by_group))
    for *group, estimate in estimates:
        exact_count = len(employees_by_group[tuple(group)])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles(spark, any_dir):
    values_by_group = defaultdict(list)
    for activity in read_records(any_dir, "activities"):
        minutes = (activity["end_date"] - activity["start_date"]).total_seconds() / 60
        for measure, value in (("minutes", minutes), ("metres", activity["distance"])):
            if value is not None and 0 < value < math.inf:
                values_by_group[activity["id_sport"], measure].append(value)
    estimates = rows(queries.approx_activity_quantiles(spark, any_dir))
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 6 * len(values_by_group)
    )
    for sport, measure, percentile, n, estimate in estimates:
        sorted_values = sorted(values_by_group[sport, measure])
        assert (
            n == len(sorted_values)
            and sorted_values[0] <= estimate <= sorted_values[-1]
        )
        assert bisect_left(sorted_values, estimate) <= (percentile + 1) / 100 * n + 1
        assert bisect_right(sorted_values, estimate) >= (percentile - 1) / 100 * n - 1


def test_approx_heavy_hitters(spark, any_dir):
    activities = read_activities_with_employee(any_dir)
    monthly_totals = Counter(map(activity_month, activities))
    exact_counts = Counter(
        (activity_month(activity), activity["id_employee"]) for activity in activities
    )
    estimates = rows(queries.approx_heavy_accounts(spark, any_dir))
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_totals[key[0]]
    } <= {row[:2] for row in estimates}
    for month, employee_id, month_total, estimate in estimates:
        assert (
            month_total == monthly_totals[month]
            and exact_counts[month, employee_id] >= 0.005 * month_total
        )
        assert abs(estimate - exact_counts[month, employee_id]) <= 0.005 * month_total


def test_error_bounds_hold_when_sketches_reach_capacity(spark):
    row_id = F.col("id")
    employee_id = (
        F.when(row_id % 100 == 1, -2)
        .when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 2, -3)
        .otherwise(row_id)
    )
    activities_df = spark.range(300_000).select(
        employee_id.alias("id_employee"),
        F.lit(1).alias("id_sport"),
        timestamp_ntz_literal(at("2024-05-05")).alias("start_date"),
    )
    heavy_hitters = dict(
        rows(
            sketches.find_heavy_hitters(activities_df), "id_employee", "activity_count"
        )
    )
    assert set(heavy_hitters) == {-1, -2} and abs(heavy_hitters[-2] - 3000) <= 1500
    exact_count = activities_df.select("id_employee").distinct().count()
    for (estimate,) in rows(
        sketches.estimate_active_employees(
            sketches.build_employee_sketches(activities_df)
        ),
        "employee_count",
    ):
        assert abs(estimate - exact_count) <= 0.05 * exact_count
