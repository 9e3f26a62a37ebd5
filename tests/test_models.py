"""Tests that the models are accurate on held-out rows, avoid data leakage and handle edge-case input."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.models import queries
from stridelake.models.sampling import draw_audit_sample
from stridelake.policy import DEFAULT_POLICY
from stridelake.sources.dataset import INPUT_TABLES, OFFICE
from tests.support import (
    assert_same_rows,
    at,
    make_labels_df,
    read_records,
    rows,
    run_reference_sql,
    values,
    write_dataset,
)


@pytest.fixture
def altered(sample_dir, tmp_path):
    """Return a function that copies the sample tables, transforming one table's records and dropping falsy results."""

    def write_modified_dataset(table_name, transform):
        tables = {name: read_records(sample_dir, name) for name in INPUT_TABLES}
        return write_dataset(
            tmp_path,
            **tables | {table_name: filter(None, map(transform, tables[table_name]))},
        )

    return write_modified_dataset


def expected_commutes(data_dir):
    return (
        run_reference_sql(data_dir, "employee_commutes")
        .to_pandas()
        .set_index("id_employee")
    )


def test_distance_model_beats_straight_line_baseline(spark, sample_dir):
    predictions_pdf = (
        queries.commute_distance_model(spark, sample_dir)
        .toPandas()
        .set_index("id_employee")
    )
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    baseline_km = expected_commutes(sample_dir).straight_km[holdout_pdf.index]
    assert len(holdout_pdf) >= 100
    assert (holdout_pdf.estimated_km - holdout_pdf.km).abs().median() <= 0.5 * (
        baseline_km - holdout_pdf.km
    ).abs().median()


def test_distance_model_ignores_held_out_routes_and_outliers(spark, tmp_path):
    homes = {
        employee_id: {"lat": OFFICE.lat + 0.1 + employee_id / 1e6, "lng": OFFICE.lng}
        for employee_id in (1, 2, 3, 5, 10, 15, 20)
    }
    distances_m = {
        employee_id: 15_000 if employee_id in (1, 2) else 900_000
        for employee_id in homes
    }
    data_dir = write_dataset(
        tmp_path,
        employees=[
            {"id_employee": employee_id, "address": str(employee_id)}
            for employee_id in homes
        ],
        geocode_replies=[
            {"call_id": employee_id, "address": str(employee_id), "candidates": [home]}
            for employee_id, home in homes.items()
        ],
        route_replies=[
            {
                "call_id": employee_id,
                "destinations": [home],
                "elements": [{"status": "OK", "distance_m": distances_m[employee_id]}],
            }
            for employee_id, home in homes.items()
        ],
    )
    assert values(
        queries.commute_distance_model(spark, data_dir), "estimated_km"
    ) == pytest.approx([15] * 7, rel=0.01)


def test_distance_model_covers_every_geocoded_employee(spark, any_dir):
    predictions_df = queries.commute_distance_model(spark, any_dir)
    assert values(predictions_df, "id_employee") == sorted(
        expected_commutes(any_dir).dropna(subset="lat").index
    )
    assert all(0 <= km < math.inf for km in values(predictions_df, "estimated_km"))


def test_claim_score_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample_dir, altered
):
    scored_df = queries.commute_claim_score(spark, sample_dir)
    holdout_pdf = scored_df.where("held_out").toPandas()
    positive_scores, negative_scores = (
        holdout_pdf.probability[holdout_pdf.active_commute == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65

    def swap_commute_mode(employee):
        is_held_out = employee["id_employee"] % 5 == 0 and employee[
            "id_movement_means"
        ] in (1, 2, 3, 4)
        return (
            employee | {"id_movement_means": 5 - employee["id_movement_means"]}
            if is_held_out
            else employee
        )

    rescored_df = queries.commute_claim_score(
        spark, altered("employees", swap_commute_mode)
    )
    assert_same_rows(
        rescored_df.drop("active_commute"), scored_df.drop("active_commute").toArrow()
    )


def test_forecast_beats_constant_baseline_without_temporal_leakage(
    spark, sample_dir, altered
):
    forecast_df = queries.extra_days_forecast(spark, sample_dir)
    forecast_pdf = forecast_df.toPandas()
    assert (
        (forecast_pdf.probability - forecast_pdf.qualified) ** 2
    ).mean() <= 0.6 * forecast_pdf.qualified.var(ddof=0)
    pre_cutoff_dir = altered(
        "activities",
        lambda activity: activity["start_date"] < at("2024-07-24") and activity,
    )
    pre_cutoff_forecast_df = queries.extra_days_forecast(spark, pre_cutoff_dir)
    assert_same_rows(
        pre_cutoff_forecast_df.drop("qualified"),
        forecast_df.drop("qualified").toArrow(),
    )


def test_forecast_counts_and_probabilities(spark, any_dir):
    def count_activities(end_date):
        starts = (
            (activity["id_employee"], activity["start_date"])
            for activity in read_records(any_dir, "activities")
        )
        return Counter(
            employee_id
            for employee_id, start in starts
            if at("2024-01-24") <= start < at(end_date)
        )

    half_year_counts = count_activities("2024-07-24")
    full_year_counts = count_activities("2025-01-24")
    forecast_rows = rows(queries.extra_days_forecast(spark, any_dir))
    employee_ids = sorted(
        employee["id_employee"] for employee in read_records(any_dir, "employees")
    )
    assert [row[:3] for row in forecast_rows] == [
        (
            employee_id,
            half_year_counts[employee_id],
            full_year_counts[employee_id] >= 15,
        )
        for employee_id in employee_ids
    ]
    assert all(
        probability == 1 if count_to_date >= 15 else 0 <= probability <= 1
        for _, count_to_date, _, probability in forecast_rows
    )


def test_claim_scores_are_probabilities(spark, any_dir):
    scored_df = queries.commute_claim_score(spark, any_dir)
    commutes_pdf = expected_commutes(any_dir).dropna(subset="km")
    assert values(scored_df, "id_employee") == sorted(
        commutes_pdf.index[commutes_pdf.id_movement_means.between(1, 4)]
    )
    assert all(
        0 <= probability <= 1 for probability in values(scored_df, "probability")
    )


def test_imputation_beats_majority_class_baseline_without_label_leakage(
    spark, sample_dir, altered
):
    predictions_df = queries.missing_sport_imputation(spark, sample_dir)
    holdout_pdf = predictions_df.dropna(subset="id_sport").toPandas()
    baseline_accuracy = holdout_pdf.id_sport.value_counts(normalize=True).max()
    assert (
        holdout_pdf.predicted_sport == holdout_pdf.id_sport
    ).mean() >= baseline_accuracy + 0.15

    def mask_held_out_sport(activity):
        return activity | {"id_sport": 99} if activity["id"] % 10 == 0 else activity

    masked_predictions_df = queries.missing_sport_imputation(
        spark, altered("activities", mask_held_out_sport)
    )
    assert rows(masked_predictions_df, "id", "predicted_sport") == rows(
        predictions_df, "id", "predicted_sport"
    )


def test_imputation_predicts_only_sports_seen_in_training(spark, any_dir):
    activities = read_records(any_dir, "activities")
    expected_ids = {
        activity["id"]
        for activity in activities
        if activity["id_sport"] is None or activity["id"] % 10 == 0
    }
    training_sport_ids = {
        activity["id_sport"]
        for activity in activities
        if activity["id"] not in expected_ids
    }
    predictions_df = queries.missing_sport_imputation(spark, any_dir)
    assert values(predictions_df, "id") == sorted(expected_ids)
    assert set(values(predictions_df, "predicted_sport")) <= training_sport_ids


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    segments_pdf = queries.employee_activity_segments(spark, sample_dir).toPandas()
    features = np.column_stack(
        [np.log(segments_pdf.activity_count), segments_pdf.filter(like="_share")]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.6 * (features**2).sum()
    )


def test_segment_features_match_activity_counts_and_shares(spark, any_dir):
    flags_by_employee = {}
    for activity in read_records(any_dir, "activities"):
        start = activity["start_date"]
        flags = (
            start.weekday() >= 5,
            start.hour < 12,
            activity["id_sport"] in (4, 5, 6),
        )
        flags_by_employee.setdefault(activity["id_employee"], []).append(flags)
    flags_by_employee.pop(None, None)
    expected = [
        (employee_id, len(flags), *np.mean(flags, axis=0))
        for employee_id, flags in sorted(flags_by_employee.items())
    ]
    assert (
        rows(queries.employee_activity_segments(spark, any_dir).drop("segment"))
        == expected
    )


def test_audit_sample_draws_five_percent_per_business_unit(spark, any_dir):
    eligible_mode_ids = {
        mode["id"] for mode in read_records(any_dir, "movement_means") if mode["id"] > 3
    }
    unit_by_employee = {
        e["id_employee"]: e["id_bu"]
        for e in read_records(any_dir, "employees")
        if e["id_movement_means"] in eligible_mode_ids
    }
    unit_sizes = Counter(unit_by_employee.values())
    sample = rows(queries.commute_audit_sample(spark, any_dir))
    assert len(set(sample)) == len(sample)
    assert all(
        unit_by_employee[employee_id] == unit and unit_sizes[unit] == size
        for employee_id, unit, size in sample
    )
    sample_counts = Counter(unit for _, unit, _ in sample)
    assert all(
        sample_counts[unit] >= 1 and abs(sample_counts[unit] - size / 20) <= 1
        for unit, size in unit_sizes.items()
    )


@pytest.mark.usefixtures("fine_grained")
def test_audit_sample_depends_on_seed_not_partitioning(spark):
    employees_df = (
        spark.range(20_000)
        .toDF("id_employee")
        .withColumns({"id_bu": F.lit(1), "id_movement_means": F.lit(4)})
    )

    def draw_sample(df, seed):
        return values(
            draw_audit_sample(
                df, make_labels_df(spark, {4: "Vélo"}), DEFAULT_POLICY, seed=seed
            ),
            "id_employee",
        )

    sample = draw_sample(employees_df, seed=1)
    assert (
        sample
        == draw_sample(employees_df.repartition(13), seed=1)
        != draw_sample(employees_df, seed=2)
    )
    assert all(
        200 <= count <= 300
        for count in Counter(employee_id // 5000 for employee_id in sample).values()
    )
