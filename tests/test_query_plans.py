"""Test that physical plans include the optimizations needed for large inputs."""

import re

import pytest

from stridelake.operators.precedence import run_suppression_pass
from stridelake.plans.activities import queries as activities
from stridelake.plans.benefits import queries as benefits
from stridelake.plans.changes import queries as changes
from stridelake.session import session_settings
from stridelake.sources.dataset import Dataset
from stridelake.sources.feed import parse_activities
from stridelake.sources.workbooks import read_workbook_folder
from tests.support import values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_benefits_use_pushdown_and_column_pruning_without_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(benefits.current_benefits(Dataset(spark, sample_dir)))
    assert "GreaterThanOrEqual(start_date,2024-01-24T00:00)" in plan
    assert "ReadSchema: struct<id_employee:bigint,start_date:timestamp_ntz>" in plan
    assert "partial_count" in plan
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_benefits_do_not_force_broadcast_joins(spark, sample_dir, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(
            benefits.current_benefits(Dataset(spark, sample_dir))
        )


@pytest.mark.parametrize(
    "query",
    [changes.change_decode, changes.activities_as_of, changes.change_log_health],
)
def test_messages_are_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("from_json(") == 1


def test_responses_are_parsed_once(spark, sample_dir, plan_of):
    parsed_df = parse_activities(Dataset(spark, sample_dir)["feed_responses"]).filter(
        "id_sport = 4"
    )
    assert plan_of(parsed_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "query", [benefits.extra_days_expiry, activities.sport_leaderboards]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, sample_dir)))


def test_suppression_pass_distributes_independent_clusters_across_partitions(
    spark, fine_grained
):
    conflicts_df = spark.range(400).selectExpr(
        "id div 4 AS cluster", "id + id div 4 + 1 AS item", "id + id div 4 AS rival"
    )
    assert (
        len(
            set(
                values(
                    run_suppression_pass(conflicts_df, 1_000_000).selectExpr(
                        "spark_partition_id() AS task"
                    ),
                    "task",
                )
            )
        )
        > 1
    )


def test_workbook_content_is_not_shuffled(spark, tmp_path, plan_of):
    (tmp_path / "hr").mkdir()
    (tmp_path / "hr" / "staff.xlsx").write_bytes(b"made up")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchange_inputs = re.findall(
            r"Exchange\nInput .*", plan_of(read_workbook_folder(spark, str(tmp_path)))
        )
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )
