"""End-to-end tests for the CLI commands, run in the order a scheduler would chain them."""

import pytest

from stridelake.cli import main
from stridelake.plans.lake.activity_log import LAKE_TABLE
from stridelake.sinks.chat import dry_run_sender
from stridelake.sources.services import Service
from tests.spreadsheets import HR_HEADERS, SPORT_HEADERS, build_workbook
from tests.support import assert_same_rows, rows, run_reference_sql

# Stubs for the external services.
SENDER = dry_run_sender()
GEOCODER = Service(
    lambda: lambda request: [{"lat": float(len(request["address"])), "lng": 0.0}]
)
ROUTER = Service(
    lambda: lambda points: [{"status": "OK", "distance_m": 20_000}] * len(points)
)
BODY = '[{"id_employee": 1, "start_date": "2025-01-24 21:00:00", "end_date": "2025-01-24 23:00:00"}]'
FEED = Service(lambda: lambda request: {"http_status": 200, "body": BODY})


def test_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    listing = capsys.readouterr().out
    assert "weekly_streaks: How regularly" in listing and ": None" not in listing
    main(
        [
            "query",
            "weekly_streaks",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_reference_sql(awkward_dir, "weekly_streaks"),
    )


def test_computes_benefits_from_spreadsheets_and_live_services(store, tmp_path):
    employee_row = [
        1,
        "Roy",
        "Ana",
        "6/14/1988",
        "Achats",
        "9/3/2018",
        41200,
        "CDI",
        27,
        "1 rue A",
        "À pied",
    ]
    for sheet_type, sheet_rows in {
        "hr": [HR_HEADERS, employee_row],
        "sport": [SPORT_HEADERS, [1, "Judo"]],
    }.items():
        (tmp_path / "sheets" / sheet_type).mkdir(parents=True)
        (tmp_path / "sheets" / sheet_type / "staff.xlsx").write_bytes(
            build_workbook(sheet_rows)
        )
    common_args = ["--store", store.root, "--as-of", "2025-01-24"]
    service_args = [
        f"--{name}={__name__}:{name.upper()}" for name in ("feed", "geocoder", "router")
    ]
    main(["bootstrap", *common_args, "--workbooks", str(tmp_path / "sheets")])
    main(
        [
            "daily",
            *common_args,
            *service_args,
            "--office",
            "the office",
            "--walk-id",
            "1",
            "--min-activities",
            "25",
        ]
    )
    assert rows(store.read("benefits")) == [
        (1, "Roy", "Ana", "À pied", 20.0, 0.0, True, 5)
    ]
    main(
        [
            "follow",
            "--store",
            store.root,
            "--until-drained",
            f"--sender={__name__}:SENDER",
        ]
    )
    assert rows(store.read("activity_deliveries"), "id_employee", "outcome") == [
        (1, "no_sport")
    ]
    main(
        [
            "first-start",
            *common_args,
            "--workbooks",
            str(tmp_path / "sheets"),
            *service_args[1:],
            "--office",
            "the office",
        ]
    )
    assert rows(store.read(LAKE_TABLE), "id") == rows(store.read("activities"), "id")


def test_lake_command_reads_from_named_source(awkward_dir, store):
    source_args = [
        "--source=parquet",
        f"--source-option=path={awkward_dir}/activity_changes.parquet",
    ]
    main(["import", "--store", store.root, "--data", awkward_dir])
    main(["lake", "--store", store.root, *source_args, "--until-drained"])
    assert_same_rows(
        store.read(LAKE_TABLE), run_reference_sql(awkward_dir, "changes_to_lake")
    )


def test_invalid_arguments_exit_with_message_and_write_nothing(awkward_dir, store):
    with pytest.raises(SystemExit, match="--data"):
        main(["bootstrap", "--store", store.root])
    with pytest.raises(SystemExit, match="--store"):
        main(["benefits", "--store", store.root, "--data", awkward_dir])
    assert store.table_names() == []
