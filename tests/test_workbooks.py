"""Test the workbook jobs against an independent reader and the reference SQL for flat sheets."""

from operator import itemgetter
from pathlib import Path

from stridelake.plans.hr import load, queries, sheets
from stridelake.schemas import WORKBOOKS
from stridelake.sources.dataset import Dataset
from stridelake.sources.workbooks import (
    SHEET_COLUMNS,
    read_workbook_folder,
    write_workbook_folder,
)
from stridelake.sources.xlsx import read_first_sheet
from tests.spreadsheets import (
    SPORT_HEADERS,
    build_xlsx_package,
    read_rows,
    build_workbook,
)
from tests.support import (
    arrow_table,
    assert_same_rows,
    list_files,
    make_df,
    read_records,
    rows,
    run_reference_sql,
    values,
    write_dataset,
)


def workbook_rows(data_dir, kind=None):
    all_rows = (
        row for file in read_records(data_dir, "workbooks") for row in read_rows(file)
    )
    return sorted(
        (row for row in all_rows if kind in (None, row["kind"])),
        key=itemgetter("source_file", "sheet_row"),
    )


def test_workbook_scan_matches_reference_reader(spark, any_dir):
    schema = {
        "source_file": "string",
        "sheet_row": "int",
        "kind": "string",
        **SHEET_COLUMNS,
        "bad_cells": "int",
    }
    assert_same_rows(
        queries.workbook_scan(spark, any_dir),
        arrow_table(schema, workbook_rows(any_dir)),
    )


def test_workbook_load_matches_flat_sheet_reference_sql(spark, any_dir, tmp_path):
    def to_flat_sheet_row(row_no, row):
        date_strings = {
            column: row.get(column) and row[column].isoformat()
            for column in ("birth_date", "hire_date")
        }
        return (
            row
            | date_strings
            | {"row_no": row_no}
            | ({"birth_date": "unreadable"} if row["bad_cells"] else {})
        )

    hr_rows, sport_rows = (
        [
            to_flat_sheet_row(*indexed_row)
            for indexed_row in enumerate(workbook_rows(any_dir, kind))
        ]
        for kind in ("hr", "sport")
    )
    expected = run_reference_sql(
        write_dataset(tmp_path, hr_sheet=hr_rows, sport_sheet=sport_rows), "hr_load"
    )
    assert_same_rows(queries.workbook_load(spark, any_dir), expected)


def test_hr_sheet_union_orders_supplement_after_export(spark, any_dir):
    export_rows = sorted(
        read_records(any_dir, "hr_sheet"), key=lambda row: row["row_no"]
    )
    union_rows = [("export", row) for row in export_rows] + [
        ("supplement", row) for row in workbook_rows(any_dir, "hr")
    ]
    business_units = list(dict.fromkeys(row.get("bu") for _, row in union_rows))
    assert rows(queries.hr_sheet_union(spark, any_dir)) == [
        (
            position,
            origin,
            row["source_file"],
            row.get("id_employee"),
            row.get("bu"),
            business_units.index(row.get("bu")) + 1,
        )
        for position, (origin, row) in enumerate(union_rows, start=1)
    ]


def test_load_workbooks_reports_corrupt_files_and_is_idempotent(
    spark, awkward_dir, store
):
    workbooks_df = Dataset(spark, awkward_dir)["workbooks"]
    load.load_workbooks(workbooks_df, store)
    files_before = list_files(store.root)
    load.load_workbooks(workbooks_df, store)
    assert list_files(store.root) == files_before
    assert values(store.read("unreadable_workbooks"), "source_file") == [
        "cut.xlsx",
        "void.xlsx",
    ]
    rejected_df = store.read("refused_hr_rows").filter("source_file = '🏃.xlsx'")
    assert rows(rejected_df, "reasons", "unread") == [
        (["bad_income"], {"income": str(2**31)})
    ]


def test_workbook_folder_round_trips_file_names_without_path_traversal(
    spark, awkward_dir, tmp_path
):
    workbooks_df = Dataset(spark, awkward_dir)["workbooks"]
    landing_dir = tmp_path / "in box"
    write_workbook_folder(workbooks_df, str(landing_dir))
    assert rows(read_workbook_folder(spark, str(landing_dir))) == rows(workbooks_df)
    path_prefixes = {
        path.relative_to(tmp_path).parts[:2] for path in list_files(str(tmp_path))
    }
    assert path_prefixes == {
        (landing_dir.name, kind) for kind in values(workbooks_df, "kind")
    }


def test_reads_manually_populated_workbook_folder(spark, tmp_path):
    workbook_path = Path(tmp_path, "sport", "Lyon nord", "100% été+.xlsx")
    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_bytes(build_workbook([SPORT_HEADERS]))
    workbooks_df = read_workbook_folder(spark, str(tmp_path))
    assert rows(workbooks_df, "kind", "source_file") == [
        ("sport", "Lyon nord/100% été+.xlsx")
    ]


def test_duplicate_header_uses_leftmost_column(spark, store):
    content = build_workbook([[*SPORT_HEADERS, "ID salarié"], [1, "Judo", 2]])
    workbooks_df = make_df(
        spark,
        WORKBOOKS,
        [{"source_file": "a.xlsx", "kind": "sport", "file_bytes": content}],
    )
    assert rows(sheets.scan_workbooks(workbooks_df, store), "id_employee", "sport") == [
        (1, "Judo")
    ]


def test_read_first_sheet_parses_uncommon_cell_encodings():
    shared_strings = (
        "<si><r><t>Vé</t></r><r><t>lo_x000D_</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    sheet_data = (
        '<row><c t="s"><v>0</v></c><c/><c t="b"><v>1</v></c></row>'
        '<row r="5"><c r="AB5" t="str"><f>A1</f><v>computed</v></c><c><v>1.5</v></c></row>'
    )
    expected = [(1, {1: "Vélo\r", 3: "TRUE"}), (5, {28: "computed", 29: "1.5"})]
    assert (
        list(read_first_sheet(build_xlsx_package(sheet_data, shared_strings)))
        == expected
    )
