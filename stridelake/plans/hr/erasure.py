"""Erase the data of employees who have left the company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.ordering import union_in_order
from stridelake.plans.lake.activity_log import LAKE_TABLE
from stridelake.schemas import LAKE_ACTIVITIES
from stridelake.scratch import materialize
from stridelake.session import run_concurrently
from stridelake.sinks.base import StoredTable
from stridelake.sinks.store import Store

_RECEIPT_TABLE = "erasure_receipts"
_RECEIPTS_SCHEMA = {
    "id_employee": "bigint",
    "activities_removed": "bigint",
    "lake_rows_removed": "bigint",
    "folders_to_expire": "array<string>",
}


def erase_leavers(hr_sheet: DataFrame, store: Store) -> DataFrame:
    """Delete stored employees who are absent from the HR export from every table with an ``id_employee`` column.

    Returns one erasure receipt per leaver, with ``rows_left`` from a final verification scan. Receipts are
    written before any deletion and the employee table is rewritten last, so a retry after a failure finds
    the same leavers and preserves their counts.

    No job deletes files, so the rows remain in superseded versions until the storage layer expires them.
    The stored receipts list these versions in ``folders_to_expire``.
    """
    store.table(LAKE_TABLE, LAKE_ACTIVITIES).create()
    receipts = store.table(_RECEIPT_TABLE, _RECEIPTS_SCHEMA)
    tables = _find_tables_with_employee_id(store)
    active_ids = hr_sheet.select("id_employee").distinct()
    leavers = materialize(
        store.read("employees")
        .select("id_employee")
        .join(active_ids, "id_employee", "left_anti")
    )

    def find_leaver_rows() -> DataFrame:
        employee_ids = union_in_order(
            *(table.read().select("id_employee") for table in tables.values())
        )
        return employee_ids.join(leavers, "id_employee", "left_semi")

    affected_tables = [
        list(tables)[index]
        for (index,) in sorted(
            find_leaver_rows().select("part_no").distinct().collect()
        )
    ]
    folders = [folder for table in tables.values() for folder in table.superseded()]
    folders += [
        f"{store.path(name)}/{folder}"
        for name in affected_tables
        for folder in tables[name].current_folders()
    ]
    leaver_counts = _with_row_count(
        leavers, store.read("activities"), "activities_removed"
    )
    leaver_counts = _with_row_count(
        leaver_counts, store.read(LAKE_TABLE), "lake_rows_removed"
    )
    folders_to_expire = F.array_remove(F.split(F.lit("\n".join(folders)), "\n"), "")
    receipts.append_missing(
        leaver_counts.withColumn("folders_to_expire", folders_to_expire),
        ["id_employee"],
    )

    for table_names in (
        set(affected_tables) - {"employees"},
        set(affected_tables) & {"employees"},
    ):
        run_concurrently(
            store.spark, lambda name: tables[name].remove(leavers), table_names
        )
    leaver_receipts = (
        receipts.read()
        .drop("folders_to_expire")
        .join(leavers, "id_employee", "left_semi")
    )
    return _with_row_count(leaver_receipts, find_leaver_rows(), "rows_left")


def _find_tables_with_employee_id(store: Store) -> dict[str, StoredTable]:
    tables = {
        name: store.open(name) for name in store.table_names() if name != _RECEIPT_TABLE
    }
    return {
        name: table
        for name, table in tables.items()
        if table.exists() and "id_employee" in table.read().columns
    }


def _with_row_count(
    employees: DataFrame, table: DataFrame, count_col: str
) -> DataFrame:
    counts = table.groupBy("id_employee").agg(F.count("*").alias(count_col))
    return employees.join(counts, "id_employee", "left").fillna({count_col: 0})
