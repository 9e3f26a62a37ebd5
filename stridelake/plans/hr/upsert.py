"""Upsert of a new HR export into the stored employee table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import is_distinct_from, first_true_condition_name
from stridelake.operators.picking import last_per_key
from stridelake.plans.hr.labels import (
    attach_declared_sport,
    declared_sports,
    encode_labels,
    extend_label_tables,
)
from stridelake.plans.hr.sheets import failed_rules, parse_hr_sheet
from stridelake.schemas import EMPLOYEES, HR_SHEET
from stridelake.scratch import materialize
from stridelake.sinks.store import Store

# Stored contract type ids have no label table to match against, so an export never sets them.
MERGED_LABEL_TABLES = ("business_units", "movement_means", "sports")
_EXPORTED_COLUMNS = [column for column in EMPLOYEES if column != "id_contract_type"]


def upsert_employees(
    hr_sheet: DataFrame, sport_sheet: DataFrame, store: Store
) -> DataFrame:
    """Insert new employees, update changed ones, and return the merged table with each row's ``action``.

    Rows with a null id or an unparseable date are quarantined in ``ignored_hr_rows``. The rest are deduplicated
    to the last row per employee. No rows are deleted, and the table is only rewritten if a row changed.
    """
    extend_label_tables(hr_sheet, sport_sheet, store, MERGED_LABEL_TABLES)

    validated = parse_hr_sheet(hr_sheet).withColumn(
        "reasons", failed_rules({"null_key": F.col("id_employee").isNull()})
    )
    store.table("ignored_hr_rows").append_missing(
        validated.filter(F.array_size("reasons") > 0), [*HR_SHEET, "reasons"]
    )

    latest = last_per_key(
        validated.filter(F.array_size("reasons") == 0).select(*HR_SHEET),
        ["id_employee"],
        ["row_no"],
    )
    encoded = encode_labels(latest, store, ["business_units", "movement_means"])
    incoming = attach_declared_sport(encoded, declared_sports(sport_sheet, store))
    employees_table = store.table("employees")
    merged = materialize(merge_employees(employees_table.read(), incoming))
    if not merged.filter(F.col("action").isin("inserted", "updated")).isEmpty():
        employees_table.replace(merged.drop("action"))
    return merged


def merge_employees(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` (one row per employee) into ``existing``. Incoming nulls overwrite existing values.

    The exception is ``id_sport``, where null means no entry in the sport sheet and the existing value is kept.
    ``action`` is 'inserted', 'updated', 'unchanged', or 'absent' for employees missing from the export.
    """
    old, new = F.col("old"), F.col("new")

    def merge_column(column: str) -> Column:
        if column not in _EXPORTED_COLUMNS:
            return old[column]
        if column == "id_sport":
            return F.coalesce(new[column], old[column])
        return F.when(new.isNull(), old[column]).otherwise(new[column])

    actions = {
        "inserted": old.isNull(),
        "absent": new.isNull(),
        "updated": is_distinct_from(old, "merged"),
    }
    return (
        existing.select("id_employee", F.struct(*EMPLOYEES).alias("old"))
        .join(
            incoming.select("id_employee", F.struct(*_EXPORTED_COLUMNS).alias("new")),
            "id_employee",
            "full",
        )
        .withColumn(
            "merged",
            F.struct(*(merge_column(column).alias(column) for column in EMPLOYEES)),
        )
        .select(
            "merged.*", first_true_condition_name(actions, "unchanged").alias("action")
        )
    )
