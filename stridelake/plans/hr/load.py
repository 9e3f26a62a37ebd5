"""Initial load of the flat HR and sport sheets into the label tables and the employee table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import is_distinct_from
from stridelake.operators.lookups import join_skewed
from stridelake.plans.hr.audits import key_violation_conditions
from stridelake.plans.hr.labels import (
    attach_declared_sport,
    declared_sports,
    encode_labels,
    extend_label_tables,
)
from stridelake.plans.hr.schedule import append_schedule, practising_employees
from stridelake.plans.hr.sheets import failed_rules, scan_workbooks, split_workbook_rows
from stridelake.policy import DEFAULT_POLICY, Policy
from stridelake.schemas import EMPLOYEES, HR_SHEET, LABEL_TABLES
from stridelake.scratch import materialize
from stridelake.session import run_in_background
from stridelake.sinks.store import Store, append_rows, ensure_tables


def load_hr(typed_sheet: DataFrame, sport_sheet: DataFrame, store: Store) -> DataFrame:
    """Load labels and employees from the sheets and return the stored employee table.

    Each source file is accepted or rejected as a whole. It is rejected if any row has an unparseable value,
    or a key that is null, duplicated in either sheet, or already stored with different values. Its rows are
    then quarantined in ``refused_hr_rows`` with their ``reasons``. Rows identical to stored ones are
    skipped, so the load is idempotent.
    """
    ensure_tables(store, [*LABEL_TABLES, "employees"])
    extend_label_tables(typed_sheet, sport_sheet, store)
    candidates = materialize(_validate_candidates(typed_sheet, sport_sheet, store))

    is_invalid = F.array_size("reasons") > 0
    rejected_files = materialize(
        candidates.filter(is_invalid).select("source_file").distinct()
    )
    reasons = (
        F.when(is_invalid, F.col("reasons"))
        .otherwise(F.lit(["file_refused"]))
        .alias("reasons")
    )
    rejected = candidates.join(rejected_files, "source_file", "left_semi").select(
        *HR_SHEET, "unread", reasons
    )
    accepted = candidates.filter(~F.col("stored")).join(
        rejected_files, "source_file", "left_anti"
    )
    with run_in_background(
        store.spark,
        lambda: store.table("refused_hr_rows").append_missing(
            rejected, [*HR_SHEET, "reasons"]
        ),
    ):
        append_rows(store, "employees", accepted)
    return store.read("employees")


def load_workbooks(workbooks: DataFrame, store: Store) -> DataFrame:
    """Run :func:`load_hr` on workbook files, recording and skipping the unreadable ones."""
    return load_hr(*split_workbook_rows(scan_workbooks(workbooks, store)), store)


def bootstrap(
    typed_sheet: DataFrame,
    sport_sheet: DataFrame,
    store: Store,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Initialize a store with the six operational tables, the employees and a year of scheduled activities.

    Returns the stored activities. Every step is idempotent, so an interrupted job can safely
    be rerun.
    """
    ensure_tables(store)
    employees = load_hr(typed_sheet, sport_sheet, store)
    sheet_order = typed_sheet.groupBy("id_employee").agg(
        F.min("row_no").alias("row_no")
    )
    append_schedule(
        practising_employees(employees).join(sheet_order, "id_employee"),
        "row_no",
        store,
        as_of,
        policy,
    )
    return store.read("activities")


def _validate_candidates(
    typed_sheet: DataFrame, sport_sheet: DataFrame, store: Store
) -> DataFrame:
    """Add the employee columns, validation failure ``reasons`` and a ``stored`` flag to the sheet rows.

    Duplicate keys are detected by counting, because a self-join would grow quadratically. Per-id data is
    combined first, so the rows of a hot key go through a single join, whose skewed partitions Spark can split.
    """
    key_counts = typed_sheet.groupBy("id_employee").agg(F.count("*").alias("hr_rows"))
    existing = store.read("employees").select(
        "id_employee", F.struct(*EMPLOYEES).alias("stored_row")
    )
    lookup = attach_declared_sport(
        key_counts, declared_sports(sport_sheet, store)
    ).join(existing, "id_employee", "left")
    is_stored = F.col("stored_row").isNotNull()
    violations = {
        **key_violation_conditions(),
        "stored_key": is_stored & is_distinct_from("stored_row", F.struct(*EMPLOYEES)),
    }
    encoded = encode_labels(
        typed_sheet, store, ["business_units", "movement_means", "contract_types"]
    )
    return (
        join_skewed(encoded, lookup, ["id_employee"], "left")
        .withColumns({"reasons": failed_rules(violations), "stored": is_stored})
        .drop("stored_row")
    )
