"""HR jobs and data quality checks that run on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.dimensions import build_dimensions
from stridelake.plans.hr import audits, erasure, labels, load, schedule, sheets, upsert
from stridelake.plans.lake.activity_log import append_changes
from stridelake.sources import workbooks
from stridelake.sources.dataset import AS_OF, Dataset


def hr_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the HR and sport sheets into an empty store, validating per file, and return the stored employees."""
    data = Dataset(spark, data_dir)
    return load.load_hr(
        sheets.parse_hr_sheet(data["hr_sheet"]),
        data["sport_sheet"],
        data.working_store(),
    )


def workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived workbooks to a directory, load them, and return the stored employees."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    workbooks.write_workbook_folder(data.for_parsing("workbooks"), store.path("inbox"))
    return load.load_workbooks(
        workbooks.read_workbook_folder(spark, store.path("inbox")), store
    )


def hr_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the sheets and return its year of scheduled activities."""
    data = Dataset(spark, data_dir)
    typed_sheet = sheets.parse_hr_sheet(data["hr_sheet"])
    return load.bootstrap(
        typed_sheet, data["sport_sheet"], data.working_store(), AS_OF.date()
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all readable workbooks, with canonical column names."""
    data = Dataset(spark, data_dir)
    return sheets.scan_workbooks(
        data.for_parsing("workbooks"), data.working_store()
    ).drop("unread")


def hr_sheet_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the branch workbooks' employees to the HR export, assigning row positions and business unit ids."""
    data = Dataset(spark, data_dir)
    supplement = sheets.scan_workbooks(
        data.for_parsing("workbooks"), data.working_store()
    )
    return sheets.append_supplement(data["hr_sheet"], supplement)


def dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four label tables from the sheets, assigning ids in order of first appearance."""
    data = Dataset(spark, data_dir)
    dimensions = build_dimensions(
        labels.sheet_labels(data["hr_sheet"], data["sport_sheet"])
    )
    return dimensions.select("dimension", "id", "name", "first_row_no", "sheet_rows")


def dimension_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new labels from the sheets to the stored label tables, preserving existing ids."""
    data = Dataset(spark, data_dir)
    store = data.working_store(*upsert.MERGED_LABEL_TABLES)
    return labels.extend_label_tables(
        data["hr_sheet"], data["sport_sheet"], store, upsert.MERGED_LABEL_TABLES
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of labels. Each gets its own id, and a new commute mode id qualifies for the bonus."""
    data = Dataset(spark, data_dir)
    return labels.find_spelling_variants(data["hr_sheet"], data["sport_sheet"])


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new export into the employee table and return each employee with their merge action."""
    data = Dataset(spark, data_dir)
    store = data.working_store("employees", *upsert.MERGED_LABEL_TABLES)
    return upsert.upsert_employees(data["hr_sheet"], data["sport_sheet"], store)


def hr_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key, label and date constraints that each export row would violate if appended."""
    data = Dataset(spark, data_dir)
    typed_sheet = sheets.parse_hr_sheet(data["hr_sheet"])
    return audits.find_append_violations(
        typed_sheet, data["sport_sheet"], data["employees"], data["business_units"]
    )


def sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that are missing or duplicated in the HR sheet, the sport sheet or the employee table."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_sheets(
        data["hr_sheet"], data["sport_sheet"], data["employees"]
    )


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee records that have different ids but probably refer to the same person."""
    return audits.find_identity_clusters(Dataset(spark, data_dir)["employees"])


def recurring_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities each employee started on each twice-monthly Sunday slot over a year."""
    return schedule.attendance_calendar(Dataset(spark, data_dir)["activities"])


def schedule_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the missing Sunday sessions of employees who declare a sport."""
    store = Dataset(spark, data_dir).working_store("sports", "employees", "activities")
    return schedule.top_up_schedule(store, AS_OF.date())


def leaver_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the employee, activity and lake records of employees missing from the new export."""
    data = Dataset(spark, data_dir)
    store = data.working_store("employees", "activities")
    append_changes(data.for_parsing("activity_changes"), data["sports"], store)
    return erasure.erase_leavers(data["hr_sheet"], store)
