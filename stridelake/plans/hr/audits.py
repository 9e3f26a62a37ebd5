"""Read-only data quality checks on the HR sheet, sport sheet and employee table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.components import find_linked_groups
from stridelake.operators.lookups import join_skewed, with_exists_flag
from stridelake.operators.ordering import union_in_order
from stridelake.plans.hr.sheets import failed_rules


def count_ids_by_source(
    hr_sheet: DataFrame, sport_sheet: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count ``hr_rows``, ``hr_files`` and ``sport_rows`` for each non-null id, and flag whether it is ``stored``."""
    source_ids = union_in_order(
        hr_sheet.select("id_employee", "source_file"),
        sport_sheet.select("id_employee"),
        employees.select("id_employee"),
    )
    in_hr, in_sport, in_table = (
        F.col("part_no") == source_index for source_index in range(3)
    )
    return (
        source_ids.filter(F.col("id_employee").isNotNull())
        .groupBy("id_employee")
        .agg(
            F.count_if(in_hr).alias("hr_rows"),
            F.count_distinct("source_file").alias("hr_files"),
            F.count_if(in_sport).alias("sport_rows"),
            F.bool_or(in_table).alias("stored"),
        )
    )


def key_violation_conditions() -> dict[str, Column]:
    """Return the employee table's key violation conditions, for rows with ``hr_rows`` and ``sport_rows``."""
    return {
        "null_key": F.col("id_employee").isNull(),
        "repeated_key": F.col("hr_rows") > 1,
        "repeated_sport": F.col("sport_rows") > 1,
    }


def find_append_violations(
    typed_sheet: DataFrame,
    sport_sheet: DataFrame,
    employees: DataFrame,
    business_units: DataFrame,
) -> DataFrame:
    """Return one row for each export row and ``rule`` that it would violate if appended unchanged."""
    rows = with_exists_flag(
        typed_sheet,
        "bu",
        business_units.select("name").distinct(),
        "name",
        "known_unit",
    )
    rows = join_skewed(
        rows,
        count_ids_by_source(typed_sheet, sport_sheet, employees).drop("hr_files"),
        ["id_employee"],
        "left",
    )
    rules = {
        **key_violation_conditions(),
        "stored_key": F.col("stored"),
        "unknown_unit": F.col("bu").isNotNull() & ~F.col("known_unit"),
    }
    return rows.select(
        "row_no",
        F.explode(failed_rules(rules)).alias("rule"),
        "source_file",
        "id_employee",
    )


def reconcile_sheets(
    hr_sheet: DataFrame, sport_sheet: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return ids that are missing from the employee table or do not appear exactly once in each sheet."""
    is_consistent = (
        F.col("stored") & (F.col("hr_rows") == 1) & (F.col("sport_rows") == 1)
    )
    return count_ids_by_source(hr_sheet, sport_sheet, employees).filter(~is_consistent)


def find_identity_clusters(employees: DataFrame) -> DataFrame:
    """Cluster likely duplicate employee records, which would let one person receive benefits more than once.

    Records are linked if they share first name and birth date, plus last name or address. Strings are
    trimmed and lowercased before comparison; null and empty values never match.
    """

    def normalize(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit("")).alias(column)

    normalized = employees.select(
        "id_employee",
        "birth_date",
        *map(normalize, ("first_name", "last_name", "address"))
    )
    match_keys = normalized.unpivot(
        ["id_employee", "first_name", "birth_date"],
        ["last_name", "address"],
        "trait",
        "value",
    )
    clusters = find_linked_groups(
        match_keys.dropna(),
        "id_employee",
        ["first_name", "birth_date", "trait", "value"],
    )
    return clusters.withColumnsRenamed(
        {"group_id": "cluster_id", "group_size": "cluster_size"}
    )
