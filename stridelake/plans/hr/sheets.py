"""Parsing and preparation of the flat HR and sport sheets for loading.

A *typed* HR sheet has parsed date columns and an ``unread`` map from column name to unparseable raw value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import true_condition_names
from stridelake.functions.parsing import parse_date
from stridelake.operators.dimensions import (
    build_dimensions,
    distinct_labels,
    encode_dimension,
)
from stridelake.operators.ordering import number_rows, union_in_order
from stridelake.operators.quality import coerce_types
from stridelake.schemas import HR_SHEET, SPORT_SHEET
from stridelake.scratch import materialize
from stridelake.sinks.store import Store
from stridelake.sources.workbooks import (
    parse_sheet_rows,
    unreadable_files,
    parse_workbooks,
)


def parse_hr_sheet(hr_sheet: DataFrame) -> DataFrame:
    """Parse the date columns of an HR export."""
    return coerce_types(hr_sheet, {"birth_date": parse_date, "hire_date": parse_date})


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the ``rules`` a typed row violates, followed by 'bad_<column>' for each parse error."""
    parse_errors = F.transform(
        F.map_keys("unread"), lambda column: F.concat(F.lit("bad_"), column)
    )
    return F.concat(true_condition_names(rules), parse_errors)


def scan_workbooks(workbooks: DataFrame, store: Store) -> DataFrame:
    """Return the typed rows of the readable workbooks and record the other files in ``unreadable_workbooks``."""
    parsed = materialize(parse_workbooks(workbooks))
    store.table("unreadable_workbooks").append_missing(
        unreadable_files(parsed), ["source_file", "error"]
    )
    return parse_sheet_rows(parsed)


def split_workbook_rows(workbook_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split workbook rows into a typed HR sheet and a sport sheet, numbered by file name and sheet row."""
    numbered = number_rows(workbook_rows, ["source_file", "sheet_row"], "row_no")
    return (
        numbered.filter(F.col("kind") == "hr").select(*HR_SHEET, "unread"),
        numbered.filter(F.col("kind") == "sport").select(*SPORT_SHEET),
    )


def append_supplement(hr_sheet: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Append the workbooks' HR rows to an export, then assign row positions and business unit ids.

    Export rows sort first, so supplemental rows never change their positions or business unit ids.
    """
    common_columns = ["source_file", "id_employee", "bu"]
    export = hr_sheet.select(F.lit("export").alias("origin"), *common_columns, "row_no")
    supplement = workbook_rows.filter(F.col("kind") == "hr").select(
        F.lit("supplement").alias("origin"), *common_columns, "sheet_row"
    )
    order_by = ["part_no", "row_no", "source_file", "sheet_row"]
    combined = number_rows(union_in_order(export, supplement), order_by, "position")
    business_units = materialize(
        build_dimensions(
            distinct_labels(combined, {"business_units": "bu"}, order="position")
        )
    )
    return encode_dimension(combined, business_units, "bu", "id_bu").select(
        "position", "origin", *common_columns, "id_bu"
    )
