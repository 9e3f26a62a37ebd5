"""The four label (dimension) tables referenced by the employee table.

Ids are assigned in order of first appearance in the sheets. The policy refers to commute modes and
sports by id, so stored ids must never change.
"""

import unicodedata
from collections.abc import Collection
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.dimensions import (
    distinct_labels,
    encode_dimension,
    find_new_labels,
)
from stridelake.schemas import LABEL_TABLES, NO_SPORT
from stridelake.scratch import materialize
from stridelake.sinks.store import Store, append_labels

# Map each label table to its source column in the sheets and its foreign key in the employee table.
LABEL_COLUMNS = {
    "business_units": "bu",
    "movement_means": "movement_means",
    "contract_types": "contract_type",
    "sports": "sport",
}
ID_COLUMNS = {
    "business_units": "id_bu",
    "movement_means": "id_movement_means",
    "contract_types": "id_contract_type",
    "sports": "id_sport",
}


def sheet_labels(
    hr_sheet: DataFrame, sport_sheet: DataFrame, tables: Collection[str] = LABEL_TABLES
) -> DataFrame:
    """Return the distinct sheet labels for ``tables``. Null counts as a label, except for sports."""
    hr_labels = distinct_labels(
        hr_sheet, {table: LABEL_COLUMNS[table] for table in tables if table != "sports"}
    )
    return hr_labels.union(
        distinct_labels(sport_sheet, {"sports": "sport"}, keep_null=False)
    )


def extend_label_tables(
    hr_sheet: DataFrame,
    sport_sheet: DataFrame,
    store: Store,
    tables: Collection[str] = LABEL_TABLES,
) -> DataFrame:
    """Append new labels to the stored tables and return all labels with an ``is_new`` flag."""
    label_dfs = (
        store.read(table).select(F.lit(table).alias("dimension"), "id", "name")
        for table in tables
    )
    existing_labels = reduce(DataFrame.union, label_dfs)
    new_labels = materialize(
        find_new_labels(sheet_labels(hr_sheet, sport_sheet, tables), existing_labels)
    )
    append_labels(store, tables, new_labels, existing_labels)
    return existing_labels.withColumn("is_new", F.lit(False)).union(
        new_labels.withColumn("is_new", F.lit(True))
    )


def encode_labels(df: DataFrame, store: Store, tables: Collection[str]) -> DataFrame:
    """Look up each row's labels in the stored ``tables`` and add the matching id columns."""
    for table in tables:
        df = encode_dimension(
            df, store.read(table), LABEL_COLUMNS[table], ID_COLUMNS[table]
        )
    return df


def declared_sports(sport_sheet: DataFrame, store: Store) -> DataFrame:
    """Return each employee's ``id_sport`` from their last sheet row, and their row count as ``sport_rows``."""
    encoded = encode_labels(
        sport_sheet.where(F.col("id_employee").isNotNull()), store, ["sports"]
    )
    id_sport = F.when(F.col("sport").isNull(), NO_SPORT).otherwise(F.col("id_sport"))
    return encoded.groupBy("id_employee").agg(
        F.max_by(id_sport, "row_no").alias("id_sport"), F.count("*").alias("sport_rows")
    )


def attach_declared_sport(hr_rows: DataFrame, employee_sports: DataFrame) -> DataFrame:
    """Left join the output of :func:`declared_sports`. Employees missing from the sport sheet get nulls."""
    return hr_rows.join(employee_sports, "id_employee", "left")


def find_spelling_variants(hr_sheet: DataFrame, sport_sheet: DataFrame) -> DataFrame:
    """Find labels that differ from the most frequent (``preferred``) spelling only in padding, case or Unicode form."""

    @F.pandas_udf("string")
    def normalize_nfc(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda label: unicodedata.normalize("NFC", label), na_action="ignore"
        )

    field = F.create_map(
        *(F.lit(name) for pair in LABEL_COLUMNS.items() for name in pair)
    )[F.col("dimension")]
    spellings = materialize(
        sheet_labels(hr_sheet, sport_sheet)
        .where(F.col("name").isNotNull())
        .withColumns({"field": field, "plain": normalize_nfc(F.lower(F.trim("name")))})
    )
    preferred_spellings = spellings.groupBy("field", "plain").agg(
        F.min_by("name", F.struct(-F.col("sheet_rows"), "first_row_no")).alias(
            "preferred"
        )
    )
    return (
        spellings.join(preferred_spellings, ["field", "plain"])
        .where(F.col("name") != F.col("preferred"))
        .select("field", F.col("name").alias("label"), "preferred", "sheet_rows")
    )
