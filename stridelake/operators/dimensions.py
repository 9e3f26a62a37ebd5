"""Build and extend dimension tables from denormalized rows, and map labels to surrogate ids.

Multiple dimensions are processed in one pass, in long format with a ``dimension`` column. Label matching
is exact and null-safe: case, whitespace and Unicode normalization form are all significant.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.lookups import anti_join_null_safe
from stridelake.operators.ordering import number_rows_per_group
from stridelake.scratch import materialize


def distinct_labels(
    df: DataFrame,
    label_columns: Mapping[str, str],
    order: str = "row_no",
    keep_null: bool = True,
) -> DataFrame:
    """Return one row per ``dimension`` and ``name``, with its ``first_row_no`` and row count (``sheet_rows``).

    ``label_columns`` maps each dimension to the column that holds its labels.
    """
    renamed = df.select(
        order,
        *(F.col(column).alias(dimension) for dimension, column in label_columns.items())
    )
    unpivoted = renamed.unpivot(order, list(label_columns), "dimension", "name")
    if not keep_null:
        unpivoted = unpivoted.filter(F.col("name").isNotNull())
    return unpivoted.groupBy("dimension", "name").agg(
        F.min(order).alias("first_row_no"), F.count("*").alias("sheet_rows")
    )


def build_dimensions(labels: DataFrame) -> DataFrame:
    """Assign distinct labels a 1-based ``id`` within their dimension, in order of first appearance."""
    return number_rows_per_group(
        materialize(labels), ["dimension"], ["first_row_no"], "id"
    )


def find_new_labels(labels: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct labels missing from ``existing``, with ids continuing from their dimension's maximum."""
    max_ids = existing.groupBy("dimension").agg(F.max("id").alias("_greatest"))
    return (
        build_dimensions(anti_join_null_safe(labels, existing, ["dimension", "name"]))
        .join(max_ids, "dimension", "left")
        .select(
            "dimension", (F.zeroifnull("_greatest") + F.col("id")).alias("id"), "name"
        )
    )


def encode_dimension(
    df: DataFrame, labels: DataFrame, label_column: str, id_column: str
) -> DataFrame:
    """Look up the id for ``label_column`` and add it as ``id_column``. Duplicate labels use the smallest id."""
    label_ids = labels.groupBy(F.col("name").alias("_label")).agg(
        F.min("id").alias(id_column)
    )
    return df.join(
        label_ids, F.col(label_column).eqNullSafe(F.col("_label")), "left"
    ).drop("_label")
