"""The table store: a root directory that holds the jobs' tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.folders import Folder
from stridelake.functions.flags import true_condition_names
from stridelake.operators.quality import Constraints, constraint_violations
from stridelake.schemas import LABEL_TABLES, OPERATIONAL_TABLES, Schema
from stridelake.session import run_concurrently
from stridelake.sinks.base import StoredTable
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable
from stridelake.sinks.tables import Table

# The commute mode and the declared sport of an employee are deliberately not foreign keys.
CONSTRAINTS = {
    **dict.fromkeys(LABEL_TABLES, Constraints("id")),
    "employees": Constraints(
        "id_employee",
        foreign_keys={
            "id_bu": ("business_units", "id"),
            "id_contract_type": ("contract_types", "id"),
        },
    ),
    "activities": Constraints(
        "id",
        not_null=("start_date", "end_date"),
        foreign_keys={
            "id_employee": ("employees", "id_employee"),
            "id_sport": ("sports", "id"),
        },
    ),
}


class ConstraintError(ValueError):
    """Raised when rows are rejected for violating a table's constraints."""


class Store:
    """Provides access to tables by name under one root directory. The six operational tables have declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, job_name: str) -> str:
        """Return the default checkpoint location for a streaming job that writes to this store."""
        return self.path(f"_checkpoints/{job_name}")

    def table_names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
        ]

    def table(self, name: str, schema: Schema | None = None) -> Table:
        return Table(
            self.spark, self.path(name), schema or OPERATIONAL_TABLES.get(name)
        )

    def ranged(self, name: str, layout: TableLayout) -> RangePartitionedTable:
        return RangePartitionedTable(self.spark, self.path(name), layout)

    def open(self, name: str, schema: Schema | None = None) -> StoredTable:
        """Open a table by name, detecting whether it is range-partitioned."""
        return RangePartitionedTable.find(self.spark, self.path(name)) or self.table(
            name, schema
        )

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read the current snapshot of a table of any type."""
        return self.open(name, schema).read()


def ensure_tables(
    store: Store, table_names: Iterable[str] = tuple(OPERATIONAL_TABLES)
) -> None:
    """Create the typed operational tables, leaving existing ones untouched."""
    run_concurrently(store.spark, lambda name: store.table(name).create(), table_names)


def append_rows(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against an operational table's constraints, append it, and return the stored rows.

    If validation fails, nothing is appended, the violations are written to ``constraint_violations`` and
    :class:`ConstraintError` is raised. ``df`` is evaluated several times, so it should be cheap to recompute.
    """
    constraints = CONSTRAINTS[name]
    parent_dfs = {
        parent: store.read(parent) for parent, _ in constraints.foreign_keys.values()
    }
    _raise_on_violations(
        store,
        constraint_violations(df, constraints, parent_dfs, store.read(name)),
        F.lit(name),
    )
    return store.table(name).append(df.select(*OPERATIONAL_TABLES[name]))


def append_labels(
    store: Store, table_names: Iterable[str], new_df: DataFrame, existing_df: DataFrame
) -> None:
    """Like :func:`append_rows`, but validate several label tables together. ``dimension`` names each row's table."""
    combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("dimension", F.col("id").alias("value")).agg(
        F.count("is_new").alias("row_count"), F.count("*").alias("all_rows")
    )
    rules = {
        "null_value": F.col("value").isNull(),
        "repeated_key": F.col("row_count") > 1,
        "stored_key": F.col("all_rows") > F.col("row_count"),
    }
    violation_cols = {
        "rule": F.explode(true_condition_names(rules)),
        "column_name": F.lit("id"),
    }
    _raise_on_violations(
        store,
        counts_df.filter(F.col("row_count") > 0).withColumns(violation_cols),
        F.col("dimension"),
    )

    def append_dimension(name: str) -> None:
        store.table(name).append(
            new_df.filter(F.col("dimension") == name).select(*OPERATIONAL_TABLES[name])
        )

    run_concurrently(store.spark, append_dimension, table_names)


def _raise_on_violations(
    store: Store, violations_df: DataFrame, table_name: Column
) -> None:
    if not violations_df.isEmpty():
        report_df = violations_df.select(
            "rule", "column_name", "value", "row_count", table_name.alias("table_name")
        )
        store.table("constraint_violations").append_missing(
            report_df, report_df.columns
        )
        raise ConstraintError(
            f"nothing was appended; see {store.path('constraint_violations')}"
        )


def publish_tables(
    store: Store, table_names: Iterable[str], database: str | None = None
) -> list[str]:
    """Register tables as views in ``database``, or as temporary views if it is omitted, and return the view names."""
    if database is not None:
        store.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
    views = {
        name: name if database is None else f"{database}.{name}" for name in table_names
    }
    for name, view in views.items():
        store.open(name).publish(view)
    return list(views.values())
