"""Row-level expectations, all-or-nothing group validation, and table constraints."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column
from stridelake.functions.flags import true_condition_names
from stridelake.operators.lookups import batch_range_filter


def expect_in_set(column: ColumnOrName, values: Iterable[int | str]) -> Column:
    """Check that the value is one of ``values``. Nulls pass."""
    return F.coalesce(as_column(column).isin(*values), F.lit(True))


def expect_type(raw: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check that the ``raw`` string produced a non-null ``parsed`` value. Null inputs pass."""
    return as_column(raw).isNull() | as_column(parsed).isNotNull()


def coerce_types(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Parse string columns in place. Unparseable values become null, with the raw text kept in the ``unread`` map."""
    parsed = df.withColumns(
        {
            "unread": F.struct(*parsers),
            **{name: parse(name) for name, parse in parsers.items()},
        }
    )
    raw_values = {name: F.col("unread")[name] for name in parsers}
    empty_map = F.create_map().cast("map<string, string>")
    failures = (
        F.when(expect_type(raw, name), empty_map).otherwise(
            F.create_map(F.lit(name), raw)
        )
        for name, raw in raw_values.items()
    )
    return parsed.withColumn("unread", F.map_concat(*failures))


def validate_groups(
    df: DataFrame, key: str, error_flags: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Reject every ``key`` group in which any row has one of the boolean ``error_flags`` columns set.

    Returns the rows of the accepted groups, and one row per rejected group with its ``failed_rules``.
    Only invalid rows are shuffled to find the rejected groups.
    """
    error_flags = list(error_flags)
    rejected = (
        df.filter(reduce(Column.__or__, map(F.col, error_flags)))
        .groupBy(key)
        .agg(
            true_condition_names({flag: F.bool_or(flag) for flag in error_flags}).alias(
                "failed_rules"
            )
        )
    )
    return df.join(rejected, key, "left_anti").drop(*error_flags), rejected


@dataclass(frozen=True)
class Constraints:
    """Relational integrity constraints for a table.

    Attributes:
        primary_key: The integer column that must be unique and non-null.
        not_null: The other columns that must be non-null.
        foreign_keys: Maps each foreign key column to its parent table and referenced key. Nulls are allowed.
    """

    primary_key: str
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def find_orphan_rows(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Return the rows whose non-null ``foreign_key`` has no matching ``parent_key`` in ``parent``."""
    parent_keys = parent.select(F.col(parent_key).alias("_key"))
    return df.filter(F.col(foreign_key).isNotNull()).join(
        parent_keys, F.col(foreign_key) == F.col("_key"), "left_anti"
    )


def constraint_violations(
    df: DataFrame,
    constraints: Constraints,
    parents: Mapping[str, DataFrame],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Find the constraints that ``df`` violates, on its own or when appended to ``existing``.

    Returns one row per ``rule``, ``column_name`` and offending ``value``, with the affected ``row_count``.
    """
    primary_key = constraints.primary_key
    foreign_keys = constraints.foreign_keys
    column = F.col("column_name")
    value = F.col("value")

    def select_keys(table: DataFrame, table_key: str, checked_column: str) -> DataFrame:
        return table.select(
            F.lit(checked_column).alias("column_name"),
            F.col(table_key).cast("bigint").alias("value"),
        )

    # All checks share one pass and one join. For non-key NOT NULL columns, only nullness matters.
    values = {name: F.when(F.col(name).isNotNull(), 0) for name in constraints.not_null}
    values |= {
        name: F.col(name).cast("bigint") for name in (primary_key, *foreign_keys)
    }
    value_counts = (
        df.withColumns(values)
        .unpivot([], list(values), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    known_keys = reduce(
        DataFrame.union,
        (
            select_keys(parents[parent], parent_key, name)
            for name, (parent, parent_key) in foreign_keys.items()
        ),
        select_keys(
            (
                df.limit(0)
                if existing is None
                else existing.filter(batch_range_filter(df, primary_key))
            ),
            primary_key,
            primary_key,
        ),
    )
    rules = {
        "null_value": column.isin(primary_key, *constraints.not_null) & value.isNull(),
        "repeated_key": (column == primary_key)
        & value.isNotNull()
        & (F.col("row_count") > 1),
        "stored_key": (column == primary_key) & F.col("known"),
        "unknown_parent": column.isin(*foreign_keys)
        & value.isNotNull()
        & F.col("known").isNull(),
    }
    return value_counts.join(
        known_keys.withColumn("known", F.lit(True)), ["column_name", "value"], "left"
    ).select(
        F.explode(true_condition_names(rules)).alias("rule"),
        "column_name",
        "value",
        "row_count",
    )
