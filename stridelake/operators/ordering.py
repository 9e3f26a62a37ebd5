"""Row numbering and ordered windows that never put a whole table, or a large group, into one task.

These rows are range-partitioned on their sort order, which splits even a single skewed group into blocks
of roughly equal size. Each block is processed independently, and the values it needs from other blocks
come from a summary with one row per block and group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stridelake.functions import ColumnOrName, as_column
from stridelake.scratch import materialize

# Session config for the row count above which a window group is split into blocks.
LARGE_GROUP_ROWS_CONF = "spark.stridelake.largeGroupRows"
_DEFAULT_LARGE_GROUP_ROWS = "50000"

_BLOCK = "_block"
_INDEX = "_index"
_GROUP = "_group"
_UNSPLIT_BLOCK = -1

# monotonically_increasing_id() stores the row's index within its partition in these bits.
_INDEX_MASK = (1 << 33) - 1


def _sorted_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add each row's block id and index in that block. Range boundaries are sampled, so the result is materialized."""
    blocks = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index = F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        blocks.withColumns({_BLOCK: F.spark_partition_id(), _INDEX: index})
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. ``order`` must have no ties."""
    blocks = _sorted_blocks(df, order)
    block_sizes = dict(blocks.groupBy(_BLOCK).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=start,
    )
    block_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_BLOCK)
    ]
    return blocks.withColumn(output_column, block_offset + F.col(_INDEX)).drop(
        _BLOCK, _INDEX
    )


def assign_ids(
    df: DataFrame, order: Sequence[ColumnOrName], existing: DataFrame
) -> DataFrame:
    """Assign sequential ids starting after the maximum ``id`` in ``existing``. Assumes a single writer."""
    max_id = existing.agg(F.max("id")).first()[0]
    return number_rows(df, order, "id", start=(max_id or 0) + 1)


def union_in_order(*dfs: DataFrame, name: str = "part_no") -> DataFrame:
    """Union DataFrames by column name, recording each input's position in the ``name`` column for sorting."""
    numbered = (df.withColumn(name, F.lit(index)) for index, df in enumerate(dfs))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered
    )


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated block by block.

    ``scan`` runs once over the rows of a block and once over the block summaries; ``combine`` merges
    the two results.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: ColumnOrName) -> BlockWindowFunction:
    """Return a lag function: a struct of ``columns`` from the previous row, or null on a group's first row."""
    return BlockWindowFunction(
        F.struct(*columns),
        scan=lambda value, window: F.lag(value).over(window),
        summarise=lambda value: F.max_by(value, _INDEX),
        combine=F.coalesce,
    )


def next_row(*columns: ColumnOrName) -> BlockWindowFunction:
    """Return a lead function: a struct of ``columns`` from the next row, or null on a group's last row."""
    return BlockWindowFunction(
        F.struct(*columns),
        scan=lambda value, window: F.lead(value).over(window),
        summarise=lambda value: F.min_by(value, _INDEX),
        combine=F.coalesce,
    )


def max_before(value: ColumnOrName) -> BlockWindowFunction:
    """Return a running maximum of ``value`` over the group's preceding rows; null if there are none."""
    return BlockWindowFunction(
        as_column(value),
        scan=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarise=F.max,
        combine=F.greatest,
    )


def sum_before(value: ColumnOrName) -> BlockWindowFunction:
    """Return a running sum of ``value`` over the group's preceding rows; 0 if there are none."""
    return BlockWindowFunction(
        as_column(value),
        scan=lambda value, window: F.zeroifnull(
            F.sum(value).over(_preceding_rows(window))
        ),
        summarise=F.sum,
        combine=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


class SplitWindow:
    """``Window.partitionBy(keys).orderBy(order)`` for groups of any size.

    Group sizes are computed first, and only large groups are split into blocks. If there are none, this is a
    regular window. The input is read more than once, so materialize it if it is expensive to compute.

    The ``rows`` attribute is the input plus two helper columns. It may be filtered or given new columns between
    calls to :meth:`evaluate`, which then all share one shuffle.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ):
        self._group = F.struct(*keys)
        self._in_block = Window.partitionBy(_BLOCK, *keys).orderBy(*order)
        unsplit_columns = {_BLOCK: F.lit(_UNSPLIT_BLOCK), _INDEX: F.lit(0)}
        large_groups = _find_large_groups(df, keys) if keys else None
        self._is_cut = not keys or large_groups is not None
        if not keys:
            self.rows = _sorted_blocks(df, order)
        elif large_groups is None:
            self.rows = df.withColumns(unsplit_columns)
        else:
            is_large = self._group == F.col(_GROUP)
            blocks = _sorted_blocks(
                df.join(F.broadcast(large_groups), is_large, "left_semi"),
                [*keys, *order],
            )
            self.rows = blocks.unionByName(
                df.join(F.broadcast(large_groups), is_large, "left_anti").withColumns(
                    unsplit_columns
                )
            )

    def evaluate(self, df: DataFrame, **window_funcs: BlockWindowFunction) -> DataFrame:
        """Add one column per window function to ``df``, which must derive from ``self.rows``."""
        local_results = df.withColumns(
            {
                name: func.scan(func.value, self._in_block)
                for name, func in window_funcs.items()
            }
        )
        if not self._is_cut:
            return local_results
        combined = {
            name: func.combine(F.col(name), F.col("_outside")[name])
            for name, func in window_funcs.items()
        }
        return (
            local_results.withColumn(_GROUP, self._group)
            .join(
                F.broadcast(self._from_other_blocks(df, window_funcs)),
                [_GROUP, _BLOCK],
                "left",
            )
            .withColumns(combined)
            .select(local_results.columns)
        )

    def _from_other_blocks(
        self, df: DataFrame, window_funcs: dict[str, BlockWindowFunction]
    ) -> DataFrame:
        """Compute the contribution of the other blocks for each group and block.

        The large group count and the block count are both bounded by the shuffle partition count, and each block
        holds a contiguous range of groups. The result therefore has at most two rows per partition for any input.
        """
        summaries = (
            df.filter(F.col(_BLOCK) != _UNSPLIT_BLOCK)
            .groupBy(self._group.alias(_GROUP), _BLOCK)
            .agg(
                *(
                    func.summarise(func.value).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        cross_block_window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
        cross_block_exprs = (
            func.scan(F.col(name), cross_block_window).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries.select(
            _GROUP, _BLOCK, F.struct(*cross_block_exprs).alias("_outside")
        )


def _find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the largest groups above the row threshold, capped at the number of shuffle partitions.

    Any group beyond that cap is no larger than an average partition, so it does not need splitting.
    """
    spark = df.sparkSession
    row_threshold = int(
        spark.conf.get(LARGE_GROUP_ROWS_CONF, _DEFAULT_LARGE_GROUP_ROWS)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > row_threshold)
    )
    largest_groups = (
        group_sizes.orderBy(F.desc("_size"))
        .limit(num_partitions)
        .select(F.struct(*keys).alias(_GROUP))
    )
    arrow_table = largest_groups.toArrow()
    return (
        spark.createDataFrame(arrow_table, largest_groups.schema)
        if arrow_table.num_rows
        else None
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **window_funcs: BlockWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted by ``order``."""
    window = SplitWindow(df, keys, order)
    return window.evaluate(window.rows, **window_funcs).drop(_BLOCK, _INDEX)


def number_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Number the rows of each group consecutively from 1."""
    indexed = with_window_columns(
        df, keys, order, **{output_column: sum_before(F.lit(1))}
    )
    return indexed.withColumn(output_column, F.col(output_column) + 1)
