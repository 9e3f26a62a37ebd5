"""Deterministic, bounded-size sampling for training classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.lookups import join_skewed

_HASH_RANGE = 1 << 62


def bounded_sample(
    df: DataFrame, max_rows: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows from each non-null stratum, selected by content hash.

    Rows are prefiltered map-side to about twice that number, so the shuffle does not grow with the table.
    """
    hashed = df.select(
        *strata,
        F.struct("*").alias("_row"),
        F.pmod(F.xxhash64("*"), F.lit(_HASH_RANGE)).alias("_draw")
    )
    if strata:
        hashed = join_skewed(
            hashed, df.groupBy(*strata).agg(F.count("*").alias("_rows")), strata
        )
    else:
        hashed = hashed.withColumn("_rows", F.lit(max(df.count(), 1)))
    candidates = hashed.filter(
        F.col("_draw") / _HASH_RANGE < 2 * max_rows / F.col("_rows")
    ).distinct()
    if not strata:
        return candidates.orderBy("_draw").limit(max_rows).select("_row.*")
    row_number = F.row_number().over(Window.partitionBy(*strata).orderBy("_draw"))
    return (
        candidates.withColumn("_place", row_number)
        .filter(F.col("_place") <= max_rows)
        .select("_row.*")
    )
