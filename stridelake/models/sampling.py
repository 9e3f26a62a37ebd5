"""Random samples for auditing self-declared commute modes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.benefits import is_bonus_eligible
from stridelake.operators.ordering import number_rows_per_group
from stridelake.plans.benefits.snapshot import with_movement_means
from stridelake.policy import Policy


def draw_audit_sample(
    employees: DataFrame,
    movement_means: DataFrame,
    policy: Policy,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Sample ``fraction`` of each business unit's bonus ``recipients``, rounded to the nearest integer and at least one.

    Rows with the lowest hash of seed and id are selected, so the sample is independent of input order and partitioning.
    """
    recipients = with_movement_means(employees, movement_means).filter(
        is_bonus_eligible("id_movement_means", policy)
    )
    hashed_df = recipients.select(
        "id_employee", "id_bu", F.xxhash64(F.lit(seed), "id_employee").alias("ticket")
    )
    stratum_sizes = hashed_df.groupBy(F.col("id_bu").alias("unit")).agg(
        F.count("*").alias("recipients")
    )
    return (
        number_rows_per_group(hashed_df, ["id_bu"], ["ticket", "id_employee"], "draw")
        .join(stratum_sizes, F.col("id_bu").eqNullSafe(F.col("unit")))
        .filter(
            F.col("draw")
            <= F.greatest(F.rint(fraction * F.col("recipients")), F.lit(1))
        )
        .select("id_employee", "id_bu", "recipients")
    )
