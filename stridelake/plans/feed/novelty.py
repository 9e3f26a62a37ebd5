"""Deduplicate feed activities by their natural key: employee and start time."""

from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import is_distinct_from
from stridelake.operators.lookups import join_skewed, prune_to_batch, get_existing_keys
from stridelake.operators.picking import first_per_key
from stridelake.operators.precedence import find_suppressed_items
from stridelake.schemas import NATURAL_KEY
from stridelake.scratch import materialize

FEED_ORDER = ["request_id", "pos"]

DedupMode = Literal["first_row", "row"]

_COMPARED_COLUMNS = {
    "sport_differs": "id_sport",
    "distance_differs": "distance",
    "end_differs": "end_date",
    "comment_differs": "comment",
}


def first_per_response(elements: DataFrame) -> DataFrame:
    return elements.filter(F.col("pos") == 0)


def filter_new_activities(
    elements: DataFrame, existing: DataFrame, mode: DedupMode = "first_row"
) -> DataFrame:
    """Return the feed elements to insert, as if responses were processed sequentially by ``request_id``.

    With ``"row"``, each element is inserted unless its key already exists. With ``"first_row"``, a response
    is skipped entirely if its first element's key already exists, and inserted in full otherwise.
    """
    if mode not in get_args(DedupMode):
        raise ValueError(f"mode is 'first_row' or 'row', not {mode!r}")
    if mode == "row":
        existing_keys = get_existing_keys(
            existing, elements, NATURAL_KEY, span="start_date"
        )
        return first_per_key(elements, NATURAL_KEY, FEED_ORDER).join(
            existing_keys, NATURAL_KEY, "left_anti"
        )
    return elements.join(
        _responses_with_new_first_row(elements, existing), "request_id", "left_semi"
    )


def _responses_with_new_first_row(
    elements: DataFrame, existing: DataFrame
) -> DataFrame:
    # Among responses with the same first activity, only the earliest is a candidate: whether it is inserted
    # or skipped, that key exists afterwards. Existing keys go through the same shuffle to avoid a join.
    first_rows = first_per_response(elements).select(*NATURAL_KEY, "request_id")
    existing_keys = prune_to_batch(
        existing.select(*NATURAL_KEY), first_rows, NATURAL_KEY, span="start_date"
    )
    candidates = materialize(
        first_rows.unionByName(
            existing_keys.withColumn("known", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*NATURAL_KEY)
        .agg(F.min("request_id").alias("item"), F.count("known").alias("known"))
        .filter(F.col("known") == 0)
        .drop("known")
    )
    # A candidate is suppressed if its first activity appears at a later position in an earlier candidate that
    # is itself inserted. Candidates have distinct first activities, so each element matches at most one.
    suppression_edges = (
        elements.filter(F.col("pos") > 0)
        .join(candidates, NATURAL_KEY)
        .filter(F.col("request_id") < F.col("item"))
        .select(
            F.col("id_employee").alias("cluster"),
            "item",
            F.col("request_id").alias("rival"),
        )
        .join(candidates.select(F.col("item").alias("rival")), "rival", "left_semi")
    )
    return candidates.join(
        find_suppressed_items(suppression_edges), "item", "left_anti"
    ).select(F.col("item").alias("request_id"))


def find_first_row_errors(elements: DataFrame, existing: DataFrame) -> DataFrame:
    """Return first-row deduplication errors: new elements dropped ('lost') and duplicates inserted ('doubled')."""
    actual = materialize(
        filter_new_activities(elements, existing, "first_row").select(
            *FEED_ORDER, *NATURAL_KEY
        )
    )
    expected = materialize(
        filter_new_activities(elements, existing, "row").select(actual.columns)
    )
    correct_inserts = first_per_key(actual, NATURAL_KEY, FEED_ORDER).join(
        expected, NATURAL_KEY, "left_semi"
    )
    missing = expected.join(correct_inserts, NATURAL_KEY, "left_anti").withColumn(
        "error", F.lit("lost")
    )
    duplicates = actual.join(correct_inserts, FEED_ORDER, "left_anti").withColumn(
        "error", F.lit("doubled")
    )
    return duplicates.unionByName(missing)


def find_conflicts(elements: DataFrame, existing: DataFrame) -> DataFrame:
    """Return elements that differ from their stored activity (lowest id if several match), with per-column flags."""
    incoming = elements.dropna(subset=NATURAL_KEY)
    stored = (
        first_per_key(
            prune_to_batch(existing, incoming, NATURAL_KEY, span="start_date"),
            NATURAL_KEY,
            ["id"],
        )
        .join(incoming.select(*NATURAL_KEY).distinct(), NATURAL_KEY)
        .select(
            *NATURAL_KEY, "id", F.struct(*_COMPARED_COLUMNS.values()).alias("stored")
        )
    )
    flags = (
        is_distinct_from(column, F.col("stored")[column]).alias(flag)
        for flag, column in _COMPARED_COLUMNS.items()
    )
    return (
        join_skewed(incoming, stored, NATURAL_KEY)
        .select(*FEED_ORDER, "id", *flags)
        .filter(F.greatest(*_COMPARED_COLUMNS))
    )
