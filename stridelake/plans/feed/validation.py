"""Validation rules for feed responses. Each response is accepted or rejected as a whole.

Date order, distance, and whether an activity belongs to the requested employee are not validated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import first_true_condition_name, true_condition_names
from stridelake.operators.lookups import with_exists_flag
from stridelake.operators.quality import expect_in_set, validate_groups
from stridelake.policy import Policy
from stridelake.schemas import ACTIVITY_VALUES, FEED_RESPONSES
from stridelake.scratch import materialize
from stridelake.session import run_in_background
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable
from stridelake.sinks.store import Store
from stridelake.sources.feed import explode_responses

RESPONSE_ERRORS = ("failed", "unreadable", "empty")
ELEMENT_ERRORS = (
    "sport_out_of_range",
    "bad_dates",
    "missing_dates",
    "unknown_employees",
    "unknown_sports",
)

# Request ids may restart with each fetch run, so they are not unique on their own.
_RESPONSE_KEY = ("request_id", "fetched_at")


def quarantine_table(store: Store) -> RangePartitionedTable:
    """Return the quarantine table of raw invalid responses and their ``failed_rules``."""
    columns = {**FEED_RESPONSES, "failed_rules": "array<string>"}
    return store.ranged(
        "quarantined_responses", TableLayout(columns, "date(fetched_at)")
    )


def _quarantine(responses: DataFrame, refused: DataFrame, store: Store) -> None:
    quarantine_table(store).append_missing(
        responses.join(refused, "request_id"), _RESPONSE_KEY
    )


def extract_readable_elements(responses: DataFrame, store: Store) -> DataFrame:
    """Quarantine failed and unreadable responses in raw form, and return the elements of the rest."""
    exploded = materialize(explode_responses(responses))
    unreadable = exploded.filter(F.col("reading").isin("failed", "unreadable")).select(
        "request_id", "reading"
    )
    store.table("unreadable_responses").append_missing(
        responses.join(unreadable, "request_id"), _RESPONSE_KEY
    )
    return exploded.filter(F.col("pos").isNotNull())


def flag_validation_errors(
    responses: DataFrame, employees: DataFrame, sports: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per element (or per response with no elements), with a boolean column for each error type."""
    elements = with_exists_flag(
        explode_responses(responses),
        "id_employee",
        employees,
        "id_employee",
        "known_employee",
    )
    return with_exists_flag(elements, "id_sport", sports, "id", "known_sport").select(
        "request_id",
        "pos",
        *ACTIVITY_VALUES,
        *((F.col("reading") == error).alias(error) for error in RESPONSE_ERRORS),
        (~expect_in_set("id_sport", policy.valid_sport_ids)).alias(
            "sport_out_of_range"
        ),
        F.col("bad_date").alias("bad_dates"),
        F.col("missing_date").alias("missing_dates"),
        (F.col("pos").isNotNull() & ~F.col("known_employee")).alias(
            "unknown_employees"
        ),
        (F.col("id_sport").isNotNull() & ~F.col("known_sport")).alias("unknown_sports"),
    )


def summarize_validation(flagged: DataFrame) -> DataFrame:
    """Return one row per response with its ``verdict``, number of ``elements``, and count of each element error."""
    counts = flagged.groupBy("request_id", *RESPONSE_ERRORS).agg(
        F.count("pos").alias("elements"),
        *(F.count_if(error).alias(error) for error in ELEMENT_ERRORS),
    )
    conditions = {
        **{error: F.col(error) for error in RESPONSE_ERRORS},
        "rejected": F.greatest(*ELEMENT_ERRORS) > 0,
    }
    verdict = first_true_condition_name(conditions, "accepted")
    return counts.select(
        "request_id", verdict.alias("verdict"), "elements", *ELEMENT_ERRORS
    )


def validate_and_route_responses(
    responses: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    store: Store,
    policy: Policy,
) -> DataFrame:
    """Store the accepted responses, quarantine the rest, and return the validation summary."""
    summary = materialize(
        summarize_validation(
            flag_validation_errors(responses, employees, sports, policy)
        )
    )
    rules = {
        **{error: F.col("verdict") == error for error in RESPONSE_ERRORS},
        **{error: F.col(error) > 0 for error in ELEMENT_ERRORS},
    }
    rejected = summary.filter(F.col("verdict") != "accepted").select(
        "request_id", true_condition_names(rules).alias("failed_rules")
    )
    _quarantine(responses, rejected, store)
    accepted = responses.join(rejected, "request_id", "left_anti")
    store.table("accepted_responses", FEED_RESPONSES).append_missing(
        accepted, _RESPONSE_KEY
    )
    return summary


def extract_valid_elements(
    responses: DataFrame,
    employees: DataFrame,
    sports: DataFrame,
    store: Store,
    policy: Policy,
) -> DataFrame:
    """Quarantine invalid responses idempotently, and return the elements of the valid ones."""
    flagged = materialize(flag_validation_errors(responses, employees, sports, policy))
    valid_elements, rejected = validate_groups(
        flagged, "request_id", RESPONSE_ERRORS + ELEMENT_ERRORS
    )
    with run_in_background(
        store.spark, partial(_quarantine, responses, rejected, store)
    ):
        return materialize(valid_elements)
