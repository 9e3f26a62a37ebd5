"""Fetch each employee's activities from the feed service and parse the JSON responses."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.flags import first_true_condition_name
from stridelake.functions.numbers import is_finite
from stridelake.functions.parsing import parse_timestamp
from stridelake.functions.times import day_of
from stridelake.operators.documents import parse_json_document
from stridelake.operators.picking import top_per_key
from stridelake.operators.quality import expect_type
from stridelake.schemas import ACTIVITY_VALUES
from stridelake.sources.services import Request, Service, call_each

HTTP_OK = 200
MAX_ATTEMPTS = 2

# A string field would coerce any JSON value to text, so parse these as variants and validate their types.
_TEXT_FIELDS = ("start_date", "end_date", "comment")
_BODY_SCHEMA = (
    "array<struct<id_employee bigint, id_sport bigint, distance double,"
    " start_date variant, end_date variant, comment variant>>"
)


def fetch_activities(requests: DataFrame, service: Service) -> DataFrame:
    """Call the service for each request, retrying once if the status is not 200.

    The client takes ``{"id_employee": ..., "run_day": ...}`` and returns ``{"http_status": ...,
    "body": ...}``. Adds ``attempts``, the last ``http_status`` and ``body``, and ``succeeded``.
    """
    responses = call_each(
        requests,
        service,
        "struct<http_status int, body string>",
        max_attempts=MAX_ATTEMPTS,
        accept=lambda response: response is not None
        and response["http_status"] == HTTP_OK,
    )
    succeeded = F.col("reply.http_status").eqNullSafe(HTTP_OK).alias("succeeded")
    return responses.select(
        *requests.columns, "attempts", "reply.http_status", "reply.body", succeeded
    )


def recorded_feed(responses: DataFrame) -> Service:
    """Build a replay service that returns the nth recorded response for an employee and day on attempt n."""
    keys = ["id_employee", "run_day"]
    ranked = top_per_key(
        responses.withColumn("run_day", day_of("fetched_at")),
        keys,
        ["request_id"],
        MAX_ATTEMPTS,
    )
    attempt_responses = (
        F.first(
            F.when(F.col("place") == attempt, F.struct("http_status", "body")),
            ignorenulls=True,
        )
        for attempt in range(1, MAX_ATTEMPTS + 1)
    )
    recorded = ranked.groupBy(*keys).agg(F.array(*attempt_responses).alias("recorded"))

    def client(request: Request) -> dict[str, Any]:
        response = request["recorded"] and request["recorded"][request["attempt"] - 1]
        if response is None:
            raise TimeoutError("no recorded response")
        return response

    return Service(
        lambda: client, context=lambda requests: requests.join(recorded, keys, "left")
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one typed row per element, or one row with a null ``pos`` if there are none.

    ``reading`` is 'failed' if the status is not 200, 'unreadable' if the body is not a complete array of
    objects with the expected JSON field types, and otherwise 'empty' or 'read'. An invalid date string becomes
    null and sets ``bad_date``; a null or absent date sets ``missing_date``. A distance that overflows a double
    becomes null.
    """
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
    parsed = parse_json_document(
        responses, F.when(succeeded, F.col("body")), _BODY_SCHEMA
    )
    readable = F.coalesce(
        F.col("well_typed") & F.forall("document", _is_valid_activity), F.lit(False)
    )
    status_conditions = {
        "failed": ~succeeded,
        "unreadable": ~readable,
        "empty": F.array_size("document") == 0,
    }
    elements = parsed.withColumn(
        "reading", first_true_condition_name(status_conditions, "read")
    ).select(
        "request_id",
        F.col("id_employee").alias("requested_employee"),
        "fetched_at",
        "reading",
        F.posexplode_outer(F.when(F.col("reading") == "read", F.col("document"))).alias(
            "pos", "element"
        ),
    )
    flattened = elements.select("*", "element.*").withColumns(
        {f"{name}_text": F.col(name).cast("string") for name in _TEXT_FIELDS}
    )
    typed = flattened.withColumns(
        {name: parse_timestamp(f"{name}_text") for name in ("start_date", "end_date")}
    )
    dates_valid = expect_type("start_date_text", "start_date") & expect_type(
        "end_date_text", "end_date"
    )
    dates_present = (
        F.col("start_date_text").isNotNull() & F.col("end_date_text").isNotNull()
    )
    distance = F.when(is_finite(F.col("distance")), F.col("distance"))
    return typed.withColumns(
        {"comment": F.col("comment_text"), "distance": distance}
    ).select(
        *elements.drop("element").columns,
        *ACTIVITY_VALUES,
        (~dates_valid).alias("bad_date"),
        (F.col("pos").isNotNull() & ~dates_present).alias("missing_date"),
    )


def parse_activities(responses: DataFrame) -> DataFrame:
    """Return one typed row per activity in the valid responses. Supports batch and streaming DataFrames."""
    return explode_responses(responses).filter(F.col("pos").isNotNull())


def _is_valid_activity(element: Column) -> Column:
    is_valid = element.isNotNull()
    for name in _TEXT_FIELDS:
        is_valid &= element[name].isNull() | F.schema_of_variant(element[name]).isin(
            "STRING", "VOID"
        )
    return is_valid
