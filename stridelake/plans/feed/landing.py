"""Fetch the feed once and land the raw responses for downstream stages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.ordering import number_rows
from stridelake.schemas import FEED_RESPONSES
from stridelake.sinks.store import Store
from stridelake.sources.feed import fetch_activities
from stridelake.sources.services import Service

_RAW_RESPONSES_SCHEMA = {
    "id_employee": "bigint",
    "run_day": "date",
    "attempts": "int",
    "http_status": "int",
    "body": "string",
    "succeeded": "boolean",
}


def land_raw_responses(
    employees: DataFrame, run_days: Sequence[date], service: Service, store: Store
) -> DataFrame:
    """Fetch the feed for each employee and run day, and return the stored responses for those days.

    Responses are partitioned by run day. Requests that already have a stored response are skipped.
    """
    table = store.table("feed_answers", _RAW_RESPONSES_SCHEMA)
    in_run_days = F.col("run_day").isin(*run_days)
    requests = employees.select(
        "id_employee",
        F.explode(F.lit(list(run_days)).cast("array<date>")).alias("run_day"),
    )
    pending = requests.join(
        table.read().filter(in_run_days), ["id_employee", "run_day"], "left_anti"
    )
    table.append(fetch_activities(pending, service), partition_by=["run_day"])
    return table.read().filter(in_run_days)


def to_feed_responses(raw_responses: DataFrame) -> DataFrame:
    """Convert landed responses to the ingestion schema, numbered in processing order: run day, then employee id."""
    numbered = number_rows(raw_responses, ["run_day", "id_employee"], "request_id")
    return numbered.withColumn(
        "fetched_at", F.col("run_day").cast("timestamp_ntz")
    ).select(*FEED_RESPONSES)
