"""Read and decode the change data capture (CDC) log of the activity table.

A message value is UTF-8 JSON whose ``payload`` holds ``op`` (c, r, u or d), ``ts_ms`` and the ``before``
and ``after`` row images, with dates in epoch microseconds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.flags import first_true_condition_name
from stridelake.functions.numbers import is_finite
from stridelake.functions.times import from_epoch_micros, from_instant
from stridelake.operators.documents import parse_json_document
from stridelake.schemas import ACTIVITIES, ACTIVITY_VALUES, CHANGE_LOG, Schema, to_ddl
from stridelake.sources.streams import read_file_stream

IMAGE_SCHEMA = {**ACTIVITIES, "start_date": "bigint", "end_date": "bigint"}

POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("log_ts", "log_partition", "log_offset")

# Start at the earliest offset, process any backlog in bounded batches, and continue if the broker has dropped messages.
KAFKA_OPTIONS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": "1000000",
    "failOnDataLoss": "false",
}


def read_change_stream(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the change log from a Kafka topic (``"kafka"``) or the directory ``options["path"]`` (``"parquet"``)."""
    if source_format == "parquet":
        return read_file_stream(spark, options["path"], CHANGE_LOG)
    if source_format == "kafka":
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**{**KAFKA_OPTIONS, **options})
            .load()
        )
    raise ValueError(
        f"the change log is read from 'kafka' or 'parquet', not from {source_format!r}"
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the change log schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        from_instant("timestamp").alias("log_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def decode_changes(log_df: DataFrame, image_schema: Schema = IMAGE_SCHEMA) -> DataFrame:
    """Add ``kind``, ``op``, ``ts_ms``, ``before_id`` and the ``after`` image to every message.

    ``kind`` is 'tombstone' for a null value, 'change' for complete JSON whose payload is an object, and 'malformed'
    otherwise. The other columns are populated only for changes. Supports batch and streaming DataFrames.
    """
    payload_ddl = f"struct<op string, ts_ms bigint, before struct<id bigint>, after struct<{to_ddl(image_schema)}>>"
    kind_conditions = {
        "tombstone": F.col("msg_value").isNull(),
        "change": F.col("document.payload").isNotNull(),
    }
    after = F.col("document.payload.after")
    for name in (
        name for name, data_type in image_schema.items() if data_type == "double"
    ):
        # The parser returns infinity for numbers that overflow a double.
        after = after.withField(name, F.when(is_finite(after[name]), after[name]))
    return parse_json_document(
        log_df, "msg_value", f"struct<payload {payload_ddl}>"
    ).select(
        *log_df.columns,
        first_true_condition_name(kind_conditions, "malformed").alias("kind"),
        "document.payload.op",
        "document.payload.ts_ms",
        F.col("document.payload.before.id").alias("before_id"),
        after.alias("after"),
    )


def filter_upserts(changes_df: DataFrame) -> DataFrame:
    """Return the messages that have an after image."""
    return changes_df.filter(F.col("after").isNotNull())


def after_image(changes_df: DataFrame) -> DataFrame:
    """Select each message's raw after image, regardless of ``op``. All columns are null if it has none."""
    return changes_df.select("after.*")


def with_typed_image(changes_df: DataFrame) -> DataFrame:
    """Flatten the after image of decoded messages into the typed columns of the activity table."""
    flattened_df = changes_df.select(
        "*", F.col("after").isNotNull().alias("has_after"), "after.*"
    ).drop("after")
    date_cols = (
        name for name in ("start_date", "end_date") if name in flattened_df.columns
    )
    return flattened_df.withColumns(
        {name: from_epoch_micros(name) for name in date_cols}
    )


def decode_typed_changes(
    log_df: DataFrame, values: Sequence[str] = ACTIVITY_VALUES
) -> DataFrame:
    """Decode the change log into flat, typed rows, parsing only ``id`` and the ``values`` columns of each image."""
    return with_typed_image(
        decode_changes(log_df, {name: IMAGE_SCHEMA[name] for name in ("id", *values)})
    )
