"""The lake's activity table: one row per CDC message, enriched with the sport name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import day_of, epoch_micros, from_epoch_micros
from stridelake.operators.lookups import with_label, anti_join_null_safe
from stridelake.schemas import Schema
from stridelake.scratch import materialize
from stridelake.sinks.base import FOLDED_LOAD
from stridelake.sinks.ranged import TableLayout, RangePartitionedTable
from stridelake.sinks.store import Store
from stridelake.sources.change_log import (
    IMAGE_SCHEMA,
    after_image,
    decode_changes,
    filter_upserts,
)

LAKE_TABLE = "lake_activities"


def to_cdc_images(activities: DataFrame) -> DataFrame:
    """Convert stored activities to CDC row images, with timestamps in epoch microseconds."""
    return activities.withColumns(
        {name: epoch_micros(name) for name in ("start_date", "end_date")}
    )


def enrich_activities(images: DataFrame, sports: DataFrame) -> DataFrame:
    """Replace ``id_sport`` with the sport's ``name``, which is null if the sport is unknown."""
    columns = ["name" if column == "id_sport" else column for column in images.columns]
    return with_label(images, sports, "id_sport", "name").select(columns)


def build_lake_rows(
    change_log: DataFrame,
    sports: DataFrame,
    extra_fields: Schema | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """Return the enriched after image of each CDC message. Updates and duplicates produce additional rows.

    A message without an image produces an all-null row, unless ``drop_empty`` is set. ``extra_fields`` are
    the columns added to the source table since the lake was created.
    """
    changes = decode_changes(change_log, {**IMAGE_SCHEMA, **(extra_fields or {})})
    return enrich_activities(
        after_image(filter_upserts(changes) if drop_empty else changes), sports
    )


def append_changes(
    change_log: DataFrame,
    sports: DataFrame,
    store: Store,
    load_id: str | None = None,
    extra_fields: Schema | None = None,
    drop_empty: bool = False,
) -> None:
    """Append the output of :func:`build_lake_rows` to the lake.

    Existing rows are not rewritten, and return null for new columns.
    """
    store.table(LAKE_TABLE).append(
        build_lake_rows(change_log, sports, extra_fields, drop_empty), load_id
    )


def monthly_table(store: Store) -> RangePartitionedTable:
    """Return the table of distinct, non-empty lake rows by ``start_month``, as of the last :func:`compact`."""
    schema = {**dict(store.read(LAKE_TABLE).dtypes), "start_month": "string"}
    return store.ranged(
        "lake_activities_by_month",
        TableLayout(schema, "start_month", column="start_month"),
    )


def compact(store: Store) -> DataFrame:
    """Merge new lake loads into :func:`monthly_table`, compact their small files, and return the monthly rows.

    Only month partitions with new rows are rewritten. The lake keeps all its rows, including duplicates, and the
    stream can append concurrently. File compaction runs last, so a rerun after an interruption misses no rows.
    """
    lake = store.table(LAKE_TABLE)
    monthly = monthly_table(store)
    if pending_loads := [load_id for load_id in lake.loads() if load_id != FOLDED_LOAD]:
        month = F.substring(
            day_of(from_epoch_micros("start_date")).cast("string"), 1, len("yyyy-MM")
        )
        appended = lake.read_loads(pending_loads)
        has_value = F.greatest(
            *(F.col(column).isNotNull() for column in appended.columns)
        )
        incoming = monthly.read_ranges([]).unionByName(
            appended.filter(has_value).withColumn("start_month", month), True
        )
        new_rows = materialize(
            anti_join_null_safe(
                incoming.distinct(), monthly.read_near(incoming), incoming.columns
            )
        )
        monthly.replace_ranges(monthly.read_near(new_rows).union(new_rows))
        lake.fold(pending_loads)
    return monthly.read()
