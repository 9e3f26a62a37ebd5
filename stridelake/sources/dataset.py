"""The input dataset: a directory with one Parquet export per table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridelake import schemas
from stridelake.operators.documents import repartition_for_parsing
from stridelake.policy import Office
from stridelake.scratch import scratch_path
from stridelake.session import run_concurrently
from stridelake.sinks.store import Store
from stridelake.sources.streams import read_file_stream, replay_in_order

# As-of timestamp and office used by the built-in queries. Jobs take both as arguments.
AS_OF = datetime(2025, 1, 24)
OFFICE = Office("1 esplanade Orvelane, 99000 Valcendrane", lat=46.5, lng=2.5)

INPUT_TABLES = {
    "sports": schemas.LABELS,
    "movement_means": schemas.LABELS,
    "business_units": schemas.LABELS,
    "employees": schemas.EMPLOYEES,
    "activities": schemas.ACTIVITIES,
    "activity_changes": schemas.CHANGE_LOG,
    "change_batches": schemas.CHANGE_BATCHES,
    "feed_responses": schemas.FEED_RESPONSES,
    "hr_sheet": schemas.HR_SHEET,
    "sport_sheet": schemas.SPORT_SHEET,
    "workbooks": schemas.WORKBOOKS,
    "geocode_replies": schemas.GEOCODE_REPLIES,
    "route_replies": schemas.ROUTE_REPLIES,
}


class Dataset:
    """Reads ``<folder>/<table>.parquet``, a single file or a directory, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
            self._path(name)
        )

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table of documents or files, repartitioning it across the cores if it has few input splits."""
        return repartition_for_parsing(self[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. Row order is not guaranteed."""
        return read_file_stream(self.spark, self._path(name), INPUT_TABLES[name])

    def replay(self, name: str, order_by: Sequence[str], batches: int = 2) -> DataFrame:
        """Replay a table as a stream of at least ``batches`` micro-batches, ordered by ``order_by``."""
        return replay_in_order(
            self.spark, self._path(name), INPUT_TABLES[name], order_by, batches
        )

    def working_store(self, *table_names: str) -> Store:
        """Create a store in the shared scratch directory, seeded with copies of the given tables.

        Jobs that write data run against this store, so the source dataset is never modified.
        """
        store = Store(self.spark, scratch_path(self.spark, "store"))
        run_concurrently(
            self.spark, lambda name: store.table(name).replace(self[name]), table_names
        )
        return store

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
