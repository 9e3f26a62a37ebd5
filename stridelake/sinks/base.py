"""Base class and shared helpers for stored tables."""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stridelake.folders import Folder
from stridelake.operators.lookups import anti_join_null_safe

logger = logging.getLogger(__name__)

LOAD = "load"
VERSION = "version="

# Load names reserved for overwrites and compactions.
BASE_LOAD, FOLDED_LOAD = "base", "folded"

_VIEWS = "_views"


class StoredTable(ABC):
    """A file-based table that failed or retried writes cannot corrupt. Writes never delete earlier data files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a declared schema reads as empty before its first write."""

    @abstractmethod
    def append(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows. Appending a named load is idempotent."""

    @abstractmethod
    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the stored rows."""

    @abstractmethod
    def current_folders(self) -> list[str]:
        """Return the directories in the current snapshot, relative to the table root."""

    @abstractmethod
    def superseded(self) -> list[str]:
        """Return the directories that are no longer read. Cleanup is left to the storage retention policy."""

    @abstractmethod
    def _query(self) -> str:
        """Build the SQL query for the current snapshot."""

    def read_existing(self) -> DataFrame:
        """Read the current snapshot, raising ``FileNotFoundError`` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.folder}")
        return self.read()

    def read_near(self, batch_df: DataFrame) -> DataFrame:
        """Read a subset of the current rows that includes every potential duplicate of a row in ``batch_df``."""
        return self.read()

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows whose ``keys`` are not already in the table."""
        return self.append(
            anti_join_null_safe(df, self.read_near(df), keys) if self.exists() else df
        )

    def remove(self, keys_df: DataFrame) -> DataFrame:
        """Rewrite the table without the rows that match ``keys_df``, and return the remaining rows."""
        df = self.read()
        return self.replace(
            df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)
        )

    def publish(self, view_name: str) -> None:
        """Register the table as a catalog view (``database.view``) or as a temporary view.

        The view lists its directories on every query. Its name is recorded in the table directory so that any
        writer that changes the set of current directories also refreshes the view.
        """
        if not re.fullmatch(r"\w+(\.\w+){0,2}", view_name, re.ASCII):
            raise ValueError(f"not a plain view name: {view_name!r}")
        self._point_view(view_name)
        (self.folder / _VIEWS / view_name).write_text("")

    def _move_views(self) -> None:
        for name in (self.folder / _VIEWS).names():
            if self.spark.catalog.tableExists(name):
                self._point_view(name)
            else:
                logger.warning(
                    "%s was published as %s, which this session's catalog does not hold",
                    self.folder,
                    name,
                )

    def _point_view(self, view_name: str) -> None:
        view_type = "VIEW" if "." in view_name else "TEMPORARY VIEW"
        self.spark.sql(f"CREATE OR REPLACE {view_type} {view_name} AS {self._query()}")

    def _quoted_pattern(self) -> str:
        """Return a glob of the current directories, quoted as a SQL identifier."""
        pattern = f"{self.folder.absolute()}/{{{','.join(self.current_folders())}}}"
        return f"`{pattern.replace('`', '``')}`"

    def _files_below_root(self) -> str:
        """Build a SQL relation over the current Parquet files, with partition discovery from the table root."""
        base_path = (
            str(self.folder.absolute()).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"parquet.{self._quoted_pattern()} WITH (basePath = '{base_path}', mergeSchema = true)"


def resolve_load_name(load: str | None) -> str:
    """Return the load name, generating one if none is given. Reject names that are reserved or not path-safe."""
    load = load or uuid.uuid4().hex
    if load in (BASE_LOAD, FOLDED_LOAD) or not re.fullmatch(
        r"\w[\w.-]*", load, re.ASCII
    ):
        raise ValueError(
            f"the load name {load!r} is reserved, or has more than letters, digits, '.', '_' and '-'"
        )
    return load


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.inline(F.array().cast(ArrayType(schema.toNullable()))))
        .limit(0)
    )
