"""The default table type: Parquet directories committed by a single atomic rename.

The layout is ``<table>/version=<n>/load=<name>/``. Spark writes each result to a hidden staging directory, which then
becomes a new load (an append) or a new version (an overwrite, or a compaction of small loads). Requires a file system
with atomic directory renames. One job may append while another overwrites or compacts.
"""

import io
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.folders import Folder, ScratchDirectory
from stridelake.schemas import Schema, to_ddl
from stridelake.sinks.base import (
    BASE_LOAD,
    FOLDED_LOAD,
    LOAD,
    VERSION,
    StoredTable,
    resolve_load_name,
    empty_dataframe,
)


class ConcurrentWriteError(RuntimeError):
    """Raised when the table changes during an overwrite. Nothing is overwritten, so the job is safe to retry."""


class Table(StoredTable):
    """A versioned Parquet table. Without a declared schema, readers see the merged schema of its loads."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(to_ddl(schema)) if schema else None
        self._last_read: tuple[int, list[str]] | None = None

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return max(
            (int(name.removeprefix(VERSION)) for name in self.folder.names(VERSION)),
            default=0,
        )

    def exists(self) -> bool:
        return self.version() > 0

    def location(self) -> Folder:
        """Return the current version's Parquet directory, where appends are written."""
        return self.folder / _version_name(max(self.version(), 1))

    def loads(self) -> list[str]:
        return _list_loads(self.location())

    def pattern_of_loads(self, prefix: str) -> str:
        """Return a glob for streaming reads that matches every load whose name starts with ``prefix``."""
        return f"{self.folder}/{VERSION}*/{LOAD}={prefix}*"

    def current_folders(self) -> list[str]:
        # Compaction rewrites only the previous version's appends, so its base or compacted load stays active.
        version = max(self.version(), 1)
        folders = [_version_name(version)]
        while self._holds(version, FOLDED_LOAD):
            version -= 1
            active_loads = (
                load for load in (BASE_LOAD, FOLDED_LOAD) if self._holds(version, load)
            )
            folders += [
                f"{_version_name(version)}/{LOAD}={load}" for load in active_loads
            ]
        return folders

    def superseded(self) -> list[str]:
        current_dirs, stale_dirs = set(self.current_folders()), []
        for version_dir in self.folder.names(VERSION)[:-1]:
            load_dirs = {
                f"{version_dir}/{name}"
                for name in (self.folder / version_dir).names(f"{LOAD}=")
            }
            stale_dirs += (
                sorted(load_dirs - current_dirs)
                if load_dirs & current_dirs
                else [version_dir]
            )
        return [f"{self.folder}/{name}" for name in stale_dirs]

    def has_load(self, load: str) -> bool:
        """Return whether any retained version contains the named load."""
        return bool(self._places_of(load))

    def read(self) -> DataFrame:
        return self.read_with_loads().drop(LOAD)

    def read_with_loads(self) -> DataFrame:
        """Read the current snapshot, with a ``load`` column that identifies each row's load."""
        self._last_read = self._state()
        return self._current_rows()

    def _current_rows(self) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in self.current_folders()]
        schema = self.schema and StructType([*self.schema]).add(LOAD, "string")
        if schema and not self.exists():
            return empty_dataframe(self.spark, schema)
        if len(paths) == 1:
            return self._scan(paths, schema)
        return self._scan(paths, schema, basePath=str(self.folder)).drop("version")

    def read_loads(self, loads: Sequence[str]) -> DataFrame:
        """Read the given loads of the current version with their merged schema, including undeclared columns."""
        location = self.location()
        reader = self.spark.read.options(mergeSchema=True, basePath=str(location))
        return reader.parquet(*(f"{location}/{LOAD}={load}" for load in loads)).drop(
            LOAD
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            with ScratchDirectory(self.folder, "_staging") as staging:
                _stage_schema(
                    empty_dataframe(self.spark, self.schema),
                    staging / "rows",
                    BASE_LOAD,
                    (),
                )
                (staging / "rows").move_to(self.location())

    def append(
        self, df: DataFrame, load: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically append ``df`` and return the stored rows. Appending a named load is idempotent."""
        load = resolve_load_name(load)
        if not self.has_load(load):
            self._write_load(df, load, partition_by)
        load_paths = self._places_of(load)
        return (
            self._scan(load_paths, df.schema)
            if load_paths
            else empty_dataframe(self.spark, df.schema)
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, keeping its partition columns by default, and return the stored rows.

        Raises :class:`ConcurrentWriteError` if the table has changed since this instance last read it or, without
        a prior read, since this call began.
        """
        expected_state, self._last_read = self._last_read or self._state(), None
        if partition_by is None:
            partition_by = [
                column for column in self._partition_columns() if column in df.columns
            ]
        with ScratchDirectory(self.folder, "_staging") as staging:
            if not _stage_rows(df, staging / "rows", BASE_LOAD, partition_by):
                _stage_schema(df, staging / "rows", BASE_LOAD, partition_by)
            if self._state() != expected_state:
                raise ConcurrentWriteError(
                    f"another job has written to {self.folder}; run this one again"
                )
            self._commit_version(staging / "rows", *expected_state)
        return self._scan([str(self.location() / f"{LOAD}={BASE_LOAD}")], df.schema)

    def fold(self, loads: Sequence[str] | None = None) -> None:
        """Compact the appends since the last compaction, or only the given ``loads``, into a few large files.

        The data is unchanged. Base loads and previously compacted loads are not rewritten.
        """
        version, existing = self._state()
        appends = [
            load
            for load in (existing if loads is None else loads)
            if load not in (BASE_LOAD, FOLDED_LOAD)
        ]
        if appends:
            with ScratchDirectory(self.folder, "_staging") as staging:
                partition_cols = self._partition_columns()
                df = self.read_loads(appends).hint("rebalance", *partition_cols)
                if not _stage_rows(df, staging / "rows", FOLDED_LOAD, partition_cols):
                    _stage_schema(df, staging / "rows", FOLDED_LOAD, partition_cols)
                self._commit_version(
                    staging / "rows", version, [BASE_LOAD, FOLDED_LOAD, *appends]
                )
            self._last_read = None

    def _state(self) -> tuple[int, list[str]]:
        version = self.version()
        return version, _list_loads(self.folder / _version_name(version))

    def _holds(self, version: int, load: str) -> bool:
        return (self.folder / f"{_version_name(version)}/{LOAD}={load}").exists()

    def _places_of(self, load: str) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in self.folder.matching(f"{VERSION}*/{LOAD}={load}")
        ]

    def _partition_columns(self) -> list[str]:
        folder, columns = self.location(), []
        while subdirs := folder.matching("*=*"):
            folder = folder / subdirs[0]
            columns = [*columns, subdirs[0].partition("=")[0]]
        return columns[1:]

    def _scan(
        self, paths: Sequence[str], schema: StructType | None, **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(**options)
        if schema is None:
            return reader.option("mergeSchema", True).parquet(*paths)
        return reader.schema(schema).parquet(*paths).select(schema.names)

    def _write_load(
        self, df: DataFrame, load: str, partition_by: Sequence[str]
    ) -> None:
        with ScratchDirectory(self.folder, "_staging") as staging:
            if not _stage_rows(df, staging / "rows", load, partition_by):
                if self.exists() and (
                    self.schema or set(df.columns) <= set(self._current_rows().columns)
                ):
                    return
                _stage_schema(df, staging / "rows", load, partition_by)
            if version := self.version():
                (staging / f"rows/{LOAD}={load}").move_to(
                    self.folder / f"{_version_name(version)}/{LOAD}={load}"
                )
                self._carry_over(version, [load])
            else:
                (staging / "rows").move_to(self.folder / _version_name(1))

    def _commit_version(
        self, staging_dir: Folder, version: int, included_loads: Sequence[str]
    ) -> None:
        staging_dir.move_to(self.folder / _version_name(version + 1))
        self._carry_over(
            version,
            sorted(
                {*_list_loads(self.folder / _version_name(version))} - {*included_loads}
            ),
        )
        self._move_views()

    def _carry_over(self, version: int, loads: Sequence[str]) -> None:
        """Move concurrently appended ``loads`` to the current version if ``version`` has just been superseded."""
        if self.version() != version:
            for load_dir in (
                f"{LOAD}={load}" for load in loads if self._holds(version, load)
            ):
                (self.folder / f"{_version_name(version)}/{load_dir}").move_to(
                    self.location() / load_dir
                )

    def _query(self) -> str:
        if len(self.current_folders()) == 1:
            return f"SELECT * EXCEPT ({LOAD}) FROM parquet.{self._quoted_pattern()} WITH (mergeSchema = true)"
        return f"SELECT * EXCEPT (version, {LOAD}) FROM {self._files_below_root()}"


def _version_name(version: int) -> str:
    return f"{VERSION}{version:08d}"


def _list_loads(version_dir: Folder) -> list[str]:
    return [name.removeprefix(f"{LOAD}=") for name in version_dir.names(f"{LOAD}=")]


def _stage_rows(
    df: DataFrame, staging_dir: Folder, load: str, partition_by: Sequence[str]
) -> bool:
    """Write ``df`` to ``<staging_dir>/load=<load>`` and return whether any rows were written."""
    df.withColumn(LOAD, F.lit(load)).write.partitionBy(LOAD, *partition_by).parquet(
        str(staging_dir)
    )
    return (staging_dir / f"{LOAD}={load}").exists()


def _stage_schema(
    df: DataFrame, staging_dir: Folder, load: str, partition_by: Sequence[str]
) -> None:
    """Write an empty Parquet file so that any reader can infer the schema. Does not trigger a Spark job."""
    null_partition = "".join(
        f"/{column}=__HIVE_DEFAULT_PARTITION__" for column in partition_by
    )
    footer = io.BytesIO()
    pq.ParquetWriter(
        footer, to_arrow_schema(df.drop(*partition_by).schema.toNullable())
    ).close()
    (staging_dir / f"{LOAD}={load}{null_partition}/columns.parquet").write_bytes(
        footer.getvalue()
    )
