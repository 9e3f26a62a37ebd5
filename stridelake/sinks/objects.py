"""Tables on an object store, where single-file writes are atomic but directory renames are not.

Spark writes each result directly to a new directory under ``data``, not yet visible to readers. An empty marker file
under ``commits``, named ``<number>~<folder>~<load>``, then commits it. Requires a single writer per table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.schemas import OPERATIONAL_TABLES, Schema, to_ddl
from stridelake.sinks.base import (
    BASE_LOAD,
    StoredTable,
    resolve_load_name,
    empty_dataframe,
)
from stridelake.sinks.store import Store

# Self-describing file formats. Avro requires the spark-avro module on the classpath.
FORMATS = ("parquet", "orc", "avro")


class ObjectTable(StoredTable):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        schema: Schema | None = None,
    ):
        super().__init__(spark, path)
        self._format = file_format
        self._schema = StructType.fromDDL(to_ddl(schema)) if schema else None

    def exists(self) -> bool:
        return bool(self._commits())

    def current_folders(self) -> list[str]:
        commits = self._commits()
        base_index = max(
            (index for index, (_, load) in enumerate(commits) if load == BASE_LOAD),
            default=0,
        )
        return [folder for folder, _ in commits[base_index:]]

    def superseded(self) -> list[str]:
        current_dirs = set(self.current_folders())
        return [
            f"{self.folder}/{folder}"
            for folder, _ in self._commits()
            if folder not in current_dirs
        ]

    def read(self) -> DataFrame:
        return self._scan(self.current_folders(), self._schema)

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def append(self, df: DataFrame, load: str | None = None) -> DataFrame:
        load = resolve_load_name(load)
        committed_dirs = [folder for folder, name in self._commits() if name == load]
        return (
            self._scan(committed_dirs, df.schema)
            if committed_dirs
            else self._commit(df, load)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        return self._commit(df, BASE_LOAD)

    def _commits(self) -> list[tuple[str, str]]:
        """Return the data directory and load name of each commit, oldest first."""
        markers = (name.split("~") for name in (self.folder / "commits").names())
        return [(f"data/{folder}", load) for _, folder, load in markers]

    def _commit(self, df: DataFrame, load: str) -> DataFrame:
        folder = uuid.uuid4().hex
        df.write.format(self._format).save(f"{self.folder}/data/{folder}")
        (
            self.folder / f"commits/{len(self._commits()):012d}~{folder}~{load}"
        ).write_text("")
        self._move_views()
        return self._scan([f"data/{folder}"], df.schema)

    def _scan(self, folders: list[str], schema: StructType | None) -> DataFrame:
        if schema and not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.folder}/{name}" for name in folders]
        return self.spark.read.load(paths, self._format, schema, mergeSchema=True)

    def _query(self) -> str:
        return f"SELECT * FROM {self._format}.{self._quoted_pattern()} WITH (mergeSchema = true)"


class ObjectStore(Store):
    """A store for lake and benefits data, backed by :class:`ObjectTable` tables in one of ``FORMATS``."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ValueError(
                f"the format is one of {', '.join(FORMATS)}, not {file_format!r}"
            )
        super().__init__(spark, root)
        self._format = file_format

    def table(self, name: str, schema: Schema | None = None) -> ObjectTable:
        return ObjectTable(
            self.spark,
            self.path(name),
            self._format,
            schema or OPERATIONAL_TABLES.get(name),
        )
