"""Tables range-partitioned by id or time, so a batch's cost depends on the partitions it touches, not the table size.

The layout is ``<table>/<column>=<range>/version=<n>/load=<name>/``. A named write is committed by a single rename into
``_loads`` and then moved into its partitions; if interrupted, retrying the write completes the move. A partition with
many loads is compacted into a new version independently of the others. Requires a single writer at a time.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.folders import Folder, ScratchDirectory
from stridelake.operators.picking import last_per_key
from stridelake.schemas import Schema, to_ddl
from stridelake.sinks.base import (
    BASE_LOAD,
    LOAD,
    VERSION,
    StoredTable,
    resolve_load_name,
    empty_dataframe,
)
from stridelake.sinks.tables import ConcurrentWriteError

_LAYOUT, _COMMITS = "_layout", "_loads"
_NULL_RANGE = "__HIVE_DEFAULT_PARTITION__"


def id_range_sql(column: str) -> str:
    """Build SQL that buckets ids into ranges of about a million. Buckets wrap around to cap the partition count."""
    return f"pmod(shiftright({column}, 20), 4096)"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and deduplication settings, stored with the table so any reader can resolve the current rows.

    Attributes:
        ranges: SQL expression for a row's partition value, a number or date. In a keyed table it may use only the keys.
        keys: If set, only the latest row per key is current, ordered by ``order`` and then by write order.
        live: SQL predicate that is false for tombstone rows, which mark their key as deleted.
        column: Name of the partition column. May be a schema column whose value is itself the partition value.
        max_loads: Number of loads a partition accumulates before it is compacted.
    """

    schema: Schema
    ranges: str = "0"
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    live: str = "true"
    column: str = "part"
    max_loads: int = 16


class RangePartitionedTable(StoredTable):
    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        super().__init__(spark, path)
        self.layout = layout

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Return the range-partitioned table at ``path``, or ``None`` if there is none."""
        layout_file = Folder(spark, path) / _LAYOUT
        return (
            cls(spark, path, TableLayout(**json.loads(layout_file.read_text())))
            if layout_file.exists()
            else None
        )

    def exists(self) -> bool:
        return (self.folder / _LAYOUT).exists()

    def ranges(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self.folder.names(f"{self.layout.column}=")
        ]

    def ranges_of(self, df: DataFrame) -> list[str]:
        partition_rows = (
            df.select(F.expr(self.layout.ranges).cast("string")).distinct().collect()
        )
        return [value or _NULL_RANGE for (value,) in partition_rows]

    def current_folders(self) -> list[str]:
        return list(self._versions(self.ranges()).values())

    def superseded(self) -> list[str]:
        stale_dirs = {*self.folder.matching(f"{self.layout.column}=*/{VERSION}*")} - {
            *self.current_folders()
        }
        return [f"{self.folder}/{name}" for name in sorted(stale_dirs)]

    def read(self) -> DataFrame:
        return self.read_ranges(self.ranges())

    def read_ranges(self, partitions: Iterable[str]) -> DataFrame:
        """Read the current rows of the given partitions without listing any other directory."""
        loads = self._loads(partitions)
        return self._current(self._scan(loads), loads)

    def read_near(self, batch_df: DataFrame) -> DataFrame:
        return self.read_ranges(self.ranges_of(batch_df) if self.exists() else [])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``. Other keys are filtered out before deduplication."""
        keys = self.layout.keys
        loads = self._loads(self.ranges_of(keys_df) if self.exists() else [])
        lookup_df = keys_df.select(*(F.col(key).alias(f"_{key}") for key in keys))
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        return self._current(
            self._scan(loads).join(lookup_df, join_condition, "left_semi"), loads
        )

    def append(
        self, df: DataFrame, load: str | None = None, *, bulk: bool = False
    ) -> DataFrame:
        """Append ``df``, which must have unique keys, and return the rows that this call made visible.

        Use ``bulk`` for a series of large loads that are already clustered by partition. It skips the rebalance, and
        also compaction, which would repeatedly rewrite the series as it grows. Call :meth:`fold_near` once
        beforehand instead.
        """
        load_name = resolve_load_name(load)
        with ScratchDirectory(self.folder, "_staging") as staging:
            # An unnamed load cannot be retried, so it leaves no commit marker.
            commit_dir = (
                self.folder / f"{_COMMITS}/{load_name}" if load else staging / load_name
            )
            if not commit_dir.exists():
                staged_partitions = self._stage(
                    df, staging / "rows", rebalance=not bulk
                )
                if not bulk:
                    self._fold(staged_partitions)
                (staging / "rows").move_to(commit_dir)
            return self._scan(self._deal_out(commit_dir, load_name)).select(
                *self.layout.schema
            )

    def fold_near(self, batch_df: DataFrame) -> None:
        """Compact the partitions touched by ``batch_df`` that have reached ``max_loads``."""
        if self.exists():
            self._fold(self.ranges_of(batch_df))

    def recover(self, load: str) -> bool:
        """Complete a load that was interrupted after its commit, and return whether that commit exists."""
        commit_dir = self.folder / f"{_COMMITS}/{load}"
        self._deal_out(commit_dir, load)
        return commit_dir.exists()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite all partitions. The overwrite is atomic per partition."""
        self.replace_ranges(df, self.ranges())
        return self.read()

    def replace_ranges(self, df: DataFrame, emptied: Iterable[str] = ()) -> None:
        """Overwrite the partitions touched by ``df``, and truncate any other partitions listed in ``emptied``."""
        emptied = list(emptied)
        expected_loads = self._loads(emptied)
        with ScratchDirectory(self.folder, "_staging") as staging:
            staged_partitions = self._stage(df, staging / "rows")
            if self._loads(emptied) != expected_loads:
                raise ConcurrentWriteError(
                    f"another job has written to {self.folder}; run this one again"
                )
            versions = self._versions([*staged_partitions, *emptied])
            for value in {*staged_partitions, *emptied}:
                partition_dir, version_dir = (
                    f"{self.layout.column}={value}",
                    (staging / f"version-{value}").create(),
                )
                if value in staged_partitions:
                    (staging / f"rows/{partition_dir}").move_to(
                        version_dir / f"{LOAD}={BASE_LOAD}"
                    )
                next_version = int(versions.get(value, "0").rpartition("=")[2]) + 1
                version_dir.move_to(
                    self.folder / f"{partition_dir}/{VERSION}{next_version:08d}"
                )
        self._move_views()

    def _versions(self, partitions: Iterable[str]) -> dict[str, str]:
        """Map each partition to its current version directory, omitting partitions that have none."""
        version_dirs = self.folder.matching(
            *(f"{self.layout.column}={value}/{VERSION}*" for value in partitions)
        )
        return {_parse_range_value(path): path for path in version_dirs}

    def _loads(self, partitions: Iterable[str]) -> dict[str, list[str]]:
        """Map each partition's current version directory to its load directories."""
        loads: dict[str, list[str]] = {
            version: [] for version in self._versions(partitions).values()
        }
        for path in self.folder.matching(*(f"{version}/{LOAD}=*" for version in loads)):
            loads[path.rpartition("/")[0]].append(path)
        return loads

    def _scan(self, loads: dict[str, list[str]]) -> DataFrame:
        schema = to_ddl({**self.layout.schema, LOAD: "string"})
        if paths := [
            f"{self.folder}/{path}" for dirs in loads.values() for path in dirs
        ]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", str(self.folder))
                .parquet(*paths)
            )
        return empty_dataframe(self.spark, StructType.fromDDL(schema))

    def _current(self, df: DataFrame, loads: dict[str, list[str]]) -> DataFrame:
        layout = self.layout
        if layout.keys and any(len(dirs) > 1 for dirs in loads.values()):
            df = last_per_key(
                df.select(*layout.schema, LOAD), layout.keys, [*layout.order, LOAD]
            )
        return df.filter(layout.live).select(*layout.schema)

    def _stage(
        self, df: DataFrame, staging_dir: Folder, rebalance: bool = True
    ) -> list[str]:
        """Stage ``df`` by partition and return the partition values. ``rebalance`` minimizes the file count."""
        layout = self.layout
        layout_file = self.folder / _LAYOUT
        output_df = df.select(*layout.schema).withColumn(
            layout.column, F.expr(layout.ranges)
        )
        if rebalance:
            output_df = output_df.hint("rebalance", layout.column)
        output_df.write.partitionBy(layout.column).parquet(str(staging_dir))
        if not layout_file.exists() or layout_file.read_text() != json.dumps(
            asdict(layout)
        ):
            layout_file.write_text(json.dumps(asdict(layout)))
        return [
            name.partition("=")[2] for name in staging_dir.names(f"{layout.column}=")
        ]

    def _fold(self, partitions: Sequence[str]) -> None:
        to_compact = {
            path: dirs
            for path, dirs in self._loads(partitions).items()
            if len(dirs) >= self.layout.max_loads
        }
        if to_compact:
            self.replace_ranges(
                self._current(self._scan(to_compact), to_compact),
                map(_parse_range_value, to_compact),
            )

    def _deal_out(self, commit_dir: Folder, load: str) -> dict[str, list[str]]:
        partition_dirs = commit_dir.names(f"{self.layout.column}=")
        loads = self._loads(map(_parse_range_value, partition_dirs))
        moved_loads = {}
        versions = {version.partition("/")[0]: version for version in loads}
        for partition_dir in partition_dirs:
            version = versions.get(partition_dir, f"{partition_dir}/{VERSION}{1:08d}")
            # Within a version, load names sort in write order, after the base load.
            target_dir = f"{version}/{LOAD}=n{len(loads.get(version, ())):05d}-{load}"
            (commit_dir / partition_dir).move_to(self.folder / target_dir)
            moved_loads[version] = [target_dir]
        if moved_loads:
            self._move_views()
        return moved_loads

    def _query(self) -> str:
        layout = self.layout
        if not any(self._loads(self.ranges()).values()):
            return f"SELECT inline(CAST(array() AS array<struct<{to_ddl(layout.schema)}>>))"
        relation = self._files_below_root()
        if layout.keys:
            order_by = ", ".join(f"{column} DESC" for column in (*layout.order, LOAD))
            row_number = f"row_number() OVER (PARTITION BY {', '.join(layout.keys)} ORDER BY {order_by})"
            relation = f"(SELECT * FROM (SELECT *, {row_number} AS _place FROM {relation}) WHERE _place = 1)"
        columns = ", ".join(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in layout.schema.items()
        )
        return f"SELECT {columns} FROM {relation} WHERE {layout.live}"


def _parse_range_value(path: str) -> str:
    return path.partition("/")[0].partition("=")[2]
