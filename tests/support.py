"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.operators.lookups import BROADCAST_KEYS_CONF
from stridelake.operators.ordering import LARGE_GROUP_ROWS_CONF
from stridelake.schemas import LABELS, Schema, to_ddl
from stridelake.sinks.ranged import RangePartitionedTable
from stridelake.sinks.tables import Table
from stridelake.sources.dataset import INPUT_TABLES
from stridelake.sources.services import Client, Service
from stridelake.statements import render_statement

Record = Mapping[str, Any]

# Exercise large-data code paths on small inputs: partitions are not coalesced, small groups are split into
# blocks, and small batches are not broadcast.
FINE_GRAINED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    LARGE_GROUP_ROWS_CONF: "3",
    BROADCAST_KEYS_CONF: "3",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def epoch_micros(moment: datetime | str) -> int:
    moment = at(moment) if isinstance(moment, str) else moment
    return (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def arrow_table(schema: Schema, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: Schema, records: Iterable[Record] = ()
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with nulls."""
    return spark.createDataFrame(arrow_table(schema, records), to_ddl(schema))


def write_dataset(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_labels_df(spark: SparkSession, names: Mapping[int, str | None]) -> DataFrame:
    return make_df(
        spark,
        LABELS,
        ({"id": label_id, "name": name} for label_id, name in names.items()),
    )


@contextmanager
def inject_write_failure(table_name: str) -> Iterator[None]:
    """Make writes to ``table_name`` fail, and assert that the enclosed block raises the injected error."""

    def wrap_write(write: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        def wrapper(table: Table, *args: Any, **kwargs: Any) -> DataFrame:
            if str(table.folder).endswith(f"/{table_name}"):
                raise OSError("stopped on purpose")
            return write(table, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        for table_cls in (Table, RangePartitionedTable):
            patch.setattr(table_cls, "append", wrap_write(table_cls.append))
            patch.setattr(table_cls, "replace", wrap_write(table_cls.replace))
        yield


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write, so the last batch is replayed."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class CallLog:
    """A log of requests to mock services, backed by a file so that calls from any Spark task are recorded."""

    def __init__(self, path: Path):
        self._path = path
        path.touch()

    def service(self, client: Client) -> Service:
        path = self._path

        def recording_client(request: Any) -> Any:
            with path.open("a") as log_file:
                log_file.write(json.dumps(request, default=str) + "\n")
            return client(request)

        return Service(lambda: recording_client)

    def read(self) -> list[Any]:
        return [json.loads(line) for line in self._path.read_text().splitlines()]


def make_change_payload(
    op: str | None,
    after: Record | None = None,
    ts_ms: int | None = None,
    before: int | None = None,
) -> bytes:
    """Build the JSON-encoded value of a CDC message."""
    payload = {
        "before": None if before is None else {"id": before},
        "after": after,
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps({"schema": {"type": "struct"}, "payload": payload}).encode()


def make_log_records(
    payloads: Iterable[bytes | None], first_offset: int = 0
) -> list[Record]:
    """Build change log records in a single partition, with timestamps one second apart."""
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "log_ts": at("2025-01-01") + timedelta(seconds=offset),
            "msg_value": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def list_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, statement_name: str) -> pa.Table:
    return run_sql(data_dir, render_statement(statement_name))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_counts = _row_counts(actual_table)
    expected_counts = _row_counts(expected)
    extra, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def _row_counts(table: pa.Table) -> Counter[tuple]:
    row_tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in row_tuples
    )


def _row_sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
