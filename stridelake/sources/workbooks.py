"""Parse HR and sport spreadsheets into typed rows.

Workbooks are read as ``(source_file, kind, file_bytes)`` from an archive table or a directory laid out
as ``<kind>/<source_file>``. They are unzipped on executors; Spark expressions map headers and cast types.
"""

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched
from typing import Any
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.folders import Folder
from stridelake.functions.parsing import parse_cell_date, parse_integer
from stridelake.operators.quality import coerce_types
from stridelake.schemas import HR_SHEET, SPORT_SHEET, Schema
from stridelake.sources.xlsx import read_first_sheet

# Maps the French headers of the HR and sport sheets to canonical column names.
HEADERS = {
    "ID salarié": "id_employee",
    "Nom": "last_name",
    "Prénom": "first_name",
    "Date de naissance": "birth_date",
    "BU": "bu",
    "Date d'embauche": "hire_date",
    "Salaire brut": "income",
    "Type de contrat": "contract_type",
    "Nombre de jours de CP": "vacation_days",
    "Adresse du domicile": "address",
    "Moyen de déplacement": "movement_means",
    "Pratique d'un sport": "sport",
}

_CELL_TYPES = {**HR_SHEET, **SPORT_SHEET, "birth_date": "date", "hire_date": "date"}
SHEET_COLUMNS = {column: _CELL_TYPES[column] for column in HEADERS.values()}

_RAW_ROW_SCHEMA = "source_file string, kind string, sheet_row int, cells map<string, string>, error string"
_ROWS_PER_BATCH = 10_000

# Names too long for the file system are split into nested path segments, separated by this marker.
_SEGMENT_LENGTH = 200
_CONTINUATION_MARKER = "%/%"


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``<path>/<kind>/`` into a DataFrame of workbooks."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    root = str(Folder(spark, path).absolute())
    contents = files.select(
        F.substr("path", F.lit(len(root) + 2)).alias("place"), "content"
    )
    # The scan skips empty files, but failed uploads should be reported, so recover them from Spark's file index.
    root_path = unquote(urlsplit(quote(root, safe="/:@")).path)
    all_paths = _list_files(files).select(
        F.substr("path", F.lit(len(root_path) + 2)).alias("place")
    )
    empty_files = all_paths.join(
        contents.select("place"), "place", "left_anti"
    ).withColumn("content", F.lit(b""))
    parts = F.split(F.replace("place", F.lit(_CONTINUATION_MARKER)), "/", 2)
    kind, name = F.get(parts, 0), F.get(parts, 1)
    return (
        contents.union(empty_files)
        .where(name.isNotNull())
        .select(_unescape_file_name(name), _unescape_file_name(kind), "content")
        .toDF("source_file", "kind", "file_bytes")
    )


def _list_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file, without scheme or host. Paths are never copied out of the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(jdf, spark).select(
        _unescape_file_name(F.regexp_replace("value", "^[^/]*(//[^/]*)?", "")).alias(
            "path"
        )
    )


def write_workbook_folder(workbooks: DataFrame, path: str) -> None:
    """Write a DataFrame of workbooks to files in the layout expected by :func:`read_workbook_folder`."""
    root_uri = quote(
        str(Folder(workbooks.sparkSession, path).create().absolute()), safe="/:@"
    )

    def write_partition(files: Iterable[Row]) -> None:
        file_system, root = FileSystem.from_uri(root_uri)
        for file in files:
            target = f"{root}/{_escape_file_name(file.kind)}/{_escape_file_name(file.source_file)}"
            file_system.create_dir(posixpath.dirname(target))
            with file_system.open_output_stream(target, compression=None) as stream:
                stream.write(file.file_bytes)

    workbooks.foreachPartition(write_partition)


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each non-empty sheet row with ``cells`` keyed by header, or one ``error`` row per unreadable file."""
    schema = StructType.fromDDL(_RAW_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for rows in batched(
            (row for file in files for row in _parse_workbook_rows(file)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return workbooks.select("source_file", "kind", "file_bytes").mapInArrow(
        parse_partition, schema
    )


def unreadable_files(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.where(F.col("error").isNotNull()).select(
        "source_file", "kind", "error"
    )


def parse_sheet_rows(
    raw_rows: DataFrame,
    headers: Mapping[str, str] = HEADERS,
    schema: Schema = SHEET_COLUMNS,
) -> DataFrame:
    """Return the rows of readable files with canonical column names and types.

    Unparseable date or integer cells become null; ``unread`` holds their raw text and ``bad_cells`` counts them.
    """
    rows = raw_rows.where(F.col("error").isNull()).select(
        "source_file", "sheet_row", "kind", "cells"
    )
    parsers = {
        column: (
            parse_cell_date
            if data_type == "date"
            else partial(parse_integer, data_type=data_type)
        )
        for column, data_type in schema.items()
        if data_type != "string"
    }
    return coerce_types(rename_headers(rows, headers), parsers).withColumn(
        "bad_cells", F.size("unread")
    )


def rename_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Expand ``cells`` into one string column per known header. Missing headers give null; unknown ones are ignored."""
    return df.withColumns(
        {column: F.col("cells")[header] for header, column in headers.items()}
    ).drop("cells")


def _parse_workbook_rows(file: dict[str, Any]) -> list[dict[str, Any]]:
    metadata = {"source_file": file["source_file"], "kind": file["kind"]}
    try:
        rows = dict(read_first_sheet(file["file_bytes"]))
    except Exception as error:
        # Corrupt files can raise many different exceptions from the zip, deflate and XML readers.
        return [{**metadata, "error": f"{type(error).__name__}: {error}"}]
    # For duplicate headers, keep the leftmost column.
    columns = {
        header: column
        for column, header in sorted(rows.pop(1, {}).items(), reverse=True)
    }
    return [
        {
            **metadata,
            "sheet_row": row_number,
            "cells": [
                (header, cells.get(column)) for header, column in columns.items()
            ],
        }
        for row_number, cells in rows.items()
    ]


def _escape_file_name(name: str) -> str:
    """Encode a name as a relative path that is safe from path traversal and that Spark does not treat as hidden."""
    encoded = quote(name, safe="")
    if encoded.startswith(("_", ".")):
        encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}"
    return (
        _CONTINUATION_MARKER.join(map("".join, batched(encoded, _SEGMENT_LENGTH)))
        or _CONTINUATION_MARKER
    )


def _unescape_file_name(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
