"""Helpers for running vectorized kernels over a partition in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.llm.arrays import slices_by_cost

# A kernel maps a batch of UTF-8 texts to named columns.
type Kernel = Callable[..., Mapping[str, Any]]

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that empty texts also count toward the chunk limit.
_ROW_BYTES = 64


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each. Individual texts are never split."""
    return slices_by_cost(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, so idle ones would stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts_to_struct(
    kernel: Kernel,
    ddl: str,
    text: Column | str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a struct column from a kernel that returns one row per text. ``extra_cols`` are passed as Arrow arrays."""
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = (
            kernel(texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays))
            for chunk in chunk_slices(texts, chunk_bytes)
        )
        struct_array = pa.concat_arrays(
            [to_record_batch(result, schema).to_struct_array() for result in results]
        )
        release_memory()
        return struct_array

    return apply_kernel(to_utf8_bytes(text), *extra_cols)


def flat_map_texts(
    docs: DataFrame, kernel: Kernel, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build a DataFrame from a kernel that returns any number of rows per chunk of the ``text`` column."""
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                yield to_record_batch(kernel(batch["text"][chunk].to_pylist()), schema)

    return docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        apply_kernel, ddl
    )
