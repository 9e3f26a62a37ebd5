"""Strict parsing of a column of JSON documents."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from stridelake.functions import ColumnOrName, as_column

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# More partitions per input split would turn a small batch on a large cluster into thousands of files.
_PIECES_PER_SPLIT = 8

# The field name is random so that input cannot inject JSON that closes the wrapper array and reopens it.
_SENTINEL = f"k{secrets.token_hex(8)}"


def _add_sentinel(data_type: DataType) -> tuple[DataType, str]:
    """Return the type extended with the sentinel field, and the JSON for a sentinel value of that type."""
    if isinstance(data_type, ArrayType):
        element_type, sentinel_json = _add_sentinel(data_type.elementType)
        return ArrayType(element_type), f"[{sentinel_json}]"
    return data_type.add(_SENTINEL, "boolean"), f'{{"{_SENTINEL}":true}}'


def parse_json_document(
    df: DataFrame, json_column: ColumnOrName, data_type: str
) -> DataFrame:
    """Parse UTF-8 JSON into ``document``, and flag in ``well_typed`` whether every value matches the schema.

    ``document`` is null unless the text is exactly one complete JSON value. Values that do not match their
    declared type become null. ``data_type`` must be a struct or an array of structs. Select their fields by
    name, since a sentinel field is appended.
    """
    # On its own, from_json accepts truncated input, ignores trailing content, and accepts an object in place
    # of an array. Wrapping the text in an array, followed by a sentinel element, rejects all three cases.
    extended_type, sentinel_json = _add_sentinel(DataType.fromDDL(data_type))
    valid_text = F.try_validate_utf8(as_column(json_column).cast("string"))
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), valid_text, F.lit(f",{sentinel_json}]}}")
    )
    wrapper_type = (
        StructType().add(_SENTINEL, ArrayType(extended_type)).add("misfit", "string")
    )
    parsed = F.from_json(wrapped, wrapper_type, _STRICT_JSON)
    items = F.col("_parsed")[_SENTINEL]
    sentinel_item = (
        F.get(F.get(items, 1), 0)
        if isinstance(extended_type, ArrayType)
        else F.get(items, 1)
    )
    is_complete = (F.array_size(items) == 2) & sentinel_item[_SENTINEL]
    # The explode blocks predicate pushdown, so downstream filters reuse the result instead of reparsing the JSON.
    return df.withColumn("_parsed", F.explode(F.array(parsed))).select(
        *df.columns,
        F.when(is_complete, F.get(items, 0)).alias("document"),
        F.col("_parsed.misfit").isNull().alias("well_typed"),
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to spread expensive parsing across the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, num_splits * _PIECES_PER_SPLIT))
        if 0 < 2 * num_splits <= num_cores
        else df
    )
