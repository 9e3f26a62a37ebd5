"""The join key used to attach per-document results to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.batches import to_utf8_bytes

DOCUMENT_KEY_COLUMNS = ["rank", "text_hash"]

_NULL_ID_RANK = (1 << 63) - 1


def document_key() -> list[Column]:
    """Return ``rank`` (``doc_id``, nulls last) and ``text_hash``, which disambiguates duplicate or null ids."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_RANK))
    return [rank.alias("rank"), F.xxhash64(to_utf8_bytes("text")).alias("text_hash")]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))
