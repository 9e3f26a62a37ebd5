"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, regardless of their names, and empty input produces empty output. See the underlying
operators for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.decontamination import drop_contaminated
from stridelake.llm.quality_rules import drop_low_quality
from stridelake.llm.queries import packing_plan, read_documents, read_table
from stridelake.llm.simhash import drop_near_duplicates
from stridelake.llm.substring_dedup import deduplicate_substrings
from stridelake.scratch import materialize_result, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected host."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest id per SimHash group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long paragraphs and passages found in an earlier document, then drop documents with no words left."""
    return deduplicate_substrings(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


@materialize_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return _apply_stages(read_documents(spark, sf_dir), sf_dir)
