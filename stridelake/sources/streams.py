"""Streaming sources backed by Parquet files."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridelake.folders import Folder
from stridelake.schemas import Schema, to_ddl
from stridelake.scratch import scratch_path

# Approximate micro-batch size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_MIN_FILE_BYTES = 256 * 1024


def read_file_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A file path gives a stream of just that file."""
    if Folder(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxBytesPerTrigger", _batch_bytes(spark))
        .parquet(path)
    )


def replay_in_order(
    spark: SparkSession,
    path: str,
    schema: Schema,
    order_by: Sequence[str],
    batches: int,
) -> DataFrame:
    """Replay a recorded table as a stream, ordered by ``order_by`` across micro-batches.

    Exports do not preserve arrival order, which some streaming jobs depend on. The rows are therefore
    range-partitioned into files by ``order_by`` and read in ``batches`` micro-batches, or more if needed
    to limit the batch size.
    """
    total_bytes = Folder(spark, path).size()
    batches = max(batches, math.ceil(total_bytes / _batch_bytes(spark)))
    files_per_batch = min(
        total_bytes // batches // _MIN_FILE_BYTES + 1,
        spark.sparkContext.defaultParallelism,
    )
    folder = Folder(spark, scratch_path(spark, "replay")) / "rows"
    source_df = spark.read.schema(to_ddl(schema)).parquet(path)
    source_df.repartitionByRange(batches * files_per_batch, *order_by).write.parquet(
        str(folder)
    )
    # The file source orders files by modification time, so set it from the partition number in each file name.
    for name in folder.names("part-"):
        (folder / name).set_modified(int(name.split("-")[1]) + 1)
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


class PacedReplay:
    """Replay a recorded table as a ``stream`` that receives each numbered partition only when it is released."""

    def __init__(self, df: DataFrame, partition_expr: Column):
        spark = df.sparkSession
        self._folder = Folder(spark, scratch_path(spark, "replay"))
        df.withColumn("part", partition_expr).write.partitionBy("part").parquet(
            f"{self._folder}/waiting"
        )
        self._parts = {
            int(name.removeprefix("part="))
            for name in (self._folder / "waiting").names("part=")
        }
        self.stream = spark.readStream.schema(df.schema).parquet(
            f"{self._folder}/released-*"
        )

    def release(self, partition: int, query: StreamingQuery) -> None:
        """Release a partition atomically so it forms one micro-batch, and block until ``query`` has processed it."""
        if partition in self._parts:
            (self._folder / f"waiting/part={partition}").move_to(
                self._folder / f"released-{partition}"
            )
            # Wait twice: the first call may return after a file listing that started before the partition was moved.
            query.processAllAvailable()
            query.processAllAvailable()


def _batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
