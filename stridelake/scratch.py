"""Intermediate results on shared storage, where they survive executor loss."""

import math
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import groupby
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from stridelake.folders import Folder, ScratchDirectory
from stridelake.functions import ColumnOrName
from stridelake.session import session_settings

# Without this setting, Spark keeps a finished query's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each batch gets one file per core, capped at about this many to avoid small files on a large cluster.
_FILES_PER_CHUNK = 16

_scope: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new shared scratch path, deleted when the enclosing scope exits or, without one, at application exit."""
    scratch_dir = ScratchDirectory(Folder(spark, get_checkpoint_dir(spark)), purpose)
    scope = _scope.get()
    if scope is None:
        scratch_dir.discard_at_exit()
    else:
        scope.append(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in long-running jobs."""
    scratch_dirs: list[ScratchDirectory] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    Unlike caching, this truncates the lineage, survives executor loss, lets every reader prune
    columns, and gives the planner accurate size statistics.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "step"))


def split_into_batches(
    df: DataFrame, order_by: Sequence[ColumnOrName], max_batches: int, batch_size: int
) -> Iterator[DataFrame]:
    """Range-partition ``df`` on ``order_by`` into up to ``max_batches`` batches of about ``batch_size`` rows.

    The input is materialized once, and rows with equal sort keys stay in the same batch. Each batch has its own
    files, so reading it scans only its own data and can be split across several tasks.
    """
    spark = df.sparkSession
    output_dir = Folder(spark, scratch_path(spark, "portions")) / "rows"
    rows_per_file = math.ceil(
        batch_size / min(spark.sparkContext.defaultParallelism, _FILES_PER_CHUNK)
    )
    df.repartitionByRange(max_batches, *order_by).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(str(output_dir))
    # File names start with "part-<partition id>", so this groups the files by partition.
    for _, file_names in groupby(
        output_dir.names("part-"), key=lambda name: name.split("-")[1]
    ):
        yield spark.read.schema(df.schema).parquet(
            *(f"{output_dir}/{name}" for name in file_names)
        )


def materialize_result[**P](
    step: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Decorate ``step`` to materialize its result and clean up its intermediate scratch tables and shuffle files."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        output_dir = scratch_path(df.sparkSession, "step")
        with (
            scratch_scope(),
            session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}),
        ):
            return _write_and_read_back(step(df, *args, **kwargs), output_dir)

    return wrapper


def _write_and_read_back(df: DataFrame, output_dir: str) -> DataFrame:
    path = f"{output_dir}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
