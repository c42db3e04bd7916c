"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives any executor. Unlike a cached or checkpointed DataFrame it can also be
read one column at a time.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import files


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return context.getCheckpointDir()


class Scratch:
    """A unique temporary directory, deleted when its ``with`` block ends or otherwise on application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = f"{get_checkpoint_dir(spark)}/orderlens-{uuid.uuid4().hex}"
        self._file_system, self._own_path = files.resolve_path(spark, self.folder)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the stored result."""
        location = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(location, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._file_system.delete(self._own_path, True)
        self._file_system.cancelDeleteOnExit(self._own_path)


_ACTIVE_SCRATCH: ContextVar[Scratch | None] = ContextVar(
    "temporary_results", default=None
)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory that ``materialize`` also uses within the block. Save results elsewhere before exit."""
    with Scratch(spark) as scratch:
        token = _ACTIVE_SCRATCH.set(scratch)
        try:
            yield scratch
        finally:
            _ACTIVE_SCRATCH.reset(token)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet until the enclosing ``temporary_results`` block, or otherwise the application, exits."""
    return (_ACTIVE_SCRATCH.get() or Scratch(df.sparkSession)).keep(df, partition_by)
