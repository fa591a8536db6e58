"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark_context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str, scoped: bool = True) -> str:
    """Create a shared scratch directory and return its path.

    It is removed when the application exits or, if ``scoped``, when an enclosing ``scratch_scope`` ends.
    """
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), f"tillhouse-{purpose}")
    if scoped:
        _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block so that they do not accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
