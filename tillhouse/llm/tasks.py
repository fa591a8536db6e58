"""Helpers for running batch functions on executors and materialising intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.llm.batches import slice_batch_by_bytes
from tillhouse.llm.columns import text_or_empty
from tillhouse.sources.files import write_bytes
from tillhouse.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(tillhouse.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = scratch_folder(spark, "library", scoped=False)
        write_bytes(spark, folder, "tillhouse-library.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/tillhouse-library.zip")
        _shipped_contexts.add(spark.sparkContext)


def sanitise_text(text: Column | str) -> Column:
    """Prepare ``text`` for batch functions by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
) -> Column:
    """Apply ``batch_fn`` to slices of about 1 MB to bound its memory use. Individual texts are never split.

    A worker also holds the full Arrow batch and its results, so this sets a small session batch size if none is set.
    """
    ship_library(spark)
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in slice_batch_by_bytes(texts)]
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into every filter and expression that uses it.
    return apply_in_slices.asNondeterministic()(sanitise_text(text))


def materialise_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``step`` in shared storage, then clean up its scratch tables and shuffle files."""
    path = f"{scratch_folder(spark, 'step')}/rows"
    with scratch_scope(), shuffles_freed(spark):
        df = step()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
