"""Size estimates for choosing broadcast and shuffle hash joins, and scoped caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import materialize

# Maximum on-disk bytes per task for the build side of a hash join. The in-memory size is about 20 times larger.
_HASHED_BYTES_PER_TASK = 8 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters. Does not run a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; 0 if it is turned off."""
    return max(spark._jconf.autoBroadcastJoinThreshold(), 0)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold or known to be empty."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def with_shuffle_hash_hint(
    table: DataFrame, size_of: DataFrame | None = None
) -> DataFrame:
    """Add a shuffle hash join hint to a ``table`` with one row per key, if each partition is small enough.

    Spark would otherwise use a sort-merge join, which is slow for IDs with a common prefix.

    Args:
        size_of: A similarly sized DataFrame to use for the estimate, if Spark overestimates ``table``.
    """
    spark = table.sparkSession
    max_bytes = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _HASHED_BYTES_PER_TASK
    )
    size_bytes = estimate_size_bytes(table if size_of is None else size_of)
    return (
        table.hint("shuffle_hash")
        if get_broadcast_threshold(spark) < size_bytes <= max_bytes
        else table
    )


def sized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if it looks too large to broadcast, since Spark overestimates join and filter output."""
    return rows if fits_broadcast(rows) else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        # Yield a new DataFrame, since one that has already been planned would not use the cache.
        yield rows.select("*")
    finally:
        rows.unpersist()
