"""Build a Spark session tuned for these jobs.

The settings only affect performance; the jobs produce the same results in any session.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tillhouse.operators.narrowing import MAX_IN_LIST_KEYS

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run writes inserts and updates to two directories; concurrent writers avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Parquet can skip the pages between a batch's keys only if they are pushed down as individual values.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_KEYS),
    # Let runtime Bloom filters prune a large table before the shuffle, for batches of up to about 30 million rows.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "16000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "32000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(1 << 28),
    # Each streaming query has its own session; disabling isolation lets them share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every cycle reuses the same few hundred generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the recommended ones."""
    conf = SparkConf().setAll({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
