"""Read the Parquet tables in a data directory with explicit schemas.

A data directory contains ``raw_<feed>.parquet`` for each feed, and ``landing_lines.parquet``, an archive
of landing files with one row per line.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, Feed

LANDING_LINES_SCHEMA = (
    "file_path string, arrived_at timestamp_ntz, line_no bigint, line_text string"
)


def raw_table_paths(data_dir: str, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, str]:
    return {feed: f"{data_dir}/raw_{feed.name}.parquet" for feed in feeds}


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.schema).parquet(raw_table_paths(data_dir)[feed])


def read_raw_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, data_dir, feed) for feed in feeds}


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        f"{data_dir}/landing_lines.parquet"
    )
