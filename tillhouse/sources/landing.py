"""Landing zone for incoming store files, with one subdirectory per feed.

A delivery is normally a single regular file, identified by its path relative to the landing
directory. Its modification time is its arrival time.

Deliveries restored from an archive cannot use the modification time as their arrival time. They may
also be too large for a single writer or have a path too long for the file system. Each is therefore
stored in chunks, in directories named ``delivery=<arrival>-<first line>-<path hash>``. The
``restored_paths`` table next to the feed directories maps the hashes to the original paths. Both
layouts can coexist in one landing directory.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS, Feed
from tillhouse.sources import files

# Maximum number of lines of a delivery written by a single task.
LINES_PER_CHUNK = 500_000

_ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
_CHUNK_PATH_PATTERN = r"/delivery=([0-9T.]+)-([0-9]+)-([0-9a-f]{64})/[^/]+\z"
_RESTORED_PATHS = "restored_paths"


def path_matches(path: Column, pattern: str) -> Column:
    """Return whether the regex fully matches a path relative to the landing directory."""
    return path.rlike(rf"(?s)\A(?:{pattern})\z")


def restore_deliveries(
    lines_df: DataFrame,
    landing_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    compression: str = "none",
    piece_lines: int = LINES_PER_CHUNK,
) -> None:
    """Restore archived lines (``file_path``, ``arrived_at``, ``line_no``, ``line_text``) to the landing zone.

    All deliveries under the directories of ``feeds`` are restored, including those the loaders will skip.
    """
    path_hash = F.sha2("file_path", 256)
    paths_df = (
        lines_df.select("file_path")
        .distinct()
        .select(path_hash.alias("path_hash"), "file_path")
    )
    paths_df.write.mode("append").parquet(f"{landing_dir}/{_RESTORED_PATHS}")

    line_no = F.col("line_no")
    chunk_window = Window.partitionBy("file_path", "arrived_at", "piece").orderBy(
        line_no
    )
    arrival = F.translate(F.col("arrived_at").cast("string"), " -:", "T")
    delivery = F.concat_ws("-", arrival, F.first(line_no).over(chunk_window), path_hash)
    # Fill gaps in the archive with empty lines to preserve line numbers.
    missing_line_count = F.coalesce(
        line_no - F.lag(line_no).over(chunk_window) - 1, F.lit(0)
    )
    padded_text = F.concat(
        F.repeat(F.lit("\n"), missing_line_count.cast("int")), "line_text"
    )

    def restore_feed(feed: Feed) -> None:
        (
            lines_df.filter(F.col("file_path").startswith(f"{feed.name}/"))
            .withColumn("piece", F.expr(f"line_no DIV {piece_lines}"))
            .withColumns({"delivery": delivery, "value": padded_text})
            .sortWithinPartitions("delivery", "line_no")
            .select("delivery", "value")
            .write.mode("append")
            .partitionBy("delivery")
            .text(f"{landing_dir}/{feed.name}", compression=compression, lineSep="\r\n")
        )

    run_concurrently(
        lines_df.sparkSession, [partial(restore_feed, feed) for feed in feeds]
    )


def read_line_stream(
    spark: SparkSession, landing_dir: str, feed: Feed, pattern: str
) -> DataFrame:
    """Stream lines from a feed's restored deliveries and its regular files matching ``pattern``.

    Each file is read once. Spark infers compression from the file extension and splits large uncompressed
    files into blocks. The ``file``, ``modified`` and ``block`` columns identify each line's source.
    """
    feed_dir = f"{landing_dir}/{feed.name}"
    files.make_folder(spark, feed_dir)
    line = F.col("value")
    file_uri = F.col("_metadata.file_path")
    return (
        spark.readStream.options(**files.FILE_STREAM_OPTIONS)
        .text(feed_dir, lineSep="\n")
        .filter(
            file_uri.rlike(_CHUNK_PATH_PATTERN)
            | path_matches(_relative_path(spark, landing_dir, file_uri), pattern)
        )
        .select(
            file_uri.alias("file"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("block"),
            F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
            .otherwise(line)
            .alias("line_text"),
        )
    )


def with_delivery_metadata(blocks_df: DataFrame, landing_dir: str) -> DataFrame:
    """Derive ``file_path``, ``arrived_at`` and the ``first_line`` number from ``file`` and ``modified``."""
    spark = blocks_df.sparkSession
    file_uri = F.col("file")
    is_chunk = file_uri.rlike(_CHUNK_PATH_PATTERN)
    relative_path = _relative_path(spark, landing_dir, file_uri)
    arrival, first_line, path_hash = (
        F.regexp_extract(file_uri, _CHUNK_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    archived_path = F.raise_error(
        F.concat(F.lit(f"{_RESTORED_PATHS} has no path for "), file_uri)
    )
    if files.exists(spark, f"{landing_dir}/{_RESTORED_PATHS}"):
        paths_df = (
            spark.read.schema("path_hash string, file_path string")
            .parquet(f"{landing_dir}/{_RESTORED_PATHS}")
            .distinct()
        )
        # Regular files have no hash to match, so use their URI as the join key to avoid skew.
        blocks_df = blocks_df.withColumn(
            "path_hash", F.when(is_chunk, path_hash).otherwise(file_uri)
        )
        blocks_df = blocks_df.join(paths_df, "path_hash", "left").drop("path_hash")
        archived_path = F.coalesce("file_path", archived_path)
    archived_arrival = F.to_timestamp_ntz(arrival, F.lit(_ARRIVAL_FORMAT))
    return blocks_df.withColumns(
        {
            "file_path": F.when(is_chunk, archived_path).otherwise(relative_path),
            "arrived_at": F.when(is_chunk, archived_arrival).otherwise(
                F.col("modified").cast("timestamp_ntz")
            ),
            "first_line": F.when(is_chunk, first_line.cast("bigint")).otherwise(1),
        }
    )


def _relative_path(spark: SparkSession, landing_dir: str, uri: Column) -> Column:
    """Convert a file URI to a path relative to the landing directory."""
    root = files.absolute_path(spark, landing_dir).rstrip("/")
    return F.substr(
        _percent_decode(F.regexp_replace(uri, r"\A[^/]*:(?://[^/]*)?", "")),
        F.lit(len(root) + 2),
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs, which only represent spaces in form encoding."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
