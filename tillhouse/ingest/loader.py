"""Load landed files into the raw tables, ingesting each path once and skipping malformed records."""

import hashlib
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS, LOADED_AT, Feed
from tillhouse.ingest.records import (
    CSV_PATTERNS,
    has_text,
    is_record,
    matches_feed_path,
    parse_lines,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.sizing import cached, sized
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.landing import read_line_stream, with_delivery_metadata
from tillhouse.sources.literals import empty_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.running import start_stream, await_streams

# Columns that identify one part of a delivery. A plain file is a single-part delivery.
_BLOCK_KEY_COLUMNS = ("file_path", "arrived_at", "first_line")

# Job log key under which a run records its path pattern and micro-batch ID.
_BATCH = "batch"


def load_landed_files(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    patterns: Mapping[Feed, str] | None = None,
    keep_text: bool = False,
    interval: str | None = None,
) -> None:
    """Load the files that have landed since the last call, processing all feeds concurrently.

    Args:
        patterns: Per-feed overrides for ``CSV_PATTERNS``, as regular expressions matching the full path.
            A new pattern backfills the files that earlier patterns did not match, without reloading
            those already ingested.
        keep_text: Also store each record's fields as delivered, in ``delivered_fields``.
        interval: If set, keep polling at this trigger interval instead of returning.
    """
    patterns = {**CSV_PATTERNS, **(patterns or {})}
    tasks = [
        partial(
            watch_feed,
            warehouse,
            landing_dir,
            feed,
            patterns[feed],
            keep_text,
            interval,
        )
        for feed in feeds
    ]
    await_streams(run_concurrently(warehouse.spark, tasks))


def watch_feed(
    warehouse: Warehouse,
    landing_dir: str,
    feed: Feed,
    pattern: str,
    keep_text: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that loads a feed's landing folder. Only one stream per feed can run at a time."""
    job_log = warehouse.job_log(get_ingest_job_name(feed))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        run = job_log.run_for(_BATCH, [pattern, batch_id], date.today())
        job_log.require_turn(run)
        with job_log.attempt(run, {_BATCH: [pattern, batch_id]}):
            with cached(_parse_batch_lines(lines, feed, keep_text)) as parsed:
                _load_batch(warehouse, landing_dir, feed, pattern, parsed, run.label)

    checkpoint = warehouse.checkpoint(
        f"ingest/{feed.name}-{hashlib.sha256(pattern.encode()).hexdigest()[:16]}"
    )
    return start_stream(
        read_line_stream(warehouse.spark, landing_dir, feed, pattern),
        process_batch,
        checkpoint,
        interval,
    )


def get_ingest_job_name(feed: Feed) -> str:
    return f"ingest_{feed.name}"


def append_raw(
    warehouse: Warehouse, label: str, batches: Mapping[Feed, DataFrame]
) -> None:
    """Append typed rows from sources other than landed files. The write is idempotent per ``label``."""
    rows_by_table = {warehouse.raw[feed]: rows for feed, rows in batches.items()}
    tasks = [
        partial(
            table.write,
            label,
            union_by_name([rows, empty_dataframe(warehouse.spark, table.schema)]),
        )
        for table, rows in rows_by_table.items()
    ]
    run_concurrently(warehouse.spark, tasks)


def _parse_batch_lines(lines: DataFrame, feed: Feed, keep_text: bool) -> DataFrame:
    """Add each line's ``position`` and parsed fields, nulling out raw text that will not be stored."""
    # The batch is a deterministic file scan, so recomputing a lost partition yields the same positions.
    indexed = lines.withColumns(
        {"position": F.monotonically_increasing_id(), "filled": has_text()}
    )
    return parse_lines(indexed, feed).withColumns(
        {
            "line_text": F.when(F.isnotnull("cause"), F.col("line_text")),
            "delivered_fields": F.when(F.lit(keep_text), F.col("delivered_fields")),
        }
    )


def _load_batch(
    warehouse: Warehouse,
    landing_dir: str,
    feed: Feed,
    pattern: str,
    lines: DataFrame,
    label: str,
) -> None:
    """Assign line numbers, write the valid records and load errors, and write the delivery log last.

    Block offsets are derived from per-block line counts, so the lines are never shuffled
    and a file of any size is read once, in parallel.
    """
    delivery_log = warehouse.deliveries[feed]
    if delivery_log.has(label):
        return
    line_counts = lines.groupBy("file", "modified", "block").agg(
        F.min("position").alias("start"), F.count("*").alias("lines")
    )
    with cached(
        with_delivery_metadata(line_counts, landing_dir).filter(
            matches_feed_path(feed, pattern)
        )
    ) as matched:
        if not matched.count():
            return
        blocks = _classify_blocks(
            matched, narrowed(delivery_log.read(), matched.select("file_path"))
        )
        to_read = blocks.filter(F.col("status") == "read").select(
            "file", "block", "file_path", "arrived_at", "shift"
        )
        numbered = lookup(lines, sized(to_read), ["file", "block"]).withColumns(
            {
                "line_no": F.col("position") + F.col("shift"),
                LOADED_AT: F.col("arrived_at"),
            }
        )
        _write_records(
            warehouse, feed, numbered.filter(is_record(F.col("filled"))), label
        )
        delivery_log.write(
            label,
            blocks.groupBy(*_BLOCK_KEY_COLUMNS, "status").agg(
                F.sum("lines").alias("lines")
            ),
        )


def _classify_blocks(blocks: DataFrame, previous_deliveries: DataFrame) -> DataFrame:
    """Mark each file block as 'read' or 'repeat' and compute ``shift``, the offset from position to line number.

    Only one delivery per path is read: the one already started in ``previous_deliveries``, or else the
    earliest. Duplicate parts of that delivery are read only once.
    """
    loaded = previous_deliveries.filter("status = 'read'").select(*_BLOCK_KEY_COLUMNS)
    # Previously loaded parts have a null file, so they sort first in both windows.
    selected_arrival = F.first("arrived_at").over(
        Window.partitionBy("file_path").orderBy(F.isnotnull("file"), "arrived_at")
    )
    selected_file = F.first("file").over(
        Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("file")
    )
    should_read = (F.col("arrived_at") == selected_arrival) & (
        F.col("file") == selected_file
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path", "file").orderBy("block")
    ) - F.col("lines")
    all_blocks = union_by_name([blocks, loaded]).repartition("file_path")
    return all_blocks.withColumns(
        {
            "status": F.when(should_read, "read").otherwise("repeat"),
            "shift": F.col("first_line") + lines_before - F.col("start"),
        }
    ).dropna(subset="file")


def _write_records(
    warehouse: Warehouse, feed: Feed, records: DataFrame, label: str
) -> None:
    is_malformed = F.col("cause").isNotNull()
    errors = records.filter(is_malformed).withColumn("entity", F.lit(feed.name))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.raw[feed].write, label, records.filter(~is_malformed)),
            partial(warehouse.load_errors.write, f"{label}_{feed.name}", errors),
        ],
    )
