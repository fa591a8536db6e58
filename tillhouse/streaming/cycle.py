"""Scheduled incremental cycle: validate new rows from the five raw tables, then load the curated layer.

The five file streams are unioned into one query with a single checkpoint, so their offsets are committed
together and only after the whole cycle succeeds. No cycle runs if there are no new files.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.curated.star import load_star, get_merge_targets
from tillhouse.feeds import FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.operators.stack import union_by_name
from tillhouse.quality.stage import QUALITY_JOB, ROWS_READ, validate_batches
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.tables import RUN_COLUMN, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.running import start_stream, await_streams

DEFAULT_INTERVAL = "5 minutes"

# Key under which a cycle's quality run records its micro-batch ID.
_BATCH = "batch"


class CycleStopped(RuntimeError):
    """Raised when a stop is requested before a cycle has written all tables. The cycle resumes on restart."""


def start_cycles(
    warehouse: Warehouse,
    interval: str | None = DEFAULT_INTERVAL,
    get_run_date: Callable[[], date] = date.today,
    should_stop: Callable[[], bool] = lambda: False,
    retry_orphans: bool = False,
) -> StreamingQuery:
    """Start a query that runs a cycle every ``interval``, or once if ``interval`` is None.

    Args:
        get_run_date: Returns the run date for a new cycle. A resumed cycle keeps its original date.
        should_stop: Polled between stages so that a shutdown does not have to wait for a full cycle.
        retry_orphans: Retry rows in later cycles if their only failure is a missing parent record.
    """

    def raise_if_stop_requested() -> None:
        if should_stop():
            raise CycleStopped("the cycle was stopped on request")

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        partition_counts = _new_partitions(warehouse, changes)
        if not any(partition_counts.values()):
            return
        run = warehouse.job_log(QUALITY_JOB).run_for(_BATCH, batch_id, get_run_date())
        batch_readers = {
            feed: partial(warehouse.raw[feed].written, sorted(counts))
            for feed, counts in partition_counts.items()
        }
        details = {
            ROWS_READ: {
                feed.name: sum(counts.values())
                for feed, counts in partition_counts.items()
            },
            _BATCH: batch_id,
        }
        validate_batches(
            warehouse,
            run,
            batch_readers,
            details,
            retry_orphans,
            raise_if_stop_requested,
        )
        load_star(warehouse, run, before_stage=raise_if_stop_requested)

    changes = union_by_name(
        table.read_stream()
        .filter("_metadata.row_index = 0")
        .select(F.lit(feed.name).alias("feed"), RUN_COLUMN)
        for feed, table in warehouse.raw.items()
    )
    return start_stream(changes, process_batch, warehouse.checkpoint("cycle"), interval)


def run_cycle(
    warehouse: Warehouse,
    run_date: date,
    should_stop: Callable[[], bool] = lambda: False,
    retry_orphans: bool = False,
) -> None:
    """Resume any interrupted cycle, then run one cycle on any new rows. Blocks until complete."""
    await_streams(
        [start_cycles(warehouse, None, lambda: run_date, should_stop, retry_orphans)]
    )


def get_cycle_tables(warehouse: Warehouse) -> list[Table]:
    """Return the validated tables, the exception log and the star schema's merge targets."""
    return [
        *warehouse.valid.values(),
        warehouse.exception_log,
        *get_merge_targets(warehouse),
    ]


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table a cycle writes, and the sum of its amount column if it has one."""
    tables = get_cycle_tables(warehouse)
    amount_columns = {
        warehouse.valid[PRODUCTS]: "price",
        warehouse.valid[ORDERS]: "total_amount",
        warehouse.dim_product: "price",
        warehouse.fact_sales: "total_amount",
        warehouse.fact_customer_summary: "total_spent",
    }
    amount_dfs = [
        table.read().selectExpr(
            f"'{table.name}' AS table_name",
            "true AS stored",
            f"CAST({amount_columns.get(table, 'NULL')} AS {MONEY_TYPE}) AS amount",
        )
        for table in tables
    ]
    table_names_df = literal_dataframe(
        warehouse.spark, [(table.name,) for table in tables], "table_name string"
    )
    return (
        union_by_name([table_names_df, *amount_dfs])
        .groupBy("table_name")
        .agg(F.count("stored").alias("row_count"), total("amount").alias("amount_sum"))
    )


def _new_partitions(
    warehouse: Warehouse, changes: DataFrame
) -> dict[Feed, dict[str, int]]:
    """Return the row count of each raw partition in a micro-batch, keyed by feed and partition label.

    Every action on a micro-batch scans all of it, regardless of filters or projections. A micro-batch always
    contains complete, immutable partitions, so each step can read its own feed's partitions directly instead.
    ``changes`` needs only one row per file to identify them.
    """
    partitions = changes.distinct().collect()
    labels = {
        feed: sorted(label for feed_name, label in partitions if feed_name == feed.name)
        for feed in FEEDS
    }

    def count_rows(feed: Feed) -> dict[str, int]:
        return (
            dict(
                warehouse.raw[feed]
                .written(labels[feed])
                .groupBy(RUN_COLUMN)
                .count()
                .collect()
            )
            if labels[feed]
            else {}
        )

    return dict(
        zip(
            FEEDS,
            run_concurrently(
                warehouse.spark, [partial(count_rows, feed) for feed in FEEDS]
            ),
            strict=True,
        )
    )
