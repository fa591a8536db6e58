"""Predefined streaming queries over the raw tables in a data directory.

Each query replays historical data into a temporary warehouse's raw tables, one run date at a time. After each
batch, the streams resume from their checkpoints, process the new data and stop. Results are read from storage.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.mart import summarize_snapshot_by_scope
from tillhouse.concurrency import run_concurrently
from tillhouse.curated.star import get_last_star_run
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.ingest.loader import append_raw
from tillhouse.operators.sizing import sized
from tillhouse.operators.stack import union_by_name
from tillhouse.periods import AS_OF, RUN_DATES
from tillhouse.plans.backfill import replay_raw
from tillhouse.quality.full_load import FullLoad
from tillhouse.quality.reports import row_outcomes
from tillhouse.sources.inputs import read_raw_feeds
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import monitors
from tillhouse.streaming.cycle import CycleStopped, control_totals, run_cycle
from tillhouse.streaming.running import await_streams


def feed_five_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per feed and five-minute window, i.e. the input volume each quality run would see."""
    return _replay_feeds(
        spark, data_dir, FEEDS, monitors.watch_feed_slots
    ).feed_slots.read()


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid customers upserted from a stream. Late-arriving older rows never overwrite newer ones."""
    return _replay_feeds(
        spark, data_dir, [CUSTOMERS], monitors.watch_customers
    ).live_customers.read()


def churn_watch(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's first and last activity and active day count, flagged if inactive for over 90 days."""
    warehouse = _replay_feeds(
        spark, data_dir, [USER_ACTIVITY], monitors.watch_activity_spans
    )
    return monitors.churn_watch(warehouse, as_of, _load_customer_keys(spark, data_dir))


def sales_spike_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals and spike flags, updated incrementally from streamed orders and corrections."""
    start_monitor = partial(
        monitors.watch_daily_sales, customers=_load_customer_keys(spark, data_dir)
    )
    return monitors.daily_sales(_replay_feeds(spark, data_dir, [ORDERS], start_monitor))


def order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that were loaded before their order or have no matching order."""
    warehouse = _replay_feeds(
        spark, data_dir, [ORDERS, ORDER_ITEMS], monitors.watch_item_matches
    )
    return monitors.early_and_orphaned_items(warehouse)


def cycle_restart_drill(
    spark: SparkSession, data_dir: str, stop_on: date = RUN_DATES[1]
) -> DataFrame:
    """Run one cycle per run date, interrupting and restarting the one on ``stop_on``, and return control totals.

    A final cycle runs with no new data. The totals match an uninterrupted run, showing that a restart
    neither loses nor duplicates rows.
    """
    warehouse = Warehouse.temporary(spark)
    for run_date in replay_raw(warehouse, data_dir):
        if run_date == stop_on:
            _run_interrupted_cycle(warehouse, run_date)
        run_cycle(warehouse, run_date)
    run_cycle(warehouse, AS_OF)
    return control_totals(warehouse)


def run_same_day_cycles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run four cycles on ``as_of`` and summarize the snapshot by segment after each, with and without expired versions.

    Rows are assigned to cycles by load time, with cutoffs at the start of the month, the start of the day and noon.
    """
    warehouse = Warehouse.temporary(spark)
    raw_dfs = read_raw_feeds(spark, data_dir)
    cutoffs = (as_of.replace(day=1), as_of, f"{as_of} 12:00:00")
    assigned_cycle = sum(
        (
            F.expr(f"if({LOADED_AT} >= TIMESTAMP_NTZ '{cutoff}', 1, 0)")
            for cutoff in cutoffs
        ),
        F.lit(1),
    )
    # The later cycles all read the same month, so extract it once to avoid rescanning a large history.
    current_month_dfs = run_concurrently(
        spark,
        [partial(sized, df.filter(assigned_cycle > 1)) for df in raw_dfs.values()],
    )
    summary_dfs = []
    for cycle in range(1, len(cutoffs) + 2):
        sources = (
            raw_dfs.items()
            if cycle == 1
            else zip(raw_dfs, current_month_dfs, strict=True)
        )
        append_raw(
            warehouse,
            str(cycle),
            {feed: df.filter(assigned_cycle == cycle) for feed, df in sources},
        )
        run_cycle(warehouse, as_of)
        summary_dfs.append(
            summarize_snapshot_by_scope(warehouse, get_last_star_run(warehouse)).select(
                F.lit(cycle).alias("cycle"), "*"
            )
        )
    return union_by_name(summary_dfs)


def late_parent_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw row outcomes after one cycle per run date with orphan retries, each resumed from the checkpoint."""
    warehouse = Warehouse.temporary(spark)
    for run_date in replay_raw(warehouse, data_dir):
        run_cycle(warehouse, run_date, retry_orphans=True)
    return row_outcomes(warehouse)


def _run_interrupted_cycle(warehouse: Warehouse, run_date: date) -> None:
    stop_signals = iter([False])
    try:
        run_cycle(warehouse, run_date, should_stop=lambda: next(stop_signals, True))
    except StreamingQueryException as error:
        # The Python exception type is lost at the JVM boundary, so match on the message.
        if CycleStopped.__name__ not in str(error):
            raise


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    start_monitor: Callable[[Warehouse], list[StreamingQuery]],
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for _ in replay_raw(warehouse, data_dir, feeds):
        await_streams(start_monitor(warehouse))
    return warehouse


def _load_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(FullLoad.of(spark, data_dir).keys(CUSTOMERS))
