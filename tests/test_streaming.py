"""Tests for streaming tables with out-of-order rows and replayed batches, and for interval-triggered cycles."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.shops import append_rows, generate_edge_case_rows, create_raw_df
from tests.support import assert_matches_reference_sql, assert_same_rows
from tillhouse.feeds import CUSTOMERS, ORDERS, USER_ACTIVITY
from tillhouse.governance.views import run_sql
from tillhouse.ingest.loader import append_raw
from tillhouse.periods import AS_OF
from tillhouse.plans.maintenance import compact_tables, free_superseded
from tillhouse.quality.stage import run_quality
from tillhouse.sources.inputs import raw_table_paths
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import monitors
from tillhouse.streaming.cycle import start_cycles
from tillhouse.streaming.running import await_streams


@pytest.fixture(scope="module")
def live(cluster_spark, odd_shop_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse after running all monitors on three out-of-order batches.

    The second batch is written but crashes before its commit, so it is replayed.
    """
    warehouse = Warehouse(cluster_spark, str(tmp_path_factory.mktemp("live")))
    run_quality(warehouse, raw_table_paths(odd_shop_dir, [CUSTOMERS]), AS_OF)
    final_sinks = [
        warehouse.feed_slots,
        warehouse.live_customers,
        warehouse.live_exception_log,
        warehouse.activity_spans,
        warehouse.daily_sales,
        warehouse.item_matches,
    ]

    def write_and_crash(table, label, df):
        Table.write(table, label, df)
        raise OSError("crashed before the commit")

    for batch_id in range(3):
        batches = {
            feed: create_raw_df(cluster_spark, feed, rows[batch_id::3])
            for feed, rows in generate_edge_case_rows().items()
        }
        append_raw(warehouse, str(batch_id), batches)
        if batch_id != 1:
            await_streams(monitors.start_all_monitors(warehouse))
            continue
        with pytest.MonkeyPatch.context() as patch:
            for table in final_sinks:
                patch.setattr(table, "write", partial(write_and_crash, table))
            for query in monitors.start_all_monitors(warehouse):
                with pytest.raises(
                    StreamingQueryException, match="crashed before the commit"
                ):
                    query.awaitTermination()
        compact_tables(warehouse)
        free_superseded(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("definition", "read"),
    [
        ("feed_slots", lambda live: live.feed_slots.read()),
        ("live_customers", lambda live: live.live_customers.read()),
        (
            "rejected_customers",
            lambda live: live.live_exception_log.read().drop("error_id", "recorded_at"),
        ),
        ("churn_watch", partial(monitors.churn_watch, as_of=AS_OF)),
        ("daily_sales", monitors.daily_sales),
        ("early_and_orphaned_items", monitors.early_and_orphaned_items),
    ],
)
def test_streaming_table_is_independent_of_arrival_order_and_restarts(
    live, odd_shop_dir, definition, read
):
    assert_matches_reference_sql(read(live), definition, odd_shop_dir)


def test_cycles_process_new_rows_and_same_day_city_change_counts_customer_once(
    warehouse,
):
    today = date(2025, 1, 1)
    cycle_query = start_cycles(warehouse, "1 second", lambda: today)
    try:
        for city in ("Ulm", "Aue"):
            customers_df = create_raw_df(
                warehouse.spark,
                CUSTOMERS,
                [("C1", "Ann", city, today, datetime(2025, 1, 1))],
            )
            append_raw(warehouse, city, {CUSTOMERS: customers_df})
            cycle_query.processAllAvailable()
            compact_tables(warehouse)
            free_superseded(warehouse)
    finally:
        cycle_query.stop()
    assert_same_rows(
        warehouse.dim_customer.read().select("city", "is_current"),
        [("ULM", False), ("AUE", True)],
    )
    assert warehouse.fact_customer_summary.read().count() == 2
    analyst_warehouse = Warehouse(warehouse.spark.newSession(), warehouse.root)
    assert run_sql(
        analyst_warehouse, "SELECT total_customers FROM kpi_churn_rate", "ANALYST"
    ).collect() == [(1,)]


def test_orders_and_activity_are_included_after_customer_is_validated(warehouse):
    run_date = date(2025, 1, 1)
    timestamp = datetime(2025, 1, 1)

    def validate_customer(customer_id: str) -> None:
        run_quality(
            warehouse,
            append_rows(
                warehouse.root,
                {CUSTOMERS: [(customer_id, "Ann", "Ulm", run_date, timestamp)]},
            ),
            run_date,
        )

    def await_daily_total(query) -> Decimal:
        query.processAllAvailable()
        return monitors.daily_sales(warehouse).first().daily_total

    validate_customer("C1")
    (sales_query,) = monitors.watch_daily_sales(warehouse, interval="100 milliseconds")
    try:
        validate_customer("C2")
        rows_by_feed = {
            ORDERS: [
                (f"O{n}", f"C{n}", run_date, Decimal(10**n), timestamp)
                for n in (1, 2, 3, 4)
            ],
            USER_ACTIVITY: [
                (f"A{n}", f"C{n}", "view", timestamp, timestamp) for n in (3, 4)
            ],
        }
        append_raw(
            warehouse,
            "1",
            {
                feed: create_raw_df(warehouse.spark, feed, rows)
                for feed, rows in rows_by_feed.items()
            },
        )
        await_streams(monitors.watch_activity_spans(warehouse))
        assert await_daily_total(sales_query) == 110
        validate_customer("C3")
        assert await_daily_total(sales_query) == 1110
    finally:
        sales_query.stop()
    assert_same_rows(warehouse.unmatched_orders.read().select("order_id"), [("O4",)])
    assert_same_rows(
        monitors.churn_watch(warehouse, run_date).select("customer_id"), [("C3",)]
    )
