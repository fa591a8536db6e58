"""Streaming queries that maintain the live tables from the raw tables.

No query uses a watermark, because rows can arrive months late and must still be counted. Results do not
depend on how rows are batched or ordered, and writes are idempotent when a micro-batch is replayed.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.curated.customers import churn_flag
from tillhouse.feeds import (
    CUSTOMERS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
)
from tillhouse.functions.money import total
from tillhouse.functions.times import time_bucket_start
from tillhouse.governance.anomalies import SPIKE_FACTOR, exceeds_mean
from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.stack import union_by_name
from tillhouse.quality import checks
from tillhouse.quality.stage import QUALITY_JOB
from tillhouse.sources.tables import LatestTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.running import format_batch_label, start_stream

SLOT_MINUTES = 5

_SLOT_COUNT_COLUMNS = {
    CUSTOMERS: "customer_rows",
    PRODUCTS: "product_rows",
    ORDERS: "order_rows",
    ORDER_ITEMS: "order_item_rows",
    USER_ACTIVITY: "activity_rows",
}


def start_all_monitors(
    warehouse: Warehouse,
    customers: DataFrame | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the streaming queries for all live tables. See ``watch_daily_sales`` for ``customers``."""
    return [
        *watch_feed_slots(warehouse, interval),
        *watch_customers(warehouse, interval),
        *watch_activity_spans(warehouse, interval),
        *watch_daily_sales(warehouse, customers, interval),
        *watch_item_matches(warehouse, interval),
    ]


def watch_feed_slots(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``feed_slots``: row counts per feed for each five-minute window in which rows were loaded."""
    load_times_df = union_by_name(
        table.read_stream().select(F.lit(feed.name).alias("feed"), LOADED_AT)
        for feed, table in warehouse.raw.items()
    )
    counts_df = (
        load_times_df.filter(F.col(LOADED_AT).isNotNull())
        .groupBy(time_bucket_start(F.col(LOADED_AT), SLOT_MINUTES).alias("slot_start"))
        .agg(
            *[
                F.count_if(F.col("feed") == feed.name).alias(column)
                for feed, column in _SLOT_COUNT_COLUMNS.items()
            ]
        )
    )
    upsert_batch = partial(_upsert_aggregates, warehouse.feed_slots)
    return [
        start_stream(
            counts_df,
            upsert_batch,
            warehouse.checkpoint("feed_slots"),
            interval,
            "update",
        )
    ]


def watch_customers(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each customer's latest valid row into ``live_customers`` and log invalid rows."""
    raw_df = warehouse.raw[CUSTOMERS].read_stream().select(*CUSTOMERS.columns)
    latest_df = (
        raw_df.filter(checks.passes_row_rules(CUSTOMERS))
        .groupBy(CUSTOMERS.key)
        .agg(
            F.max(F.struct(*CUSTOMERS.recency)).alias("latest"),
            F.count("*").alias("good_rows"),
        )
        .select(CUSTOMERS.key, "latest.*", "good_rows")
    )

    def log_invalid_rows(batch: DataFrame, batch_id: int) -> None:
        exceptions_df = checks.build_exception_records(
            checks.Batch(batch, CUSTOMERS, {}).checked(), CUSTOMERS
        )
        warehouse.live_exception_log.write(format_batch_label(batch_id), exceptions_df)

    customers = checks.normalise_rows(latest_df, CUSTOMERS)
    upsert_batch = partial(_upsert_aggregates, warehouse.live_customers)
    return [
        start_stream(
            customers,
            upsert_batch,
            warehouse.checkpoint("live_customers"),
            interval,
            "update",
        ),
        start_stream(
            raw_df,
            log_invalid_rows,
            warehouse.checkpoint("live_customer_exceptions"),
            interval,
        ),
    ]


def watch_activity_spans(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``activity_spans``: first activity, last activity and active day count per customer ID.

    State holds distinct dates rather than events, so it is bounded at one entry per customer per day.
    IDs are checked at read time, so activity still counts if the customer is validated later.
    """
    spans_df = (
        warehouse.raw[USER_ACTIVITY]
        .read_stream()
        .filter(
            checks.passes_row_rules(USER_ACTIVITY) & F.col("customer_id").isNotNull()
        )
        .groupBy("customer_id")
        .agg(
            F.min("activity_time").alias("first_activity"),
            F.max("activity_time").alias("last_activity"),
            F.size(F.collect_set(F.col("activity_time").cast("date"))).alias(
                "active_days"
            ),
        )
    )
    upsert_batch = partial(_upsert_aggregates, warehouse.activity_spans)
    return [
        start_stream(
            spans_df,
            upsert_batch,
            warehouse.checkpoint("activity_spans"),
            interval,
            "update",
        )
    ]


def churn_watch(
    warehouse: Warehouse, as_of: date, customers: DataFrame | None = None
) -> DataFrame:
    """Return activity spans with a churn flag for ``customers``, defaulting to the validated customers.

    The flag is computed at read time because churn depends on elapsed time, not on new rows arriving.
    """
    customer_keys_df = (
        _read_validated_customer_keys(warehouse) if customers is None else customers
    )
    spans_df = warehouse.activity_spans.read().join(
        customer_keys_df, "customer_id", "left_semi"
    )
    return spans_df.withColumn(
        "churn_flag", churn_flag(F.col("last_activity").cast("date"), as_of)
    )


def watch_daily_sales(
    warehouse: Warehouse,
    customers: DataFrame | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain ``daily_sales``: order count, total and spike flag per day, using each order's latest valid row.

    Totals are updated incrementally to avoid re-aggregating all orders. A correction subtracts the
    previous amount from the previous order date and adds the new amount to the new date.

    Args:
        customers: Static set of customers whose orders are counted. If None, each batch reads the validated
            customers, and orders with no match are stored in ``unmatched_orders`` and retried after every quality run.
    """
    orders_table = warehouse.live_orders
    sales_table = warehouse.daily_sales

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        if not orders_table.has(label):
            if customers is None:
                checked_batch = _validate_with_pending_orders(warehouse, batch, label)
            else:
                checked_batch = checks.Batch(batch, ORDERS, {CUSTOMERS: customers})
            existing_df = orders_table.read(
                near=[checked_batch.rows.select(ORDERS.key)]
            )
            orders_table.write(
                label,
                _get_new_or_updated_orders(
                    checks.get_latest_valid_rows(checked_batch.good(), ORDERS),
                    existing_df,
                ),
            )

        # Emit a positive delta for each changed order's new date and, for updates, a negative delta for its previous date.
        deltas_df = orders_table.written([label]).selectExpr(
            "stack(2, order_date, 1, total_amount, previous_date, -1, -previous_amount) "
            "AS (order_date, total_orders, daily_total)"
        )
        totals_df = (
            union_by_name(
                [sales_table.before(label), deltas_df.filter("order_date IS NOT NULL")]
            )
            .groupBy("order_date")
            .agg(
                F.sum("total_orders").alias("total_orders"),
                total("daily_total").alias("daily_total"),
            )
            .filter(F.col("total_orders") > 0)
        )
        sales_table.write(
            label,
            totals_df.withColumn(
                "is_spike", exceeds_mean(totals_df, "daily_total", SPIKE_FACTOR)
            ),
        )

    stream_df = warehouse.raw[ORDERS].read_stream().select(*ORDERS.columns)
    if customers is None:
        # Each successful quality run adds an all-null row, which triggers a micro-batch and then fails validation.
        stream_df = union_by_name(
            [stream_df, warehouse.job_log(QUALITY_JOB).success_stream()]
        ).select(*ORDERS.columns)
    return [
        start_stream(
            stream_df, process_batch, warehouse.checkpoint("daily_sales"), interval
        )
    ]


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Return the daily sales totals as of the latest micro-batch."""
    return warehouse.daily_sales.read()


def watch_item_matches(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``item_matches``: items that were loaded before their order or still have no matching order.

    A stream-stream outer join would need a watermark to expire unmatched items. Here they stay in the
    table indefinitely instead. An order's earliest load timestamp can only decrease, so an on-time
    item stays on time and does not need to be stored.
    """
    arrivals_table = warehouse.order_arrivals
    matches_table = warehouse.item_matches

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        is_item = F.col("order_item_id").isNotNull()
        arrivals_table.write(
            label,
            batch.filter(~is_item)
            .groupBy("order_id")
            .agg(F.min(LOADED_AT).alias("order_loaded_at")),
        )

        order_ids_df = batch.select("order_id")
        items_df = batch.filter(is_item).withColumnRenamed(LOADED_AT, "item_loaded_at")
        matches_table.write(
            label,
            _compute_match_changes(
                items_df,
                matches_table.read(near=[order_ids_df]),
                narrowed(arrivals_table.read(), order_ids_df),
            ),
        )

    stream_df = union_by_name(
        [
            warehouse.raw[ORDER_ITEMS]
            .read_stream()
            .select("order_item_id", "order_id", LOADED_AT)
            .dropna(),
            warehouse.raw[ORDERS].read_stream().select("order_id", LOADED_AT).dropna(),
        ]
    )
    return [
        start_stream(
            stream_df, process_batch, warehouse.checkpoint("item_matches"), interval
        )
    ]


def early_and_orphaned_items(warehouse: Warehouse) -> DataFrame:
    """Return items that were loaded before their order or still have no matching order."""
    return warehouse.item_matches.read().filter(F.col("status") != "on_time")


def _read_validated_customer_keys(warehouse: Warehouse) -> DataFrame:
    return warehouse.valid[CUSTOMERS].inserted().select(CUSTOMERS.key)


def _validate_with_pending_orders(
    warehouse: Warehouse, batch: DataFrame, label: str
) -> checks.Batch:
    """Validate a batch together with the pending orders, and store those that are still unmatched.

    Pending orders are written first. If the batch is replayed after more customers have been validated, an order
    may be both counted and pending, which is harmless. Reversing the write order could lose the order entirely.
    """
    pending_table = warehouse.unmatched_orders
    checked_batch = checks.Batch(
        union_by_name([batch, pending_table.before(label)]),
        ORDERS,
        {CUSTOMERS: _read_validated_customer_keys(warehouse)},
    )
    pending_table.write(
        label, checked_batch.checked().filter(checks.is_retryable_orphan(ORDERS))
    )
    return checked_batch


def _get_new_or_updated_orders(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return incoming orders that are new or more recent than the existing row, with the previous date and amount."""
    recency = F.struct(*ORDERS.recency)
    return (
        incoming_df.join(
            existing_df.select(ORDERS.key, recency.alias("stored")), ORDERS.key, "left"
        )
        .filter(F.col("stored").isNull() | (recency > F.col("stored")))
        .selectExpr(
            *ORDERS.columns,
            "stored.order_date AS previous_date",
            "stored.total_amount AS previous_amount"
        )
    )


def _compute_match_changes(
    items_df: DataFrame, existing_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Return item-order pairs to upsert: new early or orphaned items, and tracked ones whose status or timestamps changed."""
    tracked_df = existing_df.filter("status != 'on_time'").selectExpr(
        *items_df.columns,
        "item_loaded_at AS listed_item_at",
        "order_loaded_at AS listed_order_at"
    )
    min_timestamps = [
        F.min(column).alias(column)
        for column in ("item_loaded_at", "listed_item_at", "listed_order_at")
    ]
    combined_df = union_by_name([items_df, tracked_df])
    pairs_df = combined_df.groupBy("order_item_id", "order_id").agg(*min_timestamps)
    orders_df = arrivals_df.groupBy("order_id").agg(
        F.min("order_loaded_at").alias("order_loaded_at")
    )
    status = (
        F.when(F.col("order_loaded_at").isNull(), "orphan")
        .when(F.col("order_loaded_at") > F.col("item_loaded_at"), "waited")
        .otherwise("on_time")
    )
    return (
        lookup(pairs_df, orders_df, "order_id", "left", origin=combined_df)
        .withColumn("status", status)
        .filter("status != 'on_time' OR listed_item_at IS NOT NULL")
        .filter(
            "NOT (item_loaded_at <=> listed_item_at AND order_loaded_at <=> listed_order_at)"
        )
    )


def _upsert_aggregates(table: LatestTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert the groups updated by one micro-batch of a streaming aggregation."""
    label = format_batch_label(batch_id)
    if table.has(label):
        # The batch is already written, but Spark only commits the aggregation state when the batch is consumed.
        batch.write.format("noop").mode("append").save()
    else:
        table.write(label, batch)
