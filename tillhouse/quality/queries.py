"""Predefined data quality queries over the raw tables in a data directory.

Queries that write tables use a temporary warehouse and read their result back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.periods import AS_OF, RUN_DATES
from tillhouse.plans.backfill import build_backfilled_warehouse, run_date_of_row
from tillhouse.quality import reports
from tillhouse.quality.full_load import FullLoad
from tillhouse.quality.stage import apply_batch, log_rejections
from tillhouse.sources.inputs import read_raw_feeds
from tillhouse.sources.runs import Run
from tillhouse.sources.warehouse import Warehouse

_SINGLE_RUN = Run(1, AS_OF)


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all five feeds as one batch and count every raw row as rejected, superseded or valid."""
    counts_df = reports.reconcile_row_counts(
        build_backfilled_warehouse(spark, data_dir, run_dates=[AS_OF]), [AS_OF]
    )
    rows_superseded = F.col("rows_read") - F.col("rows_rejected") - F.col("table_rows")
    return counts_df.select(
        "source_table",
        "rows_read",
        "rows_rejected",
        rows_superseded.alias("rows_superseded"),
        F.col("table_rows").alias("rows_valid"),
    )


def data_quality_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feeds incrementally and count rows read and rejected and keys inserted and matched per run."""
    return reports.reconcile_row_counts(
        build_backfilled_warehouse(spark, data_dir), RUN_DATES
    )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest complete row, with the city in upper case."""
    return _get_validated_rows(spark, data_dir, CUSTOMERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest complete row that has a positive price, with the category in upper case."""
    return _get_validated_rows(spark, data_dir, PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest row that has a date, a positive amount and a valid customer."""
    return _get_validated_rows(spark, data_dir, ORDERS)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's latest row that has a positive quantity, a valid order and a valid product."""
    return _get_validated_rows(spark, data_dir, ORDER_ITEMS)


def validate_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's latest row that has a type, a timestamp and a valid customer."""
    return _get_validated_rows(spark, data_dir, USER_ACTIVITY)


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log records for incomplete customer rows."""
    return _get_rejected_rows(spark, data_dir, CUSTOMERS)


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log records for product rows that are incomplete or lack a positive price."""
    return _get_rejected_rows(spark, data_dir, PRODUCTS)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log records for order rows that fail a rule or lack a valid customer."""
    return _get_rejected_rows(spark, data_dir, ORDERS)


def rejected_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log records for order item rows that fail a rule or lack a valid order or product."""
    return _get_rejected_rows(spark, data_dir, ORDER_ITEMS)


def rejected_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log records for activity rows that fail a rule or lack a valid customer."""
    return _get_rejected_rows(spark, data_dir, USER_ACTIVITY)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers incrementally and return the validated table. Matched rows are overwritten in full."""
    return _merged(spark, data_dir, CUSTOMERS)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products incrementally and return the validated table. Matches update only price and category."""
    return _merged(spark, data_dir, PRODUCTS)


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders incrementally and return the validated table. Matches update only the amount."""
    return _merged(spark, data_dir, ORDERS)


def merge_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order items incrementally and return the validated table. Matches update only the quantity."""
    return _merged(spark, data_dir, ORDER_ITEMS)


def merge_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user activity incrementally and return the validated table. Matches update only the activity type."""
    return _merged(spark, data_dir, USER_ACTIVITY)


def late_parent_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, item and activity keys recovered by retrying orphans with late-arriving parents."""
    warehouse = build_backfilled_warehouse(spark, data_dir, retry_orphans=True)
    return reports.recovered_keys(
        warehouse, read_raw_feeds(spark, data_dir), run_date_of_row(RUN_DATES)
    )


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by feed, load date and failed rule, with their share of that day's rows."""
    full_load = FullLoad.of(spark, data_dir)
    return reports.exception_summary({feed: full_load.checked(feed) for feed in FEEDS})


def _get_validated_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    apply_batch(warehouse, _SINGLE_RUN, FullLoad.of(spark, data_dir).batch(feed))
    return warehouse.valid[feed].read().select(*feed.columns)


def _get_rejected_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    log_rejections(
        warehouse, _SINGLE_RUN, feed, FullLoad.of(spark, data_dir).checked(feed)
    )
    return warehouse.exception_log.read().drop("error_id", "recorded_at")


def _merged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return build_backfilled_warehouse(spark, data_dir, [feed]).valid[feed].read()
