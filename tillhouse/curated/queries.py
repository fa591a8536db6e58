"""Predefined curated-layer queries over the raw tables in a data directory.

Queries that persist tables write to a temporary warehouse and read their results back from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.curated import customers
from tillhouse.curated.dimensions import (
    CUSTOMER_SCD2,
    PRODUCT_SCD2,
    with_dimension_version,
)
from tillhouse.curated.rebuild import rebuild_profiles, rebuild_snapshot
from tillhouse.curated.star import compute_load_stats
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, USER_ACTIVITY
from tillhouse.periods import AS_OF
from tillhouse.plans.backfill import build_backfilled_profiles, backfilled_star
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.warehouse import Warehouse


def curated_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema, loading after each quality run, and return insert and update counts per run."""
    return compute_load_stats(backfilled_star(spark, data_dir))


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 customer dimension.

    A name or city change expires the current version and inserts a new one on the same run date.
    """
    return (
        backfilled_star(spark, data_dir, [CUSTOMERS])
        .dim_customer.read()
        .drop("load_timestamp")
    )


def dim_product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 product dimension.

    A name, category or price change expires the current version and inserts a new one on the same run date.
    """
    return (
        backfilled_star(spark, data_dir, [PRODUCTS])
        .dim_product.read()
        .drop("load_timestamp")
    )


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales facts after one full load: every valid item with its keys and its amount at the current price."""
    warehouse = backfilled_star(spark, data_dir, [ORDER_ITEMS], [AS_OF])
    return _sales_with_versions(warehouse).drop(
        "customer_version_start", "product_version_start"
    )


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales facts after incremental merges, which update quantity and amount but keep the original keys."""
    return _sales_with_versions(backfilled_star(spark, data_dir, [ORDER_ITEMS]))


def fact_activity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity facts after incremental merges, which update the type but keep the original customer key."""
    warehouse = backfilled_star(spark, data_dir, [USER_ACTIVITY])
    fact = warehouse.fact_customer_activity
    return with_dimension_version(
        fact.read(), warehouse.dim_customer, CUSTOMER_SCD2, fact.inserted()
    ).select(
        "activity_id",
        "customer_sk",
        "customer_id",
        "customer_version_start",
        "activity_type",
        "activity_time",
    )


def customer_summary_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return per-customer order count, spend, last order date, average order value and churn flag from a full load."""
    warehouse = Warehouse.temporary(spark)
    rebuild_snapshot(warehouse, FullLoad.of(spark, data_dir), as_of)
    return warehouse.rebuilt_customer_summary.on(as_of)


def customer_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one snapshot per run date. Totals cover only the current customer version and reset with a new one."""
    return (
        backfilled_star(spark, data_dir)
        .fact_customer_summary.read()
        .drop("last_activity", "load_timestamp")
    )


def customer_360_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the append-only tables, loading after each quality run, and return each run's profiles."""
    return build_backfilled_profiles(spark, data_dir).customer_360.read()


def dim_customer_deferred_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deferred SCD2 customer dimension: a change expires a version and the next run inserts the new one."""
    return (
        build_backfilled_profiles(spark, data_dir, [CUSTOMERS])
        .profile_customers.read()
        .drop("load_timestamp")
    )


def dim_product_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD1 product dimension: existing products are overwritten and keep their surrogate keys."""
    return build_backfilled_profiles(
        spark, data_dir, [PRODUCTS]
    ).profile_products.read()


def fact_orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return append-only order facts, each as of the first run in which it matched a current customer version."""
    warehouse = build_backfilled_profiles(spark, data_dir, [CUSTOMERS, ORDERS])
    return with_dimension_version(
        warehouse.fact_orders.read(), warehouse.profile_customers, CUSTOMER_SCD2
    ).select(
        "order_id",
        "customer_sk",
        "customer_id",
        "customer_version_start",
        "order_date",
        "total_amount",
        "order_day",
        "appended_on",
    )


def fact_order_items_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return append-only order item facts, with the quantity and price from the run that first validated them."""
    return build_backfilled_profiles(
        spark, data_dir, [PRODUCTS, ORDER_ITEMS]
    ).fact_order_items.read()


def fact_user_activity_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return append-only activity facts, each as of the first run in which it matched a current customer version."""
    warehouse = build_backfilled_profiles(spark, data_dir, [CUSTOMERS, USER_ACTIVITY])
    activity = with_dimension_version(
        warehouse.fact_user_activity.read(), warehouse.profile_customers, CUSTOMER_SCD2
    )
    return activity.select(
        "activity_id",
        "customer_sk",
        "customer_id",
        "customer_version_start",
        "activity_type",
        "activity_time",
        "activity_date",
        "appended_on",
    )


def customer_360(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return per-customer order count, spend, last order date, order recency and activity count from a full load."""
    warehouse = Warehouse.temporary(spark)
    rebuild_profiles(warehouse, FullLoad.of(spark, data_dir), as_of)
    return warehouse.rebuilt_customer_360.on(as_of).drop("run_date")


def customer_360_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each buyer's actual spend with the inflated total from joining orders to activity before aggregating."""
    load = FullLoad.of(spark, data_dir)
    return customers.fanout_audit(load.orders, load.activity)


def _sales_with_versions(warehouse: Warehouse) -> DataFrame:
    sales = with_dimension_version(
        warehouse.fact_sales.read(), warehouse.dim_customer, CUSTOMER_SCD2
    )
    return with_dimension_version(sales, warehouse.dim_product, PRODUCT_SCD2).select(
        "order_item_id",
        "order_id",
        "customer_sk",
        "product_sk",
        "customer_id",
        "customer_version_start",
        "product_id",
        "product_version_start",
        "date_id",
        "order_date",
        "quantity",
        "total_amount",
    )
