"""Predefined governance queries over the raw tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.governance import anomalies, audits
from tillhouse.governance.masking import customer_view
from tillhouse.operators.stack import union_by_name
from tillhouse.periods import AS_OF
from tillhouse.plans.backfill import build_backfilled_warehouse, backfilled_star
from tillhouse.quality.full_load import FullLoad
from tillhouse.quality.stage import get_downstream_run


def anomaly_engine_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Validate the feeds, run all six rules on the stored tables, and return the recorded anomalies."""
    warehouse = build_backfilled_warehouse(spark, data_dir, run_dates=[as_of])
    anomalies.run_anomaly_rules(warehouse, as_of)
    return warehouse.anomaly_hits.on(as_of).drop("as_of", "detected_at")


def anomaly_hit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six rules after each backfilled quality run and classify anomalies as new, continuing or cleared."""
    warehouse = build_backfilled_warehouse(
        spark, data_dir, later_jobs=[anomalies.run_anomaly_rules]
    )
    anomalies.track_anomaly_changes(warehouse)
    return warehouse.anomaly_changes.read()


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose order total is more than twice the mean daily total."""
    return anomalies.sales_spikes(FullLoad.of(spark, data_dir).orders)


def high_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose spend exceeds three times the mean across customers with orders."""
    return anomalies.high_spenders(FullLoad.of(spark, data_dir).orders)


def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag customers with no orders in the last 30 days."""
    full_load = FullLoad.of(spark, data_dir)
    recent_orders = full_load.valid_where(ORDERS, anomalies.is_recent(as_of))
    return anomalies.inactive_customers(full_load.keys(CUSTOMERS), recent_orders, as_of)


def order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose amount exceeds three times the mean order amount."""
    return anomalies.order_outliers(FullLoad.of(spark, data_dir).orders)


def unsold_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag products with no orders in the last 30 days."""
    full_load = FullLoad.of(spark, data_dir)
    recent_orders = full_load.valid_where(ORDERS, anomalies.is_recent(as_of))
    return anomalies.unsold_products(
        full_load.keys(PRODUCTS), full_load.valid(ORDER_ITEMS), recent_orders, as_of
    )


def barely_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with exactly one activity record."""
    return anomalies.barely_active_customers(FullLoad.of(spark, data_dir).activity)


def masked_customer_view(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ("ADMIN", "ANALYST")
) -> DataFrame:
    """Return the backfilled customer dimension once per role in ``roles``, with that role's masking applied."""
    warehouse = backfilled_star(spark, data_dir, [CUSTOMERS])
    views = [
        customer_view(warehouse, role).select(F.lit(role).alias("viewer_role"), "*")
        for role in roles
    ]
    return union_by_name(views).drop("customer_sk", "load_timestamp")


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema, then check key uniqueness, referential integrity and the latest snapshot."""
    warehouse = backfilled_star(spark, data_dir)
    return audits.check_star_integrity(warehouse, get_downstream_run(warehouse, AS_OF))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that incremental runs ignore because they affect immutable columns."""
    return audits.ignored_corrections(
        build_backfilled_warehouse(spark, data_dir), FullLoad.of(spark, data_dir)
    )
