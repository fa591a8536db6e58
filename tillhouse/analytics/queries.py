"""Predefined KPI and report queries over the raw tables in a data directory.

Most process all raw rows as one batch and persist nothing. Historical reports first backfill a temporary
star schema in dated runs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import (
    activity,
    baskets,
    customers,
    daily_segments,
    history,
    kpis,
    mart,
    sales,
    sketches,
)
from tillhouse.curated.calendar import CALENDAR
from tillhouse.curated.customers import customer_snapshot
from tillhouse.curated.star import load_star
from tillhouse.curated.facts import read_sales_ledger
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, USER_ACTIVITY
from tillhouse.periods import AS_OF, FIRST_TRADING_DAY, RUN_DATES
from tillhouse.plans.backfill import build_backfilled_warehouse, backfilled_star
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.warehouse import Warehouse

_PERCENT_TYPE = "decimal(5,2)"


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth over the previous month with sales, newest first."""
    return kpis.monthly_revenue_growth(FullLoad.of(spark, data_dir).sales).drop("month")


def churn_rate(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the percentage of customers inactive for more than 90 days."""
    rate = kpis.churn_rate(_build_snapshot(spark, data_dir, as_of))
    return rate.withColumn(
        "churn_rate_pct", F.col("churn_rate_pct").cast(_PERCENT_TYPE)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return size, revenue and mean lifetime value for the five value segments."""
    return kpis.customer_segments(_build_snapshot(spark, data_dir, as_of))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, distinct orders and average order value per product category."""
    return kpis.category_revenue(FullLoad.of(spark, data_dir).sales)


def engagement_rate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the percentage of customers with any activity in the last 30 days."""
    load = FullLoad.of(spark, data_dir)
    recent_activity = load.valid_where(USER_ACTIVITY, kpis.is_recent_activity(as_of))
    rate = kpis.engagement_rate(
        recent_activity, load.keys(CUSTOMERS), as_of, "customer_id"
    )
    return rate.withColumn(
        "user_engagement_rate_pct",
        F.col("user_engagement_rate_pct").cast(_PERCENT_TYPE),
    )


def kpi_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPIs from the star schema after every dated run, and return each run's headline measures."""
    return mart.read_headline_measures(
        build_backfilled_warehouse(
            spark, data_dir, later_jobs=[load_star, mart.publish_kpis]
        )
    )


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by revenue."""
    load = FullLoad.of(spark, data_dir)
    return sales.top_customers(load.sales, load.customers)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category by units sold."""
    load = FullLoad.of(spark, data_dir)
    return sales.top_products(load.sales, load.products)


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue, share, rank and growth."""
    return sales.category_trend(FullLoad.of(spark, data_dir).sales)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with rolling 7-day, year-to-date and 52-week lagged revenue."""
    return sales.daily_trend(FullLoad.of(spark, data_dir).sales)


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by quarter and day of the week, using the date dimension."""
    return sales.weekday_sales(
        FullLoad.of(spark, data_dir).sales, CALENDAR.dimension(spark)
    )


def sales_mart_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the sales mart: revenue, units, orders and buyers by period and category, with all subtotals."""
    table = Warehouse.temporary(spark).sales_mart
    table.publish(as_of, sales.sales_rollup(FullLoad.of(spark, data_dir).sales))
    return table.on(as_of)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their line items at current prices."""
    load = FullLoad.of(spark, data_dir)
    return sales.order_reconciliation(load.orders, load.sales)


def sales_price_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's repriced revenue with its revenue at the price on each order date."""
    warehouse = backfilled_star(spark, data_dir, [ORDER_ITEMS])
    return history.repricing_effect(
        warehouse.fact_sales.read(), warehouse.dim_product.read()
    )


def city_revenue_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by the customer's city at booking time with revenue by their current city."""
    warehouse = backfilled_star(spark, data_dir, [ORDER_ITEMS])
    return history.city_revenue(
        read_sales_ledger(warehouse), warehouse.dim_customer.read()
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's totals across all versions, and the portion attributed to expired versions."""
    warehouse = backfilled_star(spark, data_dir)
    return history.lifetime_summary(
        warehouse.dim_customer.read(),
        read_sales_ledger(warehouse),
        warehouse.fact_customer_activity.inserted(),
    )


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between value segments, and into and out of churn, across consecutive snapshots."""
    warehouse = backfilled_star(spark, data_dir)
    return history.segment_migration(
        warehouse.fact_customer_summary.read(), RUN_DATES[0]
    )


def daily_customer_kpis(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_TRADING_DAY,
    last_day: date = AS_OF,
) -> DataFrame:
    """Write and return customer count, churn and revenue per segment as of each day in the range."""
    warehouse = Warehouse.temporary(spark)
    daily_segments.backfill_daily_segments(
        warehouse, FullLoad.of(spark, data_dir), first_day, last_day
    )
    return daily_segments.read_daily_segments(warehouse)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(FullLoad.of(spark, data_dir).orders)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyers, revenue and retention for each signup cohort."""
    load = FullLoad.of(spark, data_dir)
    return customers.cohort_retention(load.customers, load.orders)


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions, split at inactivity gaps longer than 30 minutes."""
    return activity.sessionize(FullLoad.of(spark, data_dir).activity)


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily customer counts for each funnel stage: view, cart, checkout and purchase."""
    return activity.compute_conversion_funnel(FullLoad.of(spark, data_dir).activity)


def rolling_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers active on each day or in the preceding 30 days."""
    return sketches.rolling_engagement(FullLoad.of(spark, data_dir).activity)


def category_reach(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Store sketches per category and month, and use them to estimate orders and buyers for any period."""
    table = Warehouse.temporary(spark).category_months
    table.publish(as_of, sketches.category_months(FullLoad.of(spark, data_dir).sales))
    return sketches.category_reach(table.on(as_of))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value per month."""
    return sketches.order_value_percentiles(FullLoad.of(spark, data_dir).orders)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product itemsets that appear in at least five orders and have at least 0.1% support."""
    return baskets.mine_frequent_itemsets(FullLoad.of(spark, data_dir).sales)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected, directly or transitively, by frequent co-purchases."""
    return baskets.find_affinity_groups(FullLoad.of(spark, data_dir).sales)


def _build_snapshot(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    load = FullLoad.of(spark, data_dir)
    return customer_snapshot(
        load.customers, load.sales, load.activity, as_of, "customer_id"
    )
