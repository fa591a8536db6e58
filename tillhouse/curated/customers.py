"""Per-customer metrics for the daily snapshot and the customer 360 profile.

Each fact table is aggregated to one row per customer before joining. Partial aggregation handles skew from
large accounts, and the subsequent joins are one-to-one. ``key`` is the customer join key in all inputs:
the surrogate key in the star schema, or the business key in validated tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, zero_if_null, rounded_ratio, total
from tillhouse.functions.times import days_before

CHURN_DAYS = 90


def churn_flag(last_seen: Column, as_of: date) -> Column:
    """Return 'Yes' if ``last_seen`` is more than ``CHURN_DAYS`` days before ``as_of``, otherwise 'No'."""
    return F.when(days_before(last_seen, as_of) > CHURN_DAYS, "Yes").otherwise("No")


def sales_totals(sales: DataFrame, key: str) -> DataFrame:
    """Aggregate item-level sales into distinct order count, total spend and last order date per customer."""
    return sales.groupBy(key).agg(
        F.count_distinct("order_id").alias("total_orders"),
        total("total_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )


def order_totals(orders: DataFrame, key: str) -> DataFrame:
    """Return order count, total spend and last order date per customer. Expects one row per order."""
    return orders.groupBy(key).agg(
        F.count("*").alias("total_orders"),
        total("total_amount").alias("total_spend"),
        F.max("order_date").alias("last_order_date"),
    )


def get_latest_activity(activity: DataFrame, key: str) -> DataFrame:
    return activity.groupBy(key).agg(F.max("activity_time").alias("last_activity"))


def activity_counts(activity: DataFrame, key: str) -> DataFrame:
    return activity.groupBy(key).agg(F.count("*").alias("total_activities"))


def build_snapshot_from_totals(totals: DataFrame, as_of: date) -> DataFrame:
    """Build a snapshot from customers joined to the results of ``sales_totals`` and ``get_latest_activity``.

    Churn is based on the latest activity, even if an order is more recent. It falls back to the last order
    date for customers with no activity, then to the signup date for those with neither.
    """
    last_seen = F.coalesce(
        F.col("last_activity").cast("date"), "last_order_date", "signup_date"
    )
    return totals.withColumns(
        {
            "snapshot_date": F.lit(as_of),
            "total_orders": F.coalesce("total_orders", F.lit(0)),
            "total_spent": zero_if_null("total_spent"),
            "avg_order_value": zero_if_null(
                rounded_ratio(F.col("total_spent"), F.col("total_orders"))
            ),
            "churn_flag": churn_flag(last_seen, as_of),
        }
    )


def customer_snapshot(
    customers: DataFrame, sales: DataFrame, activity: DataFrame, as_of: date, key: str
) -> DataFrame:
    """Return each customer's order count, spend, last order date, average order value and churn flag."""
    totals = customers.join(sales_totals(sales, key), key, "left").join(
        get_latest_activity(activity, key), key, "left"
    )
    return build_snapshot_from_totals(totals, as_of)


def build_profiles_from_totals(totals: DataFrame, as_of: date) -> DataFrame:
    """Build profiles from customers joined to the results of ``order_totals`` and ``activity_counts``."""
    return totals.fillna(0, ["total_orders", "total_activities"]).withColumns(
        {
            "run_date": F.lit(as_of),
            "days_since_last_order": days_before("last_order_date", as_of),
        }
    )


def customer_profiles(
    customers: DataFrame, orders: DataFrame, activity: DataFrame, as_of: date, key: str
) -> DataFrame:
    """Build customer 360 profiles. Spend, last order date and order recency are null for customers with no orders."""
    totals = customers.join(order_totals(orders, key), key, "left").join(
        activity_counts(activity, key), key, "left"
    )
    return build_profiles_from_totals(totals, as_of)


def fanout_audit(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Calculate how much joining orders to activity before aggregating would overstate each customer's spend.

    The fan-out duplicates each order once per activity, so the inflated total can be computed by multiplication
    without running the row-level join.
    """
    totals = order_totals(orders, "customer_id").join(
        activity_counts(activity, "customer_id"), "customer_id", "left"
    )
    fanout_spend = (
        F.col("total_spend") * F.coalesce("total_activities", F.lit(1))
    ).cast(MONEY_TYPE)
    return totals.select(
        "customer_id",
        "total_spend",
        F.coalesce("total_activities", F.lit(0)).alias("total_activities"),
        fanout_spend.alias("fanout_spend"),
        (fanout_spend - F.col("total_spend")).cast(MONEY_TYPE).alias("overstated_by"),
    )
