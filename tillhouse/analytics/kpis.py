"""The five KPIs. They take plain DataFrames, so they work on both the stored star schema and a full load."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.curated.calendar import CALENDAR, Calendar
from tillhouse.functions.money import (
    growth_percentage,
    percentage,
    rounded_ratio,
    total,
)
from tillhouse.functions.times import month_start

ENGAGEMENT_DAYS = 30

# SQL predicate for each value segment. Customers are assigned to the first match.
SEGMENTS = {
    "VIP": "total_spent >= 1000 AND total_orders >= 5",
    "High Value": "total_spent >= 500",
    "Active Regular": "total_orders > 1",
    "One-Time Buyer": "total_orders = 1",
    "Prospect": "true",
}


def customer_segment() -> Column:
    """Return the value segment of a snapshot row."""
    return F.coalesce(
        *[F.when(F.expr(predicate), segment) for segment, predicate in SEGMENTS.items()]
    )


def monthly_revenue_growth(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute monthly revenue and growth over the previous month with sales, newest first."""
    monthly_sales = (
        sales.filter(calendar.covers("order_date"))
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(total("total_amount").alias("monthly_revenue"))
    )
    # This unpartitioned window runs in a single task, but has at most one row per calendar month.
    prev_revenue = F.lag("monthly_revenue").over(Window.orderBy("month_start"))
    return monthly_sales.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.monthname("month_start").alias("month_name"),
        "monthly_revenue",
        prev_revenue.alias("prev_month_revenue"),
        growth_percentage(F.col("monthly_revenue"), prev_revenue).alias(
            "mom_growth_percentage"
        ),
    ).orderBy(F.desc("year"), F.desc("month"))


def churn_rate(snapshot: DataFrame) -> DataFrame:
    """Return a single row with the count and percentage of a snapshot's customers flagged as churned."""
    counts = snapshot.agg(
        F.count_if(F.col("churn_flag") == "Yes").alias("churned_customers"),
        F.count("*").alias("total_customers"),
    )
    return counts.withColumn(
        "churn_rate_pct",
        percentage(F.col("churned_customers"), F.col("total_customers")),
    )


def customer_segments(snapshot: DataFrame) -> DataFrame:
    """Compute size, revenue and mean lifetime value for each segment in a snapshot, highest revenue first."""
    return (
        snapshot.groupBy(customer_segment().alias("customer_segment"))
        .agg(
            F.count("*").alias("total_customers_in_bucket"),
            total("total_spent").alias("total_segment_revenue"),
            rounded_ratio(total("total_spent"), F.count("*")).alias(
                "avg_cltv_per_customer"
            ),
        )
        .orderBy(F.desc("total_segment_revenue"))
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue, distinct orders and average order value (AOV) per category, highest AOV first."""
    return (
        sales.groupBy("category")
        .agg(
            total("total_amount").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_unique_orders"),
        )
        .withColumn(
            "category_aov",
            rounded_ratio(F.col("total_revenue"), F.col("total_unique_orders")),
        )
        .orderBy(F.desc("category_aov"))
    )


def is_recent_activity(as_of: date, lookback_days: int = ENGAGEMENT_DAYS) -> Column:
    """Match activity from ``lookback_days`` days before ``as_of`` onward, including activity after ``as_of``."""
    return F.col("activity_time") >= F.date_sub(F.lit(as_of), lookback_days).cast(
        "timestamp_ntz"
    )


def engagement_rate(
    activity: DataFrame,
    customers: DataFrame,
    as_of: date,
    key: str,
    lookback_days: int = ENGAGEMENT_DAYS,
) -> DataFrame:
    """Return a single row with the distinct count of recently active ``key`` values as a share of ``customers``.

    With a surrogate key, each customer version with recent activity counts separately, so the rate can exceed 100%.
    """
    recent_activity = activity.filter(is_recent_activity(as_of, lookback_days))
    engaged_count = F.col("customers_with_activity_this_month")
    customer_count = F.col("total_active_customer_base")
    return (
        recent_activity.agg(
            F.count_distinct(key).alias("customers_with_activity_this_month")
        )
        .withColumn(
            "total_active_customer_base", customers.select(F.count("*")).scalar()
        )
        .withColumn(
            "user_engagement_rate_pct", percentage(engaged_count, customer_count)
        )
    )
