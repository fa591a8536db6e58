"""Approximate metrics from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.kpis import ENGAGEMENT_DAYS
from tillhouse.curated.calendar import CALENDAR, Calendar
from tillhouse.functions.money import total
from tillhouse.functions.times import month_start

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LG_CONFIG_K = 14

# The maximum rank error of a percentile is the row count divided by this value.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def rolling_engagement(activity: DataFrame, days: int = ENGAGEMENT_DAYS) -> DataFrame:
    """Return the daily activity count and approximate rolling active customers for each date with activity.

    The window covers the date itself and the preceding ``days`` days. Activity is scanned once to build one sketch
    per day; only the sketches are exploded across the windows they belong to.
    """
    daily = activity.groupBy(F.col("activity_time").cast("date").alias("day")).agg(
        F.count("*").alias("activities"),
        _build_hll_sketch("customer_id").alias("customers"),
    )
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.date_add("day", F.col("age")).alias("activity_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("activities"))).alias("activities"),
            _estimate_distinct_count("customers").alias("active_customers"),
        )
        .filter(F.col("activities").isNotNull())
    )


def category_months(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Aggregate sales by category and month into exact revenue and HLL sketches of orders and buyers."""
    return (
        sales.filter(calendar.covers("order_date"))
        .groupBy("category", month_start("order_date").alias("month_start"))
        .agg(
            total("total_amount").alias("revenue"),
            _build_hll_sketch("order_id").alias("order_sketch"),
            _build_hll_sketch("customer_id").alias("buyer_sketch"),
        )
    )


def category_reach(summaries: DataFrame) -> DataFrame:
    """Roll up ``category_months`` to revenue and approximate distinct orders and buyers by month, year and 'all'."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            total("revenue").alias("revenue"),
            _estimate_distinct_count("order_sketch").alias("approx_orders"),
            _estimate_distinct_count("buyer_sketch").alias("approx_buyers"),
        )
    )


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order amounts for each month."""
    monthly = orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count("*").alias("total_orders"),
        F.percentile_approx(
            "total_amount", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("amounts"),
    )
    return monthly.select(
        "month_start",
        "total_orders",
        *[
            F.col("amounts")[index].alias(name)
            for index, name in enumerate(_PERCENTILES)
        ],
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first because the sketch ignores empty strings, which are valid IDs.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
