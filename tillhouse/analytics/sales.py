"""Sales reports.

``sales`` has one row per line item: ``order_id``, ``customer_id``, ``product_id``, ``category``,
``order_date``, ``quantity`` and ``total_amount``. An order has one customer and one date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.curated.calendar import CALENDAR, Calendar
from tillhouse.functions.money import (
    MONEY_TYPE,
    growth_percentage,
    zero_if_null,
    rounded_ratio,
    safe_divide,
    total,
)
from tillhouse.functions.times import month_start
from tillhouse.operators.latest import top_n_per_group
from tillhouse.sources.scratch import materialize

_DAYS_OF_52_WEEKS = 364


def top_customers(
    sales: DataFrame, customers: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top customers by revenue with their share of total revenue, breaking ties by id."""
    buyers = sales.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        total("total_amount").alias("revenue"),
    )
    # The ranking and the total need different columns, so Spark would otherwise recompute the sales for each.
    buyers = materialize(buyers)
    sort_order = [F.desc("revenue"), F.asc("customer_id")]
    top_buyers = (
        buyers.orderBy(*sort_order)
        .limit(limit)
        .withColumn("revenue_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .withColumn(
            "revenue_share",
            safe_divide(F.col("revenue"), buyers.select(total("revenue")).scalar()),
        )
    )
    return (
        customers.join(top_buyers, "customer_id")
        .select(
            "revenue_rank",
            "customer_id",
            "city",
            "total_orders",
            "revenue",
            "revenue_share",
        )
        .orderBy("revenue_rank")
        .limit(limit)
    )


def top_products(sales: DataFrame, products: DataFrame, limit: int = 5) -> DataFrame:
    """Return each category's top products by units sold, breaking ties by revenue, then id."""
    product_totals = sales.groupBy("category", "product_id").agg(
        F.sum("quantity").alias("units"),
        total("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    top = top_n_per_group(
        product_totals,
        ["category"],
        "units DESC, revenue DESC, product_id",
        limit,
        "category_rank",
    )
    return top.join(products.select("product_id", "product_name"), "product_id").select(
        "category",
        "category_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "buyers",
    )


def category_trend(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute each category's monthly revenue, share and rank, and growth over its previous month with sales."""
    monthly_sales = (
        sales.filter(calendar.covers("order_date"))
        .groupBy("category", month_start("order_date").alias("month_start"))
        .agg(total("total_amount").alias("revenue"))
    )
    revenue = F.col("revenue")
    month_window = Window.partitionBy("month_start")
    prev_revenue = F.lag(revenue).over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return monthly_sales.withColumns(
        {
            "revenue_share": safe_divide(revenue, F.sum(revenue).over(month_window)),
            "revenue_rank": F.rank().over(month_window.orderBy(revenue.desc())),
            "growth_pct": growth_percentage(revenue, prev_revenue),
        }
    )


def daily_trend(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return every day from the first sale to the last, with rolling 7-day, year-to-date and 52-week lagged revenue."""
    daily_sales = (
        sales.filter(calendar.covers("order_date"))
        .groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            total("total_amount").alias("revenue"),
        )
    )
    # The windows below have at most one row per calendar day. Gaps are filled by exploding each
    # sales date into a date range that ends the day before the next sale.
    last_covered = F.coalesce(
        F.date_sub(F.lead("order_date").over(Window.orderBy("order_date")), 1),
        "order_date",
    )
    has_sales = F.col("date_id") == F.col("order_date")
    series = (
        daily_sales.withColumn("last_covered", last_covered)
        .withColumn("date_id", F.explode(F.sequence("order_date", "last_covered")))
        .select(
            "date_id",
            F.when(has_sales, F.col("total_orders")).otherwise(0).alias("total_orders"),
            zero_if_null(F.when(has_sales, F.col("revenue"))).alias("revenue"),
        )
    )
    date_window = Window.orderBy("date_id")
    return series.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_ytd": F.sum("revenue").over(
                date_window.partitionBy(F.year("date_id"))
            ),
            "revenue_year_before": F.lag("revenue", _DAYS_OF_52_WEEKS).over(
                date_window
            ),
        }
    )


def weekday_sales(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute orders, revenue and mean revenue per day with sales, by quarter and day of the week."""
    daily_sales = sales.groupBy(F.col("order_date").alias("date_id")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        total("total_amount").alias("revenue"),
    )
    return (
        daily_sales.join(dim_date, "date_id")
        .groupBy("year", "quarter", "day_name", "is_weekend")
        .agg(
            F.count("*").alias("trading_days"),
            F.sum("total_orders").alias("total_orders"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "revenue_per_day", rounded_ratio(F.col("revenue"), F.col("trading_days"))
        )
    )


def sales_rollup(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Roll up revenue, units, orders and buyers by month, quarter, year and 'all', per category and for 'all'.

    A plain cube with two distinct counts would shuffle each sale 24 times. Here orders are counted
    once, because each order belongs to one month, and only the per-buyer monthly aggregates are
    exploded into the four periods.
    """

    def aggregate_by(df: DataFrame, *keys: str, **extra_aggs) -> DataFrame:
        aggs = {"revenue": total("revenue"), "units": F.sum("units"), **extra_aggs}
        return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])

    line_items = sales.filter(calendar.covers("order_date")).select(
        "order_id",
        "customer_id",
        month_start("order_date").alias("month"),
        F.explode(F.array("category", F.lit("all"))).alias("category"),
        F.col("total_amount").alias("revenue"),
        F.col("quantity").alias("units"),
    )
    orders = aggregate_by(line_items, "order_id", "customer_id", "month", "category")
    buyer_months = aggregate_by(
        orders, "customer_id", "month", "category", total_orders=F.count("*")
    )
    periods = [
        F.date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    buyer_periods = aggregate_by(
        buyer_months.withColumn("period", F.explode(F.array(*periods, F.lit("all")))),
        "customer_id",
        "period",
        "category",
        total_orders=F.sum("total_orders"),
    )
    return aggregate_by(
        buyer_periods,
        "period",
        "category",
        total_orders=F.sum("total_orders"),
        buyers=F.count("*"),
    )


def order_reconciliation(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their line items."""
    items = sales.groupBy("order_id").agg(
        F.count("*").alias("item_count"), total("total_amount").alias("items_total")
    )
    return (
        orders.join(items, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            F.col("total_amount").alias("order_total"),
            F.coalesce("item_count", F.lit(0)).alias("item_count"),
            zero_if_null("items_total").alias("items_total"),
            (F.col("total_amount") - zero_if_null("items_total"))
            .cast(MONEY_TYPE)
            .alias("difference"),
        )
        .filter(F.col("difference") != 0)
    )
