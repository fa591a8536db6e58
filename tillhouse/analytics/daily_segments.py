"""Point-in-time churn and segment metrics for a date range, equivalent to taking a snapshot each day.

A customer's metrics change only on days with an event and on the day they churn through inactivity.
Metrics are therefore accumulated from deltas, which avoids a cross join of customers and dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.kpis import SEGMENTS, customer_segment
from tillhouse.curated.customers import CHURN_DAYS
from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.stack import union_by_name
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.runs import Run
from tillhouse.sources.warehouse import Warehouse


def backfill_daily_segments(
    warehouse: Warehouse, load: FullLoad, first_day: date, last_day: date
) -> None:
    """Write daily segment metrics from ``first_day`` to ``last_day``, replacing existing rows for those dates."""
    table = warehouse.daily_segments
    metrics = daily_segments(
        load.customers, load.sales, load.activity, first_day, last_day
    )
    table.write(Run(table.run_count() + 1, last_day).label, metrics)


def read_daily_segments(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily segment metrics, excluding rows with no customers."""
    return warehouse.daily_segments.read().filter("total_customers > 0")


def daily_segments(
    customers: DataFrame,
    sales: DataFrame,
    activity: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute customer count, churned count and revenue per segment as of each day in the range."""
    if last_day < first_day:
        raise ValueError(f"the period ends on {last_day}, before it begins")
    intervals = _build_segment_intervals(customers, sales, activity, last_day)
    start = F.col("day")
    end = F.col("next_day")
    spent = F.col("total_spent")
    churn_day = F.greatest(start, F.date_add("last_seen", CHURN_DAYS + 1))
    churned = F.coalesce(churn_day < end, F.lit(True)).cast("int")

    def build_delta(day: Column, customer_delta: int, churn_delta: Column) -> Column:
        metrics = {
            "members": F.lit(customer_delta),
            "churned": churn_delta,
            "revenue": spent * customer_delta,
        }
        return F.struct(
            day.alias("day"), *[value.alias(name) for name, value in metrics.items()]
        )

    deltas = F.array(
        build_delta(start, 1, F.lit(0)),
        build_delta(churn_day, 0, churned),
        build_delta(end, -1, -churned),
    )
    delta_rows = intervals.select("customer_segment", F.inline(deltas)).filter(
        F.col("day") <= F.lit(last_day)
    )
    date_spine = (
        customers.sparkSession.range((last_day - first_day).days + 1)
        .select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
        .withColumn("customer_segment", F.explode(F.lit(list(SEGMENTS))))
    )
    # Each window partition has one row per day in the range.
    running_window = Window.partitionBy("customer_segment").orderBy("snapshot_date")
    return (
        union_by_name([date_spine, delta_rows])
        .groupBy(
            F.greatest("day", F.lit(first_day)).alias("snapshot_date"),
            "customer_segment",
        )
        .agg(*[F.sum(name).alias(name) for name in ("members", "churned", "revenue")])
        .select(
            "snapshot_date",
            "customer_segment",
            F.coalesce(F.sum("members").over(running_window), F.lit(0)).alias(
                "total_customers"
            ),
            F.coalesce(F.sum("churned").over(running_window), F.lit(0)).alias(
                "churned_customers"
            ),
            zero_if_null(F.sum("revenue").over(running_window)).alias(
                "total_segment_revenue"
            ),
        )
    )


def _build_segment_intervals(
    customers: DataFrame, sales: DataFrame, activity: DataFrame, last_day: date
) -> DataFrame:
    """Return each customer's segment, spend and last-seen date for every ``[day, next_day)`` interval.

    Events are pre-aggregated, so even a shared account contributes only one row per day to the window.
    """
    orders = sales.groupBy("customer_id", F.col("order_date").alias("day"), "order_id")
    events = [
        customers.selectExpr("customer_id", "signup_date AS day", "signup_date"),
        orders.agg(total("total_amount").alias("spent")),
        activity.selectExpr(
            "customer_id",
            "date(activity_time) AS day",
            "date(activity_time) AS active_on",
        ),
    ]
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    last_seen_candidates = (
        "active_on",
        F.when(F.col("orders") > 0, F.col("day")),
        "signup_date",
    )
    return (
        union_by_name(events)
        .filter(F.col("day") <= F.lit(last_day))
        .groupBy("customer_id", "day")
        .agg(
            F.count("order_id").alias("orders"),
            total("spent").alias("spent"),
            *[F.max(name).alias(name) for name in ("active_on", "signup_date")],
        )
        .select(
            "day",
            F.lead("day").over(customer_window).alias("next_day"),
            F.sum("orders").over(customer_window).alias("total_orders"),
            zero_if_null(F.sum("spent").over(customer_window)).alias("total_spent"),
            F.coalesce(
                *[F.max(day).over(customer_window) for day in last_seen_candidates]
            ).alias("last_seen"),
        )
        .withColumn("customer_segment", customer_segment())
    )
