"""Point-in-time customer features as of a cutoff date, with labels from the following quarter."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.stack import union_by_name

HORIZON_DAYS = 91

# Recency imputed when a customer has no matching past event.
_MISSING_RECENCY_DAYS = 730


def get_training_cutoffs(cutoff: date, quarters: int = 2) -> list[date]:
    """Return earlier cutoffs whose following quarter is fully observed by ``cutoff``."""
    return [cutoff - timedelta(HORIZON_DAYS * lag) for lag in range(1, quarters + 1)]


def build_customer_histories(
    orders: DataFrame, activity: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build one row per customer and cutoff. Only the ``next_`` columns use data after the cutoff.

    Both tables are scanned once and pre-aggregated by customer and day before being exploded per cutoff.
    """
    purchases = orders.selectExpr("customer_id", "order_date AS day", "total_amount")
    events = activity.selectExpr(
        "customer_id", "date(activity_time) AS day", "1 AS event"
    )
    daily_totals = (
        union_by_name([purchases, events])
        .groupBy("customer_id", "day")
        .agg(
            F.count("total_amount").alias("orders"),
            total("total_amount").alias("spend"),
            F.coalesce(F.max("event"), F.lit(0)).alias("active"),
        )
    )
    age_days = F.datediff("cutoff", "day")
    is_past = age_days >= 0
    in_horizon = age_days.between(-HORIZON_DAYS, -1)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        daily_totals.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(is_past & (F.col("active") > 0), age_days)).alias(
                "days_inactive"
            ),
            F.min(F.when(is_past & (F.col("orders") > 0), age_days)).alias(
                "days_since_order"
            ),
            F.max(F.when(is_past, age_days)).alias("days_known"),
            *[
                sum_if("active", age_days.between(0, days)).alias(f"active_days_{days}")
                for days in (30, 90, 365)
            ],
            *[
                sum_if("orders", age_days.between(0, days)).alias(f"orders_{days}")
                for days in (90, 365)
            ],
            sum_if("orders", is_past).alias("past_orders"),
            zero_if_null(sum_if("spend", is_past)).alias("past_spend"),
            sum_if("active", in_horizon).alias("next_active_days"),
            sum_if("orders", in_horizon).alias("next_orders"),
            zero_if_null(sum_if("spend", in_horizon)).alias("next_spend"),
        )
    )


def model_features() -> list[Column]:
    """Return the model features for a customer history row, log-transformed so large accounts do not dominate."""
    days_inactive, days_since_order, tenure_days = (
        F.coalesce(name, F.lit(_MISSING_RECENCY_DAYS))
        for name in ("days_inactive", "days_since_order", "days_known")
    )
    # Scale by visit frequency: two inactive weeks mean more for a daily visitor than for a monthly one.
    visits_missed = (
        days_inactive
        * (F.col("active_days_365") + 1)
        / (F.least(tenure_days, F.lit(365)) + 30)
    )
    count_cols = (
        "active_days_30",
        "active_days_90",
        "active_days_365",
        "orders_90",
        "orders_365",
        "past_orders",
    )
    return [
        F.log1p(value)
        for value in (
            days_inactive,
            days_since_order,
            tenure_days,
            visits_missed,
            *count_cols,
        )
    ]
