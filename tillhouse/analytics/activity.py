"""Sessionization and conversion funnel analysis over validated activity."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import time_bucket_start
from tillhouse.operators.joins import lookup
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.scratch import materialize

SESSION_GAP_MINUTES = 30


def normalize_activity_type() -> Column:
    """Trim and ASCII-lowercase the activity type. ``lower`` would also convert characters like the Kelvin sign."""
    return F.translate(
        F.trim("activity_type"), string.ascii_uppercase, string.ascii_lowercase
    )


def sessionize(
    activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Split each customer's activity into sessions at inactivity gaps longer than ``gap_minutes``.

    A time bucket of that length cannot contain such a gap, so events are pre-aggregated by bucket.
    This bounds the window input per customer and day, even for highly active accounts.
    """
    buckets = activity.groupBy(
        "customer_id", time_bucket_start(F.col("activity_time"), gap_minutes)
    ).agg(
        F.min("activity_time").alias("first"),
        F.max("activity_time").alias("last"),
        F.count("*").alias("activities"),
        F.bool_or(normalize_activity_type() == "purchase").alias("has_purchase"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first")
    gap = F.col("first") - F.lag("last").over(customer_window)
    return (
        buckets.withColumn(
            "after_gap", gap > F.make_dt_interval(mins=F.lit(gap_minutes))
        )
        .withColumn("session", F.count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("activities").alias("activities"),
            F.bool_or("has_purchase").alias("has_purchase"),
        )
        .drop("session")
    )


def compute_conversion_funnel(activity: DataFrame) -> DataFrame:
    """Count customers per day who reach view, cart, checkout and purchase at strictly increasing timestamps.

    It is sufficient to check the earliest qualifying events for the first two stages and the latest for
    the last two. The funnel therefore uses min/max aggregates and avoids sorting each customer's events.
    """
    group_keys = ["customer_id", "activity_date"]
    stage = F.col("stage")
    time = F.col("activity_time")
    normalized = activity.withColumns(
        {"activity_date": time.cast("date"), "stage": normalize_activity_type()}
    )
    events = materialize(
        normalized.filter(
            stage.isin("view", "add_to_cart", "checkout", "purchase")
        ).select(*group_keys, stage, time)
    )
    outer_stages = (
        events.filter(stage.isin("view", "purchase"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(stage == "view", time)).alias("first_view"),
            F.max(F.when(stage == "purchase", time)).alias("last_purchase"),
        )
        .dropna(subset="first_view")
    )
    inner_stages = (
        lookup(
            events.filter(stage.isin("add_to_cart", "checkout")),
            outer_stages,
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.min(
                F.when((stage == "add_to_cart") & (time > F.col("first_view")), time)
            ).alias("first_cart"),
            F.max(F.when(stage == "checkout", time)).alias("last_checkout"),
            F.max(
                F.when((stage == "checkout") & (time < F.col("last_purchase")), time)
            ).alias("paid_checkout"),
        )
    )
    return (
        union_by_name([outer_stages, inner_stages])
        .groupBy("activity_date")
        .agg(
            F.count("first_view").alias("viewed"),
            F.count("first_cart").alias("carted"),
            F.count_if(F.col("first_cart") < F.col("last_checkout")).alias(
                "checked_out"
            ),
            F.count_if(F.col("first_cart") < F.col("paid_checkout")).alias("purchased"),
        )
    )
