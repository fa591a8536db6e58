"""Forecast daily revenue per category after a cutoff, as a smoothed level times weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.times import days_before
from tillhouse.sources.scratch import materialize


def forecast_revenue(
    sales: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_life_days: float = 28,
    spike_factor: float | None = 2,
) -> DataFrame:
    """Return forecast and actual daily revenue for each category with sales on or before ``cutoff``.

    Weekday seasonality is pooled across categories, because small ones have too few sales to estimate
    their own. Each category's level is an exponentially weighted mean of its deseasonalized daily revenue.

    Args:
        spike_factor: Cap daily revenue at this multiple of the category mean, because promotions and
            wholesale orders do not recur on a schedule. None disables the cap.
    """
    daily_revenue = materialize(
        sales.groupBy("category", F.col("order_date").alias("date_id")).agg(
            total("total_amount").alias("revenue")
        )
    )
    age_days = days_before("date_id", cutoff)
    revenue_cap = F.avg("revenue").over(Window.partitionBy("category")) * F.lit(
        spike_factor
    ).cast("decimal(8,3)")
    history = daily_revenue.filter(age_days >= 0).withColumn(
        "usual", F.least("revenue", revenue_cap)
    )

    seasonality, history_days = _compute_weekday_seasonality(history, cutoff)
    decay = 0.5 ** (1 / half_life_days)
    total_weight = sum(
        decay**lag * seasonality[(cutoff - timedelta(lag)).weekday()]
        for lag in range(history_days)
    )
    # Sum as decimals so the level does not depend on aggregation order.
    weighted_revenue = (F.col("usual") * F.pow(F.lit(decay), age_days)).cast(
        "decimal(38,14)"
    )
    levels = history.groupBy("category").agg(
        (F.sum(weighted_revenue).cast("double") / total_weight).alias("level")
    )

    forecast_dates = F.sequence(
        F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(horizon_days))
    )
    return (
        levels.withColumn("date_id", F.explode(forecast_dates))
        .join(daily_revenue, ["category", "date_id"], "left")
        .select(
            "category",
            "date_id",
            zero_if_null("revenue").alias("actual_revenue"),
            (F.col("level") * F.lit(seasonality)[F.weekday("date_id")]).alias(
                "forecast_revenue"
            ),
        )
    )


def _compute_weekday_seasonality(
    history: DataFrame, cutoff: date
) -> tuple[list[float], int]:
    """Return the seasonal indices (weekday mean / overall mean, Monday first) and the history length in days."""
    daily_totals = dict(history.groupBy("date_id").agg(F.sum("usual")).collect())
    if not daily_totals:
        return [1.0] * 7, 1
    all_dates = [
        cutoff - timedelta(lag) for lag in range((cutoff - min(daily_totals)).days + 1)
    ]

    def mean_revenue(dates: list[date]) -> float:
        return float(sum(daily_totals.get(day, 0) for day in dates)) / len(dates)

    dates_by_weekday = [
        [day for day in all_dates if day.weekday() == weekday] or all_dates
        for weekday in range(7)
    ]
    return [
        mean_revenue(dates) / mean_revenue(all_dates) for dates in dates_by_weekday
    ], len(all_dates)
