"""Predefined model queries over the raw tables in a data folder, with all rows validated as one batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.curated.customers import customer_profiles
from tillhouse.feeds import CUSTOMERS
from tillhouse.learning import (
    forecast,
    outliers,
    predictions,
    recommendations,
    segments,
)
from tillhouse.periods import AS_OF, FORECAST_CUTOFF, MODEL_CUTOFF
from tillhouse.quality.full_load import FullLoad


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a High, Medium or Low value tier, using thresholds derived from spend."""
    return segments.assign_value_tiers(FullLoad.of(spark, data_dir).orders)


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their orders, spend and activity."""
    load = FullLoad.of(spark, data_dir)
    profiles = customer_profiles(
        load.keys(CUSTOMERS), load.orders, load.activity, AS_OF, "customer_id"
    )
    return segments.cluster_by_behaviour(profiles)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return each active customer's churn probability and actual outcome for the held-out quarter."""
    load = FullLoad.of(spark, data_dir)
    return predictions.predict_churn(load.orders, load.activity, cutoff)


def customer_spend_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the held-out quarter."""
    load = FullLoad.of(spark, data_dir)
    return predictions.predict_spend(load.orders, load.activity, cutoff)


def category_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return each category's forecast and actual daily revenue for the four held-out weeks."""
    return forecast.forecast_revenue(FullLoad.of(spark, data_dir).sales, cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten products per buyer that they had not purchased before the held-out quarter."""
    sales = FullLoad.of(spark, data_dir).sales
    return recommendations.recommend(sales.filter(F.col("order_date") <= F.lit(cutoff)))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multivariate anomaly scores for orders and customers from amounts, baskets and activity."""
    load = FullLoad.of(spark, data_dir)
    return outliers.anomaly_scores(load.orders, load.sales, load.activity)
