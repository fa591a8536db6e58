"""Multivariate anomaly scores for orders and customers, which can be outliers even if no single feature is.

The rule-based checks test one amount at a time. This module estimates the covariance of the amount,
basket and activity features and scores each row by its Mahalanobis distance from the mean. For example,
a modest amount for a very large basket scores high, as does heavy spend without any visits.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.scratch import materialize

# Added to every variance, so that a constant or collinear feature cannot make the covariance matrix singular.
_VARIANCE_FLOOR = 1e-3

# The fractions of normally distributed rows that are used for the refit and left unflagged, respectively.
_REFIT_COVERAGE = 0.99
_INLIER_COVERAGE = 0.9999


def anomaly_scores(
    orders: DataFrame, sales: DataFrame, activity: DataFrame
) -> DataFrame:
    """Score every order and every customer with an order or activity. See ``mahalanobis_scores``."""
    baskets = sales.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.sum("quantity").alias("units"),
        total("total_amount").alias("list_value"),
    )
    orders = materialize(
        orders.selectExpr(
            "order_id", "customer_id", "order_date AS day", "total_amount AS amount"
        )
        .join(baskets, "order_id", "left")
        .fillna(0, ["items", "units"])
    )
    events = activity.select(
        "customer_id",
        F.col("activity_time").cast("date").alias("day"),
        F.lit(1).alias("event"),
    )
    daily_totals = materialize(
        union_by_name([orders, events])
        .groupBy("customer_id", "day")
        .agg(
            F.count("order_id").alias("orders"),
            F.count("event").alias("events"),
            total("amount").alias("spend"),
            F.sum("units").alias("units_bought"),
        )
    )
    scoring_tasks = [
        lambda: mahalanobis_scores(_order_features(orders, daily_totals)).select(
            F.lit("order").alias("entity"), "*"
        ),
        lambda: mahalanobis_scores(_customer_features(daily_totals)).select(
            F.lit("customer").alias("entity"), "*"
        ),
    ]
    return union_by_name(run_concurrently(orders.sparkSession, scoring_tasks))


def mahalanobis_scores(df: DataFrame) -> DataFrame:
    """Score rows that consist of a ``business_key`` and numeric features.

    The model is fitted once and then refitted without the initial outliers, so that they do not
    inflate the covariance. All rows are scored: ``anomaly_score`` is the distance in standard
    deviations, ``leading_feature`` is its largest contributor, and ``is_unusual`` flags a distance
    that only one in ten thousand normally distributed rows would reach.
    """
    df = materialize(df)
    features = [name for name in df.columns if name != "business_key"]
    initial_sq_dist = sum(_fit_feature_contributions(df, features))
    terms = _fit_feature_contributions(
        df.filter(
            initial_sq_dist <= _chi_square_quantile(_REFIT_COVERAGE, len(features))
        ),
        features,
    )
    sq_dist = F.greatest(
        sum(F.col("terms")[index] for index in range(len(features))), F.lit(0.0)
    )
    return df.withColumn("terms", F.array(*terms)).select(
        "business_key",
        F.sqrt(sq_dist).alias("anomaly_score"),
        F.lit(features)[F.array_position("terms", F.array_max("terms")) - 1].alias(
            "leading_feature"
        ),
        (sq_dist > _chi_square_quantile(_INLIER_COVERAGE, len(features))).alias(
            "is_unusual"
        ),
    )


def _order_features(orders: DataFrame, daily_totals: DataFrame) -> DataFrame:
    return lookup(
        orders,
        daily_totals.select("customer_id", "day", "orders", "events"),
        ["customer_id", "day"],
    ).select(
        F.col("order_id").alias("business_key"),
        F.log1p("amount").alias("amount"),
        F.log1p("items").alias("items"),
        F.log1p("units").alias("units"),
        # An order without valid items has no list value to compare with, so default the log ratio to zero.
        F.coalesce(F.log1p("amount") - F.log1p("list_value"), F.lit(0.0)).alias(
            "amount_over_list_value"
        ),
        F.log1p(F.col("events") / F.col("orders")).alias("same_day_activity"),
    )


def _customer_features(daily_totals: DataFrame) -> DataFrame:
    def log_mean_per_order(column: str) -> Column:
        return F.log1p(
            F.coalesce(
                F.try_divide(F.sum(column).cast("double"), F.sum("orders")), F.lit(0.0)
            )
        )

    return daily_totals.groupBy(F.col("customer_id").alias("business_key")).agg(
        F.log1p(F.sum("orders")).alias("order_count"),
        log_mean_per_order("spend").alias("order_value"),
        log_mean_per_order("units_bought").alias("basket_units"),
        F.log1p(F.sum("events")).alias("activities"),
        F.log1p(F.count_if(F.col("events") > 0)).alias("active_days"),
    )


def _fit_feature_contributions(
    train_df: DataFrame, features: Sequence[str]
) -> list[Column]:
    """Fit the mean and covariance in one aggregation; return each feature's contribution to the squared distance."""
    means, covariance = train_df.agg(
        F.array(*[F.avg(name) for name in features]),
        F.array(
            *[
                F.covar_pop(*sorted((col_a, col_b)))
                for col_a in features
                for col_b in features
            ]
        ),
    ).first()
    num_features = len(features)
    covariance = np.nan_to_num(np.array(covariance, dtype=float)).reshape(
        num_features, num_features
    )
    precision = np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(num_features))
    centred = [
        F.col(name) - (mean or 0.0) for name, mean in zip(features, means, strict=True)
    ]
    return [
        x_i * sum(x_j * weight for x_j, weight in zip(centred, weights, strict=True))
        for x_i, weights in zip(centred, precision.tolist(), strict=True)
    ]


def _chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    )
