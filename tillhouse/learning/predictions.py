"""Predict each customer's churn and spend for the next quarter.

Both models train on the quarters before the cutoff, whose outcomes are known by then. The quarter
after the cutoff is held out and reported alongside the predictions for evaluation only.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.curated.customers import CHURN_DAYS
from tillhouse.learning.features import (
    build_customer_histories,
    model_features,
    get_training_cutoffs,
)
from tillhouse.operators.sizing import cached
from tillhouse.sources.scratch import materialize

_L2_REG_PARAM = 1e-3

# Round coefficients so results do not depend on the floating-point summation order across tasks.
_DECIMAL_PLACES = 6

# Shrink each customer's mean order value toward the global mean by adding this many average pseudo-orders.
_PRIOR_ORDERS = 3

# Cap an account's training influence at roughly this many orders, so a shared account cannot dominate the fit.
_ACCOUNT_WEIGHT_CAP = 20


def predict_churn(orders: DataFrame, activity: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of no activity next quarter for each customer not churned as of ``cutoff``."""
    customers = _build_eligible_histories(
        orders, activity, cutoff, F.col("days_inactive") <= CHURN_DAYS
    )
    churned = F.col("next_active_days") == 0
    probability = _fit_glm(
        customers.filter(F.col("cutoff") < F.lit(cutoff)),
        churned,
        model_features(),
        "binomial",
    )
    return customers.filter(F.col("cutoff") == F.lit(cutoff)).select(
        "customer_id",
        "days_inactive",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )


def predict_spend(orders: DataFrame, activity: DataFrame, cutoff: date) -> DataFrame:
    """Predict each buyer's next-quarter spend as expected orders (Poisson model) times smoothed mean order value.

    Predictions are calibrated against total spend in the last observed quarter. Accounts are bucketed by the
    magnitude of their order count and calibrated per bucket, so shared and regular accounts do not skew each other.
    """
    customers = _build_eligible_histories(
        orders, activity, cutoff, F.col("past_orders") > 0
    )
    train_df = customers.filter(F.col("cutoff") < F.lit(cutoff))
    expected_orders = _fit_glm(
        train_df, F.col("next_orders"), model_features(), "poisson"
    )
    buyers = customers.filter(F.col("cutoff") == F.lit(cutoff))
    (global_mean,) = buyers.select(
        F.sum("past_spend").cast("double") / F.sum("past_orders")
    ).first()
    order_value = (F.col("past_spend") + (global_mean or 0.0) * _PRIOR_ORDERS) / (
        F.col("past_orders") + _PRIOR_ORDERS
    )
    estimates = {
        "estimate": expected_orders * order_value,
        "magnitude": F.floor(F.log(100.0, "past_orders")),
    }

    last_quarter = customers.filter(
        F.col("cutoff") == F.lit(max(get_training_cutoffs(cutoff)))
    ).withColumns(estimates)
    scale_factor = F.round(
        (F.sum("next_spend") + 1) / (F.sum("estimate") + 1), _DECIMAL_PLACES
    )
    # Safe to broadcast: order counts fall into at most ten magnitude buckets.
    scale_factors = F.broadcast(
        last_quarter.groupBy("magnitude").agg(scale_factor.alias("scale"))
    )
    return (
        buyers.withColumns(estimates)
        .join(scale_factors, "magnitude", "left")
        .select(
            "customer_id",
            "past_spend",
            F.col("next_spend").alias("actual_spend"),
            (F.col("estimate") * F.coalesce("scale", F.lit(1.0))).alias(
                "predicted_spend"
            ),
        )
    )


def _build_eligible_histories(
    orders: DataFrame, activity: DataFrame, cutoff: date, is_eligible: Column
) -> DataFrame:
    return materialize(
        build_customer_histories(
            orders, activity, [cutoff, *get_training_cutoffs(cutoff)]
        ).filter(is_eligible)
    )


def _fit_glm(
    df: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column:
    """Fit a logistic ('binomial') or 'poisson' regression and return its prediction as a column expression.

    With fewer than two distinct labels there is nothing to fit, so the prediction is a constant.
    """
    names = [f"x{index}" for index in range(len(features))]
    sample_weight = 1 / (1 + F.col("past_orders") / _ACCOUNT_WEIGHT_CAP)
    with cached(
        df.select(label.cast("double"), sample_weight, *features).toDF(
            "label", "weight", *names
        )
    ) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return F.lit(min_label or 0.0)
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
            train_df
        )
        model = GeneralizedLinearRegression(
            family=family, regParam=_L2_REG_PARAM, weightCol="weight"
        ).fit(vectors)
    coefficients = [round(float(coef), _DECIMAL_PLACES) for coef in model.coefficients]
    terms = [
        feature * coef for feature, coef in zip(features, coefficients, strict=True)
    ]
    linear_predictor = sum(terms, F.lit(round(model.intercept, _DECIMAL_PLACES)))
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.exp(linear_predictor)
    )
