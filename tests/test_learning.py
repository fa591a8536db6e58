"""Compare the models with simple baselines on holdout periods, and check that no holdout data leaks into them."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from tillhouse.learning import queries
from tillhouse.learning.features import build_customer_histories
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.outliers import mahalanobis_scores
from tillhouse.learning.predictions import predict_churn, predict_spend
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.segments import cluster_by_behaviour, assign_value_tiers
from tillhouse.periods import AS_OF, FORECAST_CUTOFF, MODEL_CUTOFF
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.literals import literal_dataframe


@pytest.fixture(scope="module")
def large_shop_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_value_tiers_match_reference_k_means(spark, data_dir):
    tiers = queries.customer_value_tiers(spark, data_dir).toPandas()
    x = np.log(tiers.total_spend.astype(float).to_numpy())
    centroids = x.mean() + x.std() * np.array([-1, 0, 1])
    for _ in range(100):
        nearest = np.abs(x[:, None] - centroids).argmin(axis=1)
        previous_centroids = centroids
        centroids = np.array([x[nearest == tier].mean() for tier in range(3)])
        if np.abs(centroids - previous_centroids).max() <= 0.001:
            break
    assert list(tiers.tier) == list(np.array(["Low", "Medium", "High"])[nearest])
    assert tiers.tier_centre.to_numpy() == pytest.approx(np.exp(centroids)[nearest])


def test_behaviour_clusters_converge_and_beat_quantile_baseline(spark, shop_dir):
    customers = (
        queries.customer_behaviour_clusters(spark, shop_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    log_features = np.log1p(
        customers[["total_orders", "total_spend", "total_activities"]].astype(float)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .sum(axis=1)
            .sum()
        )

    centroids = features.groupby(customers.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == customers.cluster_id).mean() >= 0.98
    assert compute_inertia(customers.cluster_id) <= compute_inertia(
        (features.sum(axis=1).rank(method="first") - 1) * 5 // len(features)
    )


def test_all_clusters_are_used_when_most_customers_have_no_orders(spark):
    profiles = spark.range(1000).selectExpr(
        "string(id) AS customer_id",
        "if(id < 120, id % 9 + 1, 0) AS total_orders",
        "if(id < 120, decimal(id * id + 1), NULL) AS total_spend",
        "7L AS total_activities",
    )
    customers = cluster_by_behaviour(profiles).toPandas()
    assert customers.cluster_id.nunique() == 5
    assert customers.cluster_id[customers.total_orders == 0].nunique() == 1


def test_churn_model_beats_recency_baseline_without_leakage(spark, shop_dir):
    predictions = queries.churn_prediction(spark, shop_dir)
    rows = predictions.toPandas()
    assert rows.churn_probability.between(0, 1).all()
    assert area_under_curve(rows.churn_probability, rows.churned) > area_under_curve(
        rows.days_inactive, rows.churned
    )
    predictions_without_holdout = predict_churn(
        *_load_data_as_of_cutoff(spark, shop_dir), MODEL_CUTOFF
    )
    assert_same_rows(
        predictions_without_holdout.drop("churned"), predictions.drop("churned")
    )


def test_spend_model_beats_past_spend_baseline_without_leakage(spark, shop_dir):
    predictions = queries.customer_spend_prediction(spark, shop_dir)
    rows = predictions.drop("customer_id").toPandas().astype(float)
    assert (rows.predicted_spend >= 0).all()
    rank_correlation = rows.rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.past_spend
    predictions_without_holdout = predict_spend(
        *_load_data_as_of_cutoff(spark, shop_dir), MODEL_CUTOFF
    )
    assert_same_rows(
        predictions_without_holdout.drop("actual_spend"),
        predictions.drop("actual_spend"),
    )


def test_predicted_spend_is_calibrated_on_stationary_data_with_shared_account(spark):
    orders = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id, 1), 2000) + 1) AS customer_id",
        f"date_sub(DATE '{AS_OF}', pmod(hash(id, 2), 730)) AS order_date",
        "10 + pmod(hash(id, 3), 90) AS total_amount",
    )
    activity = orders.selectExpr(
        "customer_id", "CAST(order_date AS timestamp_ntz) AS activity_time"
    )
    by_account_type = predict_spend(orders, activity, MODEL_CUTOFF).groupBy(
        F.col("customer_id") == 0
    )
    for _, actual, predicted in by_account_type.sum(
        "actual_spend", "predicted_spend"
    ).collect():
        assert predicted == pytest.approx(float(actual), rel=0.15)


def test_forecast_is_comparable_to_mean_baseline_without_leakage(spark, large_shop_dir):
    forecast = queries.category_sales_forecast(spark, large_shop_dir)
    rows = forecast.toPandas()
    sales = run_reference_sql("sales_lines", large_shop_dir).to_pandas()
    recent_sales = sales[
        sales.order_date.between(FORECAST_CUTOFF - timedelta(27), FORECAST_CUTOFF)
    ]
    baseline = rows.category.map(
        recent_sales.groupby("category").total_amount.sum().astype(float) / 28
    ).fillna(0)
    actual = rows.actual_revenue.astype(float)
    assert (rows.forecast_revenue - actual).abs().sum() <= 1.1 * (
        baseline - actual
    ).abs().sum()

    training_sales = FullLoad.of(spark, large_shop_dir).sales.where(
        F.col("order_date") <= F.lit(FORECAST_CUTOFF)
    )
    assert_same_rows(
        forecast_revenue(training_sales, FORECAST_CUTOFF).drop("actual_revenue"),
        forecast.drop("actual_revenue"),
    )


@pytest.mark.parametrize(
    ("query", "estimate", "definition"),
    [
        (queries.churn_prediction, "churn_probability", "churn_outcomes"),
        (queries.customer_spend_prediction, "predicted_spend", "spend_outcomes"),
        (queries.category_sales_forecast, "forecast_revenue", "revenue_outcomes"),
    ],
)
def test_edge_case_rows_produce_correct_labels_and_valid_estimates(
    spark, odd_shop_dir, query, estimate, definition
):
    predictions = query(spark, odd_shop_dir)
    assert_matches_reference_sql(predictions.drop(estimate), definition, odd_shop_dir)
    estimates = [value for (value,) in predictions.select(estimate).collect()]
    assert estimates
    assert all(0 <= value < np.inf for value in estimates)


def test_recommendations_exclude_past_purchases_and_are_comparable_to_bestsellers(
    spark, data_dir
):
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for sale in run_reference_sql("sales_lines", data_dir).to_pylist():
        if sale["order_date"] <= AS_OF:
            (
                past_purchases
                if sale["order_date"] <= MODEL_CUTOFF
                else holdout_purchases
            )[sale["customer_id"]].add(sale["product_id"])
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    bestsellers = {
        customer: [item for item in ranked_products if item not in purchased][:10]
        for customer, purchased in past_purchases.items()
    }

    recommendations = defaultdict(list)
    for customer, rank, product in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    assert recommendations.keys() == {
        customer
        for customer, purchased in past_purchases.items()
        if len(purchased) < len(ranked_products)
    }
    assert all(
        len(set(recommendations[customer]) - purchased) == len(bestsellers[customer])
        for customer, purchased in past_purchases.items()
    )

    def count_hits(products_by_customer) -> int:
        return sum(
            not holdout_purchases[customer].isdisjoint(products)
            for customer, products in products_by_customer.items()
        )

    assert count_hits(recommendations) >= 0.9 * count_hits(bestsellers)


def test_recommendations_match_customer_category_preference(spark):
    sales = [
        (
            f"{category} fan {customer_index}",
            f"{category} {(customer_index + offset) % 20}",
            category,
        )
        for category, customer_count in (("books", 20), ("toys", 60))
        for customer_index in range(customer_count)
        for offset in range(4)
    ]
    recommendations = recommend(
        literal_dataframe(
            spark, sales, "customer_id string, product_id string, category string"
        )
    ).collect()
    assert len(recommendations) == 800
    assert all(
        row.customer_id.split()[0] == row.product_id.split()[0]
        for row in recommendations
    )


def test_models_train_on_full_history(spark):
    def days_before_cutoff(days: int):
        return MODEL_CUTOFF - timedelta(days)

    schema = "customer_id string, category string, order_date date, total_amount int"
    sales = literal_dataframe(
        spark,
        [
            ("C1", "old", days_before_cutoff(800), 900),
            ("C1", "new", days_before_cutoff(10), 5),
        ],
        schema,
    )
    activity = literal_dataframe(
        spark, [], "customer_id string, activity_time timestamp_ntz"
    )
    assert (
        build_customer_histories(sales, activity, [MODEL_CUTOFF]).first().days_known
        == 800
    )
    assert (
        forecast_revenue(sales, MODEL_CUTOFF)
        .where("category = 'old' AND forecast_revenue > 0")
        .count()
        > 0
    )


def test_value_tiers_warn_when_not_converged(spark):
    orders = spark.range(1, 99).selectExpr(
        "id AS customer_id", "id AS total_amount", "date(NULL) AS order_date"
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        assign_value_tiers(orders, max_iterations=1)


def test_mahalanobis_flags_correlation_outlier_but_not_large_correlated_values(spark):
    rng = np.random.default_rng(5)
    rows = [
        (str(n), amount, amount + rng.normal(0, 0.1))
        for n, amount in enumerate(rng.normal(size=500).tolist())
    ]
    rows += [("large", 3.0, 3.0), ("odd", 1.0, -1.0)]
    scores = mahalanobis_scores(
        literal_dataframe(
            spark, rows, "business_key string, amount double, items double"
        )
    )
    assert [row.business_key for row in scores.where("is_unusual").collect()] == ["odd"]


def test_every_order_gets_an_anomaly_score(spark, odd_shop_dir):
    scores = queries.learned_anomaly_scores(spark, odd_shop_dir).toPandas()
    order_ids = run_reference_sql("valid_orders", odd_shop_dir)["order_id"].to_pylist()
    assert sorted(scores.business_key[scores.entity == "order"]) == sorted(order_ids)
    assert np.isfinite(scores.anomaly_score).all()


def _load_data_as_of_cutoff(spark, data_dir):
    full_load = FullLoad.of(spark, data_dir)
    cutoff = F.lit(MODEL_CUTOFF)
    activity = full_load.activity.where(F.col("activity_time").cast("date") <= cutoff)
    return full_load.orders.where(F.col("order_date") <= cutoff), activity
