"""Customer segmentation with boundaries learned from the data by k-means."""

import math
import warnings
from itertools import islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.curated.customers import order_totals
from tillhouse.functions.money import zero_if_null
from tillhouse.learning.kmeans import (
    Centroids,
    iterate_kmeans,
    nearest_centroid,
    squared_distances,
)
from tillhouse.operators.sizing import cached
from tillhouse.sources.scratch import materialize

TIERS = ("Low", "Medium", "High")

_BEHAVIOUR_FEATURES = ("total_orders", "total_spend", "total_activities")


def assign_value_tiers(
    orders: DataFrame, tolerance: float = 0.001, max_iterations: int = 100
) -> DataFrame:
    """Assign each buyer to one of three value tiers using k-means on log spend.

    Centroids are initialised one standard deviation apart around the mean and updated until none moves
    by more than ``tolerance``. ``tier_centre`` is the tier's geometric mean spend.
    """
    buyers = materialize(
        order_totals(orders, "customer_id").select("customer_id", "total_spend")
    )
    buyers = buyers.withColumn("x", F.log("total_spend"))
    mean, stddev = (
        value or 0.0 for value in buyers.agg(F.avg("x"), F.stddev_pop("x")).first()
    )
    initial_centroids = [(mean - stddev,), (mean,), (mean + stddev,)]

    # Buyers with equal spend always share a cluster, so iterate over distinct amounts weighted by count.
    with cached(
        buyers.groupBy("x").agg(F.count("*").alias("weight"))
    ) as weighted_points:
        for step in islice(
            iterate_kmeans(weighted_points, ["x"], initial_centroids), max_iterations
        ):
            if all(
                math.dist(*pair) <= tolerance
                for pair in zip(step.before, step.after, strict=True)
            ):
                break
        else:
            warnings.warn(
                f"the tiers have not settled in {max_iterations} iterations",
                RuntimeWarning,
                stacklevel=2,
            )

    tier_index = nearest_centroid(["x"], step.before)
    return buyers.select(
        "customer_id",
        "total_spend",
        F.lit(list(TIERS))[tier_index].alias("tier"),
        F.lit([math.exp(x) for (x,) in step.after])[tier_index].alias("tier_centre"),
    )


def cluster_by_behaviour(
    profiles: DataFrame,
    num_clusters: int = 5,
    tolerance: float = 0.002,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster all customers on log-transformed, standardised order count, spend and activity count.

    Centroids are initialised from equal-sized groups ordered by engagement. Iteration stops when the
    fraction of customers closer to another cluster's centroid than to their own is at most ``tolerance``.
    """
    profiles = profiles.withColumn("total_spend", zero_if_null("total_spend"))
    customers = materialize(profiles.select("customer_id", *_BEHAVIOUR_FEATURES))
    scaled_df = _standardise_features(customers)
    feature_cols = [name for name in scaled_df.columns if name not in customers.columns]

    with cached(
        scaled_df.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    ) as weighted_points:
        steps = iterate_kmeans(
            weighted_points,
            feature_cols,
            _init_centroids(scaled_df, feature_cols, num_clusters),
        )
        for step, next_step in islice(pairwise(steps), max_iterations):
            if next_step.reassigned <= tolerance:
                break
        else:
            warnings.warn(
                f"the clusters have not settled in {max_iterations} iterations",
                RuntimeWarning,
                stacklevel=2,
            )
    return scaled_df.select(
        *customers.columns,
        nearest_centroid(feature_cols, step.before).alias("cluster_id"),
    )


def _standardise_features(customers: DataFrame) -> DataFrame:
    log_features = {f"{name}_z": F.log1p(name) for name in _BEHAVIOUR_FEATURES}
    stats = customers.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in log_features.values()]
    ).first()
    return customers.withColumns(
        {
            name: (value - mean) / stddev if stddev else F.lit(0.0)
            for (name, value), (mean, stddev) in zip(
                log_features.items(), stats, strict=True
            )
        }
    )


def _init_centroids(
    scaled_df: DataFrame, feature_cols: list[str], num_clusters: int
) -> Centroids:
    """Initialise centroids as the means of approximate quantile buckets of the feature sum.

    Many customers share a feature vector, such as no orders and no activity. A tiny jitter derived from the
    customer id lets a bucket boundary split these ties. Duplicate centroids are reseeded at the farthest points.
    """
    jitter = F.pmod(F.xxhash64("customer_id"), F.lit(1 << 20)) * 1e-15
    scored_df = scaled_df.withColumn("level", sum(map(F.col, feature_cols), jitter))
    boundaries = scored_df.approxQuantile(
        "level", [i / num_clusters for i in range(1, num_clusters)], 1e-4
    )
    bucket = sum(
        ((F.col("level") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    rows = (
        scored_df.groupBy(bucket.alias("group"))
        .agg(*[F.round(F.avg(name), 9) for name in feature_cols])
        .collect()
    )
    centroids = list(dict.fromkeys(tuple(row[1:]) for row in sorted(rows))) or [
        (0.0,) * len(feature_cols)
    ]
    while len(centroids) < num_clusters:
        distance = F.array_min(squared_distances(feature_cols, centroids))
        farthest_point = (
            scaled_df.orderBy(distance.desc(), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        centroids.append(tuple(farthest_point or centroids[0]))
    return centroids
