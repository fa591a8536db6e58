"""Recommend products to each buyer based on their category preferences.

The model assumes a customer picks a category from their own distribution, then a product within it by
popularity. That distribution combines their purchase history with a global prior, whose strength is
estimated from customers' category loyalty (a Dirichlet-multinomial model, fitted by the method of moments).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import top_n_per_group
from tillhouse.operators.ranking import with_exclusive_prefix_sum
from tillhouse.operators.sizing import sized
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.scratch import materialize

# Sentinel ``chart`` value for the overall product ranking. Validated categories are never empty.
_ALL_CATEGORIES = ""

# Long rank ranges are split into chunks of this size and distributed across tasks.
_RANGE_CHUNK_SIZE = 10_000
# Number of top products per ranking. Only large accounts need to scan beyond them.
_HEAD = 500
# Approximate number of candidates per task, counted across rankings and chosen to fit in memory.
_CANDIDATES_PER_TASK = 500_000


def recommend(sales: DataFrame, offers: int = 10) -> DataFrame:
    """Return the top ``offers`` unpurchased products for each buyer in ``sales``, ranked from 1.

    Within a category, the more popular product always scores higher. So if a customer has bought k
    products from a popularity ranking, the best unpurchased ones are in its top k + ``offers``. Scanning
    the overall ranking and the customer's category rankings to that depth gives the exact result, at a
    cost proportional to the number of purchases rather than customers times products.
    """
    purchased = materialize(
        sales.select("customer_id", "product_id", "category").distinct()
    )
    ranking_key = F.explode(F.array("category", F.lit(_ALL_CATEGORIES))).alias("chart")
    rankings = materialize(
        _rank_products_by_popularity(
            purchased.groupBy("product_id", "category").count().select("*", ranking_key)
        )
    )
    agg_exprs = [
        F.min("place").alias("top"),
        F.max("place").alias("end"),
        F.sum("buyers").alias("sold"),
    ]
    ranking_stats = materialize(rankings.groupBy("chart").agg(*agg_exprs))
    counts = (
        purchased.select("customer_id", ranking_key)
        .groupBy("customer_id", "chart")
        .agg(F.count("*").alias("owned"))
    )
    purchase_counts = materialize(counts)

    category_affinity = F.when(
        F.col("chart") != _ALL_CATEGORIES, F.col("owned") / F.col("sold")
    ).otherwise(0.0)
    rank_ranges = lookup(purchase_counts, ranking_stats, "chart").select(
        "customer_id",
        (
            category_affinity
            + _estimate_prior_per_purchase(purchase_counts, ranking_stats)
        ).alias("affinity"),
        "top",
        F.least(F.col("top") + F.col("owned") + offers - 1, "end").alias("end"),
    )
    purchases = purchased.selectExpr("customer_id", "product_id", "true AS owned")
    large_accounts = sized(
        purchase_counts.filter(F.col("owned") + offers > _HEAD)
        .select("customer_id")
        .distinct()
    )
    filter_regular = partial(
        lookup, table=large_accounts, key="customer_id", how="left_anti"
    )
    filter_large = partial(
        lookup, table=large_accounts, key="customer_id", how="left_semi"
    )

    top_products = lookup(
        rankings, ranking_stats.select("chart", "top"), "chart"
    ).filter(F.col("place") - F.col("top") < _HEAD)
    num_partitions = max(
        purchase_counts.count() * offers // _CANDIDATES_PER_TASK,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    regular_candidates = _score_candidates(
        filter_regular(rank_ranges),
        filter_regular(purchases),
        top_products,
        num_partitions,
    )
    large_candidates = lookup(
        _explode_rank_ranges(filter_large(rank_ranges)), rankings.drop("chart"), "place"
    )
    large_candidates = union_by_name(
        [
            large_candidates.selectExpr(
                "customer_id", "product_id", "affinity * buyers AS score"
            ),
            filter_large(purchases),
        ]
    )
    return union_by_name(
        _select_top_unpurchased(df, offers)
        for df in (regular_candidates, large_candidates)
    )


def _score_candidates(
    rank_ranges: DataFrame,
    purchases: DataFrame,
    top_products: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Score the products in ``rank_ranges`` that fall within ``top_products`` and return them with ``purchases``.

    Rows are repartitioned by customer before the explode, so the much larger candidate set is never shuffled.
    """
    partitioned = union_by_name([rank_ranges, purchases]).repartition(
        num_partitions, "customer_id"
    )
    exploded = partitioned.withColumn(
        "place", F.explode_outer(F.sequence("top", "end"))
    )
    product_lookup = sized(
        top_products.selectExpr("place", "product_id AS offered", "buyers")
    )
    return lookup(exploded, product_lookup, "place", "left").selectExpr(
        "customer_id",
        "coalesce(offered, product_id) AS product_id",
        "affinity * buyers AS score",
        "owned",
    )


def _select_top_unpurchased(candidates: DataFrame, offers: int) -> DataFrame:
    unpurchased = (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter("owned IS NULL")
    )
    top_offers = top_n_per_group(
        unpurchased, ["customer_id"], "score DESC, product_id", offers, "offer_rank"
    )
    return top_offers.select("customer_id", "offer_rank", "product_id")


def _rank_products_by_popularity(products: DataFrame) -> DataFrame:
    """Order each ranking by descending buyer count and assign a global index, ``place``, across all rankings."""
    buyer_counts = products.select(
        "chart", "product_id", F.col("count").alias("buyers")
    )
    return with_exclusive_prefix_sum(
        buyer_counts, ["chart", F.desc("buyers"), "product_id"], F.lit(1), "place"
    )


def _estimate_prior_per_purchase(
    purchase_counts: DataFrame, ranking_stats: DataFrame
) -> float:
    """Estimate the concentration of the global category prior, divided by the total number of purchases.

    It is derived from how much more often two purchases by one customer share a category than two random purchases.
    """
    is_category = F.col("chart") != _ALL_CATEGORIES
    sold = F.col("sold").cast("double")
    total_purchases, sum_of_squares = (
        ranking_stats.filter(is_category).agg(F.sum(sold), F.sum(sold * sold)).first()
    )
    if not total_purchases:
        return 1.0
    pairs = F.col("owned").cast("double") * (F.col("owned") - 1)
    (observed_rate,) = (
        purchase_counts.groupBy("customer_id")
        .agg(
            F.try_divide(
                F.sum(F.when(is_category, pairs)), F.sum(F.when(~is_category, pairs))
            ).alias("same_category")
        )
        .agg(F.avg("same_category"))
        .first()
    )
    expected_rate = sum_of_squares / total_purchases**2
    overdispersion = (
        ((observed_rate or 0.0) - expected_rate) / (1 - expected_rate)
        if expected_rate < 1
        else 0.0
    )
    return round(1 / min(max(overdispersion, 0.001), 0.999) - 1, 6) / total_purchases


def _explode_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per rank, distributing a large account's chunks across tasks to avoid skew."""
    chunks = rank_ranges.withColumn(
        "top", F.explode(F.sequence("top", "end", F.lit(_RANGE_CHUNK_SIZE)))
    )
    ranks = F.sequence("top", F.least(F.col("top") + _RANGE_CHUNK_SIZE - 1, "end"))
    return chunks.repartition("customer_id", "top").select(
        "customer_id", "affinity", F.explode(ranks).alias("place")
    )
