"""Market basket analysis. Products are deduplicated within each order, and orders of all sizes are included."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.overlap import find_overlap_links
from tillhouse.operators.sizing import sized
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.scratch import materialize

# PrefixSpan stays distributed until a prefix's projected database has at most this many entries.
_ENTRIES_PER_TASK = 1_000_000


def mine_frequent_itemsets(
    sales: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both the ``min_orders`` and ``min_support`` thresholds.

    PrefixSpan mines each basket as a single-itemset sequence. FP-growth would find the same itemsets, but
    its tree is as deep as the largest basket, so one wholesale order can overflow the stack.
    """
    order_products = materialize(sales.select("order_id", "product_id").distinct())
    order_count = order_products.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(order_count * min_support))

    # At most (mean basket size / min_support) products are frequent, regardless of data volume. Filtering
    # to those before collect_list bounds the basket size, even for an order containing the whole catalogue.
    frequent_products = sized(
        order_products.groupBy("product_id").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        lookup(order_products, frequent_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list("product_id").alias("products"))
        .filter(F.size("products") >= 2)
        .select("products")
    )
    basket_count, max_size = baskets.agg(
        F.count("*"), F.max(F.size("products"))
    ).first()
    if basket_count >= min_count:
        # PrefixSpan uses ceil(minSupport * basket_count); subtracting 0.5 avoids a floating-point off-by-one.
        prefix_span = PrefixSpan(
            minSupport=(min_count - 0.5) / basket_count,
            maxPatternLength=max_size,
            maxLocalProjDBSize=_ENTRIES_PER_TASK,
        )
        patterns = prefix_span.findFrequentSequentialPatterns(
            baskets.select(F.array("products").alias("sequence"))
        )
    else:
        patterns = literal_dataframe(
            sales.sparkSession, [], "sequence array<array<string>>, freq bigint"
        )
    product_ids = F.sort_array(F.flatten("sequence"))
    return patterns.filter(F.size(product_ids) >= 2).select(
        product_ids.alias("product_ids"),
        F.size(product_ids).alias("set_size"),
        F.col("freq").alias("total_orders"),
        safe_divide(F.col("freq"), F.lit(order_count)).alias("support"),
    )


def find_affinity_groups(
    sales: DataFrame, min_orders: int = 3, overlap_divisor: int = 10
) -> DataFrame:
    """Group co-purchased products into connected components, each identified by its smallest product id.

    Two products have an edge if they share at least ``min_orders`` orders, and those account for at
    least ``1 / overlap_divisor`` of each product's orders.
    """

    def get_min_overlap(order_count: Column) -> Column:
        return F.greatest(F.lit(min_orders), F.ceil(order_count / overlap_divisor))

    order_products = materialize(
        sales.groupBy("order_id", "product_id").agg(
            total("total_amount").alias("revenue")
        )
    )
    edges = find_overlap_links(
        order_products.select("order_id", "product_id").toDF("group", "item"),
        get_min_overlap,
    )
    products = materialize(
        order_products.groupBy("product_id")
        .agg(total("revenue").alias("revenue"))
        .join(
            connected_components(edges).withColumnRenamed("node", "product_id"),
            "product_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "product_id"))
    )
    groups = products.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total("revenue").alias("group_revenue"),
    )
    return lookup(products.drop("revenue"), groups, "component").drop("component")
