"""Customer reports on validated orders: RFM scores and cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.curated.customers import order_totals
from tillhouse.functions.money import MONEY_TYPE, safe_divide, total
from tillhouse.functions.times import month_start
from tillhouse.operators.ranking import with_exclusive_prefix_sum
from tillhouse.sources.scratch import materialize

RFM_BUCKETS = 5


def rfm_scores(orders: DataFrame, num_buckets: int = RFM_BUCKETS) -> DataFrame:
    """Score each buyer's last order date, order count and spend relative to all other buyers.

    With k of n buyers strictly below a value, its score is 1 + floor(num_buckets * k / n). This equals one
    plus the number of exact quantiles the value exceeds, so only the quantile boundaries are needed.
    They are computed over distinct values, which collapses ties to a single row.
    """
    buyers = materialize(order_totals(orders, "customer_id"))
    measures = {
        "recency_score": F.unix_date("last_order_date").cast(MONEY_TYPE),
        "frequency_score": F.col("total_orders").cast(MONEY_TYPE),
        "monetary_score": F.col("total_spend"),
    }
    buyer_count = buyers.count()
    values = buyers.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    value_counts = values.groupBy("measure", "value").count()
    ranked = with_exclusive_prefix_sum(
        value_counts, ["measure", "value"], F.col("count"), "before"
    )

    # Each measure has one value per buyer, so every preceding measure offsets the prefix sum by buyer_count.
    buyers_below = F.col("before") - F.col("measure").cast("bigint") * buyer_count
    positions = [
        (bucket * buyer_count + num_buckets - 1) // num_buckets
        for bucket in range(1, num_buckets)
    ]
    quantiles = (
        ranked.withColumn("position", F.explode(F.lit(positions)))
        .filter(
            (buyers_below < F.col("position"))
            & (F.col("position") <= buyers_below + F.col("count"))
        )
        .select("measure", "value")
        .collect()
    )
    scores = []
    for measure_index, (name, value) in enumerate(measures.items()):
        exceeded_flags = [
            (value > row.value).cast("int")
            for row in quantiles
            if row.measure == measure_index
        ]
        scores.append(sum(exceeded_flags, F.lit(1)).alias(name))
    return buyers.select(
        "customer_id", "last_order_date", "total_orders", "total_spend", *scores
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly buyers, revenue and retention for each signup cohort, from its signup month onward."""
    customer_cohorts = customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    buyer_months = orders.groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    ).agg(total("total_amount").alias("revenue"))
    cohort_totals = (
        buyer_months.join(customer_cohorts, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("buyers"), total("revenue").alias("revenue"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return cohort_totals.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("order_month", "cohort_month")
        .cast("int")
        .alias("months_since_signup"),
        "cohort_size",
        "buyers",
        "revenue",
        safe_divide(F.col("buyers"), F.col("cohort_size")).alias("retention"),
    )
