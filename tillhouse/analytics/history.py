"""Historical reports on the star schema: the effects of dimension versions, repricing and successive snapshots.

Facts are aggregated before being joined to a dimension, so a hot key such as a bestseller or a shared
account contributes only one row per version or day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.kpis import customer_segment
from tillhouse.functions.money import MONEY_TYPE, line_amount, zero_if_null, total
from tillhouse.operators.stack import union_by_name


def repricing_effect(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compare each product's revenue at the current price with its revenue at the price on each order date.

    A sale dated before the product's first version uses the price of that version.
    """
    daily_sales = sales.groupBy("product_id", "order_date").agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("quantity"),
        total("total_amount").alias("total_amount"),
    )
    prices = dim_product.selectExpr(
        "product_id", "effective_start_date AS order_date", "product_sk", "price"
    )
    # As-of join via union and forward fill. Product versions sort before sales on the same date.
    window = Window.partitionBy("product_id").orderBy(
        "order_date", F.asc_nulls_last("product_sk")
    )
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    price = F.coalesce(
        F.last("price", ignorenulls=True).over(running),
        F.first("price", ignorenulls=True).over(unbounded),
    )
    return (
        union_by_name([daily_sales, prices])
        .withColumn("price", price)
        .filter(F.col("product_sk").isNull())
        .groupBy("product_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            total("total_amount").alias("repriced_revenue"),
            total(line_amount("quantity", "price")).alias("historic_revenue"),
        )
        .withColumn(
            "repricing_effect",
            (F.col("repriced_revenue") - F.col("historic_revenue")).cast(MONEY_TYPE),
        )
    )


def city_revenue(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate revenue and buyers by the customer's city at booking time and by their current city."""
    current_city = F.max(F.when(F.col("is_current"), F.col("city"))).over(
        Window.partitionBy("customer_id")
    )
    versions = dim_customer.withColumns(
        {"booked": F.col("city"), "current": current_city}
    )
    unpivoted = (
        sales.groupBy("customer_sk")
        .agg(total("total_amount").alias("revenue"))
        .join(versions, "customer_sk")
        .unpivot(["customer_id", "revenue"], ["booked", "current"], "side", "city")
    )
    buyer_totals = unpivoted.groupBy("city", "customer_id").agg(
        *[
            total(F.when(F.col("side") == side, F.col("revenue"))).alias(side)
            for side in ("booked", "current")
        ]
    )
    return buyer_totals.groupBy("city").agg(
        zero_if_null(total("booked")).alias("booked_revenue"),
        F.count("booked").alias("booked_buyers"),
        zero_if_null(total("current")).alias("current_revenue"),
        F.count("current").alias("current_buyers"),
    )


def lifetime_summary(
    dim_customer: DataFrame, sales: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute customer totals across all versions, and the portion on expired versions that snapshots omit."""
    # An order's items may reference several customer versions; attribute the order to the earliest.
    order_version_totals = sales.groupBy("order_id", "customer_sk").agg(
        total("total_amount").alias("spent")
    )
    first_versions = order_version_totals.groupBy("order_id").agg(
        F.min("customer_sk").alias("customer_sk")
    )
    version_totals = (
        union_by_name(
            [
                order_version_totals.select("customer_sk", "spent"),
                first_versions.select("customer_sk", F.lit(1).alias("orders")),
                activity.select("customer_sk", F.lit(1).alias("activities")),
            ]
        )
        .groupBy("customer_sk")
        .agg(
            F.count("orders").alias("orders"),
            total("spent").alias("spent"),
            F.count("activities").alias("activities"),
        )
    )
    is_expired = ~F.col("is_current")
    return (
        dim_customer.join(version_totals, "customer_sk", "left")
        .fillna(0, ["orders", "activities"])
        .groupBy("customer_id")
        .agg(
            F.count("*").cast("int").alias("versions"),
            F.sum("orders").alias("lifetime_orders"),
            zero_if_null(total("spent")).alias("lifetime_spent"),
            F.sum("activities").alias("lifetime_activities"),
            zero_if_null(total(F.when(is_expired, F.col("spent")))).alias(
                "stranded_spent"
            ),
            F.sum(F.when(is_expired, F.col("activities")).otherwise(0)).alias(
                "stranded_activities"
            ),
        )
    )


def segment_migration(snapshots: DataFrame, first_run: date) -> DataFrame:
    """Count customer transitions between segments, and into and out of churn, across consecutive snapshots.

    Every snapshot includes all customers known by then, so a customer's previous row is in the previous
    snapshot. If several runs on one date created several versions of a customer, the latest is used.

    Args:
        first_run: The date of the first snapshot, which has no predecessor. That snapshot may be empty.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "snapshot_date", "customer_sk"
    )
    snapshot_date = F.col("snapshot_date")
    transitions = (
        snapshots.withColumn("next_date", F.lead(snapshot_date).over(customer_window))
        .filter(~snapshot_date.eqNullSafe(F.col("next_date")))
        .withColumn("to_segment", customer_segment())
        .withColumn(
            "from_segment", F.lag("to_segment", default="New").over(customer_window)
        )
        .withColumn("flag_before", F.lag("churn_flag").over(customer_window))
        .filter(snapshot_date > F.lit(first_run))
    )
    prev_flag = F.col("flag_before")
    current_flag = F.col("churn_flag")
    return transitions.groupBy("snapshot_date", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"),
        F.count_if((prev_flag == "No") & (current_flag == "Yes")).alias(
            "newly_churned"
        ),
        F.count_if((prev_flag == "Yes") & (current_flag == "No")).alias("won_back"),
    )
