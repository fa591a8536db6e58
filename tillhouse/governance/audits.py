"""Integrity audits for the stored tables. Parquet does not enforce key constraints, so they are checked here."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.curated.snapshots import read_current_snapshot
from tillhouse.feeds import FEEDS
from tillhouse.functions.money import total
from tillhouse.operators.sizing import sized
from tillhouse.operators.stack import union_by_name
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.runs import Run
from tillhouse.sources.warehouse import Warehouse


def check_star_integrity(warehouse: Warehouse, run: Run) -> DataFrame:
    """Count checked rows and violations per star schema table and check, as of ``run``.

    Empty tables are omitted. Only ``known_date_id`` may fail in a valid star schema: sales with
    incorrect timestamps fall outside the date dimension and are excluded from date-based reports.
    """
    customers = warehouse.dim_customer.read(run.label)
    products = warehouse.dim_product.read(run.label)
    sales = warehouse.fact_sales.inserted(run.label)
    activity = warehouse.fact_customer_activity.inserted(run.label)
    sales_stats, activity_stats = _aggregate_facts_by_customer(sales, activity)
    spend = (
        warehouse.fact_sales.read(run.label)
        .groupBy("customer_sk")
        .agg(total("total_amount").alias("total_spent"))
    )
    checks_by_table = {
        warehouse.dim_customer: [
            _check_unique_key(customers, "customer_sk"),
            _check_one_current_version(customers, "customer_id"),
        ],
        warehouse.dim_product: [
            _check_unique_key(products, "product_sk"),
            _check_one_current_version(products, "product_id"),
        ],
        warehouse.fact_sales: [
            _check_unique_key(sales, "order_item_id"),
            _check_referential_integrity(sales_stats, customers, "customer_sk"),
            _check_referential_integrity(
                sales.groupBy("product_sk").count(), products, "product_sk"
            ),
            _check_referential_integrity(
                sales.groupBy("date_id").count(), warehouse.dim_date.read(), "date_id"
            ),
        ],
        warehouse.fact_customer_activity: [
            _check_unique_key(activity, "activity_id"),
            _check_referential_integrity(activity_stats, customers, "customer_sk"),
        ],
        warehouse.fact_customer_summary: [
            _reconcile_snapshot_with_facts(
                read_current_snapshot(warehouse, run),
                sales_stats,
                spend,
                activity_stats,
            )
        ],
    }
    return (
        union_by_name(
            union_by_name(checks).withColumn("table_name", F.lit(table.name))
            for table, checks in checks_by_table.items()
        )
        .groupBy("table_name", "check_name")
        .agg(
            F.sum("count").alias("rows_checked"),
            F.expr("sum(if(passes, 0, count)) AS violations"),
        )
    )


def ignored_corrections(warehouse: Warehouse, full_load: FullLoad) -> DataFrame:
    """Find stored values in immutable columns that differ from the latest valid record for the same key.

    For example, an order reassigned to another customer or a renamed product keeps its first validated value.
    """
    differences = []
    for feed in FEEDS:
        immutable_columns = [
            name for name in list(feed.fields)[1:] if name not in feed.updatable
        ]
        if not immutable_columns:
            continue
        stack_args = ", ".join(
            f"'{name}', string(stored.{name}), string(latest.{name})"
            for name in immutable_columns
        )
        joined = (
            warehouse.valid[feed]
            .inserted()
            .alias("stored")
            .join(full_load.valid(feed).alias("latest"), feed.key)
        )
        # Nearly all rows match, so filter on the native types first and cast and unpivot only the mismatches.
        mismatch_condition = " OR ".join(
            f"stored.{name} != latest.{name}" for name in immutable_columns
        )
        differences.append(
            joined.filter(mismatch_condition).selectExpr(
                f"'{feed.name}' AS source_table",
                f"{feed.key} AS business_key",
                f"stack({len(immutable_columns)}, {stack_args}) AS (column_name, stored_value, latest_value)",
            )
        )
    return union_by_name(differences).filter("stored_value != latest_value")


def _aggregate_facts_by_customer(
    sales: DataFrame, activity: DataFrame
) -> list[DataFrame]:
    """Aggregate each fact table by customer version into a row ``count`` and the metrics unaffected by updates.

    One scan per fact table serves both the referential integrity check and the snapshot reconciliation.
    """
    row_count = F.count("*").alias("count")
    order_metrics = [
        F.count_distinct("order_id").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
    ]
    sales_stats = sales.groupBy("customer_sk").agg(row_count, *order_metrics)
    activity_stats = activity.groupBy("customer_sk").agg(
        row_count, F.max("activity_time").alias("last_activity")
    )
    return run_concurrently(
        sales.sparkSession,
        [partial(sized, sales_stats), partial(sized, activity_stats)],
    )


def _build_check_result(
    counts: DataFrame, check_name: str, pass_condition: str
) -> DataFrame:
    return counts.selectExpr(
        f"'{check_name}' AS check_name", "count", f"{pass_condition} AS passes"
    )


def _check_unique_key(df: DataFrame, key: str) -> DataFrame:
    return _build_check_result(df.groupBy(key).count(), f"unique_{key}", "count = 1")


def _check_one_current_version(versions: DataFrame, key: str) -> DataFrame:
    counts = versions.groupBy(key).agg(
        F.count("*").alias("count"), F.count_if("is_current").alias("current")
    )
    return _build_check_result(counts, "one_current_version", "current = 1")


def _check_referential_integrity(
    counts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    dimension_keys = dimension.select(key).distinct().withColumn("found", F.lit(True))
    return _build_check_result(
        counts.join(dimension_keys, key, "left"), f"known_{key}", "found"
    )


def _reconcile_snapshot_with_facts(
    snapshot: DataFrame,
    sales_stats: DataFrame,
    spend: DataFrame,
    activity_stats: DataFrame,
) -> DataFrame:
    """Compare the incrementally maintained snapshot with metrics recomputed from the facts.

    ``snapshot`` must exclude expired customer versions, because their rows are not updated when sales are repriced.
    """
    joined = (
        snapshot.alias("stored")
        .join(sales_stats.alias("sales"), "customer_sk", "left")
        .join(spend.alias("spend"), "customer_sk", "left")
        .join(activity_stats.alias("activity"), "customer_sk", "left")
    )
    match_condition = (
        "stored.total_orders = coalesce(sales.total_orders, 0) AND stored.total_spent = coalesce(spend.total_spent, 0) "
        "AND stored.last_order_date <=> sales.last_order_date AND stored.last_activity <=> activity.last_activity"
    )
    return _build_check_result(
        joined.drop("count").withColumn("count", F.lit(1)),
        "agrees_with_facts",
        match_condition,
    )
