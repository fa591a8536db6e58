"""Six predefined anomaly detection rules over the validated tables.

Each rule returns one row per flagged key, with ``rule_name``, ``business_key`` and ``anomaly_desc``.
"""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, USER_ACTIVITY
from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.sizing import sized
from tillhouse.operators.stack import union_by_name
from tillhouse.quality.stage import get_downstream_run
from tillhouse.sources.runs import Run
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse

ANOMALY_JOB = "anomalies"

SPIKE_FACTOR = 2
OUTLIER_FACTOR = 3
RECENT_DAYS = 30
MIN_ACTIVITIES = 2

# Description template for each rule name. Consumers of the anomaly hits table rely on this wording.
_DESCRIPTIONS = {
    "SALES_SPIKE": "High daily sales: ",
    "HIGH_SPENDER": "Customer spent unusually high: ",
    "INACTIVE_CUSTOMER": "No activity in last {days} days",
    "ORDER_OUTLIER": "High order value: ",
    "PRODUCT_NO_SALES": "No sales in last {days} days",
    "LOW_ACTIVITY": "Very low activity count",
}


def exceeds_mean(df: DataFrame, amount_col: str, factor: int) -> Column:
    """Match rows where ``amount_col`` is strictly greater than ``factor`` times its mean over ``df``.

    Both sides are multiplied by the count to avoid rounding errors from division.
    """
    stats = df.select(
        F.struct(F.count(amount_col).alias("count"), total(amount_col).alias("sum"))
    ).scalar()
    return F.col(amount_col) * stats["count"] > stats["sum"] * factor


def is_recent(as_of: date, lookback_days: int = RECENT_DAYS) -> Column:
    """Match order dates at most ``lookback_days`` before ``as_of``. Dates after ``as_of`` also match."""
    return F.col("order_date") >= F.lit(as_of - timedelta(lookback_days))


def sales_spikes(orders: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Flag days whose order total exceeds ``factor`` times the mean across days with orders."""
    daily_totals = orders.groupBy("order_date").agg(
        total("total_amount").alias("total_amount")
    )
    return _flag_high_amounts(daily_totals, "SALES_SPIKE", "order_date", factor)


def high_spenders(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Flag customers whose spend exceeds ``factor`` times the mean across customers with orders."""
    customer_totals = orders.groupBy("customer_id").agg(
        total("total_amount").alias("total_amount")
    )
    return _flag_high_amounts(customer_totals, "HIGH_SPENDER", "customer_id", factor)


def order_outliers(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Flag orders whose amount exceeds ``factor`` times the mean order amount."""
    return _flag_high_amounts(orders, "ORDER_OUTLIER", "order_id", factor)


def inactive_customers(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Flag customers with no recent orders, including new customers. Site activity is ignored."""
    recent_buyers = (
        orders.filter(is_recent(as_of, lookback_days)).select("customer_id").distinct()
    )
    return _flag_missing_keys(
        customers, recent_buyers, "INACTIVE_CUSTOMER", "customer_id", lookback_days
    )


def unsold_products(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of: date,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Flag products with no recent orders, including new products."""
    recent_orders = sized(
        orders.filter(is_recent(as_of, lookback_days)).select("order_id")
    )
    candidate_items = narrowed(items.select("order_id", "product_id"), recent_orders)
    sold_products = (
        lookup(candidate_items, recent_orders, "order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    return _flag_missing_keys(
        products, sold_products, "PRODUCT_NO_SALES", "product_id", lookback_days
    )


def barely_active_customers(
    activity: DataFrame, min_activities: int = MIN_ACTIVITIES
) -> DataFrame:
    """Flag customers with at least one activity record but fewer than ``min_activities``."""
    low_activity = (
        activity.groupBy("customer_id").count().filter(F.col("count") < min_activities)
    )
    return _to_anomaly_records(
        low_activity,
        "LOW_ACTIVITY",
        "customer_id",
        F.lit(_DESCRIPTIONS["LOW_ACTIVITY"]),
    )


def run_anomaly_rules(warehouse: Warehouse, run: Run | date) -> None:
    """Run all six rules and publish the anomalies for the run date. Results for earlier dates are retained.

    Args:
        run: A run date to evaluate all validated data, or a quality run to evaluate the tables as of that run.
    """
    run = run if isinstance(run, Run) else get_downstream_run(warehouse, run)
    job_log = warehouse.job_log(ANOMALY_JOB)
    with job_log.attempt(job_log.next_run(run.day)), scratch_scope():
        audit_columns = {"as_of": F.lit(run.day), "detected_at": F.localtimestamp()}
        warehouse.anomaly_hits.publish(
            run.day,
            _detect_all_anomalies(warehouse, run.label, run.day).withColumns(
                audit_columns
            ),
        )


def track_anomaly_changes(warehouse: Warehouse) -> None:
    """Record each anomaly's status (new, continuing or cleared) and open date for every date in the hits table.

    Each date is compared only with the previous date's open anomalies, so older history is not rescanned. The last
    tracked date is recomputed because its rules may have been rerun.
    """
    hits = warehouse.anomaly_hits
    changes = warehouse.anomaly_changes
    days = hits.days()
    last_tracked_day = max(changes.days(), default=date.min)
    join_keys = ["rule_name", "business_key"]
    for previous_day, day in pairwise([date.min, *days]):
        if day < last_tracked_day:
            continue
        previously_open = (
            changes.on(previous_day).filter("status != 'cleared'").alias("earlier")
        )
        joined = hits.on(day).alias("now").join(previously_open, join_keys, "full")
        status = "CASE WHEN as_of IS NULL THEN 'cleared' WHEN open_since IS NULL THEN 'new' ELSE 'continuing' END"
        columns = [
            f"DATE '{day}' AS run_date",
            f"{status} AS status",
            "coalesce(now.anomaly_desc, earlier.anomaly_desc) AS anomaly_desc",
            "coalesce(open_since, as_of) AS open_since",
        ]
        changes.publish(day, joined.selectExpr(*join_keys, *columns))


def _detect_all_anomalies(warehouse: Warehouse, until: str, as_of: date) -> DataFrame:
    # The order amount is the only updatable column the rules use, so the other reads can skip updates.
    orders = warehouse.valid[ORDERS].read(until)
    inserted = {feed: table.inserted(until) for feed, table in warehouse.valid.items()}
    return union_by_name(
        [
            sales_spikes(orders),
            high_spenders(orders),
            inactive_customers(inserted[CUSTOMERS], inserted[ORDERS], as_of),
            order_outliers(orders),
            unsold_products(
                inserted[PRODUCTS], inserted[ORDER_ITEMS], inserted[ORDERS], as_of
            ),
            barely_active_customers(inserted[USER_ACTIVITY]),
        ]
    )


def _flag_high_amounts(df: DataFrame, rule: str, key: str, factor: int) -> DataFrame:
    description = F.concat(
        F.lit(_DESCRIPTIONS[rule]), F.col("total_amount").cast("string")
    )
    return _to_anomaly_records(
        df.filter(exceeds_mean(df, "total_amount", factor)), rule, key, description
    )


def _flag_missing_keys(
    df: DataFrame, active_keys: DataFrame, rule: str, key: str, lookback_days: int
) -> DataFrame:
    return _to_anomaly_records(
        df.join(active_keys, key, "left_anti"),
        rule,
        key,
        F.lit(_DESCRIPTIONS[rule].format(days=lookback_days)),
    )


def _to_anomaly_records(
    df: DataFrame, rule: str, key: str, description: Column
) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule_name"),
        F.col(key).cast("string").alias("business_key"),
        description.alias("anomaly_desc"),
    )
