"""Load the sales and activity fact tables of the star schema.

A fact row permanently references the dimension versions that were current when it was first loaded. A key is new
to a fact table exactly when it is new to its validated table, so detecting inserts needs no fact table lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.curated.dimensions import get_current_versions
from tillhouse.feeds import ORDER_ITEMS, ORDERS, USER_ACTIVITY
from tillhouse.functions.money import MONEY_TYPE, line_amount
from tillhouse.operators.joins import KeyDistribution, lookup
from tillhouse.operators.membership import find_missing_keys
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.popular import lookup_with_hot_keys
from tillhouse.operators.sizing import fits_broadcast, sized
from tillhouse.operators.stack import union_by_name
from tillhouse.operators.upsert import CHANGE_COLUMN, UPDATE, tag_changes
from tillhouse.sources.runs import Run
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def merge_sales(warehouse: Warehouse, run: Run) -> None:
    """Insert new order items and update existing ones with the latest quantity and current product price."""
    fact = warehouse.fact_sales
    since = fact.label_before(run.label)
    inserts = _get_new_sales(warehouse, since, run)
    if since is None:
        fact.insert(run.label, inserts)
    else:
        fact.write(
            run.label, tag_changes(inserts, _get_changed_sales(warehouse, since, run))
        )


def merge_activity(warehouse: Warehouse, run: Run) -> None:
    """Insert new activity rows and update existing ones with the latest activity type."""
    fact = warehouse.fact_customer_activity
    since = fact.label_before(run.label)
    activity = (
        warehouse.valid[USER_ACTIVITY]
        .read(run.label, after=since)
        .select(*USER_ACTIVITY.fields)
    )
    enriched_activity = lookup_with_hot_keys(
        activity, _get_current_customer_keys(warehouse, run), "customer_id"
    )
    inserts = enriched_activity.withColumn("load_timestamp", F.localtimestamp())
    if since is None:
        fact.insert(run.label, inserts)
    else:
        fact.write(
            run.label,
            tag_changes(inserts, _get_changed_activity(warehouse, since, run)),
        )


def read_sales_ledger(warehouse: Warehouse, until: str | None = None) -> DataFrame:
    """Return ledger entries whose ``total_amount`` sums to each sale's amount, optionally as of the run ``until``.

    Each update adds an entry with the amount delta, so revenue can be summed from a plain scan instead of
    joining every sale to its updates. That join is only needed once compaction has merged updates.
    """
    fact = warehouse.fact_sales
    key_columns = ("order_id", "customer_sk", "product_sk", "order_date")
    if fact.has_folded_updates(until):
        return fact.read(until).select(*key_columns, "total_amount")
    delta = f"if({CHANGE_COLUMN} = '{UPDATE}', total_amount - previous_amount, total_amount)"
    return fact.written_since(None, until).selectExpr(
        *key_columns, f"CAST({delta} AS {MONEY_TYPE}) AS total_amount"
    )


def _get_current_customer_keys(warehouse: Warehouse, run: Run) -> DataFrame:
    return get_current_versions(warehouse.dim_customer, run).select(
        "customer_id", "customer_sk"
    )


def _get_new_sales(warehouse: Warehouse, since: str | None, run: Run) -> DataFrame:
    items = (
        warehouse.valid[ORDER_ITEMS]
        .read(run.label, after=since)
        .select(*ORDER_ITEMS.fields)
    )
    key_distribution = KeyDistribution(items, "product_id", "order_id")
    products = get_current_versions(warehouse.dim_product, run)
    products = products.selectExpr("product_id", "product_sk", "price AS unit_price")
    priced_items = lookup_with_hot_keys(
        items, products, "product_id", origin=key_distribution
    )
    orders = _get_orders_for_items(items, warehouse, since, run)
    customers = _get_current_customer_keys(warehouse, run)
    if fits_broadcast(customers):
        sales = lookup(
            lookup(priced_items, orders, "order_id", origin=key_distribution),
            customers,
            "customer_id",
        )
    else:
        # The customer join requires a shuffle, so apply it to orders, which have fewer rows than items.
        enriched_orders = lookup(orders, customers, "customer_id")
        sales = lookup(
            priced_items, sized(enriched_orders), "order_id", origin=key_distribution
        )
    return sales.withColumns(
        {
            "date_id": F.col("order_date"),
            "total_amount": line_amount("quantity", "unit_price"),
            "previous_amount": F.lit(None),
            "load_timestamp": F.localtimestamp(),
        }
    )


def _get_orders_for_items(
    items: DataFrame, warehouse: Warehouse, since: str | None, run: Run
) -> DataFrame:
    """Return a superset of the orders referenced by ``items``.

    Most items arrive in the same run as their order. Earlier orders are filtered to those referenced by
    late-arriving items, to avoid shuffling the full order history.
    """
    table = warehouse.valid[ORDERS]
    columns = ("order_id", "customer_id", "order_date")
    orders = table.inserted(run.label).select(*columns)
    if since is None or fits_broadcast(orders):
        return orders
    recent = table.inserted(run.label, after=since).select(*columns)
    missing_ids = materialize(
        find_missing_keys(items, recent.hint("merge"), "order_id")
    )
    earlier = narrowed(table.inserted(since).select(*columns), missing_ids).join(
        missing_ids, "order_id", "left_semi"
    )
    return union_by_name([recent, sized(earlier)])


def _get_changed_sales(warehouse: Warehouse, since: str, run: Run) -> DataFrame:
    """Return existing sales whose quantity or price changed, as full rows including ``previous_amount``."""
    quantities = warehouse.valid[ORDER_ITEMS].last_updates(run.label, after=since)
    quantities = quantities.selectExpr("order_item_id", "quantity AS new_quantity")
    prices = get_current_versions(warehouse.dim_product, run, opened_after=since)
    prices = sized(prices.selectExpr("product_id", "price AS new_price"))

    # The fact table is sorted by product, so look up updated items by their product.
    fact = warehouse.fact_sales
    item_ids = quantities.select("order_item_id")
    items = warehouse.valid[ORDER_ITEMS].inserted(since).select(*fact.order)
    items = sized(
        narrowed(items, item_ids).join(item_ids, "order_item_id", "left_semi")
    )
    existing = fact.read(since, near=[items, prices.select("product_id")])
    joined = existing.join(quantities, "order_item_id", "left")
    return (
        lookup(joined, prices, "product_id", "left", origin=fact.inserted(since))
        .filter("new_quantity != quantity OR new_price != unit_price")
        .withColumns(
            {
                "quantity": F.coalesce("new_quantity", "quantity"),
                "unit_price": F.coalesce("new_price", "unit_price"),
                "previous_amount": F.col("total_amount"),
            }
        )
        .withColumn("total_amount", line_amount("quantity", "unit_price"))
    )


def _get_changed_activity(warehouse: Warehouse, since: str, run: Run) -> DataFrame:
    """Return the ID and new type of existing activity rows whose type changed."""
    updates = (
        warehouse.valid[USER_ACTIVITY]
        .last_updates(run.label, after=since)
        .select("activity_id", "activity_type")
    )
    existing = warehouse.fact_customer_activity.read(
        since, near=[updates.select("activity_id")]
    )
    joined = updates.join(
        existing.selectExpr("activity_id", "activity_type AS stored_type"),
        "activity_id",
    )
    return joined.filter("activity_type != stored_type")
