"""Append-only curated load for the customer 360 table.

Unlike in the star schema, facts are immutable: later corrections and price changes are not applied.
Customers use deferred SCD2 (one expiry or insert per customer per run), and products use SCD1.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.curated.customers import build_profiles_from_totals
from tillhouse.curated.dimensions import (
    DEFERRED_CUSTOMER_SCD2,
    get_current_versions,
    load_scd2_dimension,
    upsert_products,
)
from tillhouse.curated.steps import LoadStep, run_load_stages
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.functions.money import line_amount, total
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import sized
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.runs import Run
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

PROFILES_JOB = "profiles"


def load_profiles(
    warehouse: Warehouse,
    run: Run | date,
    feeds: Collection[Feed] = FEEDS,
    before_stage: Callable[[], None] = lambda: None,
) -> Run:
    """Merge both dimensions, append new fact rows and write the profiles. The load is idempotent.

    Args:
        run: A run date to load all validated data, or a quality run to load data up to that run.
        feeds: Load only the tables derived from these feeds. Must be the same for every run of a warehouse.
        before_stage: Callback that may raise to abort the load between stages.
    """
    stages = (
        (
            LoadStep(warehouse.profile_customers, [CUSTOMERS], _load_customers),
            LoadStep(warehouse.profile_products, [PRODUCTS], _load_products),
        ),
        (
            LoadStep(warehouse.fact_orders, [CUSTOMERS, ORDERS], _append_orders),
            LoadStep(
                warehouse.fact_order_items, [PRODUCTS, ORDER_ITEMS], _append_items
            ),
            LoadStep(
                warehouse.fact_user_activity,
                [CUSTOMERS, USER_ACTIVITY],
                _append_activity,
            ),
        ),
        (
            LoadStep(
                warehouse.customer_360,
                [CUSTOMERS, ORDERS, USER_ACTIVITY],
                _write_profiles,
            ),
        ),
    )
    return run_load_stages(warehouse, PROFILES_JOB, run, stages, feeds, before_stage)


def _load_customers(warehouse: Warehouse, run: Run) -> None:
    load_scd2_dimension(
        warehouse.profile_customers,
        warehouse.valid[CUSTOMERS],
        DEFERRED_CUSTOMER_SCD2,
        run,
    )


def _load_products(warehouse: Warehouse, run: Run) -> None:
    upsert_products(warehouse.profile_products, warehouse.valid[PRODUCTS], run)


def _append_orders(warehouse: Warehouse, run: Run) -> None:
    fact = warehouse.fact_orders
    orders = _get_loadable_rows(warehouse, ORDERS, fact, run)
    fact.write(run.label, orders.withColumn("order_day", F.col("order_date")))


def _append_activity(warehouse: Warehouse, run: Run) -> None:
    fact = warehouse.fact_user_activity
    activity = _get_loadable_rows(warehouse, USER_ACTIVITY, fact, run)
    fact.write(
        run.label,
        activity.withColumn("activity_date", F.col("activity_time").cast("date")),
    )


def _append_items(warehouse: Warehouse, run: Run) -> None:
    fact = warehouse.fact_order_items
    items = warehouse.valid[ORDER_ITEMS].read(
        run.label, after=fact.label_before(run.label)
    )
    products = warehouse.profile_products.read(
        run.label, near=[items.select("product_id")]
    )
    priced_items = lookup(
        items, sized(products.select("product_id", "product_sk", "price")), "product_id"
    )
    derived_columns = {
        "item_total": line_amount("quantity", "price"),
        "appended_on": F.lit(run.day),
    }
    fact.write(run.label, priced_items.withColumns(derived_columns))


def _get_loadable_rows(
    warehouse: Warehouse, feed: Feed, fact: Table, run: Run
) -> DataFrame:
    """Return validated rows not yet in ``fact`` whose customer has a current version, adding its surrogate key.

    A row is deferred only while its customer is between versions, which lasts one run. Besides new rows, this
    only needs to retry rows from the previous run whose customer has since received a new version.
    """
    validated = warehouse.valid[feed]
    since = fact.label_before(run.label)

    def with_customer_sk(df: DataFrame, opened_after: str | None) -> DataFrame:
        versions = get_current_versions(warehouse.profile_customers, run, opened_after)
        return lookup(
            df.select(*feed.fields),
            versions.select("customer_id", "customer_sk"),
            "customer_id",
        )

    loadable_rows = with_customer_sk(
        validated.read(run.label, after=since), opened_after=None
    )
    # The initial run expires no versions, so it cannot have deferred any rows.
    if previous_since := fact.label_before(since):
        deferred = with_customer_sk(
            validated.inserted(since, after=previous_since), opened_after=since
        )
        loadable_rows = loadable_rows.unionByName(
            validated.with_updates(deferred, run.label, after=previous_since)
        )
    return loadable_rows.withColumn("appended_on", F.lit(run.day))


def _write_profiles(warehouse: Warehouse, run: Run) -> None:
    """Write a profile per current customer version. Facts are immutable, so new ones are added to the prior totals."""
    table = warehouse.customer_360
    since = table.label_before(run.label)

    def read_new_rows(fact: Table) -> DataFrame:
        return fact.written_since(since, run.label)

    partial_totals = [
        table.written([since] if since else []),
        read_new_rows(warehouse.fact_user_activity).selectExpr(
            "customer_sk", "1 AS total_activities"
        ),
        read_new_rows(warehouse.fact_orders).selectExpr(
            "customer_sk",
            "1 AS total_orders",
            "total_amount AS total_spend",
            "order_date AS last_order_date",
        ),
    ]
    totals = (
        union_by_name(partial_totals)
        .groupBy("customer_sk")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            total("total_spend").alias("total_spend"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("total_activities").alias("total_activities"),
        )
    )
    customers = get_current_versions(warehouse.profile_customers, run)
    table.write(
        run.label,
        build_profiles_from_totals(
            customers.join(totals, "customer_sk", "left"), run.day
        ),
    )
