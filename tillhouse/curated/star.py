"""Curated stage: an incrementally loaded star schema with SCD Type 2 customer and product dimensions.

Each table processes only the upstream changes since its own last run. The result is equivalent to a
full merge of the validated layer, without rewriting unchanged facts.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.curated.calendar import CALENDAR
from tillhouse.curated.dimensions import (
    CUSTOMER_SCD2,
    PRODUCT_SCD2,
    load_scd2_dimension,
)
from tillhouse.curated.facts import merge_activity, merge_sales
from tillhouse.curated.snapshots import merge_snapshot
from tillhouse.curated.steps import LoadStep, run_load_stages
from tillhouse.feeds import CUSTOMERS, FEEDS, ORDER_ITEMS, PRODUCTS, USER_ACTIVITY, Feed
from tillhouse.operators.stack import union_by_name
from tillhouse.operators.upsert import CHANGE_COLUMN, INSERT, UPDATE
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.runs import SUCCEEDED, Run, run_date_from_label
from tillhouse.sources.tables import RUN_COLUMN, KeyedTable
from tillhouse.sources.warehouse import Warehouse

STAR_JOB = "curated"


def load_star(
    warehouse: Warehouse,
    run: Run | date,
    feeds: Collection[Feed] = FEEDS,
    before_stage: Callable[[], None] = lambda: None,
) -> Run:
    """Load the dimensions, then the facts, then the daily customer snapshot. The load is idempotent.

    Args:
        run: A run date to load all validated data, or a quality run to load data up to that run.
        feeds: Load only tables that can be built from these feeds. Must not change between a warehouse's runs.
        before_stage: Callback invoked before each stage. May raise to abort the load.
    """
    stages = (
        (
            LoadStep(warehouse.dim_customer, [CUSTOMERS], _load_customers),
            LoadStep(warehouse.dim_product, [PRODUCTS], _load_products),
            LoadStep(warehouse.dim_date, [ORDER_ITEMS], _load_dates),
        ),
        (
            LoadStep(warehouse.fact_sales, [ORDER_ITEMS], merge_sales),
            LoadStep(warehouse.fact_customer_activity, [USER_ACTIVITY], merge_activity),
        ),
        (
            LoadStep(
                warehouse.fact_customer_summary,
                [ORDER_ITEMS, USER_ACTIVITY],
                merge_snapshot,
            ),
        ),
    )
    return run_load_stages(warehouse, STAR_JOB, run, stages, feeds, before_stage)


def get_last_star_run(warehouse: Warehouse) -> Run:
    """Return the last successful star schema run or, if there is none, a sentinel run for which all tables are empty."""
    return warehouse.job_log(STAR_JOB).last(SUCCEEDED) or Run(0, date.min)


def get_merge_targets(warehouse: Warehouse) -> list[KeyedTable]:
    """Return the tables that every run merges into, in load order."""
    return [
        warehouse.dim_customer,
        warehouse.dim_product,
        warehouse.fact_sales,
        warehouse.fact_customer_activity,
        warehouse.fact_customer_summary,
    ]


def compute_load_stats(warehouse: Warehouse) -> DataFrame:
    """Count inserted, updated and cumulative rows per run date and table from the stored data.

    Compacted runs are attributed to the last run in the compacted range.
    """
    tables = get_merge_targets(warehouse)
    loads = [(table.name, label) for table in tables for label in table.labels()]
    changes = [
        table.written().select(
            F.lit(table.name).alias("table_name"), RUN_COLUMN, CHANGE_COLUMN
        )
        for table in tables
    ]
    counts = (
        union_by_name(
            [
                literal_dataframe(
                    warehouse.spark, loads, f"table_name string, {RUN_COLUMN} string"
                ),
                *changes,
            ]
        )
        .groupBy(RUN_COLUMN, "table_name")
        .agg(
            *[
                F.count_if(F.col(CHANGE_COLUMN) == change_type).alias(change_type)
                for change_type in (INSERT, UPDATE)
            ]
        )
        .groupBy(run_date_from_label(F.col(RUN_COLUMN)).alias("run_date"), "table_name")
        .agg(F.sum(INSERT).alias("rows_inserted"), F.sum(UPDATE).alias("rows_changed"))
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("run_date")
    return counts.withColumn(
        "table_rows", F.sum("rows_inserted").over(cumulative_window)
    )


def _load_customers(warehouse: Warehouse, run: Run) -> None:
    load_scd2_dimension(
        warehouse.dim_customer, warehouse.valid[CUSTOMERS], CUSTOMER_SCD2, run
    )


def _load_products(warehouse: Warehouse, run: Run) -> None:
    load_scd2_dimension(
        warehouse.dim_product, warehouse.valid[PRODUCTS], PRODUCT_SCD2, run
    )


def _load_dates(warehouse: Warehouse, run: Run) -> None:
    if not warehouse.dim_date.labels():
        warehouse.dim_date.write(run.label, CALENDAR.dimension(warehouse.spark))
