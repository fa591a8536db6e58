"""Daily customer snapshot for the star schema, updated incrementally instead of recomputed from all facts.

A fact's customer version, order and timestamp never change. An updated sale therefore contributes its new amount
minus its old one, an order is counted on its first sale for a version, and the latest dates never decrease.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.curated.customers import get_latest_activity, build_snapshot_from_totals
from tillhouse.curated.dimensions import get_current_versions
from tillhouse.feeds import ORDERS
from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.membership import find_missing_keys
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.stack import union_by_name
from tillhouse.operators.upsert import compute_upsert_changes
from tillhouse.sources.literals import empty_dataframe
from tillhouse.sources.runs import Run
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

_VERSION_COLUMNS = ("customer_sk", "customer_id", "signup_date")


def read_snapshot(
    warehouse: Warehouse,
    run: Run,
    day: date | None = None,
    near: Sequence[DataFrame] = (),
) -> DataFrame:
    """Read the snapshot for ``day`` (default: the run date) as of ``run``, scanning only that date's partitions.

    Includes the final rows of customer versions that expired during the day.
    """
    table, day = warehouse.fact_customer_summary, day or run.day
    run_dates = {
        label: Run.from_label(label).day for label in table.labels(until=run.label)
    }
    previous_label = max(
        (label for label in run_dates if run_dates[label] < day), default=None
    )
    return table.read(
        max((label for label in run_dates if run_dates[label] <= day), default=""),
        previous_label,
        near,
    )


def read_current_snapshot(
    warehouse: Warehouse, run: Run, day: date | None = None
) -> DataFrame:
    """Like ``read_snapshot``, but return only each customer's latest version on that day."""
    day = day or run.day
    versions = warehouse.dim_customer.read(run.label)
    expired_keys = versions.filter(F.col("effective_end_date") == F.lit(day)).select(
        "customer_sk"
    )
    return read_snapshot(warehouse, run, day).join(
        expired_keys, "customer_sk", "left_anti"
    )


def merge_snapshot(warehouse: Warehouse, run: Run) -> None:
    """Upsert a snapshot row for each current customer version on the run date.

    Later runs on the same date read and write only versions that are new or have fact changes since the previous run.
    """
    table = warehouse.fact_customer_summary
    since = table.label_before(run.label)
    last_run = Run.from_label(since) if since else None
    deltas = _aggregate_fact_deltas(warehouse, since, run)
    versions = get_current_versions(warehouse.dim_customer, run).select(
        *_VERSION_COLUMNS
    )
    if not last_run or last_run.day < run.day:
        previous_snapshot = (
            read_snapshot(warehouse, last_run)
            if last_run
            else empty_dataframe(warehouse.spark, table.schema)
        )
        table.insert(
            run.label,
            _roll_snapshot_forward(versions, deltas, previous_snapshot, run.day),
        )
        return

    changed_keys = materialize(
        union_by_name(delta.select("customer_sk") for delta in deltas).distinct()
    )
    existing = read_snapshot(warehouse, last_run, near=[changed_keys])
    existing = materialize(existing.join(changed_keys, "customer_sk", "left_semi"))
    still_current = narrowed(versions, existing.select("customer_id")).join(
        existing, "customer_sk", "left_semi"
    )
    new_versions = get_current_versions(
        warehouse.dim_customer, run, opened_after=since
    ).select(*_VERSION_COLUMNS)
    snapshot = _roll_snapshot_forward(
        union_by_name([still_current, new_versions]), deltas, existing, run.day
    )
    table.write(
        run.label,
        compute_upsert_changes(snapshot, existing, table.key, table.updatable),
    )


def _roll_snapshot_forward(
    versions: DataFrame, deltas: Sequence[DataFrame], carried: DataFrame, day: date
) -> DataFrame:
    """Build the snapshot for ``versions`` by applying ``deltas`` to their previous rows in ``carried``, if any."""
    metrics = ("total_orders", "total_spent", "last_order_date", "last_activity")
    previous_totals = carried.selectExpr(
        "customer_sk", *[f"{name} AS carried_{name}" for name in metrics]
    )
    totals = versions
    for metrics_df in (previous_totals, *deltas):
        # Aggregation already partitioned the deltas by customer_sk, so broadcasting them would not save a shuffle.
        totals = totals.join(metrics_df.hint("merge"), "customer_sk", "left")
    totals = totals.withColumns(
        {
            "total_orders": F.zeroifnull("carried_total_orders")
            + F.zeroifnull("total_orders"),
            "total_spent": zero_if_null("carried_total_spent")
            + zero_if_null("total_spent"),
            "last_order_date": F.greatest("carried_last_order_date", "last_order_date"),
            "last_activity": F.greatest("carried_last_activity", "last_activity"),
        }
    )
    return build_snapshot_from_totals(totals, day).withColumn(
        "load_timestamp", F.localtimestamp()
    )


def _aggregate_fact_deltas(
    warehouse: Warehouse, since: str | None, run: Run
) -> list[DataFrame]:
    """Aggregate facts written after ``since`` into metric deltas, each with one row per customer version.

    Each fact table is aggregated separately to avoid shuffling null columns for the other tables' metrics.
    """
    sales = warehouse.fact_sales.written_since(since, run.label)
    amounts = sales.groupBy("customer_sk").agg(
        total(F.expr("total_amount - coalesce(previous_amount, 0)")).alias(
            "total_spent"
        ),
        F.max("order_date").alias("last_order_date"),
    )
    order_counts = (
        _record_new_order_customer_pairs(warehouse, since, run)
        .groupBy("customer_sk")
        .agg(F.count("*").alias("total_orders"))
    )
    activity = warehouse.fact_customer_activity.inserted(run.label, after=since)
    return [amounts, order_counts, get_latest_activity(activity, "customer_sk")]


def _record_new_order_customer_pairs(
    warehouse: Warehouse, since: str | None, run: Run
) -> DataFrame:
    """Write and return the (order, customer version) pairs whose first sale was loaded after ``since``."""
    table = warehouse.order_bookings
    pairs = warehouse.fact_sales.inserted(run.label, after=since).select(
        *table.schema.names
    )
    new_pairs = pairs.distinct()
    if since is not None:
        existing_pairs = table.read(since)
        if not fits_broadcast(existing_pairs):
            # Only orders validated up to ``since`` can already be recorded, and few of them get late-arriving items.
            new_orders = warehouse.valid[ORDERS].inserted(run.label, after=since)
            existing_pairs = narrowed(
                existing_pairs,
                materialize(
                    find_missing_keys(pairs, new_orders.hint("merge"), "order_id")
                ),
            )
        new_pairs = new_pairs.join(existing_pairs, pairs.columns, "left_anti")
    table.write(run.label, new_pairs)
    return table.written([run.label])
