"""The KPI mart: the five KPIs computed from the stored star schema and published by run date."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import kpis
from tillhouse.concurrency import run_concurrently
from tillhouse.curated.dimensions import get_current_versions
from tillhouse.curated.facts import read_sales_ledger
from tillhouse.curated.snapshots import read_current_snapshot, read_snapshot
from tillhouse.functions.money import percentage, total
from tillhouse.operators.joins import lookup
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.runs import Run
from tillhouse.sources.warehouse import Warehouse

MART_JOB = "kpi_mart"


def get_kpi_builders(
    warehouse: Warehouse, run: Run, as_of: date | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Map each mart table name to a function that computes its KPI from the star schema as of ``run``.

    A sale is attributed to the category of the product version it references, even if that version has expired.

    Args:
        as_of: The reference date for the snapshot and recent activity. Defaults to the run date.
    """
    as_of = as_of or run.day

    def read_sales() -> DataFrame:
        return read_sales_ledger(warehouse, run.label).drop("customer_sk")

    def compute_category_revenue() -> DataFrame:
        categories = warehouse.dim_product.inserted(run.label).select(
            "product_sk", "category"
        )
        inserted_sales = warehouse.fact_sales.inserted(run.label)
        return kpis.category_revenue(
            lookup(read_sales(), categories, "product_sk", origin=inserted_sales)
        )

    def compute_engagement_rate() -> DataFrame:
        activity = warehouse.fact_customer_activity.inserted(run.label)
        return kpis.engagement_rate(
            activity,
            get_current_versions(warehouse.dim_customer, run),
            as_of,
            "customer_sk",
        )

    return {
        "monthly_revenue_growth": lambda: kpis.monthly_revenue_growth(read_sales()),
        "churn_rate": lambda: kpis.churn_rate(
            read_current_snapshot(warehouse, run, as_of)
        ),
        "customer_segments": lambda: kpis.customer_segments(
            read_current_snapshot(warehouse, run, as_of)
        ),
        "category_revenue": compute_category_revenue,
        "engagement_rate": compute_engagement_rate,
    }


def publish_kpis(warehouse: Warehouse, run: Run) -> None:
    """Persist a run's five KPI results so they survive later star schema loads. This is idempotent."""

    def publish(name: str, build_kpi: Callable[[], DataFrame]) -> None:
        warehouse.kpis[name].write(
            run.label, build_kpi().withColumn("run_date", F.lit(run.day))
        )

    with warehouse.job_log(MART_JOB).attempt(run):
        run_concurrently(
            warehouse.spark,
            [
                partial(publish, *item)
                for item in get_kpi_builders(warehouse, run).items()
            ],
        )


def summarize_snapshot_by_scope(warehouse: Warehouse, run: Run) -> DataFrame:
    """Summarize size, churn and revenue per segment and for 'all', over a day's 'stored' and 'current' snapshot rows.

    The two scopes differ by the versions that expired during that day.
    """
    scopes = {
        "stored": read_snapshot(warehouse, run),
        "current": read_current_snapshot(warehouse, run),
    }
    segments = F.explode(F.array(kpis.customer_segment(), F.lit("all")))
    customer_count = F.count("*")
    churned_count = F.count_if(F.col("churn_flag") == "Yes")
    return (
        union_by_name(
            df.withColumn("scope", F.lit(scope)) for scope, df in scopes.items()
        )
        .withColumn("customer_segment", segments)
        .groupBy("scope", "customer_segment")
        .agg(
            customer_count.alias("total_customers"),
            churned_count.alias("churned_customers"),
            percentage(churned_count, customer_count)
            .cast("decimal(5,2)")
            .alias("churn_rate_pct"),
            total("total_spent").alias("total_segment_revenue"),
        )
    )


def kpi_label(name: str) -> Column:
    """Return a string label that identifies each row of a KPI."""
    month = F.month(F.to_date("month_name", "MMM"))
    labels = {
        "monthly_revenue_growth": F.format_string("%04d-%02d", "year", month),
        "customer_segments": F.col("customer_segment"),
        "category_revenue": F.col("category"),
    }
    return labels.get(name, F.lit("all"))


def read_headline_measures(warehouse: Warehouse) -> DataFrame:
    """Read each published KPI's headline measure in long format: ``run_date``, ``measure``, ``label``, ``value``."""
    headline_measures = {
        "monthly_revenue_growth": "monthly_revenue",
        "churn_rate": "churn_rate_pct",
        "customer_segments": "total_segment_revenue",
        "category_revenue": "category_aov",
        "engagement_rate": "user_engagement_rate_pct",
    }
    measure_dfs = (
        warehouse.kpis[name]
        .read()
        .select("run_date", F.lit(measure), kpi_label(name), measure)
        for name, measure in headline_measures.items()
    )
    return union_by_name(
        df.toDF("run_date", "measure", "label", "value") for df in measure_dfs
    )
