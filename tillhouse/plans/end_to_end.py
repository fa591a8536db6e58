"""End-to-end pipeline from landed files through the star schema to the published KPI mart."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.mart import read_headline_measures, kpi_label, publish_kpis
from tillhouse.concurrency import run_concurrently
from tillhouse.curated.star import load_star
from tillhouse.governance.anomalies import run_anomaly_rules
from tillhouse.governance.views import run_sql
from tillhouse.ingest.loader import load_landed_files
from tillhouse.ingest.records import filter_lines_by_path
from tillhouse.operators.stack import union_by_name
from tillhouse.periods import AS_OF, RUN_DATES
from tillhouse.plans.backfill import run_date_of_row
from tillhouse.sources.alerts import AlertHandler, alerting
from tillhouse.sources.inputs import read_landing_lines
from tillhouse.sources.landing import restore_deliveries
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.cycle import run_cycle

END_TO_END_JOB = "files_to_mart"


def load_files_to_star(warehouse: Warehouse, landing_dir: str, run_date: date) -> None:
    """Ingest new files, validate their rows and load them into the star schema that backs the KPI views."""
    load_landed_files(warehouse, landing_dir)
    run_cycle(warehouse, run_date)


def load_files_to_mart(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    as_of: date,
    alert_handler: AlertHandler | None = None,
) -> Warehouse:
    """Ingest and validate new files, load the star schema, record anomalies and publish the KPIs for ``as_of``.

    Every step resumes where it stopped, so this is safe to rerun after a failure or for a later date.
    """
    with alerting(END_TO_END_JOB, alert_handler) as forward_alert:
        warehouse = Warehouse(spark, output_dir, forward_alert)
        job_log = warehouse.job_log(END_TO_END_JOB, alerts=False)
        with job_log.attempt(job_log.next_run(as_of)):
            load_files_to_star(warehouse, landing_dir, as_of)
            # A cycle with no new rows skips the star schema load, but the KPIs need a snapshot for this date.
            run = load_star(warehouse, as_of)
            run_concurrently(
                spark,
                [
                    partial(run_anomaly_rules, warehouse, run),
                    partial(publish_kpis, warehouse, run),
                ],
            )
    return warehouse


def read_live_measures(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return all measures from the five KPI views in long format: ``as_of``, ``measure``, ``label``, ``value``."""
    measure_dfs = []
    for name in warehouse.kpis:
        view_df = run_sql(warehouse, f"SELECT * FROM kpi_{name}", "ANALYST", as_of)
        measure_columns = [
            column
            for column, dtype in view_df.dtypes
            if dtype != "string" and column != "year"
        ]
        wide_df = view_df.select(
            kpi_label(name).alias("label"),
            *[F.col(column).cast("double") for column in measure_columns],
        )
        measure_dfs.append(
            wide_df.unpivot("label", measure_columns, "measure", "value")
        )
    return union_by_name(measure_dfs).select(
        F.lit(as_of).alias("as_of"), "measure", "label", "value"
    )


def published_measures(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the headline KPI measures and the anomaly hit count per rule for ``as_of``."""
    measures_df = (
        read_headline_measures(warehouse)
        .filter(F.col("run_date") == F.lit(as_of))
        .drop("run_date")
    )
    hit_counts_df = (
        warehouse.anomaly_hits.on(as_of)
        .groupBy(F.lit("anomaly_hits"), "rule_name")
        .count()
    )
    return measures_df.union(hit_counts_df)


def files_to_kpi_mart(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Restore the archived deliveries in ``data_dir``, run the full pipeline and return the published measures."""
    landing_dir = scratch_folder(spark, "landing")
    restore_deliveries(
        filter_lines_by_path(read_landing_lines(spark, data_dir)), landing_dir
    )
    return published_measures(
        load_files_to_mart(
            spark, landing_dir, scratch_folder(spark, "warehouse"), as_of
        ),
        as_of,
    )


def live_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deliveries in batches by run date, reading the KPI views after each cycle and the day after the last one."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch_folder(spark, "landing")
    lines_df = filter_lines_by_path(read_landing_lines(spark, data_dir))
    measure_dfs = []
    for run_date in RUN_DATES:
        restore_deliveries(
            lines_df.filter(
                run_date_of_row(RUN_DATES, "arrived_at") == F.lit(run_date)
            ),
            landing_dir,
        )
        load_files_to_star(warehouse, landing_dir, run_date)
        measure_dfs.append(read_live_measures(warehouse, run_date))
    return union_by_name(
        [*measure_dfs, read_live_measures(warehouse, RUN_DATES[-1] + timedelta(days=1))]
    )
