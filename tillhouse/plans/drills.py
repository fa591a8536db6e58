"""Operational drills that exercise stage failures and compaction using the raw tables in a data directory."""

from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.curated.star import STAR_JOB, load_star, get_merge_targets
from tillhouse.operators.stack import union_by_name
from tillhouse.periods import RUN_DATES
from tillhouse.plans.backfill import get_load_cutoffs, replay_raw
from tillhouse.plans.maintenance import compact_tables, free_superseded
from tillhouse.quality.stage import QUALITY_JOB, run_quality
from tillhouse.sources.alerts import JobFailure
from tillhouse.sources.inputs import raw_table_paths
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.runs import SUCCEEDED, Run
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.cycle import control_totals, get_cycle_tables, run_cycle

_ATTEMPT_KEY = ["job", "run_date", "attempt"]


class DrillError(RuntimeError):
    """A failure injected by a drill."""


def run_failure_alert_drill(
    spark: SparkSession,
    data_dir: str,
    quality_fails_on: date = RUN_DATES[1],
    curated_fails_on: date = RUN_DATES[2],
) -> DataFrame:
    """Run the quality and curated stages for each date, fail each stage once, and report all attempts and alerts.

    ``table_rows`` is the row count of the stage's tables after the attempt, showing that retries add no duplicates.
    """
    failures: list[JobFailure] = []
    warehouse = Warehouse.temporary(spark, alert=failures.append)
    attempt_row_dfs = []

    def run_stage(
        job: str,
        run_date: date,
        should_fail: bool,
        stage: Callable,
        tables: Iterable[KeyedTable],
    ) -> Run | None:
        for attempt, hook in enumerate(
            [_inject_failure] * should_fail + [lambda: None], start=1
        ):
            run = None
            with suppress(DrillError):
                run = stage(before_stage=hook)
            attempt_row_dfs.extend(
                table.inserted()
                .select(*map(F.lit, (job, run_date, attempt)))
                .toDF(*_ATTEMPT_KEY)
                for table in tables
            )
        return run

    for run_date, load_cutoff in zip(
        RUN_DATES, get_load_cutoffs(RUN_DATES), strict=True
    ):
        quality_stage = partial(
            run_quality, warehouse, raw_table_paths(data_dir), run_date, load_cutoff
        )
        if run := run_stage(
            QUALITY_JOB,
            run_date,
            run_date == quality_fails_on,
            quality_stage,
            warehouse.valid.values(),
        ):
            curated_stage = partial(load_star, warehouse, run)
            run_stage(
                STAR_JOB,
                run_date,
                run_date == curated_fails_on,
                curated_stage,
                get_merge_targets(warehouse),
            )

    alerts = [
        (failure.job, failure.run_date, failure.attempt, failure.subject)
        for failure in failures
    ]
    alerts = literal_dataframe(
        spark, alerts, "job string, run_date date, attempt int, subject string"
    ).groupBy(*_ATTEMPT_KEY)
    return (
        union_by_name(
            warehouse.job_log(job).attempts() for job in (QUALITY_JOB, STAR_JOB)
        )
        .join(
            alerts.agg(
                F.count("*").alias("alerts"), F.max("subject").alias("alert_subject")
            ),
            _ATTEMPT_KEY,
            "left",
        )
        .join(
            union_by_name(attempt_row_dfs)
            .groupBy(*_ATTEMPT_KEY)
            .agg(F.count("*").alias("table_rows")),
            _ATTEMPT_KEY,
            "left",
        )
        .fillna(0, ["alerts", "table_rows"])
        .select(
            "run_date",
            F.col("job").alias("stage"),
            "attempt",
            (F.col("status") == SUCCEEDED).alias("succeeded"),
            "message",
            F.col("alerts").cast("int"),
            "alert_subject",
            "table_rows",
        )
    )


def run_compaction_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully compact after each cycle except the first, and report control totals, stored rows and files per table."""
    warehouse = Warehouse.temporary(spark)
    report_dfs = []
    tables = get_cycle_tables(warehouse)
    for run_date in replay_raw(warehouse, data_dir):
        run_cycle(warehouse, run_date)
        if run_date == RUN_DATES[0]:
            continue
        file_counts_before = {
            table: len(table.in_storage().inputFiles()) for table in tables
        }
        compact_tables(warehouse, thorough=True)
        free_superseded(warehouse)

        file_counts = [
            (
                table.name,
                file_counts_before[table],
                len(table.in_storage().inputFiles()),
            )
            for table in tables
        ]
        stored_df = union_by_name(
            table.in_storage().select(F.lit(table.name).alias("table_name"))
            for table in tables
        )
        report_df = (
            control_totals(warehouse)
            .join(
                stored_df.groupBy("table_name").agg(F.count("*").alias("stored_rows")),
                "table_name",
                "left",
            )
            .fillna(0, ["stored_rows"])
            .join(
                literal_dataframe(
                    spark,
                    file_counts,
                    "table_name string, files_before long, files_after long",
                ),
                "table_name",
            )
        )
        # Materialize the report because the next compaction deletes the files it reads.
        report_dfs.append(
            materialize(report_df.select(F.lit(run_date).alias("run_date"), "*"))
        )
    return union_by_name(report_dfs)


def _inject_failure() -> None:
    raise DrillError("this failure is a drill")
