"""Backfill a warehouse by replaying historical raw data as dated incremental runs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.curated.profiles import load_profiles
from tillhouse.curated.star import load_star
from tillhouse.feeds import FEEDS, LOADED_AT, Feed, with_ancestors
from tillhouse.ingest.loader import append_raw
from tillhouse.periods import RUN_DATES
from tillhouse.quality.stage import run_quality, get_downstream_run
from tillhouse.sources.inputs import raw_table_paths, read_raw_feeds
from tillhouse.sources.runs import Run
from tillhouse.sources.warehouse import Warehouse

Job = Callable[[Warehouse, Run], object]


def run_date_of_row(
    run_dates: Sequence[date], timestamp_column: str = LOADED_AT
) -> Column:
    """Return the date of the run that processes each raw row. Rows with a null timestamp go to the first run."""
    load_date = F.coalesce(F.col(timestamp_column).cast("date"), F.lit(run_dates[0]))
    *earlier_dates, last_date = map(F.lit, run_dates)
    return F.coalesce(
        *[F.when(load_date <= run_date, run_date) for run_date in earlier_dates],
        last_date
    )


def get_load_cutoffs(run_dates: Sequence[date]) -> list[date | None]:
    """Return each run's exclusive load cutoff: the next day, or ``None`` for the last run, which is unbounded."""
    return [*(run_date + timedelta(days=1) for run_date in run_dates[:-1]), None]


def replay_raw(
    warehouse: Warehouse, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> Iterator[date]:
    """Append the rows in ``data_dir`` to the warehouse's raw tables one run at a time, yielding each run date."""
    raw_dfs = read_raw_feeds(warehouse.spark, data_dir, feeds)
    row_run_date = run_date_of_row(RUN_DATES)
    for run_date in RUN_DATES:
        batches = {
            feed: df.filter(row_run_date == F.lit(run_date))
            for feed, df in raw_dfs.items()
        }
        append_raw(warehouse, run_date.isoformat(), batches)
        yield run_date


def backfill(
    warehouse: Warehouse,
    raw_paths: Mapping[Feed, str],
    run_dates: Sequence[date],
    later_jobs: Sequence[Job] = (),
    retry_orphans: bool = False,
) -> None:
    """For each date, run the quality stage and then the ``later_jobs`` in order.

    Each job reads its inputs as of its own run, so the dates can be pipelined: while one job
    processes a date, the upstream job processes the next one.
    """
    load_cutoffs = get_load_cutoffs(run_dates)
    validated_runs: list[Run] = []

    def validate(index: int) -> None:
        run_quality(
            warehouse, raw_paths, run_dates[index], load_cutoffs[index], retry_orphans
        )
        validated_runs.append(get_downstream_run(warehouse, run_dates[index]))

    for step in range(len(run_dates) + len(later_jobs)):
        tasks = [partial(validate, step)] if step < len(run_dates) else []
        for lag, job in enumerate(later_jobs, start=1):
            if 0 <= step - lag < len(run_dates):
                tasks.append(partial(job, warehouse, validated_runs[step - lag]))
        run_concurrently(warehouse.spark, tasks)


def build_backfilled_warehouse(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    run_dates: Sequence[date] = RUN_DATES,
    later_jobs: Sequence[Job] = (),
    retry_orphans: bool = False,
) -> Warehouse:
    """Create a temporary warehouse and backfill ``feeds`` and their ancestors from ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    backfill(
        warehouse,
        raw_table_paths(data_dir, with_ancestors(feeds)),
        run_dates,
        later_jobs,
        retry_orphans,
    )
    return warehouse


def backfilled_star(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    run_dates: Sequence[date] = RUN_DATES,
) -> Warehouse:
    """Build a backfilled warehouse that includes the star schema tables derived from ``feeds`` and their ancestors."""
    feeds = with_ancestors(feeds)
    return build_backfilled_warehouse(
        spark, data_dir, feeds, run_dates, [partial(load_star, feeds=feeds)]
    )


def build_backfilled_profiles(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    run_dates: Sequence[date] = RUN_DATES,
) -> Warehouse:
    """Build a backfilled warehouse that includes the append-only profile load's tables for ``feeds``."""
    feeds = tuple(feeds)
    return build_backfilled_warehouse(
        spark, data_dir, feeds, run_dates, [partial(load_profiles, feeds=feeds)]
    )
