"""The quality stage: validate new raw rows, upsert the valid ones and log the rejected ones."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS, STAGES, Feed
from tillhouse.operators.sizing import cached
from tillhouse.quality.checks import (
    ERROR,
    Batch,
    is_retryable_orphan,
    build_exception_records,
    get_latest_valid_rows,
)
from tillhouse.quality.positions import Intake, plan_next_intakes
from tillhouse.sources.runs import STARTED, SUCCEEDED, JobLog, Run
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse

QUALITY_JOB = "quality"

# Job log keys under which a run records each feed's row count and source files.
ROWS_READ = "rows_read"
_INTAKES_KEY = "intakes"
# Periodically a run also records a summary of all previous intakes, so later runs can skip older log entries.
_SUMMARY_KEY = "earlier_intakes"
RUNS_PER_SUMMARY = 100


def run_quality(
    warehouse: Warehouse,
    raw: Mapping[Feed, str],
    run_date: date,
    loaded_before: date | None = None,
    retry_orphans: bool = False,
    before_stage: Callable[[], None] = lambda: None,
) -> Run | None:
    """Validate the rows appended to the raw tables since the last run, regardless of their load timestamps.

    A run records its input before it writes any table. If it fails, the next call first resumes it
    on exactly the same rows, so no row is lost or processed twice.

    Args:
        raw: The path of each feed's Parquet table, to which rows are appended as new files.
        loaded_before: Defer rows loaded on or after this date to a later run.
        retry_orphans: Hold rows that only lack a parent and retry them in later runs instead of rejecting them.
        before_stage: Hook called before each stage. It may raise to abort the run.

    Returns:
        The last run completed by this call, or None if there was nothing to process.
    """
    log = warehouse.job_log(QUALITY_JOB)

    def execute_run(
        run: Run, intakes: Mapping[Feed, Intake], summary: Mapping[Feed, Intake]
    ) -> Run:
        details = {
            ROWS_READ: {feed.name: intake.rows for feed, intake in intakes.items()},
            _INTAKES_KEY: {
                feed.name: asdict(intake) for feed, intake in intakes.items()
            },
            _SUMMARY_KEY: {
                feed.name: asdict(intake) for feed, intake in summary.items()
            },
        }
        batch_readers = {
            feed: partial(intake.take, warehouse.spark, feed)
            for feed, intake in intakes.items()
        }
        validate_batches(
            warehouse, run, batch_readers, details, retry_orphans, before_stage
        )
        return run

    history = _read_intake_history(log)
    unfinished_run = log.unfinished()
    resumed_run = (
        execute_run(unfinished_run, history[-1], summary={})
        if unfinished_run and history[-1]
        else None
    )

    history_by_feed = {
        feed: [intakes[feed] for intakes in history if feed in intakes]
        for feed in FEEDS
    }
    intakes = plan_next_intakes(warehouse.spark, raw, history_by_feed, loaded_before)
    if not any(intake.rows for intake in intakes.values()):
        return resumed_run
    return execute_run(
        log.next_run(run_date),
        intakes,
        _summarise_intakes(history_by_feed) if len(history) >= RUNS_PER_SUMMARY else {},
    )


def validate_batches(
    warehouse: Warehouse,
    run: Run,
    batch_readers: Mapping[Feed, Callable[[], DataFrame]],
    details: Mapping[str, Any],
    retry_orphans: bool = False,
    before_stage: Callable[[], None] = lambda: None,
) -> None:
    """Validate and apply one batch per feed as ``run``, parents before children. This is idempotent.

    Args:
        batch_readers: A callable per feed that reads its rows.
        details: Run metadata for the job log. ``details[ROWS_READ]`` holds the row count of each batch.
        before_stage: Hook called before each stage. It may raise to abort the run.
    """
    log = warehouse.job_log(QUALITY_JOB)
    log.require_turn(run)
    with log.attempt(run, details), scratch_scope():
        for stage in STAGES:
            before_stage()
            tasks = [
                partial(
                    _validate_feed,
                    warehouse,
                    run,
                    feed,
                    batch_readers[feed],
                    retry_orphans,
                )
                for feed in stage
                # Retry held rows even without new input, since their parents may have arrived.
                if details[ROWS_READ].get(feed.name)
                or (retry_orphans and feed.parents and feed in batch_readers)
            ]
            run_concurrently(warehouse.spark, tasks)


def get_downstream_run(warehouse: Warehouse, run_date: date) -> Run:
    """Return the run for a downstream stage that reads all data validated so far on ``run_date``.

    Output from a quality run that has not succeeded is not visible to it, even if some tables were written.
    """
    last_success = warehouse.job_log(QUALITY_JOB).last(SUCCEEDED)
    if last_success and run_date < last_success.day:
        raise ValueError(
            f"the validated tables are already at {last_success.day}, later than {run_date}"
        )
    return Run(last_success.number if last_success else 0, run_date)


def apply_batch(
    warehouse: Warehouse, run: Run, batch: Batch, hold_orphans: bool = False
) -> None:
    """Upsert the latest valid row per key and log rejections. With ``hold_orphans``, hold orphans for retry."""
    feed = batch.feed
    # Scanning a batch once per output is cheaper than caching it, unless its checks need a shuffle.
    with (cached if batch.shuffles_rows else nullcontext)(
        batch.checked()
    ) as checked_df:

        def upsert_valid_rows() -> None:
            latest_df = get_latest_valid_rows(
                checked_df.filter(f"{ERROR} IS NULL"), feed
            )
            date_exprs = [
                f"DATE '{run.day}' AS {name}" for name in ("inserted_on", "merged_on")
            ]
            warehouse.valid[feed].upsert(
                run.label,
                latest_df.selectExpr(*feed.columns, *date_exprs),
                origin=batch.rows,
            )

        writes, resolved_df = [upsert_valid_rows], checked_df
        if hold_orphans:
            writes.append(
                partial(
                    warehouse.held[feed].write,
                    run.label,
                    checked_df.filter(is_retryable_orphan(feed)),
                )
            )
            resolved_df = checked_df.filter(~is_retryable_orphan(feed))
        run_concurrently(
            warehouse.spark,
            [*writes, partial(log_rejections, warehouse, run, feed, resolved_df)],
        )


def log_rejections(
    warehouse: Warehouse, run: Run, feed: Feed, checked: DataFrame
) -> None:
    """Append a feed's rejected rows to the exception log, once per run."""
    warehouse.exception_log.write(
        f"{run.label}_{feed.name}", build_exception_records(checked, feed)
    )


def _read_intake_history(log: JobLog) -> list[dict[Feed, Intake]]:
    """Return each run's intakes, oldest first. The latest summary replaces all runs before it."""
    history = []
    for run in log.newest_first(STARTED):
        details = log.details(run)
        history.append(_parse_intakes(details.get(_INTAKES_KEY, {})))
        if details.get(_SUMMARY_KEY):
            history.append(_parse_intakes(details[_SUMMARY_KEY]))
            break
    return history[::-1]


def _summarise_intakes(
    history_by_feed: Mapping[Feed, Sequence[Intake]],
) -> dict[Feed, Intake]:
    return {
        feed: Intake.summing_up(intakes)
        for feed, intakes in history_by_feed.items()
        if intakes
    }


def _parse_intakes(records: Mapping[str, Any]) -> dict[Feed, Intake]:
    return {
        feed: Intake.from_record(records[feed.name])
        for feed in FEEDS
        if feed.name in records
    }


def _validate_feed(
    warehouse: Warehouse,
    run: Run,
    feed: Feed,
    fetch: Callable[[], DataFrame],
    retry_orphans: bool,
) -> None:
    df = fetch().select(*feed.columns)
    held_table = warehouse.held.get(feed) if retry_orphans else None
    if held_table:
        df = df.unionByName(held_table.before(run.label))
    parent_dfs = {
        parent: warehouse.valid[parent].inserted(run.label) for parent in feed.parents
    }
    apply_batch(
        warehouse,
        run,
        Batch(df, feed, parent_dfs, reread=True),
        hold_orphans=held_table is not None,
    )
