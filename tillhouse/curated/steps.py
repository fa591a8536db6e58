"""Orchestration shared by the two curated loads: resolving the next run and loading tables in stages."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import Feed
from tillhouse.quality.stage import get_downstream_run
from tillhouse.sources.runs import Run
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadStep:
    """A single table load: ``load`` writes one run of ``table`` from the validated tables of ``feeds``."""

    table: Table
    feeds: Collection[Feed]
    load: Callable[[Warehouse, Run], None]


def run_load_stages(
    warehouse: Warehouse,
    job_name: str,
    run: Run | date,
    stages: Sequence[Sequence[LoadStep]],
    feeds: Collection[Feed],
    before_stage: Callable[[], None],
) -> Run:
    """Execute the pending steps of ``run`` that depend only on ``feeds``. Steps within a stage run concurrently.

    Each table depends on its own previous run and on the current run of earlier stages, so a failed
    run is completed before a later one starts.
    """
    job_log = warehouse.job_log(job_name)
    run = run if isinstance(run, Run) else get_downstream_run(warehouse, run)
    for pending_run in sorted({job_log.unfinished() or run, run}):
        with job_log.attempt(pending_run), scratch_scope():
            for stage in stages:
                before_stage()
                steps = [
                    step
                    for step in stage
                    if set(step.feeds) <= set(feeds)
                    and not step.table.has(pending_run.label)
                ]
                run_concurrently(
                    warehouse.spark,
                    [partial(step.load, warehouse, pending_run) for step in steps],
                )
    return run
