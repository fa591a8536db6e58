"""Table compaction and cleanup. This is a standalone job that can run concurrently with the others."""

from functools import partial

from tillhouse.concurrency import run_concurrently
from tillhouse.curated.profiles import PROFILES_JOB
from tillhouse.curated.star import STAR_JOB
from tillhouse.ingest.loader import get_ingest_job_name
from tillhouse.quality.stage import QUALITY_JOB
from tillhouse.sources.runs import STARTED, SUCCEEDED, Run
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Sentinel that sorts before every run label.
_NO_RUN = ""


def compact_tables(warehouse: Warehouse, thorough: bool = False) -> None:
    """Compact each table's recent runs into a sorted partition, up to the last run all its consumers have processed.

    Compaction is idempotent and transparent to readers and later runs, even if it is interrupted.
    Raw tables are skipped because streaming queries track them by file.

    Args:
        thorough: Also rewrite the large, old partitions of tables with updates, removing all superseded rows.
    """
    tasks = [
        partial(table.compact, until, thorough=thorough)
        for table, until in _get_compaction_watermarks(warehouse).items()
    ]
    run_concurrently(
        warehouse.spark, [*tasks, partial(_compact_snapshots, warehouse, thorough)]
    )


def free_superseded(warehouse: Warehouse) -> list[str]:
    """Delete the superseded partitions written by this application and return the paths of any other superseded ones.

    Call this only after queries planned before the last compaction have finished.
    """
    return [path for table in warehouse.tables for path in table.free_superseded()]


def _get_compaction_watermarks(warehouse: Warehouse) -> dict[Table, str]:
    """Return, for each table, the label of the latest run that no job needs to read separately from earlier runs."""
    quality_label, star_label, profiles_label = (
        _last_successful_run_label(warehouse, job)
        for job in (QUALITY_JOB, STAR_JOB, PROFILES_JOB)
    )
    # The append-only load has a two-run lookback.
    profiles_label = warehouse.profile_customers.label_before(profiles_label) or _NO_RUN
    consumer_labels = {STAR_JOB: star_label, PROFILES_JOB: profiles_label}
    consumed_until = min(
        [
            quality_label,
            *(
                label
                for job, label in consumer_labels.items()
                if warehouse.job_log(job).last(STARTED)
            ),
        ]
    )

    watermarks: dict[Table, str] = dict.fromkeys(
        warehouse.valid.values(), consumed_until
    )
    # Exception log labels have a feed name suffix, so append "~" to sort after all of them.
    watermarks[warehouse.exception_log] = quality_label and f"{quality_label}~"
    watermarks |= {
        table: _last_successful_run_label(warehouse, get_ingest_job_name(feed))
        for feed, table in warehouse.deliveries.items()
    }
    watermarks |= dict.fromkeys(
        [warehouse.dim_customer, warehouse.dim_product, warehouse.order_bookings],
        star_label,
    )
    watermarks |= dict.fromkeys(
        [warehouse.fact_sales, warehouse.fact_customer_activity], star_label
    )
    append_only_facts = [
        warehouse.fact_orders,
        warehouse.fact_order_items,
        warehouse.fact_user_activity,
    ]
    watermarks |= dict.fromkeys(
        [warehouse.profile_customers, warehouse.profile_products, *append_only_facts],
        profiles_label,
    )
    watermarks[warehouse.daily_segments] = max(
        warehouse.daily_segments.labels(), default=_NO_RUN
    )

    # Exclude the last micro-batch, since a stream may replay it.
    streaming_tables = [
        warehouse.feed_slots,
        warehouse.live_customers,
        warehouse.live_exception_log,
        warehouse.activity_spans,
    ]
    streaming_tables += [
        warehouse.live_orders,
        warehouse.order_arrivals,
        warehouse.item_matches,
    ]
    return watermarks | {
        table: max(table.labels()[:-1], default=_NO_RUN) for table in streaming_tables
    }


def _compact_snapshots(warehouse: Warehouse, thorough: bool) -> None:
    """Compact each date's customer summary runs separately, since snapshots are read by date."""
    table = warehouse.fact_customer_summary
    labels = table.labels(until=_last_successful_run_label(warehouse, STAR_JOB))
    last_label_per_day = list(
        {Run.from_label(label).day: label for label in labels}.values()
    )
    for after, until in zip(
        [None, *last_label_per_day], last_label_per_day, strict=False
    ):
        table.compact(until, after, thorough)


def _last_successful_run_label(warehouse: Warehouse, job: str) -> str:
    run = warehouse.job_log(job).last(SUCCEEDED)
    return run.label if run else _NO_RUN
