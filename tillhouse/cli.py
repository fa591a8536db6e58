"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from tillhouse.analytics.mart import publish_kpis
from tillhouse.curated.profiles import load_profiles
from tillhouse.curated.star import STAR_JOB, load_star
from tillhouse.feeds import FEEDS, Feed
from tillhouse.governance.anomalies import run_anomaly_rules, track_anomaly_changes
from tillhouse.governance.audits import check_star_integrity
from tillhouse.governance.views import run_sql
from tillhouse.ingest.loader import load_landed_files
from tillhouse.ingest.records import ARCHIVE_PATTERNS
from tillhouse.plans.backfill import backfill
from tillhouse.plans.end_to_end import load_files_to_mart
from tillhouse.plans.maintenance import compact_tables, free_superseded
from tillhouse.session import build_session
from tillhouse.sources.alerts import alerting
from tillhouse.sources.inputs import raw_table_paths
from tillhouse.sources.runs import SUCCEEDED, Run
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.cycle import DEFAULT_INTERVAL, run_cycle, start_cycles
from tillhouse.streaming.monitors import start_all_monitors
from tillhouse.streaming.running import await_streams

Job = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with alerting(options.command, options.alert) as alert:
        options.job(
            Warehouse(
                build_session(f"tillhouse {options.command}"), options.warehouse, alert
            ),
            options,
        )


def _run_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run everything once, from landed files to the KPI mart."""
    load_files_to_mart(
        warehouse.spark, options.landing, warehouse.root, options.date, warehouse.alert
    )


def _run_ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load newly landed files into the raw tables."""
    patterns = {
        **(ARCHIVE_PATTERNS if options.archives else {}),
        **dict(options.pattern),
    }
    load_landed_files(
        warehouse, options.landing, patterns=patterns, interval=options.interval
    )


def _run_cycle(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Validate new raw rows and load the star, at an interval."""
    if options.once:
        run_cycle(warehouse, options.once, retry_orphans=options.retry_orphans)
        return
    cycle_query = start_cycles(
        warehouse, options.interval, retry_orphans=options.retry_orphans
    )
    # The stream keeps running. Free superseded data just before the next compaction, once its readers have finished.
    while options.compact_minutes and not cycle_query.awaitTermination(
        60 * options.compact_minutes
    ):
        free_superseded(warehouse)
        compact_tables(warehouse)
    await_streams([cycle_query])


def _run_watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring the live tables up to date."""
    await_streams(start_all_monitors(warehouse, interval=options.interval))


def _run_backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load a folder of raw Parquet tables as dated runs would have."""
    backfill(
        warehouse,
        raw_table_paths(options.data),
        sorted(options.dates),
        [load_star, publish_kpis],
    )


def _run_profiles(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the append-only load and write the customer profiles."""
    load_profiles(warehouse, options.date)


def _run_anomalies(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Record the hits of the anomaly rules, and which of them are new or have cleared."""
    run_anomaly_rules(warehouse, options.date)
    track_anomaly_changes(warehouse)


def _run_kpis(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Publish the KPIs of the star's last run."""
    publish_kpis(warehouse, _require_last_star_run(warehouse))


def _run_audit(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Check the star's keys, references and snapshot."""
    check_star_integrity(warehouse, _require_last_star_run(warehouse)).orderBy(
        "table_name", "check_name"
    ).show(truncate=False)


def _run_compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge and sort the tables' recent runs, and print the folders that are no longer needed."""
    compact_tables(warehouse, options.thorough)
    for path in free_superseded(warehouse):
        print(path)


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query the warehouse as a role sees it."""
    run_sql(warehouse, options.statement, options.role, options.date).show(
        options.rows, truncate=False
    )


def _parse_feed_pattern(option: str) -> tuple[Feed, str]:
    feeds, (name, _, pattern) = {feed.name: feed for feed in FEEDS}, option.partition(
        "="
    )
    if name not in feeds or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected FEED=REGEX, with one of the feeds {', '.join(feeds)}"
        )
    return feeds[name], pattern


def _require_last_star_run(warehouse: Warehouse) -> Run:
    run = warehouse.job_log(STAR_JOB).last(SUCCEEDED)
    if run is None:
        raise SystemExit(f"no star has been loaded in {warehouse.root}")
    return run


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run the jobs of a retail warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job, with_date: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("warehouse", help="the folder of the stored tables")
        subparser.add_argument(
            "--alert",
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
            help="call this with every failure",
        )
        if with_date:
            subparser.add_argument(
                "--date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        return subparser

    add_command("load", _run_load, with_date=True).add_argument(
        "--landing", required=True, help="the folder of delivered files"
    )

    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument(
        "--landing", required=True, help="the folder of delivered files"
    )
    ingest_parser.add_argument(
        "--archives",
        action="store_true",
        help="load the gzip archives instead of the plain files",
    )
    ingest_parser.add_argument(
        "--pattern",
        type=_parse_feed_pattern,
        action="append",
        default=[],
        metavar="FEED=REGEX",
        help="the paths to load",
    )
    ingest_parser.add_argument(
        "--interval", help="keep watching at this interval, such as '1 minute'"
    )

    cycle_parser = add_command("cycle", _run_cycle)
    cycle_parser.add_argument(
        "--retry-orphans",
        action="store_true",
        help="hold rows until their parent comes",
    )
    cycle_parser.add_argument(
        "--compact-minutes",
        type=int,
        help="compact the warehouse this often, beside the cycles",
    )
    schedule = cycle_parser.add_mutually_exclusive_group()
    schedule.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    schedule.add_argument(
        "--once",
        type=date.fromisoformat,
        metavar="DATE",
        help="run one cycle with this date",
    )

    add_command("watch", _run_watch).add_argument(
        "--interval", help="keep watching at this interval, such as '1 minute'"
    )

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument(
        "--data", required=True, help="the folder that holds raw_<feed>.parquet"
    )
    backfill_parser.add_argument(
        "--dates",
        required=True,
        nargs="+",
        type=date.fromisoformat,
        help="one run on each",
    )

    add_command("profiles", _run_profiles, with_date=True)
    add_command("anomalies", _run_anomalies, with_date=True)
    add_command("kpis", _run_kpis)
    add_command("audit", _run_audit)
    add_command("compact", _run_compact).add_argument(
        "--thorough", action="store_true", help="leave no replaced row"
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--role", default="ANALYST", help="default: %(default)s")
    sql_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the day of the KPIs; default: that of the last cycle",
    )
    sql_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print; default: %(default)s",
    )
    return parser
