"""Job runs and the event log that records their start, success or failure."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.alerts import AlertHandler, JobFailure

logger = logging.getLogger(__name__)

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"

_RUNS_PER_FOLDER = 500


@dataclass(frozen=True, order=True)
class Run:
    """One execution of a job, identified by its sequence number and business date."""

    number: int
    day: date

    @property
    def label(self) -> str:
        """The identifier used to name the run's output. Labels sort in run order."""
        return f"{self.number:08d}_{self.day.isoformat()}"

    @classmethod
    def from_label(cls, label: str) -> "Run":
        run_number, run_date = label.split("_")[:2]
        return cls(int(run_number), date.fromisoformat(run_date))


def run_date_from_label(label: Column) -> Column:
    """Extract the date from a run label."""
    return F.split_part(label, F.lit("_"), F.lit(2)).cast("date")


class JobLog:
    """A job's event log, stored as one small JSON file per event.

    Files are grouped into subdirectories of a few hundred runs, so finding the latest run avoids a full listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: str,
        alert: AlertHandler | None = None,
    ):
        self.spark = spark
        self.path = path
        self.job = job
        self._alert = alert

    def runs(self, status: str) -> list[Run]:
        """Return the runs that have logged ``status``, oldest first."""
        return sorted(set(self.newest_first(status)))

    def newest_first(self, status: str) -> Iterator[Run]:
        """Yield the runs that have logged ``status``, newest first. Older directories are listed lazily."""
        for folder in reversed(files.list_names(self.spark, self.path)):
            for name in reversed(files.list_names(self.spark, f"{self.path}/{folder}")):
                if name.endswith(f".{status}.json"):
                    yield Run.from_label(name.split(".")[0])

    def last(self, status: str) -> Run | None:
        return next(self.newest_first(status), None)

    def has(self, run: Run, status: str) -> bool:
        return files.exists(
            self.spark, f"{self._folder(run)}/{run.label}.{status}.json"
        )

    def next_run(self, run_date: date) -> Run:
        last_run = self.last(STARTED)
        return Run(last_run.number + 1 if last_run else 1, run_date)

    def run_for(self, detail_key: str, value: Any, run_date: date) -> Run:
        """Return the latest run with ``detail_key`` if it matches ``value``, so a restart resumes it, or else a new run."""
        last_run = next(
            (
                run
                for run in self.newest_first(STARTED)
                if detail_key in self.details(run)
            ),
            None,
        )
        return (
            last_run
            if last_run and self.details(last_run)[detail_key] == value
            else self.next_run(run_date)
        )

    def unfinished(self) -> Run | None:
        """Return the latest run if it has started but not succeeded."""
        last_run = self.last(STARTED)
        return (
            last_run
            if last_run is not None and not self.has(last_run, SUCCEEDED)
            else None
        )

    def require_turn(self, run: Run) -> None:
        """Raise if another run must finish before ``run`` can start."""
        if (unfinished_run := self.unfinished()) not in (None, run):
            raise RuntimeError(
                f"{self.job} run {unfinished_run.label} must be finished before {run.label} starts"
            )

    def details(self, run: Run) -> dict[str, Any]:
        """Return the details recorded when the run first started."""
        return json.loads(
            files.read_text(
                self.spark, f"{self._folder(run)}/{run.label}.{STARTED}.json"
            )
        )["details"]

    def attempts(self) -> DataFrame:
        """Return one row per successful or failed attempt, numbered from 1 within each run."""
        files.make_folder(self.spark, self.path)
        schema_ddl = "job string, run_number int, run_date date, attempt int, status string, message string"
        return self.spark.read.json(
            self.path, schema_ddl, recursiveFileLookup=True
        ).filter(F.col("status") != STARTED)

    def success_stream(self) -> DataFrame:
        """Return a stream with one row per successful run."""
        files.make_folder(self.spark, self.path)
        return self.spark.readStream.text(
            self.path, recursiveFileLookup=True, pathGlobFilter=f"*.{SUCCEEDED}.json"
        )

    @contextmanager
    def attempt(
        self, run: Run, details: Mapping[str, Any] | None = None
    ) -> Iterator[None]:
        """Log the enclosed block as an attempt of ``run``. On failure, record the error, alert and re-raise."""
        if not self.has(run, STARTED):
            last_run = self.last(STARTED)
            if last_run is not None and (
                run.number < last_run.number or run.day < last_run.day
            ):
                raise ValueError(
                    f"{self.job}: run {run.label} would come before run {last_run.label}"
                )
            self._record(run, STARTED, STARTED, details=details or {})
        attempt_number = next(
            number for number in count(1) if not self.has(run, f"{number}.{FAILED}")
        )
        try:
            yield
        except Exception as error:
            logger.error("%s: run %s failed: %s", self.job, run.label, error)
            failure = JobFailure(self.job, error, run.day, attempt_number)
            try:
                self._record(
                    run,
                    f"{attempt_number}.{FAILED}",
                    FAILED,
                    attempt=attempt_number,
                    message=failure.message,
                )
            finally:
                if self._alert is not None:
                    self._alert(failure)
            raise
        if not self.has(run, SUCCEEDED):
            self._record(run, SUCCEEDED, SUCCEEDED, attempt=attempt_number)
        logger.info("%s: run %s succeeded", self.job, run.label)

    def _folder(self, run: Run) -> str:
        return f"{self.path}/{run.number // _RUNS_PER_FOLDER:06d}"

    def _record(self, run: Run, event: str, status: str, **fields: Any) -> None:
        record = {
            "job": self.job,
            "run_number": run.number,
            "run_date": run.day.isoformat(),
            "status": status,
            "recorded_at": datetime.now(UTC).isoformat(),
            **fields,
        }
        files.write_text(
            self.spark,
            self._folder(run),
            f"{run.label}.{event}.json",
            json.dumps(record) + "\n",
        )
