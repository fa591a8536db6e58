"""Send job failure alerts to a user-supplied handler."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

# Recipients' email filters depend on this exact wording.
_SUBJECT_TEMPLATE = "🚨 CRITICAL: {pipeline} Data Pipeline Failed"
_PIPELINE_BY_JOB = {"quality": "Retail"}
_MESSAGE_TEMPLATE = "PIPELINE FAILED: {error}"


@dataclass(frozen=True)
class JobFailure:
    """A failed job attempt. ``run_date`` and ``attempt`` are None for errors raised outside a run."""

    job: str
    error: Exception
    run_date: date | None = None
    attempt: int | None = None

    @property
    def subject(self) -> str:
        return _SUBJECT_TEMPLATE.format(
            pipeline=_PIPELINE_BY_JOB.get(self.job, self.job)
        )

    @property
    def message(self) -> str:
        return _MESSAGE_TEMPLATE.format(error=self.error)


# Callback that delivers an alert, for example by email or pager.
AlertHandler = Callable[[JobFailure], None]


@contextmanager
def alerting(job: str, alert: AlertHandler | None) -> Iterator[AlertHandler]:
    """Yield an alert handler for the steps of ``job``, and alert on failure unless a step already has."""
    reported = False

    def report_failure(failure: JobFailure) -> None:
        nonlocal reported
        reported = True
        if alert:
            alert(failure)

    try:
        yield report_failure
    except Exception as error:
        if not reported:
            report_failure(JobFailure(job, error))
        raise
