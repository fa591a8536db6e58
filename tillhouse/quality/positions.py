"""Incremental reads of append-only raw Parquet tables. A feed's position is the set of files already consumed.

Every appended row is therefore read once, regardless of its load timestamp. A run may defer rows loaded on or
after a cutoff date, which allows an existing history to be replayed; the position then also stores the file's cutoff.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import LOADED_AT, Feed
from tillhouse.operators.sizing import estimate_size_bytes, sized
from tillhouse.operators.stack import union_by_name
from tillhouse.sources.literals import empty_dataframe

# A row's status relative to a span: already consumed, within the span, or deferred.
_TAKEN, _DUE, _LATER = range(3)


@dataclass(frozen=True)
class Span:
    """The rows in ``files`` loaded between the dates ``start`` (inclusive) and ``end`` (exclusive).

    None means unbounded. Rows with a null load timestamp belong to a file's first span.
    """

    files: Sequence[str]
    start: str | None
    end: str | None

    @property
    def standing(self) -> str:
        """SQL expression that classifies a row as before, within or after the span."""
        is_consumed = (
            f"{LOADED_AT} IS NULL OR {LOADED_AT} < TIMESTAMP_NTZ '{self.start}'"
            if self.start
            else "false"
        )
        is_deferred = (
            f"{LOADED_AT} >= TIMESTAMP_NTZ '{self.end}'" if self.end else "false"
        )
        return f"CASE WHEN {is_consumed} THEN {_TAKEN} WHEN {is_deferred} THEN {_LATER} ELSE {_DUE} END"

    @property
    def is_empty(self) -> bool:
        return self.start is not None and self.start == self.end

    def rows(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return _read_files(spark, feed, self.files).filter(f"{self.standing} = {_DUE}")

    def split(self, counts: Mapping[str, Counter]) -> list["Span"]:
        """Split into spans of the same rows, keeping only the bounds each file needs given its ``counts`` by status."""
        files_by_bounds: dict[tuple[str | None, str | None], list[str]] = defaultdict(
            list
        )
        for file in self.files:
            status_counts = counts[file]
            start = self.start if status_counts[_TAKEN] else None
            end = self.end if status_counts[_LATER] else None
            files_by_bounds[
                end if end and not status_counts[_DUE] else start, end
            ].append(file)
        return [Span(files, *bounds) for bounds, files in files_by_bounds.items()]


@dataclass(frozen=True)
class Intake:
    """The spans that one run consumes from one feed, with the table's file count and size at that time."""

    spans: Sequence[Span]
    table_files: int
    table_bytes: int
    rows: int = 0

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Intake":
        return cls(**{**record, "spans": [Span(**span) for span in record["spans"]]})

    @classmethod
    def summing_up(cls, intakes: Sequence["Intake"]) -> "Intake":
        """Merge consecutive ``intakes`` into one that advances the feed to the same position."""
        files_by_end: dict[str | None, list[str]] = defaultdict(list)
        for file, end in _get_file_positions(intakes).items():
            files_by_end[end].append(file)
        spans = [Span(files, None, end) for end, files in files_by_end.items()]
        return cls(
            spans,
            intakes[-1].table_files,
            intakes[-1].table_bytes,
            sum(intake.rows for intake in intakes),
        )

    def take(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the rows. Spans of large, partly consumed files are materialised so a run scans them only once."""
        spans = [span for span in self.spans if not span.is_empty]
        span_dfs = [
            sized(span.rows(spark, feed)) if span.start else span.rows(spark, feed)
            for span in spans
        ]
        return union_by_name(span_dfs or [empty_dataframe(spark, feed.schema)])


def plan_next_intakes(
    spark: SparkSession,
    table_paths: Mapping[Feed, str],
    history: Mapping[Feed, Sequence[Intake]],
    loaded_before: date | None = None,
) -> dict[Feed, Intake]:
    """Plan each feed's next intake from its ``history`` in a single job. Fully consumed files are not opened."""
    end = loaded_before.isoformat() if loaded_before else None
    intakes = {
        feed: _find_unconsumed_intake(spark, feed, path, history.get(feed, ()), end)
        for feed, path in table_paths.items()
    }
    spans = [(feed, span) for feed, intake in intakes.items() for span in intake.spans]
    status_dfs = [
        _read_files(spark, feed, span.files).selectExpr(
            "_metadata.file_path AS file", f"{span.standing} AS standing"
        )
        for feed, span in spans
    ]
    uri_by_path = {_uri_to_path(file): file for _, span in spans for file in span.files}
    counts: dict[str, Counter] = defaultdict(Counter)
    for file, status, count in (
        union_by_name(status_dfs).groupBy("file", "standing").count().collect()
        if spans
        else []
    ):
        counts[uri_by_path[_uri_to_path(file)]][status] = count

    def apply_counts(intake: Intake) -> Intake:
        return replace(
            intake,
            spans=[subspan for span in intake.spans for subspan in span.split(counts)],
            rows=sum(
                counts[file][_DUE] for span in intake.spans for file in span.files
            ),
        )

    return {feed: apply_counts(intake) for feed, intake in intakes.items()}


def _find_unconsumed_intake(
    spark: SparkSession,
    feed: Feed,
    path: str,
    history: Sequence[Intake],
    end: str | None,
) -> Intake:
    table_df = spark.read.schema(feed.schema).parquet(path, recursiveFileLookup=True)
    input_files = sorted(table_df.inputFiles())
    table_bytes = estimate_size_bytes(table_df)
    positions = _get_file_positions(history)
    files_by_start: dict[str | None, list[str]] = defaultdict(list)
    for file in input_files:
        start = positions.get(file)
        if file not in positions or (start and (end is None or start < end)):
            files_by_start[start].append(file)

    new_files = files_by_start.get(None, [])
    if history and len(input_files) - len(new_files) == history[-1].table_files:
        new_bytes = (
            estimate_size_bytes(_read_files(spark, feed, new_files)) if new_files else 0
        )
        if table_bytes - new_bytes != history[-1].table_bytes:
            raise ValueError(
                f"a file of {path} has changed since it was read; append rows as new files"
            )
    return Intake(
        [Span(files, start, end) for start, files in files_by_start.items()],
        len(input_files),
        table_bytes,
    )


def _get_file_positions(intakes: Sequence[Intake]) -> dict[str, str | None]:
    """Map each file seen so far to the date its unread rows start from, or None if it is fully consumed."""
    return {
        file: span.end
        for intake in intakes
        for span in intake.spans
        for file in span.files
    }


def _uri_to_path(uri: str) -> str:
    """Normalise a file URI to its host and decoded path, since Spark formats URIs inconsistently."""
    parts = urlsplit(uri)
    return parts.netloc + unquote(parts.path)


def _read_files(spark: SparkSession, feed: Feed, uris: Sequence[str]) -> DataFrame:
    """Read Parquet files, decoding and escaping their URIs because Spark treats input paths as glob patterns."""
    return spark.read.schema(feed.schema).parquet(
        *[re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    )
