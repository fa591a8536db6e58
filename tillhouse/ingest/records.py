"""Parse delivered lines into typed records, with an error cause for malformed lines."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.csv_fields import try_parse_value, unquote_field, split_line
from tillhouse.sources.landing import path_matches

# Path regexes for the default CSV files and for gzip archives. The matched path includes the feed's folder.
CSV_PATTERNS = {feed: rf".*{feed.name}.*\.csv" for feed in FEEDS}
ARCHIVE_PATTERNS = dict.fromkeys(FEEDS, r".*\.csv\.gz")

# Columns that hold a line's fields as strings, one per field of the widest feed.
_TEXT_COLUMNS = [
    f"_text_{index}" for index in range(max(len(feed.fields) for feed in FEEDS))
]


def matches_feed_path(feed: Feed, pattern: str) -> Column:
    """Check whether ``file_path`` is in the feed's folder and matches ``pattern``."""
    return F.col("file_path").startswith(f"{feed.name}/") & path_matches(
        F.col("file_path"), pattern
    )


def filter_lines_by_path(
    lines: DataFrame, patterns: Mapping[Feed, str] = CSV_PATTERNS
) -> DataFrame:
    """Filter archived lines to paths that match a feed's pattern; the rest do not need restoring."""
    return lines.filter(
        reduce(
            or_,
            (matches_feed_path(feed, pattern) for feed, pattern in patterns.items()),
        )
    )


def has_text() -> Column:
    """Check whether a line contains anything other than spaces."""
    return F.trim("line_text") != ""


def is_record(is_non_blank: Column) -> Column:
    """Check whether a line is non-blank and not the header. The first line is always treated as the header."""
    return (F.col("line_no") != 1) & is_non_blank


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed fields to every line, including headers and blank lines.

    Missing fields are null and extra fields are ignored. ``cause`` is null if the line parses,
    'quoting' if its quoting is malformed, and otherwise the name of the first field that fails to
    parse. ``delivered_fields`` holds the fields before type conversion.
    """
    typed = _with_text_fields(lines).withColumns(_parse_typed_fields(feed))
    return typed.select(
        *lines.columns,
        *feed.fields,
        _parse_error_cause({name: F.col(name) for name in feed.fields}).alias("cause"),
        F.array(*_TEXT_COLUMNS[: len(feed.fields)]).alias("delivered_fields"),
    )


def delivery_report(lines: DataFrame) -> DataFrame:
    """Report the load outcome of each delivery in an archive of lines, as a single-pass dry run.

    ``status`` is 'unmatched' if the path matches no feed, 'repeat' if it was delivered before, and
    'read' otherwise. Record counts are zero unless the status is 'read'. Ragged records (those with
    the wrong number of fields) also count as loaded.
    """
    path = F.col("file_path")
    feed_matches = {
        feed: matches_feed_path(feed, pattern) for feed, pattern in CSV_PATTERNS.items()
    }
    outcomes = [
        F.when(is_match, _classify_line(feed))
        for feed, is_match in feed_matches.items()
    ]
    metrics = {
        "loaded_records": ["whole", "ragged"],
        "skipped_records": ["skipped"],
        "ragged_records": ["ragged"],
    }
    counts = [
        F.count_if(F.col("outcome").isin(values)).alias(name)
        for name, values in metrics.items()
    ]
    deliveries = (
        _with_text_fields(lines)
        .withColumn("outcome", F.when(is_record(has_text()), F.coalesce(*outcomes)))
        .groupBy("file_path", "arrived_at")
        .agg(F.count("*").alias("lines"), *counts)
    )
    status = (
        F.when(~F.greatest(*feed_matches.values()), "unmatched")
        .when(
            F.col("arrived_at") > F.min("arrived_at").over(Window.partitionBy(path)),
            "repeat",
        )
        .otherwise("read")
    )
    return deliveries.withColumn("status", status).select(
        "file_path",
        "arrived_at",
        "status",
        "lines",
        *[
            F.when(F.col("status") == "read", F.col(name)).otherwise(0).alias(name)
            for name in metrics
        ],
    )


def _with_text_fields(lines: DataFrame) -> DataFrame:
    split = lines.withColumn("_written", split_line(F.col("line_text")))
    return split.withColumns(
        {
            name: unquote_field(F.get("_written", index))
            for index, name in enumerate(_TEXT_COLUMNS)
        }
    )


def _parse_typed_fields(feed: Feed) -> dict[str, Column]:
    return {
        name: try_parse_value(F.col(_TEXT_COLUMNS[index]), feed.fields[name])
        for index, name in enumerate(feed.fields)
    }


def _parse_error_cause(values: Mapping[str, Column]) -> Column:
    errors = [
        F.when(F.isnotnull(_TEXT_COLUMNS[index]) & values[name].isNull(), name)
        for index, name in enumerate(values)
    ]
    return F.coalesce(F.when(F.isnull("_written"), "quoting"), *errors)


def _classify_line(feed: Feed) -> Column:
    is_malformed = _parse_error_cause(_parse_typed_fields(feed)).isNotNull()
    is_ragged = F.size("_written") != len(feed.fields)
    return F.when(is_malformed, "skipped").when(is_ragged, "ragged").otherwise("whole")
