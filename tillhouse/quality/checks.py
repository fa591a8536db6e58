"""Validate raw rows against their feed's rules and deduplicate them to the latest row per key."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import Feed
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.membership import KeyMembership

ERROR = "error_message"

# Without an explicit format, to_json truncates timestamps to milliseconds.
_JSON_OPTIONS = r"map('timestampNTZFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS')"


class Batch:
    """Raw ``rows`` of a feed, to be validated against its rules and the valid rows of its ``parents``.

    Args:
        repeated_keys: Whether a parent may contain duplicate keys.
        reread: Whether the checks are re-evaluated for each of several outputs.
    """

    def __init__(
        self,
        rows: DataFrame,
        feed: Feed,
        parents: Mapping[Feed, DataFrame],
        repeated_keys: bool = False,
        reread: bool = False,
    ):
        self.rows = rows
        self.feed = feed
        fk_checks = {
            parent.key: partial(
                KeyMembership, rows, parents[parent], parent.key, repeated_keys, reread
            )
            for parent in feed.parents
        }
        self._references = dict(
            zip(
                fk_checks,
                run_concurrently(rows.sparkSession, fk_checks.values()),
                strict=True,
            )
        )

    @property
    def shuffles_rows(self) -> bool:
        return any(fk_check.shuffles_rows for fk_check in self._references.values())

    def checked(self) -> DataFrame:
        """Return all rows with the first failed rule's message in ``error_message``, or null for valid rows."""
        error_messages = {rule.condition: rule.message for rule in self.feed.rules}
        df = self.rows
        for key, fk_check in self._references.items():
            df = fk_check.flagged(df, f"_has_{key}", origin=self.rows)
            error_messages[f"_has_{key} IS NULL"] = unknown_parent_message(key)
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{message}'"
            for condition, message in error_messages.items()
        )
        return df.selectExpr(*self.rows.columns, f"CASE {when_clauses} END AS {ERROR}")

    def good(self) -> DataFrame:
        """Return the rows that pass all checks. Rules are plain filters, so they can be pushed down to the scan."""
        valid_df = self.rows.filter(passes_row_rules(self.feed))
        for fk_check in self._references.values():
            valid_df = fk_check.members(valid_df, origin=self.rows)
        return valid_df.selectExpr(*self.rows.columns)


def unknown_parent_message(key: str) -> str:
    """Return the exception log message for a foreign key that matches no validated parent row."""
    return f"{key} is NULL or Invalid FK"


def passes_row_rules(feed: Feed) -> Column:
    """Return a predicate for rows that pass all row-level rules. Foreign keys are not checked."""
    return F.expr(" AND ".join(f"NOT ({rule.condition})" for rule in feed.rules))


def is_retryable_orphan(feed: Feed) -> Column:
    """Return a predicate for checked rows that fail only because a referenced parent is not validated yet."""
    non_null_columns = [ERROR, *[parent.key for parent in feed.parents]]
    return passes_row_rules(feed) & F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in non_null_columns)
    )


def normalise_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Upper-case the feed's configured columns. Apply this last, as deduplication breaks ties on the raw text."""
    return (
        rows.withColumns({name: F.upper(name) for name in feed.upper_cased})
        if feed.upper_cased
        else rows
    )


def get_latest_valid_rows(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate valid rows to the latest row per key and normalise the result."""
    return normalise_rows(latest_per_key(valid_df, [feed.key], feed.recency), feed)


def build_exception_records(checked_df: DataFrame, feed: Feed) -> DataFrame:
    """Build one exception log record per rejected row, with the row's non-null values as JSON."""
    return checked_df.filter(f"{ERROR} IS NOT NULL").selectExpr(
        "uuid() AS error_id",
        f"'{feed.name}' AS source_table",
        f"{feed.key} AS business_key",
        f"'{feed.error_type}' AS error_type",
        ERROR,
        f"to_json(struct({', '.join(feed.columns)}), {_JSON_OPTIONS}) AS rejected_record",
        "localtimestamp() AS recorded_at",
    )
