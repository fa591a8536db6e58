"""Merge-on-read upserts in two steps: compute the changes, then apply them when the table is read.

An insert is a full row. An update needs only the key and the updatable columns; the other columns
may be null. Every input has one row per key, so none of these joins can be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import with_shuffle_hash_hint
from tillhouse.operators.stack import union_by_name

CHANGE_COLUMN = "change"
INSERT = "insert"
UPDATE = "update"


def compute_upsert_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
    keep_unchanged: bool = False,
) -> DataFrame:
    """Tag each source row in ``change`` as an update if its key exists in ``target_df``, or as an insert otherwise.

    No-op updates are dropped unless ``keep_unchanged`` is set, in which case only the key columns of
    ``target_df`` are read.
    """
    is_matched = f"stored.{key[0]} IS NOT NULL"
    joined_df = _left_join_on_key(
        source_df.alias("source"), target_df.alias("stored"), key
    )
    if not keep_unchanged:
        is_unchanged = " AND ".join(
            f"source.{name} <=> stored.{name}" for name in update_columns
        )
        joined_df = joined_df.filter(f"NOT ({is_matched} AND {is_unchanged})")
    select_exprs = [
        (
            f"source.{name}"
            if name in (*key, *update_columns)
            else f"if({is_matched}, NULL, source.{name}) AS {name}"
        )
        for name in source_df.columns
    ]
    return joined_df.selectExpr(
        *select_exprs, f"if({is_matched}, '{UPDATE}', '{INSERT}') AS {CHANGE_COLUMN}"
    )


def tag_changes(inserts_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Tag rows as ``compute_upsert_changes`` does, when they are already split into inserts and updates."""
    return union_by_name(
        [
            inserts_df.withColumn(CHANGE_COLUMN, F.lit(INSERT)),
            updates_df.withColumn(CHANGE_COLUMN, F.lit(UPDATE)),
        ]
    )


def apply_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return ``target_df`` with ``update_columns`` overwritten from ``updates_df`` for matching keys."""
    is_unmatched = f"source.{key[0]} IS NULL"
    select_exprs = [
        (
            f"if({is_unmatched}, stored.{name}, source.{name}) AS {name}"
            if name in update_columns
            else f"stored.{name}"
        )
        for name in target_df.columns
    ]
    return _left_join_on_key(
        target_df.alias("stored"),
        with_shuffle_hash_hint(updates_df).alias("source"),
        key,
    ).selectExpr(*select_exprs)


def _left_join_on_key(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return left_df.join(
        right_df,
        F.expr(" AND ".join(f"source.{name} = stored.{name}" for name in key)),
        "left",
    )
