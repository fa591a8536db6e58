"""Reconciliation and exception reports for the quality stage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, LOADED_AT, Feed
from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import sized
from tillhouse.operators.stack import union_by_name
from tillhouse.operators.upsert import CHANGE_COLUMN, INSERT, UPDATE
from tillhouse.quality.checks import (
    ERROR,
    Batch,
    passes_row_rules,
    unknown_parent_message,
)
from tillhouse.quality.stage import QUALITY_JOB, ROWS_READ
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.runs import SUCCEEDED, Run, run_date_from_label
from tillhouse.sources.tables import RUN_COLUMN
from tillhouse.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("rows_read", "rows_rejected", "keys_inserted", "keys_matched")


def reconcile_row_counts(
    warehouse: Warehouse, run_dates: Sequence[date] = ()
) -> DataFrame:
    """Count rows read and rejected, keys inserted and matched, and total table rows per run date and feed.

    All counts except rows read come from the stored tables, where compacted runs are attributed to the
    last run in the compaction. All ``run_dates`` are included, even if nothing was read on them.
    """
    log = warehouse.job_log(QUALITY_JOB)
    rows_read = [
        (Run(0, run_date).label, feed.name, 0)
        for run_date in run_dates
        for feed in FEEDS
    ]
    rows_read += [
        (run.label, *entry)
        for run in log.runs(SUCCEEDED)
        for entry in log.details(run)[ROWS_READ].items()
    ]
    metric_dfs = [
        literal_dataframe(
            warehouse.spark,
            rows_read,
            f"{RUN_COLUMN} string, source_table string, rows_read bigint",
        ),
        warehouse.exception_log.written().selectExpr(
            RUN_COLUMN, "source_table", "1 AS rows_rejected"
        ),
    ]
    metric_dfs += [
        table.written().selectExpr(
            RUN_COLUMN,
            f"'{feed.name}' AS source_table",
            f"int({CHANGE_COLUMN} = '{INSERT}') AS keys_inserted",
            f"int({CHANGE_COLUMN} = '{UPDATE}') AS keys_matched",
        )
        for feed, table in warehouse.valid.items()
    ]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    per_run_df = (
        union_by_name(metric_dfs).groupBy(RUN_COLUMN, "source_table").agg(*sums)
    )
    counts_df = per_run_df.groupBy(
        run_date_from_label(F.col(RUN_COLUMN)).alias("run_date"), "source_table"
    ).agg(*sums)
    cumulative_window = Window.partitionBy("source_table").orderBy("run_date")
    return counts_df.withColumn(
        "table_rows", F.sum("keys_inserted").over(cumulative_window)
    )


def row_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count each feed's accepted, rejected and held raw rows and keys, grouping held rows by missing parent.

    Any row that was read and is neither rejected nor held counts as accepted, even if it was later superseded.
    """
    log = warehouse.job_log(QUALITY_JOB)
    rows_read = [
        entry
        for run in log.runs(SUCCEEDED)
        for entry in log.details(run)[ROWS_READ].items()
    ]
    excluded_dfs = [
        warehouse.exception_log.read().selectExpr(
            "source_table", "'rejected' AS outcome", "business_key"
        )
    ]
    for feed, table in warehouse.held.items():
        held_batch = Batch(
            table.read(),
            feed,
            {parent: warehouse.valid[parent].inserted() for parent in feed.parents},
        )
        fk_errors = {
            parent.key: F.col(ERROR) == unknown_parent_message(parent.key)
            for parent in feed.parents
        }
        columns = {
            "source_table": F.lit(feed.name),
            "outcome": F.lit("held"),
            "business_key": F.col(feed.key),
            "missing_column": F.coalesce(
                *[F.when(is_missing, key) for key, is_missing in fk_errors.items()]
            ),
            "missing_id": F.coalesce(
                *[
                    F.when(is_missing, F.col(key))
                    for key, is_missing in fk_errors.items()
                ]
            ),
        }
        excluded_dfs.append(
            held_batch.checked().select(*columns.values()).toDF(*columns)
        )
    excluded_counts_df = (
        union_by_name(excluded_dfs)
        .groupBy("source_table", "outcome", "missing_column", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("business_key").alias("key_count"),
        )
    )

    metric_dfs = [
        literal_dataframe(
            warehouse.spark, rows_read, "source_table string, row_count bigint"
        ),
        excluded_counts_df.selectExpr("source_table", "-row_count AS row_count"),
    ]
    for feed, valid_table in warehouse.valid.items():
        metric_dfs.append(
            valid_table.inserted().selectExpr(
                f"'{feed.name}' AS source_table", "1 AS key"
            )
        )
    accepted = union_by_name(metric_dfs).groupBy(
        "source_table", F.lit("accepted").alias("outcome")
    )
    accepted = accepted.agg(
        F.sum("row_count").alias("row_count"), F.count("key").alias("key_count")
    )
    return union_by_name([excluded_counts_df, accepted.filter("row_count > 0")])


def exception_summary(checked_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rejections by feed, load date and failed rule, with their share of the rows loaded that day.

    Keys of valid rows are nulled before the first shuffle, so they pre-aggregate to one count per day and task.
    """
    outcome_dfs = [
        df.select(
            F.lit(feed.name).alias("source_table"),
            F.col(LOADED_AT).cast("date").alias("load_date"),
            ERROR,
            F.when(F.col(ERROR).isNotNull(), F.col(feed.key)).alias("business_key"),
        )
        for feed, df in checked_dfs.items()
    ]
    outcome_counts_df = (
        union_by_name(outcome_dfs)
        .groupBy("source_table", "load_date", ERROR)
        .agg(
            F.count("*").alias("rejected_rows"),
            F.count_distinct("business_key").alias("rejected_keys"),
        )
    )
    daily_window = Window.partitionBy("source_table", "load_date")
    return (
        outcome_counts_df.withColumn(
            "rows_read", F.sum("rejected_rows").over(daily_window)
        )
        .filter(F.col(ERROR).isNotNull())
        .withColumn(
            "reject_share", safe_divide(F.col("rejected_rows"), F.col("rows_read"))
        )
    )


def recovered_keys(
    warehouse: Warehouse, raw_dfs: Mapping[Feed, DataFrame], consumed_on: Column
) -> DataFrame:
    """Return the keys that were validated only because orphans were retried, with their recovery date.

    In the baseline without retries, a key needs a row whose parents were in that baseline by the run that
    consumed it. All keys from the first run date qualify, so only rows and keys from later dates are compared.

    Args:
        consumed_on: The date of the run that consumed a raw row.
    """
    baseline = {
        feed: table.inserted().select(feed.key, "inserted_on")
        for feed, table in warehouse.valid.items()
    }
    first_run_date = F.lit(
        min(
            (run.day for run in warehouse.job_log(QUALITY_JOB).runs(SUCCEEDED)),
            default=date.max,
        )
    )
    result_dfs = []
    for feed in [feed for feed in FEEDS if feed.parents]:
        on_time_df = candidates_df = raw_dfs[feed].filter(
            passes_row_rules(feed) & (consumed_on > first_run_date)
        )
        for parent in feed.parents:
            joined_df = lookup(
                on_time_df, sized(baseline[parent]), parent.key, origin=candidates_df
            )
            on_time_df = joined_df.filter(F.col("inserted_on") <= consumed_on).drop(
                "inserted_on"
            )
        on_time_df = on_time_df.select(feed.key, consumed_on.alias("inserted_on"))
        validated_df = baseline[feed]
        is_later = F.col("inserted_on") > first_run_date
        recovered_df = validated_df.filter(is_later).join(
            on_time_df.select(feed.key).distinct(), feed.key, "left_anti"
        )
        eligible_df = union_by_name([validated_df.filter(~is_later), on_time_df])
        baseline[feed] = eligible_df.groupBy(feed.key).agg(
            F.min("inserted_on").alias("inserted_on")
        )
        labelled_df = recovered_df.select(F.lit(feed.name), feed.key, "inserted_on")
        result_dfs.append(
            labelled_df.toDF("source_table", "business_key", "recovered_on")
        )
    return union_by_name(result_dfs)
