"""Tests for table storage, the job log and scratch directories."""

import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows
from tillhouse.concurrency import run_concurrently
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.runs import SUCCEEDED, JobLog, Run
from tillhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tillhouse.sources.tables import DatedTable, KeyedTable, LatestTable, Table

SCHEMA = "id string, born int, size int"


def test_write_is_atomic_and_idempotent_per_run(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.write(
            "1", spark.range(4).selectExpr("if(id < 3, id, raise_error('lost')) AS id")
        )
    assert table.labels() == []

    table.write("1", spark.range(2))
    table.write("1", spark.range(9))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_changes_only_updatable_columns_and_compaction_preserves_results(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["id"], updatable=["size"])
    table.upsert("1", literal_dataframe(spark, [("a", 1, 1), ("", 1, 1)], SCHEMA))
    table.upsert("2", literal_dataframe(spark, [("a", 2, 2), ("b", 2, 2)], SCHEMA))
    table.compact()
    table.upsert("3", literal_dataframe(spark, [("a", 3, 3), ("b", 3, 3)], SCHEMA))
    table.upsert("4", literal_dataframe(spark, [("a", 4, None)], SCHEMA))

    assert table.labels() == ["1", "2", "3", "4"]
    assert_same_rows(table.read(), [("", 1, 1), ("a", 1, None), ("b", 2, 3)])
    assert_same_rows(table.read("1"), [("", 1, 1), ("a", 1, 1)])
    assert_same_rows(table.read("2"), [("", 1, 1), ("a", 1, 2), ("b", 2, 2)])
    assert_same_rows(table.read(after="1"), [("b", 2, 3)])
    assert_same_rows(
        table.changes("3", after="1").select("id", "born", "size"),
        [("a", None, 3), ("b", 2, 3)],
    )


def test_latest_table_returns_latest_row_per_key(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path), SCHEMA, key=["id"])
    table.write("1", literal_dataframe(spark, [("a", 9, 9), ("b", 9, 9)], SCHEMA))
    table.write("2", literal_dataframe(spark, [("a", 2, 2)], SCHEMA))
    table.compact()
    table.write("3", literal_dataframe(spark, [("b", 3, 3)], SCHEMA))
    assert_same_rows(table.read(), [("a", 2, 2), ("b", 3, 3)])


def test_republishing_overwrites_only_the_given_date(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), "id bigint")
    table.publish(date(2025, 1, 1), spark.range(1))
    table.publish(date(2025, 1, 2), spark.range(1, 2))
    table.publish(date(2025, 1, 1), spark.range(7, 8))
    assert_same_rows(table.read(), [(7,), (1,)])
    assert_same_rows(table.latest(), [(1,)])
    assert_same_rows(table.on(date(2025, 1, 3)), [])
    assert table.in_storage().count() == 2


def test_free_superseded_does_not_delete_externally_written_partitions(spark, tmp_path):
    literal_dataframe(spark, [("a", 1, 1)], SCHEMA).write.parquet(f"{tmp_path}/run=1")
    table = LatestTable(spark, str(tmp_path), SCHEMA, key=["id"])
    table.write("2", literal_dataframe(spark, [("a", 2, 2)], SCHEMA))
    table.compact()
    assert table.free_superseded() == [f"{tmp_path}/run=1"]
    assert sorted(os.listdir(tmp_path)) == ["run=1", "run=2_merged-2-from-1"]

    table.write("2", literal_dataframe(spark, [("a", 9, 9)], SCHEMA))
    assert_same_rows(table.read(), [("a", 2, 2)])
    with pytest.raises(LookupError, match="only be read together"):
        table.written_since("1")


def test_compaction_limits_storage_overhead_without_rewriting_large_partition(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, size bigint", key=["id"], updatable=["size"]
    )
    for run in range(7):
        batch_df = (
            spark.range(50_000) if run == 0 else spark.range(49_950, 50_000 + 50 * run)
        )
        table.upsert(str(run), batch_df.selectExpr("id", f"{run} AS size"))
        table.compact()
        table.free_superseded()
    partitions = sorted(os.listdir(tmp_path))
    assert (
        partitions[0] == "run=0_merged-1-from-0"
        and len(partitions) <= 3
        and table.run_count() == 7
    )
    assert table.in_storage().count() < 51_000
    table.compact()
    assert sorted(os.listdir(tmp_path)) == partitions

    table.compact(thorough=True)
    table.free_superseded()
    assert_same_rows(
        table.in_storage().groupBy("size").count(), [(0, 49_950), (6, 350)]
    )


def test_job_log_records_failure_sends_alert_and_reraises(spark, tmp_path):
    alerts = []
    log = JobLog(spark, str(tmp_path), "job", alerts.append)
    run = log.next_run(date(2025, 1, 2))
    with pytest.raises(OSError, match="disk full"), log.attempt(run, {"rows": 3}):
        raise OSError("disk full")
    assert [(alert.job, alert.run_date, str(alert.error)) for alert in alerts] == [
        ("job", run.day, "disk full")
    ]
    assert log.unfinished() == run

    with log.attempt(run, {"rows": 4}):
        pass
    assert (log.unfinished(), log.last(SUCCEEDED), log.details(run)) == (
        None,
        run,
        {"rows": 3},
    )
    attempts_df = log.attempts().select("attempt", "status", "message")
    assert_same_rows(
        attempts_df, [(1, "failed", "PIPELINE FAILED: disk full"), (2, SUCCEEDED, None)]
    )
    with pytest.raises(ValueError, match="would come before"), log.attempt(
        Run(2, date(2025, 1, 1))
    ):
        pass


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [partial(scratch_folder, spark, "inside")] * 2
        )
        assert all(map(os.path.isdir, scoped_dirs))
    assert not any(map(os.path.exists, scoped_dirs))
    assert os.path.isdir(unscoped_dir)
