"""Tests for physical plans: join strategies, shuffles, predicate pushdown and pruning."""

import re

import pytest

from tests.defined_queries import REPORT_QUERIES
from tests.support import get_query_plan
from tillhouse.feeds import ORDERS
from tillhouse.operators.narrowing import narrowed
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.tables import KeyedTable


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_report_uses_only_equi_joins_and_no_python_udfs(spark, odd_shop_dir, report):
    plan = get_query_plan(REPORT_QUERIES[report](spark, odd_shop_dir))
    assert not [
        node
        for node in ("NestedLoopJoin", "CartesianProduct", "EvalPython")
        if node in plan
    ]


def test_quality_filters_and_projection_are_pushed_down_to_scan(spark, odd_shop_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_query_plan(FullLoad.of(session, odd_shop_dir).keys(ORDERS))
    assert "GreaterThan(total_amount,0.00)" in plan
    assert "_load_timestamp" not in plan


def test_deduplicated_orders_join_items_without_extra_shuffle(cluster_spark, shop_dir):
    plan = get_query_plan(FullLoad.of(cluster_spark, shop_dir).sales)
    # One shuffle for the items and one for the orders.
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\border_id#", plan)) == 2


def test_selective_key_filter_skips_pages_in_compacted_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        session, str(tmp_path), "id string, size bigint", key=["id"], updatable=["size"]
    )
    df = session.range(600_000).selectExpr("hex(xxhash64(id)) AS id", "id AS size")
    table.insert("1", df)
    table.compact()

    filtered_df = narrowed(
        table.inserted(),
        literal_dataframe(session, df.select("id").head(20), "id string"),
    )
    assert sorted(row.size for row in filtered_df.collect()) == list(range(20))
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_incremental_read_scans_only_new_run_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, size bigint", key=["id"], updatable=["size"]
    )
    for run in (1, 2):
        table.upsert(str(run), spark.range(run * 5).selectExpr("id", f"{run} AS size"))
    files = table.read(after="1").inputFiles()
    assert files
    assert all("/run=2/change=insert/" in path for path in files)
