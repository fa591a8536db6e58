"""Tests for the shuffle and write volumes of loads, reports and compaction. All test data is synthetic."""

import re
import shutil
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, get_query_plan
from tillhouse.analytics import history, queries
from tillhouse.analytics.mart import get_kpi_builders
from tillhouse.curated import facts, snapshots
from tillhouse.curated.dimensions import PRODUCT_SCD2, with_dimension_version
from tillhouse.curated.star import load_star
from tillhouse.feeds import CUSTOMERS, FEEDS, LOADED_AT, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.governance import audits
from tillhouse.ingest.loader import append_raw
from tillhouse.learning import recommendations
from tillhouse.operators import membership
from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import narrowed
from tillhouse.operators.popular import lookup_with_hot_keys
from tillhouse.operators.upsert import tag_changes
from tillhouse.quality.checks import ERROR, Batch
from tillhouse.quality import reports
from tillhouse.quality.full_load import FullLoad
from tillhouse.quality.positions import plan_next_intakes
from tillhouse.quality.stage import ROWS_READ, validate_batches
from tillhouse.sources import files
from tillhouse.sources.runs import Run
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import cycle

RUNS = [Run(number, date(2025, 1, number)) for number in (1, 2, 3)]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> Warehouse:
    """Build a star schema with an initial load of ten sales at 1.00.

    Each later run changes the city of C0, raises the price of P0 by 1.00 and adds a late-arriving item to O1.
    """
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    for run in RUNS:
        is_initial_load = run == RUNS[0]
        exprs_by_feed = {
            CUSTOMERS: [
                "'C' || id",
                "'Name'",
                f"'City {run.number}'",
                "DATE '2024-01-01'",
            ],
            PRODUCTS: ["'P' || id", "'Name'", "'Tools'", str(run.number)],
            ORDERS: ["'O' || id", "'C' || id", "DATE '2025-01-01'", "1"],
            ORDER_ITEMS: ["'I' || id", "'O' || id", "'P' || id", "1"],
        }
        if not is_initial_load:
            exprs_by_feed[ORDER_ITEMS] = [f"'late {run.number}'", "'O1'", "'P0'", "1"]
        ids_df = spark.range(0, 10 if is_initial_load else 1, 1, 1)
        feed_dfs = {
            feed: ids_df.selectExpr(*exprs, "NULL").toDF(*feed.columns).to(feed.schema)
            for feed, exprs in exprs_by_feed.items()
        }
        batches = {feed: lambda df=df: df for feed, df in feed_dfs.items()}
        validate_batches(
            warehouse,
            run,
            batches,
            {ROWS_READ: {feed.name: 10 if is_initial_load else 1 for feed in feed_dfs}},
        )
        load_star(warehouse, run, list(feed_dfs))
    return warehouse


@pytest.fixture
def large_star(cluster_spark, star) -> Warehouse:
    """Return the ``star`` warehouse in a session that treats every table as too large to broadcast."""
    return Warehouse(cluster_spark, star.root)


def test_compaction_shuffles_once_and_does_not_increase_file_count(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, shelf bigint, size int",
        ["id"],
        ["size"],
        ["shelf", "id"],
    )
    df = spark.range(0, 100, 1, 2).selectExpr("id", "id % 7 AS shelf")
    table.insert("1", df.selectExpr("*", "1 AS size"))
    updates_df = df.selectExpr("*", "2 AS size")
    table.write("2", tag_changes(updates_df.limit(0), updates_df.filter("id < 10")))
    initial_file_count = len(table.in_storage().inputFiles())
    plans = []
    original_store = table._store

    def spy_store(name, merged_df, options):
        plans.append(get_query_plan(merged_df))
        original_store(name, merged_df, options)

    monkeypatch.setattr(table, "_store", spy_store)
    monkeypatch.setattr("tillhouse.sources.tables._MERGED_FILE_BYTES", 100)
    table.compact(thorough=True)
    table.free_superseded()
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert 1 < len(table.in_storage().inputFiles()) <= initial_file_count
    assert_same_rows(table.read(), [(n, n % 7, 2 if n < 10 else 1) for n in range(100)])


def test_revenue_is_aggregated_without_joining_sales_to_updates(large_star):
    for run, expected_revenue in zip(RUNS, (10, 13, 18), strict=True):
        monthly_df = get_kpi_builders(large_star, run)["monthly_revenue_growth"]()
        assert "Join" not in get_query_plan(monthly_df)
        assert [row.monthly_revenue for row in monthly_df.collect()] == [
            expected_revenue
        ]


@pytest.mark.parametrize(
    "after, until", [(None, RUNS[1].label), (RUNS[0].label, None), (None, None)]
)
def test_ledger_reconciles_with_sales_after_compaction(star, warehouse, after, until):
    shutil.copytree(star.fact_sales.path, warehouse.fact_sales.path)
    warehouse.fact_sales.compact(until, after)
    ledger_df = facts.read_sales_ledger(warehouse)
    sales_df = star.fact_sales.read()
    assert_same_rows(
        *[
            df.groupBy(ledger_df.columns[:-1]).sum("total_amount")
            for df in (ledger_df, sales_df)
        ]
    )


def test_dimension_version_lookup_uses_broadcast_join(large_star):
    sales_df = large_star.fact_sales.inserted()
    enriched_df = with_dimension_version(sales_df, large_star.dim_product, PRODUCT_SCD2)
    plan = get_query_plan(enriched_df)
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    expected = [(f"I{n}", f"P{n}", RUNS[0].day) for n in range(10)]
    expected += [(f"late {run.number}", "P0", run.day) for run in RUNS[1:]]
    assert_same_rows(
        enriched_df.select("order_item_id", "product_id", "product_version_start"),
        expected,
    )


def test_lifetime_totals_do_not_shuffle_sales_by_item(star, large_star, monkeypatch):
    monkeypatch.setattr(queries, "backfilled_star", lambda *_: large_star)
    summary_df = queries.customer_lifetime_summary(large_star.spark, "")
    assert "hashpartitioning(order_item_id" not in get_query_plan(summary_df)
    tables = (star.dim_customer, star.fact_sales, star.fact_customer_activity)
    assert_same_rows(
        summary_df, history.lifetime_summary(*[table.read() for table in tables])
    )


def test_validated_items_use_less_storage_than_default_parquet(
    spark, warehouse, tmp_path
):
    table = warehouse.valid[ORDER_ITEMS]
    exprs = [
        "'I' || id",
        "'O' || id DIV 3",
        "'P' || pmod(hash(id), 999)",
        "1",
        "NULL",
        "NULL",
        "NULL",
    ]
    items_df = (
        spark.range(0, 50_000, 1, 1)
        .selectExpr(*exprs)
        .toDF(*table.schema.names)
        .to(table.schema)
    )
    table.insert("1", items_df)
    items_df.write.parquet(f"{tmp_path}/plain")
    assert files.folder_size_bytes(spark, table.path) < 0.6 * files.folder_size_bytes(
        spark, f"{tmp_path}/plain"
    )
    assert_same_rows(table.read(), items_df)


def test_narrowed_returns_only_matching_rows_for_multiple_large_key_sets(spark):
    df = spark.range(2_000_000).selectExpr("id AS item", "id DIV 2 AS product")
    items_df = spark.range(0, 2_000_000, 1000).toDF("item")
    products_df = spark.range(0, 1_000_000, 800).toDF("product")
    filtered_df = narrowed(df, items_df, products_df.union(products_df))
    expected_df = df.filter("item % 1000 = 0 OR product % 800 = 0")
    assert filtered_df.count() == expected_df.count()
    assert_same_rows(filtered_df, expected_df)


def test_hot_key_rows_are_joined_without_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "6400")
    skewed_df = session.range(0, 20_000, 1, 2).selectExpr(
        "if(id % 4 = 0, nullif(id DIV 4, 77), id % 50) AS key", "id"
    )
    lookup_df = session.range(4990).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_with_hot_keys(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    rows_with_partition_id = joined_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert all(
        row.task == row.id // 10_000 for row in rows_with_partition_id if row.key < 50
    )


def test_incremental_run_reprocesses_only_orders_with_late_items(
    large_star, monkeypatch
):
    processed_order_ids = []
    original_lookup = facts.lookup

    def spy_lookup(df, lookup_df, key, *args, **kwargs):
        if key == "customer_id":
            processed_order_ids.extend(row.order_id for row in df.collect())
        return original_lookup(df, lookup_df, key, *args, **kwargs)

    monkeypatch.setattr(facts, "lookup", spy_lookup)
    # Simulate a large batch whose keys span the whole table, so no rows are pruned.
    monkeypatch.setattr(facts, "narrowed", lambda df, keys_df: df)
    sales_df = facts._get_new_sales(large_star, RUNS[1].label, RUNS[2])
    assert processed_order_ids == ["O1"]
    assert_same_rows(
        sales_df.select("order_item_id", "customer_id", "total_amount"),
        [("late 3", "C1", 3)],
    )


def test_batch_outputs_do_not_rebroadcast_all_parent_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    customers_df = materialize(
        session.range(0, 20_000, 1, 1).selectExpr("'C' || id AS customer_id")
    )
    exprs = ["'O' || id", "'C' || nullif(id, 5)", "DATE '2025-01-01'", "1", "NULL"]
    orders_df = session.range(20_002).selectExpr(*exprs).toDF(*ORDERS.columns)
    checked_df = Batch(
        orders_df, ORDERS, {CUSTOMERS: customers_df}, reread=True
    ).checked()
    assert not set(checked_df.inputFiles()) & set(customers_df.inputFiles())
    assert_same_rows(
        checked_df.dropna(subset=ERROR).select("order_id"),
        [("O5",), ("O20000",), ("O20001",)],
    )


def test_price_lookup_for_hot_products_uses_broadcast_join(spark, star, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "128")
    warehouse = Warehouse(session, shutil.copytree(star.root, f"{tmp_path}/copy"))
    run = Run(4, date(2025, 1, 4))
    table = warehouse.valid[ORDER_ITEMS]
    exprs = [
        "md5(string(id))",
        "'O1'",
        "'P' || if(id < 10, id, 0)",
        "1",
        "NULL",
        "NULL",
        "NULL",
    ]
    table.insert(
        run.label,
        session.range(0, 2000, 1, 1).selectExpr(*exprs).toDF(*table.schema.names),
    )
    sales_df = facts._get_new_sales(warehouse, RUNS[-1].label, run)
    assert "BroadcastHashJoin [product_id#" in get_query_plan(sales_df)
    assert not re.search(
        r"hashpartitioning\(product_id#\d+, _salt", get_query_plan(sales_df)
    )
    assert_same_rows(sales_df.groupBy("total_amount").count(), [(3, 1991), (1, 9)])


def test_city_revenue_does_not_shuffle_sales_by_item(star, large_star, monkeypatch):
    monkeypatch.setattr(queries, "backfilled_star", lambda *_: large_star)
    city_revenue_df = queries.city_revenue_then_and_now(large_star.spark, "")
    assert "hashpartitioning(order_item_id" not in get_query_plan(city_revenue_df)
    assert_same_rows(
        city_revenue_df,
        history.city_revenue(star.fact_sales.read(), star.dim_customer.read()),
    )


def test_recovered_keys_does_not_revalidate_initial_load(spark, warehouse, monkeypatch):
    day = RUNS[0].day
    first_load_ts = datetime(2025, 1, 1)
    second_load_ts = datetime(2025, 1, 2)
    orders = [
        ("O1", "C1", first_load_ts),
        ("O2", "C2", first_load_ts),
        ("O3", "C2", second_load_ts),
    ]
    rows_by_feed = {
        CUSTOMERS: [
            ("C1", "Name", "City", day, first_load_ts),
            ("C2", "Name", "City", day, second_load_ts),
        ],
        PRODUCTS: [("P1", "Name", "Tools", Decimal(1), first_load_ts)],
        ORDERS: [
            (order_id, customer_id, day, Decimal(1), loaded_at)
            for order_id, customer_id, loaded_at in orders
        ],
        ORDER_ITEMS: [
            ("I1", "O1", "P1", 1, second_load_ts),
            ("I2", "O2", "P1", 1, second_load_ts),
        ],
    }
    raw_dfs = {
        feed: materialize(
            spark.createDataFrame(rows_by_feed.get(feed, []), feed.schema)
        )
        for feed in FEEDS
    }
    load_date = F.col(LOADED_AT).cast("date")
    for run in RUNS[:2]:
        batches = {
            feed: partial(raw_dfs[feed].where, load_date == F.lit(run.day))
            for feed in rows_by_feed
        }
        validate_batches(
            warehouse,
            run,
            batches,
            {ROWS_READ: {feed.name: 1 for feed in rows_by_feed}},
            retry_orphans=True,
        )
    checked_timestamps = set()
    original_lookup = reports.lookup

    def spy_lookup(checked_df, *args, **kwargs):
        checked_timestamps.update(row[LOADED_AT] for row in checked_df.collect())
        return original_lookup(checked_df, *args, **kwargs)

    monkeypatch.setattr(reports, "lookup", spy_lookup)
    recovered_df = reports.recovered_keys(warehouse, raw_dfs, load_date)
    assert_same_rows(
        recovered_df,
        [("orders", "O2", RUNS[1].day), ("order_items", "I2", RUNS[1].day)],
    )
    assert checked_timestamps == {second_load_ts}


def test_recommend_shuffles_only_large_account_candidates_without_changing_results(
    spark, monkeypatch
):
    purchases_df = spark.range(0, 90, 1, 1).selectExpr(
        "if(id < 30, 'big', 'C' || id) AS customer_id", "id % 40 AS number"
    )
    sales_df = purchases_df.selectExpr(
        "customer_id", "'P' || number AS product_id", "'K' || number % 2 AS category"
    )
    recommendations_df = recommendations.recommend(sales_df, offers=3)
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, product_id",
        get_executed_plan(recommendations_df),
    )
    assert recommendations_df.count() == 61 * 3
    for head_size in (0, 4):
        monkeypatch.setattr(recommendations, "_HEAD", head_size)
        assert_same_rows(
            recommendations.recommend(sales_df, offers=3), recommendations_df
        )


@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 0, id)"])
def test_lookup_uses_sort_merge_join_only_when_table_is_too_large_to_hash(
    cluster_spark, monkeypatch, key
):
    df = cluster_spark.range(3000).selectExpr(f"{key} AS key", "id")
    lookup_df = cluster_spark.range(2900).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(df, lookup_df, "key", "left")
    assert "Sort" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    monkeypatch.setattr("tillhouse.operators.sizing._HASHED_BYTES_PER_TASK", 100)
    assert "SortMergeJoin" in get_query_plan(lookup(df, lookup_df, "key", "left"))


def test_audit_counts_orders_without_joining_to_updates(large_star):
    findings_df = audits.check_star_integrity(large_star, RUNS[-1])
    assert not re.search(r"\border_id#", get_query_plan(findings_df))
    checks = (
        "unique_order_item_id",
        "known_customer_sk",
        "known_product_sk",
        "known_date_id",
    )
    assert_same_rows(
        findings_df.filter("table_name = 'fact_sales'"),
        [("fact_sales", check, 12, 0) for check in checks],
    )


def test_cycle_discovers_new_partitions_from_one_row_per_file(
    spark, warehouse, monkeypatch
):
    exprs = ["'C' || id", "'Name'", "'City'", "DATE '2024-01-01'", "NULL"]
    for label, count in (("a", 100), ("b", 0), ("c", 10)):
        customers_df = (
            spark.range(0, count, 1, 2).selectExpr(*exprs).toDF(*CUSTOMERS.columns)
        )
        append_raw(warehouse, label, {CUSTOMERS: customers_df})
    calls = []
    original_new_partitions = cycle._new_partitions

    def spy_new_partitions(*args):
        calls.append((args[-1].count(), original_new_partitions(*args)[CUSTOMERS]))
        return {}

    monkeypatch.setattr(cycle, "_new_partitions", spy_new_partitions)
    cycle.run_cycle(warehouse, RUNS[0].day)
    assert calls == [(4, {"a": 100, "c": 10})]


def test_snapshot_looks_up_existing_pairs_only_for_orders_with_late_items(
    cluster_spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(cluster_spark, str(tmp_path))
    looked_up_order_ids = []

    def spy_narrowed(df, keys_df):
        looked_up_order_ids.extend(row.order_id for row in keys_df.collect())
        return narrowed(df, keys_df)

    def insert_rows(table, run, start, end):
        exprs_by_column = {"order_id": "'O' || id", "customer_sk": "1"}
        exprs = [
            f"{exprs_by_column.get(name, 'NULL')} AS {name}"
            for name in table.schema.names
        ]
        table.insert(
            run.label, cluster_spark.range(start, end, 1, 1).selectExpr(*exprs)
        )

    monkeypatch.setattr(snapshots, "narrowed", spy_narrowed)
    for previous_label, run, first_id in (
        (None, RUNS[0], 0),
        (RUNS[0].label, RUNS[1], 5),
    ):
        insert_rows(warehouse.valid[ORDERS], run, first_id, first_id + 5)
        insert_rows(warehouse.fact_sales, run, max(first_id - 1, 0), first_id + 5)
        new_pairs_df = snapshots._record_new_order_customer_pairs(
            warehouse, previous_label, run
        )
        assert_same_rows(
            new_pairs_df.select("order_id"), [(f"O{first_id + n}",) for n in range(5)]
        )
    assert looked_up_order_ids == ["O4"]


def test_dated_run_reads_only_matching_files_without_copying_whole_files(
    cluster_spark, tmp_path
):
    for run in RUNS:
        exprs = [
            f"'C{run.number}'",
            "'Name'",
            "'City'",
            "DATE '2024-01-01'",
            f"TIMESTAMP_NTZ '{run.day}'",
        ]
        customers_df = (
            cluster_spark.range(0, 1, 1, 1).selectExpr(*exprs).toDF(*CUSTOMERS.columns)
        )
        customers_df.write.parquet(f"{tmp_path}/store #1 100%/day{run.number}")
    previous_intakes = []
    for run, loaded_before in zip(RUNS, [RUNS[1].day, RUNS[2].day, None], strict=True):
        intake = plan_next_intakes(
            cluster_spark,
            {CUSTOMERS: str(tmp_path)},
            {CUSTOMERS: previous_intakes},
            loaded_before,
        )[CUSTOMERS]
        previous_intakes.append(intake)
        batch_df = intake.take(cluster_spark, CUSTOMERS)
        assert [path.split("/")[-2] for path in batch_df.inputFiles()] == [
            f"day{run.number}"
        ]
        assert intake.rows == 1
        assert_same_rows(batch_df.select("customer_id"), [(f"C{run.number}",)])


def test_foreign_key_check_scans_large_batch_once_and_shuffles_only_distinct_keys(
    spark, monkeypatch
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    products_df = materialize(
        session.range(0, 20_000, 1, 1).selectExpr("'P' || id AS product_id")
    )
    items_df = session.range(100_000).selectExpr(
        "if(id = 5, 'unknown', 'P' || id % 3) AS product_id"
    )

    def spy_materialize(unmatched_keys_df):
        plans.append(get_query_plan(unmatched_keys_df))
        return materialize(unmatched_keys_df)

    monkeypatch.setattr(membership, "materialize", spy_materialize)
    monkeypatch.setattr(
        membership,
        "narrowed",
        lambda *_: pytest.fail("the batch is read a second time"),
    )
    flagged_df = membership.KeyMembership(
        items_df, products_df, "product_id", reread=True
    ).flagged(items_df, "known")
    assert plans[0].index("Join") < plans[0].index("Aggregate")
    assert_same_rows(flagged_df.filter("known IS NULL"), [("unknown", None)])


def test_column_diffs_are_built_only_for_keys_with_ignored_corrections(spark, star):
    raw_dfs = {
        feed: star.valid[feed].inserted().select(*feed.columns) for feed in FEEDS
    }
    raw_dfs[ORDERS] = raw_dfs[ORDERS].replace("C3", "C4", "customer_id")
    corrections_df = audits.ignored_corrections(star, FullLoad(raw_dfs.get))
    assert re.search(
        r"Join .*NOT \(order_date#\d+ = order_date#", get_query_plan(corrections_df)
    )
    assert_same_rows(corrections_df, [("orders", "O3", "customer_id", "C3", "C4")])
