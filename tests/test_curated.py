"""Tests for curated loads on non-quarterly schedules: same-day, delayed, repeated and interrupted runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import append_rows
from tests.support import assert_same_rows
from tillhouse.analytics.history import repricing_effect, segment_migration
from tillhouse.curated.calendar import CALENDAR
from tillhouse.curated.dimensions import get_current_versions
from tillhouse.curated.profiles import load_profiles
from tillhouse.curated.star import load_star
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, USER_ACTIVITY
from tillhouse.governance.anomalies import run_anomaly_rules, track_anomaly_changes
from tillhouse.governance.audits import check_star_integrity
from tillhouse.governance.views import register_views
from tillhouse.plans.maintenance import compact_tables, free_superseded
from tillhouse.quality.stage import run_quality, get_downstream_run
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.warehouse import Warehouse

RUN_DATES = [date(2025, 1, day) for day in range(1, 7)]
OLD_TIMESTAMP = datetime(2024, 1, 1)


def load_and_validate(
    warehouse: Warehouse, hour: int, run_date: date, rows_by_feed
) -> None:
    loaded_at = datetime(2025, 1, 1, hour)
    timestamped_rows = {
        feed: [(*row, loaded_at) for row in rows] for feed, rows in rows_by_feed.items()
    }
    run_quality(warehouse, append_rows(warehouse.root, timestamped_rows), run_date)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded twice on its first day, compacted, and loaded again after two more quality runs."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    initial_rows = {
        CUSTOMERS: [
            ("C1", "Ann", "Ulm", RUN_DATES[0]),
            ("C2", "Bo", "Aue", RUN_DATES[0]),
        ],
        PRODUCTS: [("P1", "Kite", "toys", Decimal(10))],
        ORDERS: [
            ("O1", "C1", RUN_DATES[0], Decimal(10)),
            ("O2", "C2", RUN_DATES[0], Decimal(10)),
        ],
        ORDER_ITEMS: [("I1", "O1", "P1", 1), ("I2", "O2", "P1", 1)],
        USER_ACTIVITY: [("A1", "C2", "view", OLD_TIMESTAMP)],
    }
    load_and_validate(warehouse, 1, RUN_DATES[0], initial_rows)
    load_star(warehouse, RUN_DATES[0])

    same_day_updates = {
        CUSTOMERS: [("C2", "Bo", "Aue", RUN_DATES[1])],
        ORDER_ITEMS: [("I2", "O2", "P1", 2), ("I3", "O2", "P1", 1)],
    }
    load_and_validate(warehouse, 2, RUN_DATES[0], same_day_updates)
    load_star(warehouse, RUN_DATES[0])
    compact_tables(warehouse)
    assert free_superseded(warehouse) == []

    next_day_updates = {
        CUSTOMERS: [("C1", "Ann", "Hof", RUN_DATES[0])],
        PRODUCTS: [("P1", "Renamed", "toys", Decimal(20))],
        ORDER_ITEMS: [("I4", "O1", "P1", 9)],
    }
    load_and_validate(warehouse, 3, RUN_DATES[1], next_day_updates)
    corrections = {
        PRODUCTS: [("P1", "Kite", "sport", Decimal(200))],
        ORDER_ITEMS: [("I4", "O2", "P1", 2)],
        USER_ACTIVITY: [("A1", "C1", "search", datetime(2025, 1, 1))],
    }
    load_and_validate(warehouse, 4, RUN_DATES[1], corrections)
    load_star(warehouse, RUN_DATES[1])
    return warehouse


def test_only_tracked_column_changes_create_scd2_version(star):
    assert_same_rows(
        star.dim_customer.read().drop("customer_sk", "load_timestamp"),
        [
            ("C1", "Ann", "ULM", RUN_DATES[0], RUN_DATES[0], RUN_DATES[1], False),
            ("C1", "Ann", "HOF", RUN_DATES[0], RUN_DATES[1], None, True),
            ("C2", "Bo", "AUE", RUN_DATES[0], RUN_DATES[0], None, True),
        ],
    )
    versions = (
        star.dim_product.read()
        .orderBy("product_sk")
        .select("product_name", "price", "is_current")
        .collect()
    )
    assert versions == [("Kite", 10, False), ("Kite", 200, True)]


def test_sales_keep_surrogate_keys_but_reflect_quantity_and_price_updates(star):
    sales = star.fact_sales.read().join(star.dim_customer.read(), "customer_sk")
    assert_same_rows(
        sales.join(star.dim_product.read(), "product_sk").select(
            "order_item_id", "city", "category", "total_amount"
        ),
        [
            ("I1", "ULM", "TOYS", 200),
            ("I2", "AUE", "TOYS", 400),
            ("I3", "AUE", "TOYS", 200),
            ("I4", "HOF", "SPORT", 400),
        ],
    )


def test_activity_correction_updates_only_activity_type(star):
    activity = star.fact_customer_activity.read().join(
        star.dim_customer.read(), "customer_sk"
    )
    assert_same_rows(
        activity.select("customer_id", "activity_type", "activity_time"),
        [("C2", "search", OLD_TIMESTAMP)],
    )


def test_summary_has_one_snapshot_per_day_and_resets_totals_for_new_version(star):
    snapshots = star.fact_customer_summary.read()
    assert_same_rows(
        snapshots.select(
            "customer_id", "snapshot_date", "total_orders", "total_spent", "churn_flag"
        ),
        [
            ("C1", RUN_DATES[0], 1, 10, "No"),
            ("C2", RUN_DATES[0], 1, 30, "Yes"),
            ("C1", RUN_DATES[1], 1, 400, "No"),
            ("C2", RUN_DATES[1], 1, 600, "Yes"),
        ],
    )


def test_history_reports(star):
    assert_same_rows(
        repricing_effect(star.fact_sales.read(), star.dim_product.read()),
        [("P1", 4, 1200, 60, 1140)],
    )
    assert_same_rows(
        segment_migration(star.fact_customer_summary.read(), RUN_DATES[0]),
        [
            (RUN_DATES[1], "One-Time Buyer", "One-Time Buyer", 1, 0, 0),
            (RUN_DATES[1], "One-Time Buyer", "High Value", 1, 0, 0),
        ],
    )


def test_all_customers_are_new_after_empty_first_run(star):
    migrations = segment_migration(
        star.fact_customer_summary.read(), first_run=date(2024, 12, 31)
    )
    assert_same_rows(
        migrations.filter(migrations.snapshot_date == RUN_DATES[0]),
        [(RUN_DATES[0], "New", "One-Time Buyer", 2, 0, 0)],
    )


def test_compaction_does_not_reactivate_expired_versions(star):
    star.dim_customer.compact()
    current = get_current_versions(
        star.dim_customer, get_downstream_run(star, RUN_DATES[1])
    )
    assert_same_rows(current.select("city"), [("HOF",), ("AUE",)])


def test_repeated_load_writes_nothing(star):
    labels_before = [table.labels() for table in star.tables]
    load_star(star, RUN_DATES[1])
    assert [table.labels() for table in star.tables] == labels_before


def test_audit_detects_duplicate_sale_with_orphaned_customer_key(star, monkeypatch):
    sales = star.fact_sales.inserted()
    orphaned_sale = sales.filter("order_item_id = 'I1'").withColumn(
        "customer_sk", -sales.customer_sk
    )
    monkeypatch.setattr(
        star.fact_sales, "inserted", lambda _: sales.union(orphaned_sale)
    )
    failed_checks = check_star_integrity(
        star, get_downstream_run(star, RUN_DATES[1])
    ).filter("violations > 0")
    assert_same_rows(
        failed_checks,
        [
            ("fact_sales", "unique_order_item_id", 5, 2),
            ("fact_sales", "known_customer_sk", 5, 1),
        ],
    )


def test_anomaly_runs_preserve_earlier_hits_and_are_idempotent(star):
    inactive_date = date(2025, 3, 1)
    for run_date in (RUN_DATES[1], inactive_date, inactive_date):
        run_anomaly_rules(star, run_date)
    assert_same_rows(
        star.anomaly_hits.read().select("as_of", "rule_name", "business_key"),
        [
            (RUN_DATES[1], "LOW_ACTIVITY", "C2"),
            (inactive_date, "LOW_ACTIVITY", "C2"),
            (inactive_date, "INACTIVE_CUSTOMER", "C1"),
            (inactive_date, "INACTIVE_CUSTOMER", "C2"),
            (inactive_date, "PRODUCT_NO_SALES", "P1"),
        ],
    )


def test_anomaly_status_is_tracked_across_run_dates(warehouse):
    table = warehouse.anomaly_hits
    for run_index, keys in enumerate(["ab", "a", "", "ab"]):
        hits = [
            (RUN_DATES[run_index], "RULE", key, f"seen {run_index}", None)
            for key in keys
        ]
        table.publish(
            RUN_DATES[run_index],
            literal_dataframe(warehouse.spark, hits, table.schema.toDDL()),
        )
        if run_index:
            track_anomaly_changes(warehouse)
    assert_same_rows(
        warehouse.anomaly_changes.in_storage().drop("rule_name", "run"),
        [
            *[
                (
                    RUN_DATES[run_index],
                    key,
                    "new",
                    f"seen {run_index}",
                    RUN_DATES[run_index],
                )
                for run_index in (0, 3)
                for key in "ab"
            ],
            (RUN_DATES[1], "a", "continuing", "seen 1", RUN_DATES[0]),
            (RUN_DATES[1], "b", "cleared", "seen 0", RUN_DATES[0]),
            (RUN_DATES[2], "a", "cleared", "seen 1", RUN_DATES[0]),
        ],
    )


@pytest.mark.parametrize(
    ("role", "names"), [("ADMIN", {"Ann", "Bo"}), ("admin", {"A***", "B***"})]
)
def test_views_unmask_names_only_for_admin_role(star, role, names):
    session = star.spark.newSession()
    views = register_views(Warehouse(session, star.root), role)
    assert {
        name for (name,) in session.sql("SELECT name FROM dim_customer").collect()
    } == names
    assert (
        ("valid_customers" in views)
        == ("dq_exception_log" in views)
        == (role == "ADMIN")
    )


def test_orders_are_deferred_while_customer_has_no_current_version(warehouse):
    def load_order(
        run_index: int, city: str, order_id: str, amount: int, **options
    ) -> None:
        rows = {
            CUSTOMERS: [("C1", "Ann", city, RUN_DATES[0])],
            ORDERS: [(order_id, "C1", RUN_DATES[run_index], Decimal(amount))],
        }
        load_and_validate(warehouse, run_index, RUN_DATES[run_index], rows)
        load_profiles(warehouse, RUN_DATES[run_index], [CUSTOMERS, ORDERS], **options)

    def fail_after_dimension_load() -> None:
        if len(warehouse.profile_customers.labels()) == 3:
            raise InterruptedError

    load_order(0, "Ulm", "O0", 1)
    load_order(1, "Aue", "O1", 1)
    with pytest.raises(InterruptedError):
        load_order(2, "Aue", "O1", 2, before_stage=fail_after_dimension_load)
    load_order(3, "Hof", "O3", 1)
    compact_tables(warehouse, thorough=True)
    free_superseded(warehouse)
    load_order(4, "Hof", "O1", 3)

    loaded_orders = warehouse.fact_orders.read().join(
        warehouse.profile_customers.read(), "customer_sk"
    )
    assert_same_rows(
        loaded_orders.select("order_id", "total_amount", "city", "appended_on"),
        [
            ("O0", 1, "ULM", RUN_DATES[0]),
            ("O1", 2, "AUE", RUN_DATES[2]),
            ("O3", 1, "HOF", RUN_DATES[4]),
        ],
    )


def test_date_dimension_matches_python_calendar(spark):
    days = [
        date.fromordinal(date(2020, 1, 1).toordinal() + offset)
        for offset in range(3650)
    ]
    assert_same_rows(
        CALENDAR.dimension(spark),
        [
            (
                d,
                d.day,
                d.month,
                d.year,
                (d.month + 2) // 3,
                d.isocalendar().week,
                f"{d:%a}",
                f"{d:%b}",
                d.weekday() > 4,
            )
            for d in days
        ],
    )
