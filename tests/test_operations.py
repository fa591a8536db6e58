"""Check full pipeline cycles against their stage definitions: live views, same-day runs, failures and compaction."""

from datetime import date, datetime
from decimal import Decimal

from tests.shops import write_dataset
from tests.support import assert_same_rows, run_reference_sql
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.periods import AS_OF, RUN_DATES
from tillhouse.plans.drills import run_compaction_drill, run_failure_alert_drill
from tillhouse.plans.end_to_end import live_kpi_views
from tillhouse.streaming.queries import run_same_day_cycles


def test_compacted_tables_match_live_rows_of_uncompacted_cycles(
    cluster_spark, odd_shop_dir
):
    report = run_compaction_drill(cluster_spark, odd_shop_dir).collect()
    assert len(report) == 22
    assert all(
        row.stored_rows == row.row_count and row.files_after <= row.files_before
        for row in report
    )
    assert (
        sum(row.files_after for row in report)
        < sum(row.files_before for row in report) / 2
    )
    totals = [row[1:4] for row in report if row.run_date == AS_OF]
    assert_same_rows(totals, run_reference_sql("control_totals", odd_shop_dir))


def test_failed_stage_alerts_once_and_retry_writes_no_duplicates(spark, odd_shop_dir):
    def get_expected_row_count(definition: str, run_date: date) -> int:
        return sum(
            row["table_rows"]
            for row in reference_counts[definition]
            if row["run_date"] == run_date
        )

    reference_counts = {
        name: run_reference_sql(name, odd_shop_dir).to_pylist()
        for name in ("run_accounting", "star_accounting")
    }
    stages = [
        ("quality", "run_accounting", 1, "Retail"),
        ("curated", "star_accounting", 2, "curated"),
    ]
    expected = []
    for stage, definition, failed_index, pipeline in stages:
        alert = (
            "PIPELINE FAILED: this failure is a drill",
            1,
            f"🚨 CRITICAL: {pipeline} Data Pipeline Failed",
        )
        expected.append(
            (
                RUN_DATES[failed_index],
                stage,
                1,
                False,
                *alert,
                get_expected_row_count(definition, RUN_DATES[failed_index - 1]),
            )
        )
        for run_index, run_date in enumerate(RUN_DATES):
            expected.append(
                (
                    run_date,
                    stage,
                    2 if run_index == failed_index else 1,
                    True,
                    None,
                    0,
                    None,
                    get_expected_row_count(definition, run_date),
                )
            )
    assert_same_rows(run_failure_alert_drill(spark, odd_shop_dir), expected)


def test_version_expired_intraday_keeps_its_last_snapshot_row(cluster_spark, tmp_path):
    signup_date = date(2024, 1, 1)
    midnight = datetime(2025, 6, 30)
    noon = datetime(2025, 6, 30, 12)
    rows_by_feed = {
        CUSTOMERS: [
            ("C1", "Ann", "Ulm", signup_date, None),
            ("C2", "Bo", "Au", signup_date, None),
            ("C1", "Ann", "Au", signup_date, midnight),
        ],
        PRODUCTS: [
            ("P1", "Kite", "toys", Decimal(10), None),
            ("P1", "Kite", "toys", Decimal(600), noon),
        ],
        ORDERS: [(f"O{n}", f"C{n}", AS_OF, Decimal(10), None) for n in (1, 2)],
        ORDER_ITEMS: [
            ("I1", "O1", "P1", 1, None),
            ("I2", "O2", "P1", 1, None),
            ("I3", "O1", "P1", 2, noon),
        ],
    }
    metrics = run_same_day_cycles(
        cluster_spark, write_dataset(tmp_path, rows_by_feed)
    ).collect()
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in metrics if row.customer_segment == "all"],
        [
            *[
                (cycle, scope, 2, 0, 0, 20)
                for cycle in (1, 2)
                for scope in ("stored", "current")
            ],
            (3, "stored", 3, 1, Decimal("33.33"), 20),
            (3, "current", 2, 1, 50, 10),
            (4, "stored", 3, 0, 0, 1810),
            (4, "current", 2, 0, 0, 1800),
        ],
    )
    final_segment_counts = {
        row.customer_segment: row.total_customers
        for row in metrics
        if row[:2] == (4, "stored")
    }
    assert final_segment_counts == {"all": 3, "High Value": 2, "One-Time Buyer": 1}


def test_views_reflect_each_cycle_immediately_and_have_no_snapshot_on_other_days(
    spark, tmp_path
):
    first_arrival = datetime(2024, 12, 31, 23)
    last_arrival = datetime(2025, 4, 1)
    files = [
        ("customers/a.csv", first_arrival, "C1,Ann,Ulm,2024-01-01"),
        ("products/a.csv", first_arrival, "P1,Kite,toys,10"),
        ("orders/a.csv", first_arrival, "O1,C1,2024-12-01,20"),
        ("order_items/a.csv", first_arrival, "I1,O1,P1,2"),
        ("user_activity/a.csv", first_arrival, "A1,C1,view,2024-12-01 00:00:00"),
        ("products/b.csv", last_arrival, "P1,Kite,sport,15"),
    ]
    lines = [
        (path, arrival, line_no, text)
        for path, arrival, line in files
        for line_no, text in ((1, "h"), (2, line))
    ]
    views = live_kpi_views(spark.newSession(), write_dataset(tmp_path, {}, lines))
    metrics = {row[:3]: row.value for row in views.collect()}
    days = [*RUN_DATES, date(2025, 7, 1)]
    for (measure, label), expected in {
        ("monthly_revenue", "2024-12"): [20, 20, 30, 30],
        ("mom_growth_percentage", "2024-12"): [None] * 4,
        ("category_aov", "TOYS"): [20, 20, 30, 30],
        ("total_customers", "all"): [1, 0, 1, 0],
        ("churn_rate_pct", "all"): [0, None, 100, None],
        ("total_segment_revenue", "One-Time Buyer"): [20, "no row", 30, "no row"],
        ("user_engagement_rate_pct", "all"): [100, 0, 0, 0],
    }.items():
        assert [
            metrics.get((day, measure, label), "no row") for day in days
        ] == expected
    assert len(metrics) == 4 * 12 + 2 * 3
