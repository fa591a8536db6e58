"""Boundary tests for KPIs, anomaly rules and reports, with hand-computed cases on both sides of each threshold."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.analytics import activity, customers, kpis
from tillhouse.curated.customers import build_snapshot_from_totals
from tillhouse.governance import anomalies
from tillhouse.sources.literals import literal_dataframe

TODAY = date(2025, 6, 30)
NOON = datetime(2025, 6, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_date date, total_amount decimal(10,2)"
)
ACTIVITY_SCHEMA = (
    "customer_id string, activity_type string, activity_time timestamp_ntz"
)


def test_monthly_growth_sorts_newest_first_and_uses_previous_month_with_sales(spark):
    sales = [
        (date(2024, 12, 31), 80),
        (date(2025, 3, 1), 30),
        (date(2025, 1, 1), 70),
        (date(2025, 1, 31), 30),
    ]
    sales = [
        (order_date, Decimal(amount))
        for order_date, amount in [*sales, (date(2019, 12, 31), 5)]
    ]
    growth = kpis.monthly_revenue_growth(
        literal_dataframe(spark, sales, "order_date date, total_amount decimal(38,2)")
    )
    assert growth.collect() == [
        (2025, 3, "Mar", 30, 100, -70.0),
        (2025, 1, "Jan", 100, 80, 25.0),
        (2024, 12, "Dec", 80, None, None),
    ]
    assert [dtype for _, dtype in growth.dtypes] == [
        "int",
        "int",
        "string",
        "decimal(38,2)",
        "decimal(38,2)",
        "double",
    ]


def test_segments_use_inclusive_thresholds_and_are_sorted_by_revenue(spark):
    rows = [
        ("1000", 5),
        ("999.99", 5),
        ("1000", 4),
        ("500", 1),
        ("499.99", 2),
        ("499.99", 1),
        ("0.02", 1),
        ("0", 0),
    ]
    snapshot = [
        (Decimal(total_spent), total_orders) for total_spent, total_orders in rows
    ]
    segments = kpis.customer_segments(
        literal_dataframe(
            spark, snapshot, "total_spent decimal(38,2), total_orders long"
        )
    )
    assert segments.collect() == [
        ("High Value", 3, Decimal("2499.99"), Decimal("833.33")),
        ("VIP", 1, 1000, 1000),
        ("One-Time Buyer", 2, Decimal("500.01"), Decimal("250.01")),
        ("Active Regular", 1, Decimal("499.99"), Decimal("499.99")),
        ("Prospect", 1, 0, 0),
    ]
    assert [dtype for _, dtype in segments.dtypes] == [
        "string",
        "bigint",
        "decimal(38,2)",
        "decimal(38,2)",
    ]


def test_categories_are_sorted_by_average_order_value(spark):
    sales = [
        ("A", "O1", 10),
        ("A", "O2", 10),
        ("A", "O3", 5),
        ("B", "O1", 6),
        ("B", "O1", 6),
        ("C", "O1", 9),
    ]
    sales = [
        (category, order_id, Decimal(amount)) for category, order_id, amount in sales
    ]
    schema = "category string, order_id string, total_amount decimal(38,2)"
    revenue = kpis.category_revenue(literal_dataframe(spark, sales, schema))
    assert revenue.collect() == [
        ("B", 12, 1, 12),
        ("C", 9, 1, 9),
        ("A", 25, 3, Decimal("8.33")),
    ]
    assert [dtype for _, dtype in revenue.dtypes] == [
        "string",
        "decimal(38,2)",
        "bigint",
        "decimal(38,2)",
    ]


def test_churn_starts_on_day_91_and_activity_takes_precedence_over_orders(spark):
    day_90 = date(2025, 4, 1)
    day_91 = date(2025, 3, 31)
    cases = [
        (datetime(2025, 4, 1), day_91, day_91, "No"),
        (datetime(2025, 4, 1) - ONE_MICROSECOND, TODAY, TODAY, "Yes"),
        (None, day_90, day_91, "No"),
        (None, day_91, TODAY, "Yes"),
        (None, None, day_90, "No"),
        (None, None, day_91, "Yes"),
        (datetime(2036, 1, 1), None, day_91, "No"),
    ]
    df = literal_dataframe(
        spark,
        cases,
        "last_activity timestamp_ntz, last_order_date date, signup_date date, due string",
    )
    snapshot = build_snapshot_from_totals(
        df.withColumns({"total_orders": F.lit(0), "total_spent": F.lit(0)}), TODAY
    )
    assert all(row.churn_flag == row.due for row in snapshot.collect())
    assert kpis.churn_rate(snapshot).collect() == [(3, 7, Decimal("42.86"))]


def test_lookback_window_includes_day_30(spark):
    day_30 = datetime(2025, 5, 31)
    customer_ids = literal_dataframe(
        spark, [("C1",), ("C2",), ("C3",)], "customer_id string"
    )
    events = literal_dataframe(
        spark,
        [("C1", "", day_30), ("C1", "", day_30), ("C2", "", day_30 - ONE_MICROSECOND)],
        ACTIVITY_SCHEMA,
    )
    assert kpis.engagement_rate(
        events, customer_ids, TODAY, "customer_id"
    ).collect() == [(1, 3, Decimal("33.33"))]
    assert_same_rows(
        anomalies.barely_active_customers(events).select("business_key"), [("C2",)]
    )

    orders = literal_dataframe(
        spark,
        [("O1", "C1", date(2025, 5, 31), None), ("O2", "C2", date(2025, 5, 30), None)],
        ORDERS_SCHEMA,
    )
    assert_same_rows(
        anomalies.inactive_customers(customer_ids, orders, TODAY).select(
            "business_key"
        ),
        [("C2",), ("C3",)],
    )
    items = literal_dataframe(
        spark, [("O1", "P1"), ("O2", "P2")], "order_id string, product_id string"
    )
    unsold = anomalies.unsold_products(items.select("product_id"), items, orders, TODAY)
    assert unsold.collect() == [("PRODUCT_NO_SALES", "P2", "No sales in last 30 days")]


def test_anomaly_rules_trigger_strictly_above_two_or_three_times_the_mean(spark):
    def build_orders(*amounts: str):
        rows = [
            (f"O{n}", f"C{n}", TODAY - timedelta(n), Decimal(amount))
            for n, amount in enumerate(amounts)
        ]
        return literal_dataframe(spark, rows, ORDERS_SCHEMA)

    assert anomalies.sales_spikes(build_orders("40", "10", "10")).collect() == []
    spikes = anomalies.sales_spikes(build_orders("40.01", "10", "10"))
    assert spikes.collect() == [
        ("SALES_SPIKE", "2025-06-30", "High daily sales: 40.01")
    ]
    for rule, key in (
        (anomalies.high_spenders, "C0"),
        (anomalies.order_outliers, "O0"),
    ):
        assert rule(build_orders("90", "10", "10", "10")).collect() == []
        assert [
            hit.business_key
            for hit in rule(build_orders("90.01", "10", "10", "10")).collect()
        ] == [key]


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    gap = timedelta(minutes=30)
    events = [
        ("C1", "view", NOON),
        ("C1", " Purchase", NOON + gap),
        ("C1", "view", NOON + 2 * gap + ONE_MICROSECOND),
    ]
    assert_same_rows(
        activity.sessionize(literal_dataframe(spark, events, ACTIVITY_SCHEMA)),
        [
            ("C1", NOON, NOON + gap, 2, True),
            ("C1", events[2][2], events[2][2], 1, False),
        ],
    )


def test_funnel_requires_strictly_increasing_stage_timestamps(spark):
    stages = ("view", "add_to_cart", "checkout", "purchase")
    minute_offsets = {
        "all": (0, 1, 2, 3),
        "tied": (0, 0, 2, 3),
        "swapped": (0, 2, 1, 3),
        "prepaid": (0, 1, 3, 2),
    }
    events = [
        (customer, stage, NOON + timedelta(minutes=offset))
        for customer, offsets in minute_offsets.items()
        for stage, offset in zip(stages, offsets, strict=True)
    ]
    assert activity.compute_conversion_funnel(
        literal_dataframe(spark, events, ACTIVITY_SCHEMA)
    ).collect() == [(NOON.date(), 4, 3, 2, 1)]


def test_rfm_scores_use_minimum_rank_for_ties(spark):
    amounts = [10, 10, 10, 20, 30]
    orders = [
        (f"O{n}", f"C{n}", TODAY - timedelta(n), Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    scores = customers.rfm_scores(
        literal_dataframe(spark, orders, ORDERS_SCHEMA)
    ).orderBy("customer_id")
    assert [row[-3:] for row in scores.collect()] == [
        (5, 1, 1),
        (4, 1, 1),
        (3, 1, 1),
        (2, 1, 4),
        (1, 1, 5),
    ]
