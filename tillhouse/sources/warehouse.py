"""Warehouse catalog: defines each table's schema and its path under the warehouse root."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.operators.history import EXPIRY_COLUMNS
from tillhouse.sources.alerts import AlertHandler
from tillhouse.sources.runs import JobLog
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import (
    DatedTable,
    KeyedTable,
    LatestTable,
    StateTable,
    Table,
)

T = TypeVar("T", bound=Table)

# The Parquet v2 writer uses delta encoding for IDs and timestamps.
_COMPRESSED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_EXCEPTION_SCHEMA = (
    "error_id string, source_table string, business_key string, error_type string, error_message string, "
    "rejected_record string, recorded_at timestamp_ntz"
)
_VALIDITY_SCHEMA = "effective_start_date date, effective_end_date date, is_current boolean, load_timestamp timestamp_ntz"
_CUSTOMER_SCHEMA = (
    "customer_sk bigint, customer_id string, name string, city string, signup_date date"
)
_PRODUCT_SCHEMA = "product_sk bigint, product_id string, product_name string, category string, price decimal(10,2)"
_PROFILE_SCHEMA = (
    "run_date date, customer_sk bigint, customer_id string, name string, city string, total_orders bigint, "
    "total_spend decimal(38,2), last_order_date date, total_activities bigint, days_since_last_order int"
)
_SNAPSHOT_SCHEMA = (
    "customer_sk bigint, customer_id string, snapshot_date date, total_orders bigint, total_spent decimal(38,2), "
    "last_order_date date, avg_order_value decimal(38,2), churn_flag string"
)
_KPI_SCHEMAS = {
    "monthly_revenue_growth": (
        "year int, month int, month_name string, monthly_revenue decimal(38,2), prev_month_revenue decimal(38,2), "
        "mom_growth_percentage double"
    ),
    "churn_rate": "churned_customers bigint, total_customers bigint, churn_rate_pct decimal(38,2)",
    "customer_segments": (
        "customer_segment string, total_customers_in_bucket bigint, total_segment_revenue decimal(38,2), "
        "avg_cltv_per_customer decimal(38,2)"
    ),
    "category_revenue": (
        "category string, total_revenue decimal(38,2), total_unique_orders bigint, category_aov decimal(38,2)"
    ),
    "engagement_rate": (
        "customers_with_activity_this_month bigint, total_active_customer_base bigint, "
        "user_engagement_rate_pct decimal(38,2)"
    ),
}


def _feed_schema_ddl(feed: Feed) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in feed.schema
    )


class Warehouse:
    """Catalog of the tables under one root directory. Creating an instance performs no I/O.

    The file system must support atomic directory renames, which streaming checkpoints also require.
    Concurrent runs of the same job against one warehouse are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, alert: AlertHandler | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: list[Table] = []
        self.alert = alert
        self._declare_raw()
        self._declare_validated()
        self._declare_governance()
        self._declare_star()
        self._declare_profiles()
        self._declare_mart()
        self._declare_live()
        self._pack_bulk()

    @classmethod
    def temporary(
        cls, spark: SparkSession, alert: AlertHandler | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for the lifetime of this application."""
        return cls(spark, scratch_folder(spark, "warehouse"), alert)

    def job_log(self, job_name: str, alerts: bool = True) -> JobLog:
        return JobLog(
            self.spark,
            f"{self.root}/governance/job_log/{job_name}",
            job_name,
            self.alert if alerts else None,
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Always restore checkpoints and tables together."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _add(self, kind: type[T], path: str, schema: str, **keys: Sequence[str]) -> T:
        table = kind(self.spark, f"{self.root}/{path}", schema, **keys)
        self.tables.append(table)
        return table

    def _add_history(self, path: str, schema: str, entity: str) -> KeyedTable:
        table_options = {
            "key": [f"{entity}_sk"],
            "updatable": EXPIRY_COLUMNS,
            "order": [f"{entity}_id"],
        }
        return self._add(
            KeyedTable, path, f"{schema}, {_VALIDITY_SCHEMA}", **table_options
        )

    def _pack_bulk(self) -> None:
        """Use stronger compression for the largest tables. Skip lookup tables, since Spark broadcasts by file size."""
        feed_tables = [
            layer[feed]
            for layer in (self.raw, self.valid)
            for feed in (ORDER_ITEMS, USER_ACTIVITY)
        ]
        for table in (
            *feed_tables,
            self.exception_log,
            self.fact_sales,
            self.fact_customer_activity,
        ):
            table.write_options = _COMPRESSED_WRITE_OPTIONS

    def _declare_raw(self) -> None:
        lineage_schema = (
            "file_path string, line_no bigint, delivered_fields array<string>"
        )
        delivery_schema = "file_path string, arrived_at timestamp_ntz, first_line bigint, status string, lines bigint"
        self.raw = {
            feed: self._add(
                Table, f"raw/{feed.name}", f"{_feed_schema_ddl(feed)}, {lineage_schema}"
            )
            for feed in FEEDS
        }
        self.deliveries = {
            feed: self._add(
                Table,
                f"raw/{feed.name}_deliveries",
                delivery_schema,
                order=["file_path"],
            )
            for feed in FEEDS
        }
        self.load_errors = self._add(
            Table,
            "raw/load_errors",
            "entity string, file_path string, line_no bigint, line_text string, cause string",
        )

    def _declare_validated(self) -> None:
        self.valid = {
            feed: self._add(
                KeyedTable,
                f"validated/valid_{feed.name}",
                f"{_feed_schema_ddl(feed)}, inserted_on date, merged_on date",
                key=[feed.key],
                updatable=[*feed.updatable, "merged_on"],
            )
            for feed in FEEDS
        }
        self.held = {
            feed: self._add(
                StateTable, f"validated/held_{feed.name}", _feed_schema_ddl(feed)
            )
            for feed in FEEDS
            if feed.parents
        }

    def _declare_governance(self) -> None:
        self.exception_log = self._add(
            Table, "governance/dq_exception_log", _EXCEPTION_SCHEMA
        )
        self.anomaly_hits = self._add(
            DatedTable,
            "governance/anomaly_rule_hits",
            "as_of date, rule_name string, business_key string, anomaly_desc string, detected_at timestamp_ntz",
        )
        self.anomaly_changes = self._add(
            DatedTable,
            "governance/anomaly_hit_changes",
            "run_date date, rule_name string, business_key string, status string, anomaly_desc string, open_since date",
        )

    def _declare_star(self) -> None:
        self.dim_date = self._add(
            Table,
            "curated/dim_date",
            "date_id date, day int, month int, year int, quarter int, week int, day_name string, month_name string, "
            "is_weekend boolean",
        )
        self.dim_customer = self._add_history(
            "curated/dim_customer", _CUSTOMER_SCHEMA, "customer"
        )
        self.dim_product = self._add_history(
            "curated/dim_product", _PRODUCT_SCHEMA, "product"
        )
        # Each sale stores both surrogate keys (one dimension version) and business keys (stable across versions).
        self.fact_sales = self._add(
            KeyedTable,
            "curated/fact_sales",
            "order_item_id string, order_id string, customer_sk bigint, product_sk bigint, customer_id string, "
            "product_id string, date_id date, order_date date, quantity bigint, unit_price decimal(10,2), "
            "total_amount decimal(38,2), previous_amount decimal(38,2), load_timestamp timestamp_ntz",
            key=["order_item_id"],
            updatable=["quantity", "unit_price", "total_amount", "previous_amount"],
            order=["product_id", "order_item_id"],
        )
        # Maps each order to the customer versions on its sales, so order counts avoid scanning fact_sales.
        self.order_bookings = self._add(
            Table,
            "curated/order_bookings",
            "order_id string, customer_sk bigint",
            order=["order_id"],
        )
        self.fact_customer_activity = self._add(
            KeyedTable,
            "curated/fact_customer_activity",
            "activity_id string, customer_sk bigint, activity_type string, activity_time timestamp_ntz, "
            "load_timestamp timestamp_ntz",
            key=["activity_id"],
            updatable=USER_ACTIVITY.updatable,
        )
        self.fact_customer_summary = self._add(
            KeyedTable,
            "curated/fact_customer_summary",
            f"{_SNAPSHOT_SCHEMA}, last_activity timestamp_ntz, load_timestamp timestamp_ntz",
            key=["customer_sk", "snapshot_date"],
            updatable=[
                "total_orders",
                "total_spent",
                "last_order_date",
                "avg_order_value",
                "churn_flag",
                "last_activity",
            ],
        )

    def _declare_profiles(self) -> None:
        self.profile_customers = self._add_history(
            "profiles/profile_customers", _CUSTOMER_SCHEMA, "customer"
        )
        self.profile_products = self._add(
            KeyedTable,
            "profiles/profile_products",
            f"{_PRODUCT_SCHEMA}, load_timestamp timestamp_ntz, inserted_on date",
            key=["product_id"],
            updatable=PRODUCTS.updatable,
        )
        self.fact_orders = self._add(
            Table,
            "profiles/fact_orders",
            "order_id string, customer_sk bigint, order_date date, total_amount decimal(10,2), order_day date, "
            "appended_on date",
        )
        self.fact_order_items = self._add(
            Table,
            "profiles/fact_order_items",
            "order_item_id string, order_id string, product_sk bigint, product_id string, quantity bigint, "
            "item_total decimal(38,2), appended_on date",
        )
        self.fact_user_activity = self._add(
            Table,
            "profiles/fact_user_activity",
            "activity_id string, customer_sk bigint, activity_type string, activity_time timestamp_ntz, "
            "activity_date date, appended_on date",
        )
        self.customer_360 = self._add(
            DatedTable, "profiles/customer_360", _PROFILE_SCHEMA
        )

    def _declare_mart(self) -> None:
        self.kpis = {
            name: self._add(DatedTable, f"mart/{name}", f"run_date date, {schema}")
            for name, schema in _KPI_SCHEMAS.items()
        }
        self.rebuilt_customer_summary = self._add(
            DatedTable, "mart/rebuilt_customer_summary", _SNAPSHOT_SCHEMA
        )
        self.rebuilt_customer_360 = self._add(
            DatedTable, "mart/rebuilt_customer_360", _PROFILE_SCHEMA
        )
        self.sales_mart = self._add(
            DatedTable,
            "mart/sales_mart",
            "period string, category string, revenue decimal(38,2), units bigint, total_orders bigint, buyers bigint",
        )
        self.category_months = self._add(
            DatedTable,
            "mart/category_months",
            "category string, month_start date, revenue decimal(38,2), order_sketch binary, buyer_sketch binary",
        )
        self.daily_segments = self._add(
            LatestTable,
            "mart/daily_segments",
            "snapshot_date date, customer_segment string, total_customers bigint, churned_customers bigint, "
            "total_segment_revenue decimal(38,2)",
            key=["snapshot_date", "customer_segment"],
        )

    def _declare_live(self) -> None:
        self.feed_slots = self._add(
            LatestTable,
            "live/feed_slots",
            "slot_start timestamp_ntz, customer_rows bigint, product_rows bigint, order_rows bigint, "
            "order_item_rows bigint, activity_rows bigint",
            key=["slot_start"],
        )
        self.live_customers = self._add(
            LatestTable,
            "live/live_customers",
            f"{_feed_schema_ddl(CUSTOMERS)}, good_rows bigint",
            key=["customer_id"],
        )
        self.live_exception_log = self._add(
            Table, "live/live_exception_log", _EXCEPTION_SCHEMA
        )
        self.activity_spans = self._add(
            LatestTable,
            "live/activity_spans",
            "customer_id string, first_activity timestamp_ntz, last_activity timestamp_ntz, active_days bigint",
            key=["customer_id"],
        )
        self.live_orders = self._add(
            LatestTable,
            "live/live_orders",
            f"{_feed_schema_ddl(ORDERS)}, previous_date date, previous_amount decimal(10,2)",
            key=["order_id"],
        )
        self.unmatched_orders = self._add(
            StateTable, "live/unmatched_orders", _feed_schema_ddl(ORDERS)
        )
        self.daily_sales = self._add(
            StateTable,
            "live/daily_sales",
            "order_date date, total_orders bigint, daily_total decimal(38,2), is_spike boolean",
        )
        self.order_arrivals = self._add(
            Table,
            "live/order_arrivals",
            "order_id string, order_loaded_at timestamp_ntz",
            order=["order_id"],
        )
        self.item_matches = self._add(
            LatestTable,
            "live/item_matches",
            "order_item_id string, order_id string, item_loaded_at timestamp_ntz, order_loaded_at timestamp_ntz, "
            "status string",
            key=["order_id", "order_item_id"],
        )
