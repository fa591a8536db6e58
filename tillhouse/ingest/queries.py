"""Predefined ingestion queries over the archive of delivered lines in a data folder.

They restore the deliveries as files in a temporary landing folder, run the loaders on it, and read
the results back from the output tables.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.ingest.loader import load_landed_files
from tillhouse.ingest.records import (
    ARCHIVE_PATTERNS,
    CSV_PATTERNS,
    delivery_report,
    filter_lines_by_path,
)
from tillhouse.operators.stack import union_by_name
from tillhouse.periods import RUN_DATES
from tillhouse.sources.inputs import read_landing_lines
from tillhouse.sources.landing import restore_deliveries
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import RUN_COLUMN
from tillhouse.sources.warehouse import Warehouse

# Patterns that also match an uppercase extension for some feeds and gzip archives for others.
WIDER_PATTERNS = {
    **dict.fromkeys((CUSTOMERS, PRODUCTS), r".*\.(csv|CSV)"),
    **dict.fromkeys((ORDERS, ORDER_ITEMS), r".*\.csv(\.gz)?"),
}


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer records, skipping those with malformed quoting or an unparsable signup date."""
    return _ingest_and_read_feed(spark, data_dir, CUSTOMERS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest product records, skipping those with malformed quoting or an unparsable price."""
    return _ingest_and_read_feed(spark, data_dir, PRODUCTS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order records, skipping those with malformed quoting or an unparsable date or amount."""
    return _ingest_and_read_feed(spark, data_dir, ORDERS)


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order item records, skipping those with malformed quoting or an unparsable quantity."""
    return _ingest_and_read_feed(spark, data_dir, ORDER_ITEMS)


def ingest_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest activity records, skipping those with malformed quoting or an unparsable timestamp."""
    return _ingest_and_read_feed(spark, data_dir, USER_ACTIVITY)


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skipped record with its location and error cause, so the sender can fix it."""
    return _ingest_into_warehouse(spark, data_dir, FEEDS).load_errors.read()


def file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and record counts of every delivery."""
    return delivery_report(read_landing_lines(spark, data_dir))


def ingest_compressed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw tables from the gzip archives and return each loaded record's fields as delivered."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch_folder(spark, "landing")
    archive_lines = filter_lines_by_path(
        read_landing_lines(spark, data_dir), ARCHIVE_PATTERNS
    )
    restore_deliveries(archive_lines, landing_dir, compression="gzip")
    load_landed_files(warehouse, landing_dir, patterns=ARCHIVE_PATTERNS, keep_text=True)
    return union_by_name(
        table.read().select(
            F.lit(feed.name).alias("entity"),
            "file_path",
            "line_no",
            *[
                F.col("delivered_fields")[index].alias(f"field_{index + 1}")
                for index in range(len(feed.fields))
            ],
        )
        for feed, table in warehouse.raw.items()
    )


def auto_ingest(
    spark: SparkSession, data_dir: str, stop_after: date = RUN_DATES[0]
) -> DataFrame:
    """Load the files that arrived by ``stop_after``, restart to load the rest, and return counts per file."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch_folder(spark, "landing")
    lines = filter_lines_by_path(read_landing_lines(spark, data_dir))
    before_stop = F.col("arrived_at").cast("date") <= F.lit(stop_after)
    for arrival_filter in (before_stop, ~before_stop):
        restore_deliveries(lines.filter(arrival_filter), landing_dir)
        load_landed_files(warehouse, landing_dir)
    records = union_by_name(
        table.read().select(
            F.lit(feed.name).alias("entity"),
            "file_path",
            F.col(feed.key).alias("key"),
            LOADED_AT,
        )
        for feed, table in warehouse.raw.items()
    )
    return records.groupBy("entity", "file_path").agg(
        F.count("*").alias("loaded_records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min(LOADED_AT).alias(LOADED_AT),
    )


def ingest_by_pattern(
    spark: SparkSession, data_dir: str, widened: Mapping[Feed, str] = WIDER_PATTERNS
) -> DataFrame:
    """Load with the default patterns, then with ``widened``, and report which pass ingested each path."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch_folder(spark, "landing")
    lines = read_landing_lines(spark, data_dir)
    is_compressed = F.col("file_path").endswith(".gz")
    restore_deliveries(lines.filter(~is_compressed), landing_dir)
    restore_deliveries(lines.filter(is_compressed), landing_dir, compression="gzip")
    load_landed_files(warehouse, landing_dir)
    first_pass_labels = {
        feed: max(log.labels(), default="")
        for feed, log in warehouse.deliveries.items()
    }
    load_landed_files(warehouse, landing_dir, patterns=widened)

    path_dfs = [lines.select("file_path")]
    for feed, log in warehouse.deliveries.items():
        pass_expr = f"if({RUN_COLUMN} > '{first_pass_labels[feed]}', 2, 1) AS start"
        path_dfs.append(
            log.written().selectExpr("file_path", f"'{feed.name}' AS entity", pass_expr)
        )
        path_dfs.append(
            warehouse.raw[feed].read().selectExpr("file_path", "true AS loaded")
        )
    agg_exprs = (
        "max(entity) AS entity",
        "min(start) AS taken_in",
        "count(loaded) AS loaded_records",
    )
    return union_by_name(path_dfs).groupBy("file_path").agg(*map(F.expr, agg_exprs))


def _ingest_into_warehouse(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch_folder(spark, "landing")
    lines = filter_lines_by_path(
        read_landing_lines(spark, data_dir),
        {feed: CSV_PATTERNS[feed] for feed in feeds},
    )
    restore_deliveries(lines, landing_dir, feeds)
    load_landed_files(warehouse, landing_dir, feeds)
    return warehouse


def _ingest_and_read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return (
        _ingest_into_warehouse(spark, data_dir, [feed])
        .raw[feed]
        .read()
        .select("file_path", "line_no", *feed.columns)
    )
