"""Tests for CSV parsing and ingestion of files delivered by stores. The malformed lines are synthetic."""

import gzip
import os
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import assert_same_rows
from tillhouse.feeds import CUSTOMERS, LOADED_AT, ORDER_ITEMS, ORDERS, USER_ACTIVITY
from tillhouse.ingest.loader import load_landed_files, watch_feed
from tillhouse.ingest.records import ARCHIVE_PATTERNS, has_text, is_record, parse_lines
from tillhouse.sources.inputs import LANDING_LINES_SCHEMA
from tillhouse.sources.landing import restore_deliveries
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.warehouse import Warehouse

LONG_NAME = 'a"b,' * 20_000

# Maps each input line to its expected parsed record, or to the reason it is rejected.
PARSE_CASES = {
    CUSTOMERS: {
        ' C1 , " Ann, ""A"" " ,\tUlm, 2024-02-29 ': (
            "C1",
            ' Ann, "A" ',
            "\tUlm",
            date(2024, 2, 29),
        ),
        ',"",a"b\\': (None, "", 'a"b\\', None),
        'C1,a,b,"2024-01-05",extra,': ("C1", "a", "b", date(2024, 1, 5)),
        'C1,"' + LONG_NAME.replace('"', '""') + '"': ("C1", LONG_NAME, None, None),
        'C1,"open,b,2024-01-05': "quoting",
        'C1,a,b,2024-01-05,"x"y': "quoting",
        'C1,a,b,""': "signup_date",
        "C1,a,b,2023-02-29": "signup_date",
        "C1,a,b,2024-1-5": "signup_date",
    },
    ORDERS: {
        "O1,C1,,-1.005": ("O1", "C1", None, Decimal("-1.01")),
        "O1,C1,,+099999999.994": ("O1", "C1", None, Decimal("99999999.99")),
        "O1,C1,,0.004" + "9" * 60: ("O1", "C1", None, Decimal("0.00")),
        "O1,C1,,99999999.995": "total_amount",
        "O1,C1,,1e2": "total_amount",
        "O1,C1,,.5": "total_amount",
        "O1,C1,soon,much": "order_date",
    },
    ORDER_ITEMS: {
        "I1,O1,P1,2.5": ("I1", "O1", "P1", 3),
        "I1,O1,P1,-9223372036854775808.4": ("I1", "O1", "P1", -(2**63)),
        "I1,O1,P1,9223372036854775807.5": "quantity",
        "I1,O1,P1,\N{ARABIC-INDIC DIGIT THREE}": "quantity",
    },
    USER_ACTIVITY: {
        "A1,C1,view,2025-03-09T02:30:00.5": (
            "A1",
            "C1",
            "view",
            datetime(2025, 3, 9, 2, 30, 0, 500000),
        ),
        "A1,C1,view,2025-03-09 24:00:00": "activity_time",
        "A1,C1,view,2025-03-09 10:00:00Z": "activity_time",
        "A1,C1,view,2025-03-09 10:00:00.1234567": "activity_time",
    },
}


def write_landing_file(
    path: Path, text: str, arrived_at: datetime = datetime(2025, 1, 1)
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    os.utime(path, (0, arrived_at.replace(tzinfo=UTC).timestamp()))


@pytest.mark.parametrize("feed", PARSE_CASES, ids=lambda feed: feed.name)
def test_lines_are_parsed_or_rejected_with_cause(cluster_spark, feed):
    lines = literal_dataframe(
        cluster_spark,
        enumerate(PARSE_CASES[feed], start=2),
        "line_no bigint, line_text string",
    )
    records = parse_lines(lines, feed).filter(is_record(has_text())).collect()
    actual = {
        row.line_text: row.cause or tuple(row[name] for name in feed.fields)
        for row in records
    }
    assert actual == PARSE_CASES[feed]


def test_each_landed_path_is_loaded_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    table = warehouse.raw[CUSTOMERS]
    initial_csv = (
        "\N{BYTE ORDER MARK}header\r\nC1,Ann,Ulm,\r\n\r\nC2,Bo,Ulm,never\r\nC3"
    )
    write_landing_file(landing_dir / "customers/2025/a+b.csv", initial_csv)
    write_landing_file(landing_dir / "customers/c.csv.tmp", "header\nC4\n")
    write_landing_file(landing_dir / "customers/d.csv.gz", "header\nC5\n")
    load_landed_files(warehouse, str(landing_dir), [CUSTOMERS])
    paths_before = set(Path(warehouse.root).rglob("*"))
    load_landed_files(warehouse, str(landing_dir), [CUSTOMERS])
    assert set(Path(warehouse.root).rglob("*")) == paths_before

    write_landing_file(
        landing_dir / "customers/2025/a+b.csv", "header\nC6\n", datetime(2025, 2, 1)
    )
    write_landing_file(
        landing_dir / "customers/old.csv", "header\nC7\n", datetime(2020, 1, 1)
    )
    load_landed_files(warehouse, str(landing_dir), [CUSTOMERS])
    load_landed_files(
        warehouse, str(landing_dir), [CUSTOMERS], patterns=ARCHIVE_PATTERNS
    )
    load_landed_files(
        warehouse,
        str(landing_dir),
        [CUSTOMERS],
        patterns={CUSTOMERS: r"customers/(old|c)\..*"},
    )
    assert_same_rows(
        table.read().select("file_path", "line_no", "customer_id", LOADED_AT),
        [
            ("customers/2025/a+b.csv", 2, "C1", datetime(2025, 1, 1)),
            ("customers/2025/a+b.csv", 5, "C3", datetime(2025, 1, 1)),
            ("customers/old.csv", 2, "C7", datetime(2020, 1, 1)),
            ("customers/d.csv.gz", 2, "C5", datetime(2025, 1, 1)),
            ("customers/c.csv.tmp", 2, "C4", datetime(2025, 1, 1)),
        ],
    )
    assert_same_rows(
        warehouse.load_errors.read(),
        [("customers", "customers/2025/a+b.csv", 4, "C2,Bo,Ulm,never", "signup_date")],
    )


def test_load_scans_each_line_once(warehouse, tmp_path):
    write_landing_file(
        tmp_path / "landing/order_items/items.csv.gz",
        "header\nI1,O,P,1\n\nI2,O,P,many\n",
    )
    stream = watch_feed(
        warehouse, str(tmp_path / "landing"), ORDER_ITEMS, ARCHIVE_PATTERNS[ORDER_ITEMS]
    )
    stream.awaitTermination()
    # Spark adds a micro-batch's rows to numInputRows on every scan, so a rescan would inflate the total.
    assert sum(progress.numInputRows for progress in stream.recentProgress) == 4
    assert (
        warehouse.raw[ORDER_ITEMS].read().count()
        == warehouse.load_errors.read().count()
        == 1
    )


def test_line_numbers_are_preserved_when_delivery_spans_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir / "order_items/plain.csv",
        "".join(f"I,O,P,{line_no}\n" for line_no in range(1, 1001)),
    )
    archived_rows = [
        ("order_items/old.csv", datetime(2024, 1, 1), n, f"I,O,P,{n}")
        for n in range(1, 1001)
        if n % 7
    ]
    restore_deliveries(
        literal_dataframe(session, archived_rows, LANDING_LINES_SCHEMA),
        str(landing_dir),
        piece_lines=300,
    )

    load_landed_files(warehouse, str(landing_dir), [ORDER_ITEMS])
    line_numbers = [
        *range(2, 1001),
        *[line_no for line_no in range(2, 1001) if line_no % 7],
    ]
    assert_same_rows(
        warehouse.raw[ORDER_ITEMS].read().select("line_no", "quantity"),
        [(n, n) for n in line_numbers],
    )


def test_partial_and_repeated_archive_restores_load_each_line_once(warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    archived_rows = [
        ("order_items/old.csv", datetime(2024, 1, 1), line_no, f"I,O,P,{line_no}")
        for line_no in range(1, 10)
    ]
    lines = literal_dataframe(warehouse.spark, archived_rows, LANDING_LINES_SCHEMA)
    for restore_batches in ([lines.filter("line_no < 5")], [lines, lines]):
        for batch in restore_batches:
            restore_deliveries(batch, landing_dir, [ORDER_ITEMS], piece_lines=5)
        load_landed_files(warehouse, landing_dir, [ORDER_ITEMS])
    assert_same_rows(
        warehouse.raw[ORDER_ITEMS].read().select("line_no", "quantity"),
        [(n, n) for n in range(2, 10)],
    )
