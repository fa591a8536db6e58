"""Tests for the quality stage on hand-written rows: rules, tie-breaking, partial updates, restarts and late parents."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.shops import append_rows
from tests.support import assert_same_rows
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.quality.stage import QUALITY_JOB, run_quality, get_downstream_run
from tillhouse.sources.runs import JobLog

RUN_DATES = [date(2025, 1, day) for day in range(1, 5)]
LOAD_TIMESTAMPS = [datetime(2025, 1, day, 8, 0, 0, 123456) for day in range(1, 5)]
TEN, TWENTY = Decimal("10.00"), Decimal("20.00")


def run_validation(warehouse, day_index: int, tables, **options):
    """Run the quality stage on rows loaded on or before ``RUN_DATES[day_index]``."""
    return run_quality(
        warehouse,
        tables,
        RUN_DATES[day_index],
        loaded_before=RUN_DATES[day_index + 1],
        **options,
    )


def test_keeps_latest_valid_row_and_logs_first_error_per_invalid_row(warehouse):
    customers = [
        ("C1", "Zed", "Aue", RUN_DATES[0], None),
        ("C1", "Ann", "Ulm", RUN_DATES[0], LOAD_TIMESTAMPS[0]),
        ("C1", "Ann", "gießen", RUN_DATES[0], LOAD_TIMESTAMPS[0]),
        ("C1", " ", None, RUN_DATES[0], LOAD_TIMESTAMPS[1]),
        ("C1", " ", None, RUN_DATES[0], LOAD_TIMESTAMPS[1]),
        ("", "\t", " Ulm", RUN_DATES[0], None),
        (None, None, None, None, None),
    ]
    run_validation(warehouse, 1, append_rows(warehouse.root, {CUSTOMERS: customers}))

    valid_df = warehouse.valid[CUSTOMERS].read().select("customer_id", "name", "city")
    assert_same_rows(valid_df, [("C1", "Ann", "GIESSEN"), ("", "\t", " ULM")])
    errors = warehouse.exception_log.read().orderBy("business_key").collect()
    assert [entry.error_message for entry in errors] == [
        "Missing customer_id",
        *["Missing or empty full_name"] * 2,
    ]
    assert len({entry.error_id for entry in errors if entry.recorded_at}) == 3
    assert json.loads(errors[1].rejected_record) == {
        "customer_id": "C1",
        "name": " ",
        "signup_date": "2025-01-01",
        "_load_timestamp": "2025-01-02T08:00:00.123456",
    }


def test_product_upsert_updates_only_price_and_category_and_empty_run_is_noop(
    warehouse,
):
    tables = {
        PRODUCTS: [
            ("P1", "Kite", "toys", TEN, LOAD_TIMESTAMPS[0]),
            ("P1", "Renamed", "sport", TWENTY, LOAD_TIMESTAMPS[1]),
        ]
    }
    tables = append_rows(warehouse.root, tables)
    assert run_validation(warehouse, 0, tables).number == 1
    assert run_validation(warehouse, 1, tables).number == 2
    assert run_validation(warehouse, 1, tables) is None
    assert_same_rows(
        warehouse.valid[PRODUCTS].read(),
        [
            (
                "P1",
                "Kite",
                "SPORT",
                TWENTY,
                LOAD_TIMESTAMPS[0],
                RUN_DATES[0],
                RUN_DATES[1],
            )
        ],
    )


def test_failed_run_is_not_visible_downstream_and_resumes_on_next_call(
    warehouse, monkeypatch
):
    tables = {
        CUSTOMERS: [
            ("C1", "Ann", "Ulm", RUN_DATES[0], LOAD_TIMESTAMPS[0]),
            ("C2", None, "Ulm", RUN_DATES[0], LOAD_TIMESTAMPS[0]),
        ],
        ORDERS: [
            ("O1", "C1", RUN_DATES[0], TEN, LOAD_TIMESTAMPS[0]),
            ("O1", "C1", RUN_DATES[1], TWENTY, LOAD_TIMESTAMPS[1]),
        ],
    }
    tables = append_rows(warehouse.root, tables)

    def raise_storage_error(*_, **__):
        raise OSError("the storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.valid[ORDERS], "upsert", raise_storage_error)
        run_validation(warehouse, 0, tables)
    assert get_downstream_run(warehouse, RUN_DATES[0]).number == 0
    assert (
        warehouse.job_log(QUALITY_JOB).attempts().first().message
        == "PIPELINE FAILED: the storage is away"
    )

    run_validation(warehouse, 1, tables)
    assert_same_rows(
        warehouse.valid[ORDERS].read(),
        [
            (
                "O1",
                "C1",
                RUN_DATES[0],
                TWENTY,
                LOAD_TIMESTAMPS[0],
                RUN_DATES[0],
                RUN_DATES[1],
            )
        ],
    )
    assert_same_rows(warehouse.exception_log.read().select("business_key"), [("C2",)])


def test_late_arriving_customer_resolves_orphaned_order_and_item_in_one_run(warehouse):
    tables = {
        CUSTOMERS: [("C1", "Ann", "Ulm", RUN_DATES[0], LOAD_TIMESTAMPS[1])],
        PRODUCTS: [("P1", "Kite", "toys", TEN, LOAD_TIMESTAMPS[0])],
        ORDERS: [
            (f"O{n}", customer_id, RUN_DATES[0], TEN, LOAD_TIMESTAMPS[0])
            for n, customer_id in enumerate([None, "C1", "never"])
        ],
        ORDER_ITEMS: [("I1", "O1", "P1", 1, LOAD_TIMESTAMPS[0])],
    }
    tables = append_rows(warehouse.root, tables)
    for day_index in (0, 1):
        run_validation(warehouse, day_index, tables, retry_orphans=True)
    assert_same_rows(
        warehouse.valid[ORDER_ITEMS].read().select("order_item_id", "inserted_on"),
        [("I1", RUN_DATES[1])],
    )
    assert_same_rows(warehouse.held[ORDERS].read().select("order_id"), [("O2",)])
    assert_same_rows(warehouse.exception_log.read().select("business_key"), [("O0",)])


def test_appended_rows_are_processed_exactly_once_regardless_of_load_timestamp(
    warehouse,
):
    def make_customer(
        number: int, loaded_at: datetime | None, name: str | None = "Ann"
    ) -> tuple:
        return f"C{number}", name, "Ulm", RUN_DATES[0], loaded_at

    run_validation(
        warehouse,
        1,
        append_rows(
            warehouse.root,
            {
                CUSTOMERS: [
                    make_customer(0, LOAD_TIMESTAMPS[1]),
                    make_customer(1, LOAD_TIMESTAMPS[3]),
                ]
            },
        ),
    )
    late_rows = [
        make_customer(2, LOAD_TIMESTAMPS[1]),
        make_customer(3, LOAD_TIMESTAMPS[0]),
        make_customer(4, None),
        make_customer(5, LOAD_TIMESTAMPS[0], name=None),
    ]
    tables = append_rows(warehouse.root, {CUSTOMERS: late_rows})
    run_validation(warehouse, 2, tables)
    assert run_quality(warehouse, tables, RUN_DATES[3]).number == 3
    assert run_quality(warehouse, tables, RUN_DATES[3]) is None

    written_df = warehouse.valid[CUSTOMERS].written().select("customer_id", "merged_on")
    assert_same_rows(
        written_df,
        [
            ("C0", RUN_DATES[1]),
            ("C1", RUN_DATES[3]),
            ("C2", RUN_DATES[2]),
            ("C3", RUN_DATES[2]),
            ("C4", RUN_DATES[2]),
        ],
    )
    assert_same_rows(warehouse.exception_log.read().select("business_key"), [("C5",)])

    first_file, second_file = sorted(Path(warehouse.root).glob("raw */*.parquet"))
    first_file.write_bytes(second_file.read_bytes())
    with pytest.raises(ValueError, match="has changed since it was read"):
        run_quality(warehouse, tables, RUN_DATES[3])


def test_summary_preserves_read_position_and_avoids_reading_older_runs(
    warehouse, monkeypatch
):
    def make_customer(number: int, loaded_at: datetime) -> tuple:
        return f"C{number}", "Ann", "Ulm", RUN_DATES[0], loaded_at

    def raise_storage_error() -> None:
        raise OSError("the storage is away")

    monkeypatch.setattr("tillhouse.quality.stage.RUNS_PER_SUMMARY", 2)
    rows = {
        CUSTOMERS: [
            make_customer(0, LOAD_TIMESTAMPS[0]),
            make_customer(1, LOAD_TIMESTAMPS[3]),
        ],
        PRODUCTS: [("P1", "Kite", "toys", TEN, None)],
    }
    tables = append_rows(warehouse.root, rows)
    run_validation(warehouse, 0, tables)
    run_validation(
        warehouse,
        1,
        append_rows(
            warehouse.root, {CUSTOMERS: [make_customer(2, LOAD_TIMESTAMPS[1])]}
        ),
    )
    # The run that writes the summary fails and omits the products feed, but must still preserve its read position.
    append_rows(warehouse.root, {CUSTOMERS: [make_customer(3, LOAD_TIMESTAMPS[2])]})
    with pytest.raises(OSError):
        run_validation(
            warehouse,
            2,
            {CUSTOMERS: tables[CUSTOMERS]},
            before_stage=raise_storage_error,
        )

    runs_read = set()
    original_details = JobLog.details
    monkeypatch.setattr(
        JobLog,
        "details",
        lambda log, run: runs_read.add(run.number) or original_details(log, run),
    )
    assert run_quality(warehouse, tables, RUN_DATES[3]).number == 4
    assert runs_read == {3}
    assert run_quality(warehouse, tables, RUN_DATES[3]) is None

    written_df = warehouse.valid[CUSTOMERS].written().select("customer_id", "merged_on")
    assert_same_rows(
        written_df,
        [
            ("C0", RUN_DATES[0]),
            ("C1", RUN_DATES[3]),
            ("C2", RUN_DATES[1]),
            ("C3", RUN_DATES[2]),
        ],
    )
    assert_same_rows(
        warehouse.valid[PRODUCTS].written().select("merged_on"), [(RUN_DATES[0],)]
    )
