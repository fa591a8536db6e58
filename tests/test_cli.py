"""End-to-end tests that run the warehouse jobs through the CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows
from tillhouse.cli import main
from tillhouse.sources.warehouse import Warehouse

FILES = {
    "customers": "C1,Ann,Ulm,2025-01-01",
    "products": "P1,Kite,toys,12.50",
    "orders": "O1,C1,2025-06-01,25",
    "order_items": "I1,O1,P1,2",
    "user_activity": "A1,C1,view,2025-06-01 10:00:00",
}

ALERTS = []


def test_runs_pipeline_from_landing_files_to_sql_results(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    for feed, line in FILES.items():
        (landing_dir / feed).mkdir(parents=True)
        (landing_dir / feed / "first.csv").write_text(f"header\n{line}\n")
    with pytest.raises(SystemExit, match="no star"):
        main(["kpis", warehouse_dir])

    (landing_dir / "orders/first.csv").rename(landing_dir / "orders/first.txt")
    main(
        [
            "ingest",
            warehouse_dir,
            "--landing",
            str(landing_dir),
            "--pattern",
            r"orders=.*\.txt",
        ]
    )
    main(["cycle", warehouse_dir, "--once", "2025-06-30"])
    main(["anomalies", warehouse_dir, "--date", "2025-06-30"])
    for query, expected in {
        "SELECT concat(category, ' ', total_revenue) FROM kpi_category_revenue": "TOYS 25.00",
        "SELECT name FROM fact_sales JOIN dim_customer USING (customer_sk)": "A***",
        "SELECT rule_name FROM anomaly_rule_hits": "LOW_ACTIVITY",
    }.items():
        main(["sql", warehouse_dir, query])
        assert expected in capsys.readouterr().out

    main(["compact", warehouse_dir])
    assert [
        "merged" in path.name
        for path in (tmp_path / "warehouse/curated/fact_sales").iterdir()
    ] == [True]
    main(["kpis", warehouse_dir])
    assert_same_rows(
        Warehouse(spark, warehouse_dir)
        .kpis["category_revenue"]
        .latest()
        .select("category"),
        [("TOYS",)],
    )


@pytest.mark.usefixtures("spark")
def test_failed_command_calls_configured_alert_handler(tmp_path):
    with pytest.raises(AnalysisException):
        options = [
            "--data",
            str(tmp_path / "absent"),
            "--dates",
            "2025-06-30",
            "--alert",
            f"{__name__}:ALERTS.append",
        ]
        main(["backfill", str(tmp_path), *options])
    assert [(alert.job, alert.message[:33]) for alert in ALERTS] == [
        ("backfill", "PIPELINE FAILED: [PATH_NOT_FOUND]")
    ]
