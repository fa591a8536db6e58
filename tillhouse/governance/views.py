"""Temporary views that expose the warehouse tables to SQL queries."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics.mart import get_kpi_builders
from tillhouse.curated.star import get_last_star_run, get_merge_targets
from tillhouse.governance.masking import UNMASKED_ROLES, mask_column
from tillhouse.sources.warehouse import Warehouse


def run_sql(
    warehouse: Warehouse, statement: str, role: str, as_of: date | None = None
) -> DataFrame:
    """Refresh the referenced views and execute ``statement``, so it always reads the last completed pipeline run."""
    register_views(
        warehouse, role, as_of, wanted=lambda name: name in statement.lower()
    )
    return warehouse.spark.sql(statement)


def register_views(
    warehouse: Warehouse,
    role: str,
    as_of: date | None = None,
    wanted: Callable[[str], bool] = lambda name: True,
) -> list[str]:
    """Register the temporary views that ``role`` may access and return their names.

    All roles get the star schema, its five ``kpi_`` views, the latest profiles and the anomaly hits. The validated
    tables and logs contain full names, so they are restricted to unmasked roles. Views are pinned to the last successful
    star schema run, even while another is being written; call again to refresh. KPIs need not be published first.

    Args:
        as_of: Reference date for the snapshot and recent activity used by the KPIs. Defaults to the last run date.
    """
    run = get_last_star_run(warehouse)
    view_builders: dict[str, Callable[[], DataFrame]] = {
        **{
            table.name: partial(table.read, run.label)
            for table in get_merge_targets(warehouse)
        },
        **{
            table.name: table.read
            for table in (warehouse.dim_date, warehouse.anomaly_hits)
        },
        **{
            f"kpi_{name}": partial(_drop_month_number, kpi)
            for name, kpi in get_kpi_builders(warehouse, run, as_of).items()
        },
        warehouse.customer_360.name: warehouse.customer_360.latest,
    }
    pii_view_builders = {
        table.name: partial(table.read, run.label) for table in warehouse.valid.values()
    }
    pii_view_builders |= {
        table.name: table.read
        for table in (warehouse.exception_log, warehouse.load_errors)
    }
    if role in UNMASKED_ROLES:
        view_builders |= pii_view_builders
    else:
        for name in filter(wanted, pii_view_builders):
            warehouse.spark.catalog.dropTempView(name)

    view_names = sorted(filter(wanted, view_builders))
    for name in view_names:
        df = view_builders[name]()
        (
            mask_column(df, "name", role) if "name" in df.columns else df
        ).createOrReplaceTempView(name)
    return view_names


def _drop_month_number(kpi: Callable[[], DataFrame]) -> DataFrame:
    """Build the KPI and drop the month number, which only the mart keeps alongside the month name."""
    return kpi().drop("month")
