"""Rebuild per-customer tables from the full raw history.

Unlike incremental loads, a rebuild has only one version of each customer, so totals include all of that
customer's facts. Each rebuild overwrites any previous output for the same date.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.curated.customers import customer_profiles, customer_snapshot
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.quality.full_load import FullLoad
from tillhouse.sources.warehouse import Warehouse


def rebuild_profiles(warehouse: Warehouse, load: FullLoad, as_of: date) -> None:
    """Rebuild and publish all customer 360 profiles for ``as_of``."""
    profiles = customer_profiles(
        _customers_with_surrogate_keys(load),
        load.orders,
        load.activity,
        as_of,
        "customer_id",
    )
    warehouse.rebuilt_customer_360.publish(as_of, profiles)


def rebuild_snapshot(warehouse: Warehouse, load: FullLoad, as_of: date) -> None:
    """Rebuild and publish the snapshot of each customer's order count, spend and churn flag for ``as_of``."""
    snapshot = customer_snapshot(
        _customers_with_surrogate_keys(load),
        load.sales,
        load.activity,
        as_of,
        "customer_id",
    )
    warehouse.rebuilt_customer_summary.publish(as_of, snapshot)


def _customers_with_surrogate_keys(load: FullLoad) -> DataFrame:
    return with_surrogate_keys(load.customers, "customer_id", "customer_sk")
