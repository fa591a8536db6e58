"""Role-based masking of customer names for all roles except the administrator.

Masking is a read-time projection; the stored dimension still contains full names. It is only effective
if users are given this view and have no direct access to the warehouse directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Warehouse

UNMASKED_ROLES = frozenset({"ADMIN"})


def mask_column(df: DataFrame, column: str, role: str) -> DataFrame:
    """Mask ``column`` as its first character plus '***' unless ``role`` is exempt. Nulls are preserved."""
    if role in UNMASKED_ROLES:
        return df
    return df.withColumn(column, F.concat(F.substring(column, 1, 1), F.lit("***")))


def customer_view(warehouse: Warehouse, role: str) -> DataFrame:
    """Return all versions in the customer dimension, with names masked according to ``role``."""
    return mask_column(warehouse.dim_customer.read(), "name", role)
