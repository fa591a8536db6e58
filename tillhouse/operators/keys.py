"""Surrogate key generation without a global sort or a scan of existing keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the key range reserved for each dimension load. A long holds nine million such ranges.
KEYS_PER_LOAD = 10**12

_NUM_BUCKETS = 4096


def with_surrogate_keys(
    df: DataFrame, business_key: str, surrogate_key: str, load_index: int = 0
) -> DataFrame:
    """Add a positive, unique ``surrogate_key`` column, greater than all keys from loads before ``load_index``.

    ``business_key`` must be unique in ``df``. Rows are hashed into buckets by business key and numbered
    within each bucket, and the buckets' sequences are interleaved. The keys are independent of
    partitioning and row order, so they are stable across task retries.
    """
    bucket = f"pmod(xxhash64({business_key}), {_NUM_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {business_key})"
    first_key = load_index * KEYS_PER_LOAD + 1
    return df.selectExpr(
        "*",
        f"{first_key}L + ({row_number} - 1L) * {_NUM_BUCKETS} + {bucket} AS {surrogate_key}",
    )


def load_index_from_key(surrogate_key: str) -> Column:
    """Return the zero-based index of the load that assigned a surrogate key."""
    return F.expr(f"({surrogate_key} - 1) DIV {KEYS_PER_LOAD}")
