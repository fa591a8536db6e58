"""Predicate pushdown for joining a batch to a large table without a full scan.

The batch's keys become a filter that is pushed down to the scan. If the table is sorted by those keys, as it is
after compaction, Parquet skips the row groups and pages that cannot contain a match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import estimate_size_bytes, fits_broadcast

# Maximum number of values in a column's IN list. Above this, a min/max range filter is used.
MAX_IN_LIST_KEYS = 1000

# Maximum number of rows collected to the driver to build the IN lists.
_MAX_FETCHED_ROWS = 20_000
# With fewer table bytes per key than this, filtering would prune too few rows to pay off.
_TABLE_BYTES_PER_KEY = 64
_IN_LIST_TYPES = ("string", "int", "bigint", "date")


def narrowed(
    table: DataFrame, *key_sets: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Pre-filter ``table``, keeping every row that matches any of the ``key_sets``.

    Non-matching rows may remain, so an exact join must follow. A small table is returned unfiltered.

    Args:
        key_sets: DataFrames that each have a subset of the table's columns. They should be cheap to rescan.
        key_count: The total number of rows in the key sets, if known.
    """
    return build_key_filter(table, *key_sets, key_count=key_count)(table)


def build_key_filter(
    table: DataFrame, *key_sets: DataFrame, key_count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build the filter that ``narrowed`` applies to ``table``, reusable on any DataFrame with the same key columns."""
    if (
        not key_sets
        or fits_broadcast(table)
        or (key_count or 0) * _TABLE_BYTES_PER_KEY > estimate_size_bytes(table)
    ):
        return lambda df: df
    predicate = " OR ".join(
        f"({_build_key_predicate(keys_df)})" for keys_df in key_sets
    )
    if not all(map(fits_broadcast, key_sets)):
        return lambda df: df.filter(predicate)
    return lambda df: _filter_by_key_sets(df.filter(predicate), key_sets).select(
        *df.columns
    )


def _filter_by_key_sets(df: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Return the rows that match any of the small ``key_sets``, using broadcast joins to avoid shuffling ``df``."""
    if len(key_sets) == 1:
        return df.join(
            F.broadcast(key_sets[0].distinct()), key_sets[0].columns, "left_semi"
        )
    flags = [f"_in_set_{index}" for index in range(len(key_sets))]
    for flag, keys_df in zip(flags, key_sets, strict=True):
        df = df.join(
            F.broadcast(keys_df.distinct().withColumn(flag, F.lit(True))),
            keys_df.columns,
            "left",
        )
    return df.filter(" OR ".join(flags))


def _build_key_predicate(keys_df: DataFrame) -> str:
    """Build a SQL predicate that matches every row of ``keys_df`` that has no nulls."""
    column_types = {
        name: dtype for name, dtype in keys_df.dtypes if dtype in _IN_LIST_TYPES
    }
    if not column_types:
        return "true"
    keys_df = keys_df.dropna().select(*column_types)
    fetched_keys = keys_df.limit(_MAX_FETCHED_ROWS).toArrow()
    if not len(fetched_keys):
        return "false"
    is_complete = len(fetched_keys) < _MAX_FETCHED_ROWS
    if is_complete:
        column_values = [
            sorted(column.unique().to_pylist()) for column in fetched_keys.columns
        ]
    else:
        column_values = keys_df.agg(
            *[F.array(F.min(name), F.max(name)) for name in column_types]
        ).first()

    predicates = []
    for (name, dtype), values in zip(column_types.items(), column_values, strict=True):
        if is_complete and len(values) <= MAX_IN_LIST_KEYS:
            predicates.append(
                f"`{name}` IN ({', '.join(_to_sql_literal(value, dtype) for value in values)})"
            )
        else:
            predicates.append(
                f"`{name}` >= {_to_sql_literal(values[0], dtype)} AND `{name}` <= {_to_sql_literal(values[-1], dtype)}"
            )
    return " AND ".join(predicates)


def _to_sql_literal(value: object, dtype: str) -> str:
    """Render ``value`` as a SQL literal of type ``dtype``, hex-encoded so that it never needs escaping."""
    return f"CAST(CAST(X'{str(value).encode().hex()}' AS string) AS {dtype})"
