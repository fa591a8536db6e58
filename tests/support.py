"""Helpers for comparing Spark results with expected rows and reference SQL."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.definitions import load_sql_definition


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns], strict=True)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}; missing: {missing[:5]}"


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows returned by the reference SQL.

    The reference SQL omits surrogate keys. Their values are arbitrary, so only their invariants are checked.
    """
    actual = df.toArrow()
    expected = run_reference_sql(name, data_dir)
    compared_columns = [column for column in df.columns if not column.endswith("_sk")]
    assert compared_columns == expected.column_names
    assert [_normalize_type(actual[column].type) for column in compared_columns] == [
        _normalize_type(column.type) for column in expected.columns
    ]
    assert_same_rows(actual.select(compared_columns), expected)
    for surrogate_key in set(df.columns) - set(compared_columns):
        _assert_valid_surrogate_key(actual, surrogate_key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def _assert_valid_surrogate_key(table: pa.Table, surrogate_key: str) -> None:
    """Assert that surrogate keys are positive and map one-to-one to (business key, version start) pairs."""
    entity = surrogate_key.removesuffix("_sk")
    start_columns = [
        name
        for name in ("effective_start_date", f"{entity}_version_start")
        if name in table.column_names
    ]
    date_columns = [
        name for name in ("snapshot_date", "run_date") if name in table.column_names
    ]
    assert all(key > 0 for key in table[surrogate_key].to_pylist())
    version_key = [f"{entity}_id", *start_columns]
    assert len(to_multiset(table.select([surrogate_key, *version_key]))) == len(
        to_multiset(table.select([surrogate_key]))
    )
    assert len(
        to_multiset(table.select([surrogate_key, *version_key, *date_columns]))
    ) == len(to_multiset(table.select([*version_key, *date_columns])))


def _normalize_type(column_type: pa.DataType) -> str:
    """Return a type label that ignores integer width and decimal precision.

    Zero-scale decimals are treated as integers because DuckDB returns them for integer sums.
    """
    if pa.types.is_decimal(column_type):
        return f"{column_type.scale} places" if column_type.scale else "whole"
    return "whole" if pa.types.is_integer(column_type) else str(column_type)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
