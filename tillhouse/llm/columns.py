"""Column expressions shared across operators."""

import string
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INDEX_BITS = 31


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return F.unhex(F.sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is reused or referenced in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` less than ``value`` using binary search. ``bounds`` must be sorted in ascending order."""
    return _binary_search(
        F.from_json(F.lit(str(list(bounds))), "array<bigint>"),
        value,
        len(bounds).bit_length() + 1,
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check if a sorted, null-free array contains ``value`` using binary search. Bind the array with ``let`` first."""
    return F.get(
        sorted_array, _binary_search(sorted_array, value, _INDEX_BITS)
    ).eqNullSafe(value)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = _temp_column_name()
    return _flatten_struct(rows.withColumn(temp_name, struct_col), temp_name)


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_row(rows: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``result_cols``."""
    temp_name = _temp_column_name()
    struct_col = F.struct(
        *[column.alias(field) for field, column in result_cols.items()]
    )
    return _flatten_struct(rows.select("row.*", struct_col.alias(temp_name)), temp_name)


def _binary_search(sorted_array: Column, value: Column, num_bits: int) -> Column:
    """Count the elements less than ``value`` in a sorted array with fewer than ``2 ** num_bits`` elements."""

    def advance_index(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(sorted_array, index + step - 1) < value, step
        ).otherwise(0)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(num_bits))]), F.lit(0), advance_index
    )


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
