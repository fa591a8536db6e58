"""Exact monetary arithmetic. Amounts use decimal types, so totals never depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"

_CENT = Decimal("0.01")
_HALF_CENT = Decimal("0.005")


def total(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or null if there are no rows."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def line_amount(quantity: str, price: str) -> Column:
    """Multiply quantity by unit price."""
    return (F.col(quantity) * F.col(price)).cast(MONEY_TYPE)


def rounded_ratio(amount: Column, count: Column) -> Column:
    """Divide a non-negative amount by a count, rounding half up to two decimals. Return null if the count is 0.

    Spark rounds a high-precision decimal quotient to six places, and rounding it again can be off by a cent
    for large counts. Subtracting the remainder first makes the division exact.
    """
    divisor = F.nullif(count, F.lit(0))
    adjusted_amount = amount.cast("decimal(34,2)") + divisor * F.lit(_HALF_CENT)
    return (
        (adjusted_amount - adjusted_amount % (divisor * F.lit(_CENT))) / divisor
    ).cast(MONEY_TYPE)


def percentage(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count``, rounded half up to two decimals; null if the total is 0."""
    return rounded_ratio(count * 100, total_count)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding. Return null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_percentage(current: Column, previous: Column) -> Column:
    """Return the unrounded percentage change, or null if ``previous`` is null or 0."""
    return safe_divide(current - previous, previous) * 100
