"""SQL predicates used by the data quality rules. They never evaluate to null."""


def is_missing(column: str) -> str:
    """Match null values. An empty string does not count as missing."""
    return f"{column} IS NULL"


def is_blank(column: str) -> str:
    """Match null, empty or space-only strings. Tabs and other whitespace do not count as blank."""
    return f"{column} IS NULL OR trim({column}) = ''"


def is_not_positive(column: str) -> str:
    """Match null, zero or negative values."""
    return f"{column} IS NULL OR {column} <= 0"
