"""Parsing for the stores' CSV dialect: field splitting and strict type conversion.

Spark's CSV reader cannot be configured for this dialect. It repairs malformed quoting instead of reporting it,
trims tabs as well as spaces, and accepts loosely formatted numbers and dates such as ``12,50`` or ``2024-1-5``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf' *+(?:{_QUOTED_FIELD_PATTERN} *+|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted number, date and timestamp formats.
_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,6}})?"
)


def split_line(line: Column) -> Column:
    """Split a line into raw fields. Return null if a quoted field is unterminated or has trailing text."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
    )


def unquote_field(raw_field: Column) -> Column:
    """Trim and unquote a raw field. An unquoted empty field becomes null; a quoted empty field becomes ''."""
    trimmed = F.trim(raw_field)
    unquoted = trimmed.substr(F.lit(2), F.length(trimmed) - 2)
    return F.when(
        trimmed.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(trimmed != "", trimmed)


def try_parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid. Numbers round half away from zero."""

    def text_if_matches(pattern: str) -> Column:
        return F.when(text.rlike(rf"\A{pattern}\z"), text)

    match data_type:
        case StringType():
            return text
        case DateType():
            return text_if_matches(_DATE_PATTERN).try_cast(data_type)
        case TimestampNTZType():
            return text_if_matches(_TIMESTAMP_PATTERN).try_cast(data_type)
        case DecimalType():
            return text_if_matches(_NUMBER_PATTERN).try_cast(data_type)
        case LongType():
            return (
                text_if_matches(_NUMBER_PATTERN)
                .try_cast(DecimalType(20, 0))
                .try_cast(data_type)
            )
    raise TypeError(f"no CSV conversion to {data_type.simpleString()}")
