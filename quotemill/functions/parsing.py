"""Strict CSV parsing. Each parser returns null for invalid input.

Spark's casts alone are too permissive for validation: they trim whitespace and accept ``1d``,
``NaN`` and ``2016-1-4``. Its CSV reader likewise repairs malformed quoting instead of reporting it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from quotemill.functions.numbers import finite_or_null

# Accepted formats. Quantifiers are possessive, so matching takes linear time and constant
# stack space on lines of any length.
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid, zero-padded ``yyyy-MM-dd`` date."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed.

    Each field must either contain no double quotes or be fully enclosed in them, with inner quotes
    doubled. Lines without quotes, by far the most common case, skip the regex checks.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape its inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
