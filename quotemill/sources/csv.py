"""Parsing and validation for the two positional CSV formats: daily prices and stock listings.

Fields are read by position and never trimmed, and extra fields are ignored. Any line that starts
with ``ticker,`` is treated as a header, so headerless and concatenated files both work.
The line-level functions accept batch and streaming DataFrames, and validation preserves other columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    inline,
    raise_error,
    struct,
    when,
)

from quotemill.functions.parsing import (
    parse_date,
    parse_price,
    parse_volume,
    split_fields,
    unquote,
)
from quotemill.sources.schemas import PRICE_COLUMNS, STOCK_COLUMNS
from quotemill.sources.text import read_lines

HEADER_PREFIX = "ticker,"

_REQUIRED_PRICE_FIELDS = {
    "close": parse_price,
    "volume": parse_volume,
    "date": parse_date,
}
_OPTIONAL_PRICE_FIELDS = ("open", "adj_close", "low", "high")


def is_header() -> Column:
    """Return a predicate that is true when ``line`` is a header."""
    return col("line").startswith(HEADER_PREFIX)


def is_malformed() -> Column:
    """Return a predicate that is true when a line failed validation."""
    return col("reason").isNotNull()


def drop_headers(df: DataFrame) -> DataFrame:
    """Filter out header lines."""
    return df.filter(~is_header())


def validate_price_lines(df: DataFrame) -> DataFrame:
    """Add the typed price columns and an error ``reason``, which is null for valid lines.

    The reason names the first failed check: ``fields`` (invalid quoting or fewer than eight fields),
    ``ticker``, ``close``, ``volume`` or ``date``. An unparseable open, adjusted close, low or high
    becomes null without failing validation. Headers are never flagged as malformed.
    """
    fields_df = _with_fields(df, PRICE_COLUMNS)
    typed_df = _evaluate_once(
        fields_df,
        {name: parse(col(name)) for name, parse in _REQUIRED_PRICE_FIELDS.items()},
    )
    reason = _layout_error_reason()
    for name in _REQUIRED_PRICE_FIELDS:
        reason = reason.when(col(name).isNull(), name)
    optional_cols = {name: parse_price(col(name)) for name in _OPTIONAL_PRICE_FIELDS}
    return typed_df.withColumns(optional_cols).select(
        *df.columns, *PRICE_COLUMNS, reason.alias("reason")
    )


def validate_stock_lines(df: DataFrame) -> DataFrame:
    """Add the stock columns and an error ``reason``: ``fields``, ``ticker``, or null for valid lines."""
    return _with_fields(df, STOCK_COLUMNS).select(
        *df.columns, *STOCK_COLUMNS, _layout_error_reason().alias("reason")
    )


def typed_prices(df: DataFrame, strict: bool = False) -> DataFrame:
    """The quotes in price lines. Malformed lines are skipped, or with ``strict`` fail the query."""
    return _filter_valid_records(validate_price_lines(drop_headers(df)), strict).select(
        *PRICE_COLUMNS
    )


def parse_stock_lines(df: DataFrame, strict: bool = False) -> DataFrame:
    """The listings in directory lines. Malformed lines are skipped, or with ``strict`` fail the query."""
    return _filter_valid_records(validate_stock_lines(drop_headers(df)), strict).select(
        *STOCK_COLUMNS
    )


def read_prices(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read quotes from the price CSV files under ``path``; see :func:`typed_prices`."""
    return typed_prices(read_lines(spark, path), strict)


def read_stocks(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read listings from the stock CSV files under ``path``; see :func:`parse_stock_lines`."""
    return parse_stock_lines(read_lines(spark, path), strict)


def _with_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the leading fields as string columns, plus a ``complete`` flag that is true if all are present."""
    split_df = _evaluate_once(df, {"fields": split_fields(col("line"))})
    field_cols = {
        name: unquote(get("fields", position)) for position, name in enumerate(names)
    }
    return split_df.withColumns(
        {**field_cols, "complete": get("fields", len(names) - 1).isNotNull()}
    )


def _layout_error_reason() -> Column:
    """Return the validation checks shared by both formats as an extensible ``when`` chain."""
    return (
        when(is_header(), None)
        .when(~col("complete"), "fields")
        .when(col("ticker") == "", "ticker")
    )


def _evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, using a single-row generator to avoid repeated evaluation.

    Catalyst inlines a projected expression into every filter that references it, which would split
    and regex-match each line a dozen times. A generator acts as an optimization barrier.
    """
    record = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], inline(array(record))
    )


def _filter_valid_records(validated_df: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return validated_df.filter(~is_malformed())
    error = raise_error(format_string("Malformed line (%s): %s", "reason", "line"))
    # Make every column depend on the check so that no downstream filter or projection can bypass it.
    record = when(is_malformed(), error).otherwise(struct(*validated_df.columns))
    return validated_df.select(inline(array(record)))
