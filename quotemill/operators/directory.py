"""Look up ticker attributes in the stock directory.

Strings are matched exactly, null attributes become empty strings, and ``N/A`` is treated as a regular
value. Listings are deduplicated; a ticker listed under two sectors or names is counted in both.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotemill.functions.dates import trade_year
from quotemill.operators.quotes import filter_valid_quotes
from quotemill.skew import join_lookup
from quotemill.sources.scratch import checkpoint

# Placeholder values that the directory uses for an unknown sector or industry.
UNCLASSIFIED_VALUES = ("", "N/A")


def select_stock_attributes(stocks: DataFrame, *attributes: str) -> DataFrame:
    """Return the distinct combinations of ``ticker`` and the given attributes."""
    return (
        stocks.filter(col("ticker").isNotNull())
        .select("ticker", *attributes)
        .fillna("", attributes)
        .distinct()
    )


def select_classified_stocks(stocks: DataFrame, attribute: str) -> DataFrame:
    """Like :func:`select_stock_attributes`, but exclude listings whose attribute is unknown."""
    return select_stock_attributes(
        stocks.filter(~col(attribute).isin(*UNCLASSIFIED_VALUES)), attribute
    )


def with_attributes(df: DataFrame, stocks: DataFrame, *attributes: str) -> DataFrame:
    """Join directory attributes to rows already aggregated per ticker, dropping unlisted tickers.

    For raw quotes, which can be heavily skewed by ticker, use :func:`enrich_quotes`.
    """
    return df.join(select_stock_attributes(stocks, *attributes), "ticker")


def with_sector(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the ``sector`` column; see :func:`with_attributes`."""
    return with_attributes(df, stocks, "sector")


def with_company(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the company ``name`` column; see :func:`with_attributes`."""
    return with_attributes(df, stocks, "name")


def enrich_quotes(prices: DataFrame, stocks: DataFrame, *attributes: str) -> DataFrame:
    """Add directory attributes and ``year`` to each valid quote, dropping unlisted tickers."""
    enriched = join_lookup(
        filter_valid_quotes(prices),
        checkpoint(select_stock_attributes(stocks, *attributes)),
        ["ticker"],
    )
    return enriched.withColumn("year", trade_year(col("date")))
