"""Filter quotes and deduplicate the price history to one row per ticker and date."""

import datetime
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, year

from quotemill.functions.dates import DateLike, date_literal
from quotemill.functions.numbers import is_finite, is_positive
from quotemill.skew import repartition_by_row_count

# Default reporting period (both bounds inclusive) and trend years.
PERIOD_START = datetime.date(2008, 1, 1)
PERIOD_END = datetime.date(2018, 12, 31)
TREND_YEARS = (2016, 2017, 2018)

REPORT_COLUMNS = ("ticker", "close", "volume", "date")


def select_price_columns(prices: DataFrame) -> DataFrame:
    """Select the four columns that the reports need."""
    return prices.select(*REPORT_COLUMNS)


def with_adjusted_close(prices: DataFrame) -> DataFrame:
    """Replace ``close`` with the adjusted close, so reports account for splits and dividends."""
    return prices.withColumn("close", col("adj_close"))


def filter_by_period(
    prices: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Keep rows dated from ``start`` to ``end`` inclusive. ``None`` leaves that side unbounded."""
    if start is not None:
        prices = prices.filter(col("date") >= date_literal(start))
    if end is not None:
        prices = prices.filter(col("date") <= date_literal(end))
    return prices


def filter_after_date(prices: DataFrame, cutoff_date: DateLike) -> DataFrame:
    """Keep rows dated strictly after ``cutoff_date``."""
    return prices.filter(col("date") > date_literal(cutoff_date))


def filter_by_years(prices: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep rows dated in one of ``years``. The enclosing date range is pushed down to the scan."""
    prices_in_range = filter_by_period(
        prices, datetime.date(min(years), 1, 1), datetime.date(max(years), 12, 31)
    )
    has_gaps = len(set(years)) <= max(years) - min(years)
    return (
        prices_in_range.filter(year("date").isin(list(years)))
        if has_gaps
        else prices_in_range
    )


def is_valid_quote() -> Column:
    """Return a predicate for rows with a non-null ticker, date and volume and a finite close."""
    return _all_not_null(*REPORT_COLUMNS) & is_finite(col("close"))


def filter_valid_quotes(prices: DataFrame) -> DataFrame:
    """Keep valid quotes, including duplicates and non-positive closes."""
    return prices.filter(is_valid_quote())


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a finite positive close, as required for price ratios."""
    return prices.filter(_all_not_null("ticker", "date") & is_positive(col("close")))


def filter_positive_volumes(prices: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a positive volume, regardless of the close."""
    return prices.filter(_all_not_null("ticker", "date") & (col("volume") > 0))


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return each ticker's highest finite positive ``close`` per ``date``."""
    return (
        filter_positive_closes(prices)
        .groupBy("ticker", "date")
        .agg(F.max("close").alias("close"))
    )


def daily_volumes(prices: DataFrame) -> DataFrame:
    """Return each ticker's highest non-negative ``volume`` per ``date``."""
    valid_rows = prices.filter(_all_not_null("ticker", "date") & (col("volume") >= 0))
    return valid_rows.groupBy("ticker", "date").agg(F.max("volume").alias("volume"))


def build_ticker_histories(
    prices: DataFrame, aggregate_daily: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_daily``, such as :func:`daily_closes`, to ``prices`` and repartition by ticker.

    The partition count scales with the input to limit task size. Quotes are aggregated by ticker and
    date first, so even a skewed ticker sends only one row per date to its final partition.
    """
    n_rows = prices.count()
    daily_values = aggregate_daily(
        repartition_by_row_count(prices, ["ticker", "date"], n_rows)
    )
    return repartition_by_row_count(
        daily_values.repartition("ticker"), ["ticker"], n_rows
    )


def deduplicate_daily_quotes(prices: DataFrame) -> DataFrame:
    """Keep the quote with the highest close per ticker and date, adding the valid quote count as ``n_quotes``.

    The remaining value columns break ties, so the result does not depend on row order.
    """
    best_quote = F.max(struct("close", "volume", "open", "adj_close", "low", "high"))
    value_columns = [
        f"best.{name}"
        for name in ("open", "close", "adj_close", "low", "high", "volume")
    ]
    return (
        filter_valid_quotes(prices)
        .groupBy("ticker", "date")
        .agg(best_quote.alias("best"), count("*").alias("n_quotes"))
        .select("ticker", "date", *value_columns, "n_quotes")
    )


def _all_not_null(*column_names: str) -> Column:
    return reduce(operator.and_, [col(name).isNotNull() for name in column_names])
