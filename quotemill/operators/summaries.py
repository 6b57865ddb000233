"""Aggregate quotes into summaries: first and last quote, percent change, sums and row count.

A summary has the columns ``first_date``, ``first_close``, ``last_date``, ``last_close``,
``pct_change``, ``close_sum``, ``volume_sum`` and ``n_rows``. Quotes are ordered by date, then
close, so conflicting quotes on the first or last date resolve deterministically. Summaries roll up
losslessly to a coarser grain, so the reports can join them instead of the raw quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from quotemill.bloom import might_match
from quotemill.functions.aggregates import exact_sum
from quotemill.functions.dates import trade_year
from quotemill.functions.numbers import pct_change
from quotemill.operators.quotes import filter_valid_quotes

ENDPOINT_COLUMNS = ("first_date", "first_close", "last_date", "last_close")


def first_quote() -> Column:
    """Return an aggregate expression for the ``date`` and ``close`` of a group's first quote."""
    return F.min(struct("date", "close"))


def last_quote() -> Column:
    """Return an aggregate expression for the ``date`` and ``close`` of a group's last quote."""
    return F.max(struct("date", "close"))


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions for a quote summary. ``volume_sum`` is a decimal to avoid overflow."""
    return _summary(
        first_quote(),
        last_quote(),
        F.sum("close"),
        exact_sum(col("volume")),
        count("*"),
    )


def summarize(
    prices: DataFrame, *keys: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate valid quotes into one summary per group, including any ``extra`` aggregates."""
    return filter_valid_quotes(prices).groupBy(*keys).agg(*summary_aggregates(), *extra)


def day_grouping_key(ticker_dates: DataFrame) -> Column:
    """Return a ``day`` grouping key: the quote's date if its ``ticker`` and ``date`` may be in ``ticker_dates``.

    The key is null otherwise. Matching uses a Bloom filter, so false positives are possible. Joining summaries by
    this key instead of raw quotes lets the quotes be aggregated before any shuffle, however large ``ticker_dates`` is.
    """
    return when(might_match(ticker_dates.select("ticker", "date")), col("date")).alias(
        "day"
    )


def compute_period_endpoints(prices: DataFrame, *keys: str) -> DataFrame:
    """Return the first and last date and close for each group of quotes."""
    return summarize(prices, *keys).select(*keys, *ENDPOINT_COLUMNS)


def summarize_ticker_years(prices: DataFrame) -> DataFrame:
    """Summarize quotes by ``ticker`` and ``year``. Each year's change is measured from its own first close."""
    return summarize(prices, "ticker", trade_year(col("date")).alias("year"))


def combine_summaries(
    summaries: DataFrame, *keys: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Roll up summaries by ``keys``. Equivalent to summarizing the underlying quotes."""
    first = F.min(_endpoint_struct(col("first_date"), col("first_close")))
    last = F.max(_endpoint_struct(col("last_date"), col("last_close")))
    aggregates = _summary(
        first, last, F.sum("close_sum"), F.sum("volume_sum"), F.sum("n_rows")
    )
    return summaries.groupBy(*keys).agg(*aggregates, *extra)


def with_bigint_volume(summaries: DataFrame) -> DataFrame:
    """Cast ``volume_sum`` to bigint for output. Values that overflow become null."""
    return summaries.withColumn("volume_sum", col("volume_sum").try_cast("bigint"))


def _endpoint_struct(date: Column, close: Column) -> Column:
    return struct(date.alias("date"), close.alias("close"))


def _summary(
    first: Column, last: Column, close_sum: Column, volume_sum: Column, n_rows: Column
) -> list[Column]:
    return [
        first["date"].alias("first_date"),
        first["close"].alias("first_close"),
        last["date"].alias("last_date"),
        last["close"].alias("last_close"),
        pct_change(first["close"], last["close"]).alias("pct_change"),
        close_sum.alias("close_sum"),
        volume_sum.alias("volume_sum"),
        n_rows.alias("n_rows"),
    ]
