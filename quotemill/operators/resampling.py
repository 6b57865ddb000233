"""Resample the daily price history to calendar months."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    size,
    when,
)

from quotemill.functions.aggregates import exact_sum, collect_ordered
from quotemill.functions.dates import trade_month
from quotemill.functions.numbers import finite_or_null, is_finite
from quotemill.operators.quotes import (
    TREND_YEARS,
    filter_by_period,
    filter_positive_closes,
    filter_valid_quotes,
)
from quotemill.operators.summaries import first_quote, last_quote, with_bigint_volume


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Compute the first and last close, low, high, volume and volume-weighted close per ticker and quoted month.

    ``weighted_close`` uses only quotes with a positive volume, and is null if there are none.
    """
    positive_volume = when(col("volume") > 0, col("volume").cast("double"))
    bars = (
        filter_valid_quotes(prices)
        .groupBy("ticker", trade_month(col("date")).alias("month"))
        .agg(
            first_quote()["close"].alias("first_close"),
            last_quote()["close"].alias("last_close"),
            F.min(finite_or_null(col("low"))).alias("low"),
            F.max(finite_or_null(col("high"))).alias("high"),
            exact_sum(col("volume")).alias("volume_sum"),
            count("*").alias("n_rows"),
            (F.sum(col("close") * positive_volume) / F.sum(positive_volume)).alias(
                "weighted_close"
            ),
        )
    )
    return with_bigint_volume(bars)


def compute_monthly_closes(prices: DataFrame) -> DataFrame:
    """Return the last daily ``close`` and its ``quote_date`` per ticker and quoted ``month``."""
    return (
        filter_positive_closes(prices)
        .groupBy("ticker", trade_month(col("date")).alias("month"))
        .agg(
            last_quote()["date"].alias("quote_date"),
            last_quote()["close"].alias("close"),
        )
    )


def forward_fill_month_end_closes(prices: DataFrame) -> DataFrame:
    """Return each ticker's last known close at every month end from its first quoted month to its last.

    Months without quotes are forward-filled, so thinly traded tickers align with the rest.
    """
    next_quoted_month = lead("month").over(
        Window.partitionBy("ticker").orderBy("month")
    )
    n_missing_months = coalesce(
        months_between("next_quoted", "month").cast("int") - 1, lit(0)
    )
    return (
        compute_monthly_closes(prices)
        .withColumn("next_quoted", next_quoted_month)
        .withColumn("age", explode(sequence(lit(0), n_missing_months)))
        .select(
            "ticker",
            last_day(add_months("month", "age")).alias("month_end"),
            "quote_date",
            "close",
        )
    )


def compute_monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's simple ``return`` between the last closes of consecutive months, where both exist."""
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = lag("month").over(ticker_window) == add_months("month", -1)
    monthly_return = when(
        is_consecutive, col("close") / lag("close").over(ticker_window) - 1
    )
    return (
        compute_monthly_closes(prices)
        .select("ticker", "month", monthly_return.alias("return"))
        .filter(is_finite(col("return")))
    )


def list_profile_months(years: Sequence[int] = TREND_YEARS) -> list[datetime.date]:
    """List the months in a return profile, from the earliest of ``years`` through the latest."""
    return [
        datetime.date(year, month, 1)
        for year in range(min(years), max(years) + 1)
        for month in range(1, 13)
    ]


def build_return_profiles(
    prices: DataFrame, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Build a ``returns`` array for each ticker with a return for every month in :func:`list_profile_months`."""
    prices_in_range = filter_by_period(
        prices, datetime.date(min(years) - 1, 12, 1), datetime.date(max(years), 12, 31)
    )
    return (
        compute_monthly_returns(prices_in_range)
        .groupBy("ticker")
        .agg(collect_ordered(col("return"), col("month")).alias("returns"))
        .filter(size("returns") == len(list_profile_months(years)))
    )
