"""Daily returns between consecutive trading days, and the risk and market metrics derived from them."""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    product,
    row_number,
    stddev_samp,
    when,
)

from quotemill.functions.aggregates import correlation, slope
from quotemill.functions.dates import trade_year
from quotemill.operators.directory import with_attributes, with_sector
from quotemill.operators.quotes import daily_closes, build_ticker_histories
from quotemill.sources.scratch import materialize

TRADING_DAYS_PER_YEAR = 252
INDEX_BASE = 100
STATISTIC_DECIMALS = 10


def number_trading_sessions(trading_days: DataFrame) -> DataFrame:
    """Return the trading calendar with each date's ``session`` number, ``day_before`` and ``day_after``.

    The calendar has one row per date regardless of the number of tickers, so it is safe to broadcast.
    """
    date_window = Window.orderBy("date")
    sessions = trading_days.select(
        "date",
        row_number().over(date_window).alias("session"),
        lag("date").over(date_window).alias("day_before"),
        lead("date").over(date_window).alias("day_after"),
    )
    return broadcast(sessions)


def compute_daily_returns(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute ``close``, ``previous_close`` and ``return`` where a ticker has closes on consecutive trading days.

    Returns are not computed across gaps, and quotes on non-trading days are ignored.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    previous_close = when(
        lag("date").over(ticker_window) == col("day_before"),
        lag("close").over(ticker_window),
    )
    return (
        build_ticker_histories(prices, daily_closes)
        .join(number_trading_sessions(trading_days), "date")
        .select("ticker", "date", "close", previous_close.alias("previous_close"))
        .filter(col("previous_close").isNotNull())
        .withColumn("return", col("close") / col("previous_close") - 1)
    )


def annual_volatility(returns: DataFrame) -> DataFrame:
    """Compute annualised volatility and the worst and best daily return per ticker-year with at least two returns."""
    volatility = stddev_samp("return") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        returns.groupBy("ticker", trade_year(col("date")).alias("year"))
        .agg(
            count("*").alias("n_returns"),
            F.round(volatility, STATISTIC_DECIMALS).alias("volatility"),
            F.min("return").alias("worst_return"),
            F.max("return").alias("best_return"),
        )
        .filter(col("n_returns") >= 2)
    )


def ticker_beta(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each ticker's yearly ``beta`` and ``correlation`` against the equal-weighted market return."""
    returns = materialize(returns.select("ticker", "date", "return"))
    # Safe to broadcast: one row per trading day.
    market = broadcast(
        returns.groupBy("date").agg(avg("return").alias("market_return"))
    )
    ticker_return = col("return")
    market_return = col("market_return")
    return (
        returns.join(market, "date")
        .groupBy("ticker", trade_year(col("date")).alias("year"))
        .agg(
            count("*").alias("n_returns"),
            F.round(slope(ticker_return, market_return), STATISTIC_DECIMALS).alias(
                "beta"
            ),
            F.round(
                correlation(ticker_return, market_return), STATISTIC_DECIMALS
            ).alias("correlation"),
        )
        .filter(col("n_returns") >= min_returns)
    )


def compute_sector_returns(returns: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute the mean ``return`` per sector and date, with the number of contributing tickers as ``n_tickers``."""
    return (
        with_sector(returns, stocks)
        .groupBy("sector", "date")
        .agg(count("*").alias("n_tickers"), avg("return").alias("return"))
    )


def sector_index(returns: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each sector's daily equal-weighted index ``level``. Unlike a mean close, it does not jump on listings."""
    level = INDEX_BASE * product(1 + col("return")).over(_cumulative_window("sector"))
    return compute_sector_returns(returns, stocks).select(
        "sector", "date", "n_tickers", level.alias("level")
    )


def sector_correlation(
    returns: DataFrame, stocks: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate the daily returns of each pair of sectors, per year with at least ``min_days`` shared dates.

    Returns are averaged by sector before the self-join, so its cost depends on the size of the
    correlation matrix rather than the number of tickers.
    """
    sector_returns = compute_sector_returns(returns, stocks)
    a, b = (
        sector_returns.select(
            "date", col("sector").alias(f"sector_{s}"), col("return").alias(s)
        )
        for s in "ab"
    )
    return (
        a.join(b, "date")
        .filter(col("sector_a") < col("sector_b"))
        .groupBy(trade_year(col("date")).alias("year"), "sector_a", "sector_b")
        .agg(
            count("*").alias("n_days"),
            F.round(correlation(col("a"), col("b")), STATISTIC_DECIMALS).alias(
                "correlation"
            ),
        )
        .filter(col("n_days") >= min_days)
    )


def market_breadth(returns: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged tickers per exchange and date, and add the advance-decline line."""
    close = col("close")
    previous_close = col("previous_close")
    return (
        with_attributes(returns, stocks, "exchange")
        .groupBy("exchange", "date")
        .agg(
            count_if(close > previous_close).alias("n_up"),
            count_if(close < previous_close).alias("n_down"),
            count_if(close == previous_close).alias("n_flat"),
        )
        .withColumn(
            "running_net",
            F.sum(col("n_up") - col("n_down")).over(_cumulative_window("exchange")),
        )
    )


def _cumulative_window(partition_column: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_column)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
