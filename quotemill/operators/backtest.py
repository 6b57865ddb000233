"""Backtest the ticker ranking as a momentum strategy."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    month,
    product,
    size,
    when,
    year,
)

from quotemill.functions.aggregates import collect_ordered
from quotemill.functions.dates import trade_month
from quotemill.functions.numbers import pct_change
from quotemill.operators.quotes import (
    PERIOD_END,
    PERIOD_START,
    filter_by_period,
    filter_positive_closes,
)
from quotemill.operators.ranking import top_k_per_group
from quotemill.operators.summaries import last_quote
from quotemill.sources.scratch import materialize

START_VALUE = 100


def ranking_backtest(
    prices: DataFrame,
    first_year: int = PERIOD_START.year,
    last_year: int = PERIOD_END.year,
    n_holdings: int = 10,
) -> DataFrame:
    """Backtest an equal-weight portfolio of each month's top ``n_holdings`` tickers by trailing 12-month return.

    To avoid look-ahead bias, eligibility depends only on having a monthly close one and thirteen months
    earlier. A ticker with no close in the holding month keeps its value. ``portfolio_value`` compounds
    the mean growth of the ``holdings``, and ``market_value`` compounds the mean growth of all candidates.
    ``n_bought`` counts the holdings added since the previous calendar month.
    """
    candidates = materialize(_candidates(prices, first_year, last_year))
    market = candidates.groupBy("month").agg(
        count("*").alias("n_candidates"), avg("growth").alias("market")
    )
    portfolio = (
        top_k_per_group(candidates, ["month"], [desc("gain"), "ticker"], n_holdings)
        .groupBy("month")
        .agg(
            collect_ordered(col("ticker"), col("place")).alias("holdings"),
            avg("growth").alias("portfolio"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy("month")
    prev_holdings = when(
        lag("month").over(window) == add_months("month", -1),
        lag("holdings").over(window),
    )
    return market.join(portfolio, "month").select(
        "month",
        "n_candidates",
        "holdings",
        size(coalesce(array_except("holdings", prev_holdings), "holdings")).alias(
            "n_bought"
        ),
        *(
            (START_VALUE * product(name).over(window)).alias(f"{name}_value")
            for name in ("portfolio", "market")
        ),
    )


def _candidates(prices: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the trailing 12-month ``gain`` and in-month ``growth`` factor per ``month`` and eligible ``ticker``."""
    quotes = filter_positive_closes(
        filter_by_period(
            prices,
            datetime.date(first_year - 2, 12, 1),
            datetime.date(last_year, 12, 31),
        )
    )
    ticker_months = quotes.groupBy("ticker", trade_month(col("date")).alias("closed"))
    monthly_closes = ticker_months.agg(last_quote()["close"].alias("close"))
    window = Window.partitionBy("ticker").orderBy(year("closed") * 12 + month("closed"))

    def close_at_offset(n_months: int) -> Column:
        return F.max("close").over(window.rangeBetween(n_months, n_months))

    return monthly_closes.select(
        "ticker",
        add_months("closed", 1).alias("month"),
        pct_change(close_at_offset(-12), col("close")).alias("gain"),
        coalesce(close_at_offset(1) / col("close"), lit(1.0)).alias("growth"),
    ).filter(col("gain").isNotNull() & (year("month") <= last_year))
