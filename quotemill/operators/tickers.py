"""Per-ticker performance metrics and rankings for the ticker report."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_last, row_number, struct

from quotemill.functions.aggregates import exact_sum, truncated_mean
from quotemill.functions.dates import DateLike
from quotemill.functions.numbers import finite_or_null, is_finite, pct_change, round_pct
from quotemill.operators.quotes import (
    PERIOD_END,
    PERIOD_START,
    filter_by_period,
    filter_valid_quotes,
)
from quotemill.operators.ranking import with_global_rank
from quotemill.operators.summaries import combine_summaries, first_quote, last_quote

PriceRangeMode = Literal["close", "intraday"]


def compute_price_range(
    prices: DataFrame, extremes: PriceRangeMode = "close"
) -> DataFrame:
    """Compute ``min_price`` and ``max_price`` per ticker, from closes or from finite intraday lows and highs."""
    return (
        filter_valid_quotes(prices)
        .groupBy("ticker")
        .agg(*_price_range_aggregates(extremes))
    )


def compute_mean_volume(prices: DataFrame) -> DataFrame:
    """Compute ``avg_volume`` per ticker, truncated toward zero."""
    return filter_valid_quotes(prices).groupBy("ticker").agg(_mean_volume())


def compute_ticker_metrics(
    prices: DataFrame, extremes: PriceRangeMode = "close", extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the first-to-last close change, price range and mean volume per ticker in one aggregation.

    The stock directory is not joined, so unlisted tickers are included. ``extra`` adds further
    aggregates. Also supports streaming DataFrames.
    """
    change = pct_change(first_quote()["close"], last_quote()["close"])
    grouped = filter_valid_quotes(prices).groupBy("ticker")
    return grouped.agg(
        change.alias("pct_change"),
        *_price_range_aggregates(extremes),
        _mean_volume(),
        *extra,
    )


def close_range_aggregates() -> list[Column]:
    """Return the min and max close aggregates that summaries need for :func:`compute_metrics_from_summaries`."""
    return _price_range_aggregates("close")


def compute_metrics_from_summaries(summaries: DataFrame, **extra: Column) -> DataFrame:
    """Roll up summaries into the same metrics as :func:`compute_ticker_metrics`.

    The summaries must include :func:`close_range_aggregates`. Any ``extra`` aggregates precede the metric columns.
    """
    aggregates = {
        **extra,
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
    }
    ticker_summaries = combine_summaries(
        summaries,
        "ticker",
        extra=[expr.alias(name) for name, expr in aggregates.items()],
    )
    avg_volume = truncated_mean(col("volume_sum"), col("n_rows")).alias("avg_volume")
    return ticker_summaries.select(
        "ticker", *extra, "pct_change", "min_price", "max_price", avg_volume
    )


def sort_by_change(metrics: DataFrame) -> DataFrame:
    """Sort by ``pct_change`` descending with nulls last, breaking ties by ticker."""
    return metrics.orderBy(*_change_sort_order("pct_change"))


def top_movers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows in :func:`sort_by_change` order without a full sort."""
    return sort_by_change(metrics).limit(k)


def rank_top_movers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Return :func:`top_movers` with each row's rank as ``place``. The window covers only those ``k`` rows."""
    rank = row_number().over(Window.orderBy(*_change_sort_order("pct_change")))
    return top_movers(metrics, k).select(rank.alias("place"), "*")


def rank_by_change(metrics: DataFrame, change_column: str = "pct_change") -> DataFrame:
    """Sort on ``change_column`` as :func:`sort_by_change` does and add the row number as ``place``."""
    return with_global_rank(metrics, _change_sort_order(change_column))


def ticker_stats(
    prices: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
    *,
    rounded: bool = False,
    extremes: PriceRangeMode = "close",
) -> DataFrame:
    """Compute metrics for all tickers over a period and rank them by percent change.

    ``rounded`` rounds the change to a whole percent; ranking still uses the unrounded value.
    """
    ranked = rank_by_change(
        compute_ticker_metrics(filter_by_period(prices, start, end), extremes)
    )
    return (
        ranked.withColumn("pct_change", round_pct(col("pct_change")))
        if rounded
        else ranked
    )


def compute_adjusted_ticker_stats(
    prices: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Rank tickers by ``adj_pct_change``, the change adjusted for splits and dividends.

    The unadjusted ``pct_change`` is computed from the same two quotes: the first and the last that
    have a finite adjusted close.
    """
    quotes = filter_valid_quotes(filter_by_period(prices, start, end)).filter(
        is_finite(col("adj_close"))
    )
    quote_struct = struct("date", "close", "adj_close")
    first = F.min(quote_struct)
    last = F.max(quote_struct)
    changes = quotes.groupBy("ticker").agg(
        pct_change(first["close"], last["close"]).alias("pct_change"),
        pct_change(first["adj_close"], last["adj_close"]).alias("adj_pct_change"),
    )
    return rank_by_change(changes, "adj_pct_change")


def _price_range_aggregates(extremes: PriceRangeMode) -> list[Column]:
    if extremes == "close":
        low = high = col("close")
    elif extremes == "intraday":
        low = finite_or_null(col("low"))
        high = finite_or_null(col("high"))
    else:
        raise ValueError(f"extremes must be 'close' or 'intraday', not {extremes!r}.")
    return [F.min(low).alias("min_price"), F.max(high).alias("max_price")]


def _mean_volume() -> Column:
    return truncated_mean(exact_sum(col("volume")), count("*")).alias("avg_volume")


def _change_sort_order(change_column: str) -> list[Column]:
    return [desc_nulls_last(change_column), asc("ticker")]
