"""Data quality checks for input problems that would silently distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lag,
    lit,
    sort_array,
    try_divide,
    when,
)

from quotemill.functions.aggregates import has_multiple_values
from quotemill.functions.dates import trade_year
from quotemill.functions.numbers import at_least, at_most, is_finite, is_positive
from quotemill.operators.quotes import (
    is_valid_quote,
    filter_positive_closes,
    filter_valid_quotes,
)
from quotemill.operators.returns import number_trading_sessions
from quotemill.sources.schemas import LISTING_ATTRIBUTES, STOCK_COLUMNS

UNDATED_YEAR = 0


def unmatched_tickers(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return tickers ``found_in`` only one of the two tables, which the reports' joins drop silently."""
    quoted = prices.select("ticker", lit(True).alias("quoted"), "date")
    listed = stocks.select("ticker", lit(False).alias("quoted"))
    found_in = when(bool_and("quoted"), "prices").when(~bool_or("quoted"), "stocks")
    return (
        quoted.unionByName(listed, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            found_in.alias("found_in"),
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(col("ticker").isNotNull() & col("found_in").isNotNull())
    )


def directory_conflicts(stocks: DataFrame) -> DataFrame:
    """Return tickers listed more than once, with their distinct values. One version means exact duplicates."""
    versions = (
        stocks.filter(col("ticker").isNotNull())
        .fillna("", LISTING_ATTRIBUTES)
        .groupBy(*STOCK_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    distinct_values = [
        sort_array(collect_set(name)).alias(f"{name}s")
        for name in ("name", "sector", "exchange")
    ]
    return (
        versions.groupBy("ticker")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            *distinct_values,
        )
        .filter(col("n_rows") >= 2)
    )


def quote_quality_audit(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count invalid, out-of-range, duplicate and conflicting rows per year, using year 0 for null dates.

    The counts after ``n_unusable`` cover valid quotes only, and one quote can fail several checks.
    ``n_surplus`` counts quotes beyond the first per ticker and date, and ``n_conflicts`` counts
    ticker-dates with more than one distinct close.
    """
    close = col("close")
    low = col("low")
    high = col("high")
    is_valid = is_valid_quote()
    is_out_of_range = (
        is_finite(low) & is_finite(high) & ((close < low) | (close > high))
    )
    daily_counts = prices.groupBy("ticker", "date").agg(
        count("*").alias("n_rows"),
        count_if(is_valid).alias("n_usable"),
        count_if(is_valid & (close <= 0)).alias("n_nonpositive"),
        count_if(is_valid & (col("volume") < 0)).alias("n_negative_volume"),
        count_if(is_valid & is_out_of_range).alias("n_out_of_range"),
        has_multiple_values(when(is_valid, close)).alias("conflicting"),
    )
    # Safe to broadcast: one row per date, regardless of the number of tickers.
    calendar = broadcast(trading_days.withColumn("open", lit(True)))
    return (
        daily_counts.join(calendar, "date", "left")
        .groupBy(coalesce(trade_year(col("date")), lit(UNDATED_YEAR)).alias("year"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_usable")).alias("n_unusable"),
            *[
                F.sum(name).alias(name)
                for name in ("n_nonpositive", "n_negative_volume", "n_out_of_range")
            ],
            F.sum(when(col("open"), 0).otherwise(col("n_usable"))).alias(
                "n_off_calendar"
            ),
            F.sum(greatest(col("n_usable") - 1, lit(0))).alias("n_surplus"),
            count_if("conflicting").alias("n_conflicts"),
        )
    )


def find_missing_sessions(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between consecutive quotes of each ticker.

    Gaps are detected from jumps in the session number, which avoids a cross join of tickers and dates.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("session")
    return (
        filter_valid_quotes(prices)
        .select("ticker", "date")
        .distinct()
        .join(number_trading_sessions(trading_days), "date")
        .select(
            "ticker",
            lag("day_after").over(ticker_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("session") - lag("session").over(ticker_window) - 1).alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )


def reconcile_price_sources(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count each ticker's dates found in only one source, and compare the highest closes on shared dates."""

    def select_closes(prices: DataFrame, source: str) -> DataFrame:
        return filter_valid_quotes(prices).select(
            "ticker", "date", col("close").alias(source)
        )

    stored_close = col("stored")
    delivered_close = col("delivered")
    return (
        select_closes(stored, "stored")
        .unionByName(select_closes(delivered, "delivered"), allowMissingColumns=True)
        .groupBy("ticker", "date")
        .agg(
            F.max(stored_close).alias("stored"),
            F.max(delivered_close).alias("delivered"),
        )
        .groupBy("ticker")
        .agg(
            count_if(delivered_close.isNull()).alias("n_only_stored"),
            count_if(stored_close.isNull()).alias("n_only_delivered"),
            count_if(stored_close == delivered_close).alias("n_equal"),
            count_if(stored_close != delivered_close).alias("n_different"),
            F.max(F.abs(stored_close - delivered_close)).alias("max_difference"),
        )
    )


def split_candidates(prices: DataFrame, min_jump: float = 1.25) -> DataFrame:
    """Find likely stock splits, where ``adj_close / close`` rises or falls by a factor of at least ``min_jump``.

    A two-for-one split has a ``ratio`` of about 2.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    return (
        filter_positive_closes(prices)
        .filter(is_positive(col("adj_close")))
        .groupBy("ticker", "date")
        .agg(F.max(col("adj_close") / col("close")).alias("factor"))
        .select(
            "ticker",
            "date",
            lag("date").over(ticker_window).alias("previous_date"),
            try_divide("factor", lag("factor").over(ticker_window)).alias("ratio"),
        )
        .filter(at_least(col("ratio"), min_jump) | at_most(col("ratio"), 1 / min_jump))
    )
