"""Queries for the ticker report, its variants and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quotemill.functions import labels, numbers
from quotemill.operators import backtest, identity, standings, summaries, tickers
from quotemill.operators.quotes import PERIOD_END, filter_by_period
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset
from quotemill.sources.scratch import make_unique_path
from quotemill.sources.tables import VersionedTable

_FIGURES = f"""(
    SELECT ticker, {sql.change()} AS pct_change, min(close) AS min_price, max(close) AS max_price,
           {sql.MEAN_VOLUME} AS avg_volume
    FROM {sql.QUOTES} GROUP BY ticker)"""
_BEST_FIRST = "ORDER BY pct_change DESC NULLS LAST, ticker"


def _load_period_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_period(MarketDataset(spark, data_dir).prices)


TICKER_STATS_SQL = f"SELECT row_number() OVER ({_BEST_FIRST}) AS place, * FROM {_FIGURES} ORDER BY place"


def ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by percent change from 2008 to 2018, including min and max close and mean volume."""
    return tickers.ticker_stats(MarketDataset(spark, data_dir).prices)


TICKER_STATS_ROUNDED_SQL = f"""
SELECT * REPLACE ({sql.whole_percent("pct_change")} AS pct_change) FROM ({TICKER_STATS_SQL}) ORDER BY place"""


def ticker_stats_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker ranking with the percent change rounded to an integer."""
    return tickers.ticker_stats(MarketDataset(spark, data_dir).prices, rounded=True)


TICKER_STATS_INTRADAY_SQL = f"""
SELECT row_number() OVER ({_BEST_FIRST}) AS place, *
FROM (SELECT ticker, {sql.change()} AS pct_change, min(low) FILTER (isfinite(low)) AS min_price,
             max(high) FILTER (isfinite(high)) AS max_price, {sql.MEAN_VOLUME} AS avg_volume
      FROM {sql.QUOTES} GROUP BY ticker)
ORDER BY place"""


def ticker_stats_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker ranking with the price range computed from intraday lows and highs."""
    return tickers.ticker_stats(
        MarketDataset(spark, data_dir).prices, extremes="intraday"
    )


_ADJUSTED_ORDER = "ORDER BY date, close, adj_close"
TICKER_STATS_ADJUSTED_SQL = f"""
SELECT row_number() OVER (ORDER BY adj_pct_change DESC NULLS LAST, ticker) AS place, *
FROM (SELECT ticker, {sql.change()} AS pct_change,
             {sql.change(f"first(adj_close {_ADJUSTED_ORDER})", f"last(adj_close {_ADJUSTED_ORDER})")} AS adj_pct_change
      FROM {sql.QUOTES} WHERE isfinite(adj_close) GROUP BY ticker)
ORDER BY place"""


def ticker_stats_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by percent change in adjusted close, including the unadjusted change for comparison."""
    return tickers.compute_adjusted_ticker_stats(MarketDataset(spark, data_dir).prices)


SORT_BY_CHANGE_SQL = f"SELECT * FROM {_FIGURES} {_BEST_FIRST}"


def sort_by_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort ticker metrics by descending percent change, without adding a rank column."""
    return tickers.sort_by_change(
        tickers.compute_ticker_metrics(_load_period_prices(spark, data_dir))
    )


TOP_MOVERS_SQL = f"{SORT_BY_CHANGE_SQL} LIMIT 10"


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers with the highest percent change from 2008 to 2018."""
    return tickers.top_movers(
        tickers.compute_ticker_metrics(_load_period_prices(spark, data_dir))
    )


PERIOD_ENDPOINTS_SQL = f"""
SELECT ticker, min(date) AS first_date, {sql.FIRST_CLOSE} AS first_close,
       max(date) AS last_date, {sql.LAST_CLOSE} AS last_close
FROM {sql.QUOTES} GROUP BY ticker"""


def period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last quote from 2008 to 2018."""
    return summaries.compute_period_endpoints(
        _load_period_prices(spark, data_dir), "ticker"
    )


PRICE_RANGE_SQL = f"SELECT ticker, min_price, max_price FROM {_FIGURES}"


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's minimum and maximum close from 2008 to 2018."""
    return tickers.compute_price_range(_load_period_prices(spark, data_dir))


MEAN_VOLUME_SQL = f"SELECT ticker, avg_volume FROM {_FIGURES}"


def mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean daily volume from 2008 to 2018, in whole shares."""
    return tickers.compute_mean_volume(_load_period_prices(spark, data_dir))


TICKER_YEAR_SUMMARY_SQL = f"SELECT * FROM {sql.ticker_years(sql.ALL_QUOTES)}"


def ticker_year_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ticker-year summary table, from which the sector and trend reports can be derived."""
    summary_df = summaries.with_bigint_volume(
        summaries.summarize_ticker_years(MarketDataset(spark, data_dir).prices)
    )
    return VersionedTable(
        spark, output_dir or make_unique_path(spark, "ticker_years")
    ).replace(summary_df)


PCT_CHANGE_SQL = (
    f"SELECT ticker, year, first_close, last_close, pct_change FROM {sql.TICKER_YEARS}"
)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's first close, last close and percent change for each year from 2008 to 2018."""
    summary_df = summaries.summarize_ticker_years(_load_period_prices(spark, data_dir))
    return summary_df.select(
        "ticker", "year", "first_close", "last_close", "pct_change"
    )


ROUND_PCT_SQL = f"SELECT ticker, year, {sql.whole_percent('pct_change')} AS pct FROM {sql.TICKER_YEARS}"


def round_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each ticker's yearly percent change to an integer, using the trend report's rounding rule."""
    return pct_change(spark, data_dir).select(
        "ticker", "year", numbers.round_pct(col("pct_change")).alias("pct")
    )


TWO_DECIMALS_SQL = f"""
SELECT ticker, year, {sql.two_decimals("pct_change")}::DOUBLE AS pct,
       coalesce({sql.two_decimals("pct_change")}::VARCHAR, 'NaN') AS text
FROM {sql.TICKER_YEARS}"""


def two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each ticker's yearly change to two decimals, in the sector report's numeric and text formats."""
    change = col("pct_change")
    return pct_change(spark, data_dir).select(
        "ticker",
        "year",
        numbers.round_two_decimals(change).alias("pct"),
        labels.two_decimal_text(change).alias("text"),
    )


TREND_LABEL_SQL = f"SELECT ticker, year, {sql.label('year', 'coalesce(pct, 0)')} AS label FROM ({ROUND_PCT_SQL})"


def trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's yearly change as a label such as ``2017: +3%``, treating null as 0%."""
    label = labels.format_trend_label(col("year"), coalesce("pct", lit(0)))
    return round_pct(spark, data_dir).select("ticker", "year", label.alias("label"))


CHANGE_QUINTILE_TRANSITIONS_SQL = f"""
WITH ranked AS (
    SELECT ticker, year,
           (5 * (row_number() OVER (PARTITION BY year ORDER BY round(pct_change, 8) DESC, ticker) - 1)
            // count(*) OVER (PARTITION BY year) + 1)::INT AS quintile
    FROM {sql.TICKER_YEARS} WHERE pct_change IS NOT NULL)
SELECT this.year, this.quintile, coalesce(next.quintile, 0) AS next_quintile, count(*) AS n_tickers
FROM ranked this LEFT JOIN ranked next ON next.ticker = this.ticker AND next.year = this.year + 1
WHERE this.year < 2018 GROUP BY ALL"""


def change_quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between percent change quintiles to measure performance persistence."""
    return standings.count_quintile_transitions(
        pct_change(spark, data_dir), PERIOD_END.year
    )


TICKER_STATS_CONTINUED_SQL = f"""
WITH RECURSIVE renamed AS (
    SELECT ticker, successor, effective_date FROM {sql.LATEST_LISTING_CHANGES} this
    WHERE op = 'delist' AND successor IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {sql.QUOTES} WHERE ticker = this.successor AND date < this.effective_date)),
reached AS (
    SELECT * FROM renamed
    UNION SELECT reached.ticker, renamed.successor, reached.effective_date
    FROM reached JOIN renamed ON reached.successor = renamed.ticker),
continued AS (
    SELECT coalesce(successor, ticker) AS ticker, ticker AS symbol, date, close, volume
    FROM {sql.QUOTES} LEFT JOIN (FROM reached WHERE successor NOT IN (SELECT ticker FROM renamed)) USING (ticker)
    WHERE effective_date IS NULL OR date < effective_date)
SELECT row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker) AS place, *
FROM (SELECT ticker, count(DISTINCT symbol) AS n_symbols, {sql.change()} AS pct_change, min(close) AS min_price,
             max(close) AS max_price, {sql.MEAN_VOLUME} AS avg_volume
      FROM continued GROUP BY ticker)
ORDER BY place"""


def ticker_stats_continued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker ranking with each renamed symbol's history merged into its successor's."""
    market = MarketDataset(spark, data_dir)
    return identity.compute_rename_adjusted_ticker_stats(
        market.prices, market.listing_changes
    )


RANKING_BACKTEST_SQL = f"""
WITH closes AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, max_by(close, date) AS close
    FROM {sql.DAILY_CLOSES} GROUP BY ALL),
candidates AS (
    SELECT recent.ticker, (recent.month + INTERVAL 1 MONTH)::DATE AS month,
           coalesce(later.close / recent.close, 1) AS growth,
           row_number() OVER (PARTITION BY recent.month
               ORDER BY {sql.change("early.close", "recent.close")} DESC, recent.ticker) AS place
    FROM closes recent
    JOIN closes early ON early.ticker = recent.ticker AND early.month = recent.month - INTERVAL 12 MONTH
    LEFT JOIN closes later ON later.ticker = recent.ticker AND later.month = recent.month + INTERVAL 1 MONTH),
months AS (
    SELECT month, count(*) AS n_candidates, list(ticker ORDER BY place) FILTER (place <= 10) AS holdings,
           avg(growth) FILTER (place <= 10) AS portfolio, avg(growth) AS market
    FROM candidates WHERE year(month) BETWEEN 2008 AND 2018 GROUP BY month)
SELECT this.month, this.n_candidates, this.holdings,
       (len(this.holdings) - len(list_intersect(this.holdings, coalesce(earlier.holdings, []))))::INT AS n_bought,
       100 * product(this.portfolio) OVER (ORDER BY this.month) AS portfolio_value,
       100 * product(this.market) OVER (ORDER BY this.month) AS market_value
FROM months this LEFT JOIN months earlier ON earlier.month = this.month - INTERVAL 1 MONTH"""


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of the top ten trailing 12-month gainers, rebalanced monthly, against the market."""
    return backtest.ranking_backtest(MarketDataset(spark, data_dir).prices)
