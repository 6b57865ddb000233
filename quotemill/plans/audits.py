"""Data quality checks on the inputs, and entity resolution for tickers and company names."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import identity, quality
from quotemill.plans import sql
from quotemill.sources.csv import typed_prices
from quotemill.sources.market import MarketDataset

UNMATCHED_TICKERS_SQL = """
SELECT ticker, 'prices' AS found_in, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM prices ANTI JOIN stocks USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker
UNION ALL
SELECT ticker, 'stocks', count(*), NULL, NULL
FROM stocks ANTI JOIN prices USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker"""


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers dropped by the report joins: quotes without a listing and listings without quotes."""
    market = MarketDataset(spark, data_dir)
    return quality.unmatched_tickers(market.prices, market.stocks)


DIRECTORY_CONFLICTS_SQL = """
SELECT ticker, count(*) AS n_rows, count(DISTINCT (exchange, name, sector, industry)) AS n_versions,
       list(DISTINCT name ORDER BY name) AS names, list(DISTINCT sector ORDER BY sector) AS sectors,
       list(DISTINCT exchange ORDER BY exchange) AS exchanges
FROM (SELECT ticker, coalesce(COLUMNS(* EXCLUDE ticker), '') FROM stocks WHERE ticker IS NOT NULL)
GROUP BY ticker HAVING count(*) >= 2"""


def directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickers in the stock directory, along with any conflicting attributes."""
    return quality.directory_conflicts(MarketDataset(spark, data_dir).stocks)


QUOTE_QUALITY_AUDIT_SQL = """
SELECT coalesce(year(date), 0)::INT AS year, count(*) AS n_rows, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND close <= 0) AS n_nonpositive,
       count(*) FILTER (usable AND volume < 0) AS n_negative_volume,
       count(*) FILTER (usable AND isfinite(low) AND isfinite(high) AND (close < low OR close > high))
           AS n_out_of_range,
       count(*) FILTER (usable AND date NOT IN (FROM trading_days)) AS n_off_calendar,
       count(*) FILTER (usable) - count(DISTINCT (ticker, date)) FILTER (usable) AS n_surplus,
       count(DISTINCT (ticker, date)) FILTER (usable AND n_closes > 1) AS n_conflicts
FROM (SELECT *, count(DISTINCT close) OVER (PARTITION BY usable, ticker, date) AS n_closes
      FROM (SELECT *, coalesce(ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL AND isfinite(close),
                               FALSE) AS usable
            FROM prices))
GROUP BY ALL"""


def quote_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and conflicting quotes per year."""
    market = MarketDataset(spark, data_dir)
    return quality.quote_quality_audit(market.prices, market.trading_days)


MISSING_SESSIONS_SQL = f"""
SELECT ticker, min(open_day.date) AS gap_start, max(open_day.date) AS gap_end, count(*)::INT AS n_days
FROM (SELECT ticker, date AS quoted, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_quoted
      FROM {sql.ALL_QUOTES} SEMI JOIN trading_days USING (date))
JOIN trading_days open_day ON open_day.date > quoted AND open_day.date < next_quoted
GROUP BY ticker, quoted"""


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days on which a ticker has no quote, due to halts, thin trading or missing data."""
    market = MarketDataset(spark, data_dir)
    return quality.find_missing_sessions(market.prices, market.trading_days)


RECONCILE_PRICE_SOURCES_SQL = f"""
SELECT ticker, count(*) FILTER (theirs IS NULL) AS n_only_stored, count(*) FILTER (ours IS NULL) AS n_only_delivered,
       count(*) FILTER (ours = theirs) AS n_equal, count(*) FILTER (ours <> theirs) AS n_different,
       max(abs(ours - theirs)) AS max_difference
FROM (SELECT ticker, date, max(close) AS ours FROM {sql.ALL_QUOTES} GROUP BY ALL)
FULL JOIN (SELECT ticker, date, max(close) AS theirs FROM {sql.DELIVERED_PRICES} GROUP BY ALL) USING (ticker, date)
GROUP BY ticker"""


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV delivery with the stored history, counting missing days and mismatched closes."""
    market = MarketDataset(spark, data_dir)
    return quality.reconcile_price_sources(
        market.prices, typed_prices(market.price_lines)
    )


SPLIT_CANDIDATES_SQL = """
SELECT ticker, date, lag(date) OVER history AS previous_date, factor / lag(factor) OVER history AS ratio
FROM (SELECT ticker, date, max(adj_close / close) AS factor FROM prices
      WHERE ticker IS NOT NULL AND date IS NOT NULL
        AND isfinite(close) AND close > 0 AND isfinite(adj_close) AND adj_close > 0
      GROUP BY ALL)
WINDOW history AS (PARTITION BY ticker ORDER BY date) QUALIFY round(ratio, 8) >= 1.25 OR round(ratio, 8) <= 0.8"""


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock splits from jumps in the ratio of adjusted to unadjusted close."""
    return quality.split_candidates(MarketDataset(spark, data_dir).prices)


COMPANY_FAMILIES_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    FROM (SELECT ticker, name FROM stocks UNION SELECT ticker, name FROM listing_changes)
    WHERE ticker IS NOT NULL AND name <> ''),
reach AS (
    SELECT ticker, ticker AS relative FROM links
    UNION SELECT reach.ticker, b.ticker FROM reach JOIN links a ON a.ticker = relative JOIN links b USING (name))
SELECT reach.ticker, min(relative) AS family, count(DISTINCT relative) AS n_tickers, count(DISTINCT name) AS n_names
FROM reach JOIN links ON links.ticker = relative GROUP BY reach.ticker"""


def company_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into company families across share classes, name changes and symbol changes."""
    market = MarketDataset(spark, data_dir)
    return identity.company_families(market.stocks, market.listing_changes)


TICKER_SUCCESSORS_SQL = f"""
WITH RECURSIVE retired AS MATERIALIZED (SELECT ticker, successor FROM {sql.LATEST_LISTING_CHANGES} WHERE op = 'delist'),
pointers AS (FROM retired WHERE successor IS NOT NULL),
walk AS (
    SELECT ticker, successor AS reached, [ticker] AS passed FROM pointers
    UNION ALL
    SELECT walk.ticker, successor, list_append(passed, reached)
    FROM walk JOIN pointers ON pointers.ticker = reached WHERE NOT list_contains(passed, reached))
SELECT ticker, reached AS final_ticker, len(passed)::INT AS n_steps,
       CASE WHEN reached IS NULL THEN 'loop' WHEN reached IN (SELECT ticker FROM retired) THEN 'delisted'
            ELSE 'live' END AS outcome
FROM pointers LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT ticker FROM pointers)) USING (ticker)"""


def ticker_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve delisted tickers to their final successors, following symbol changes and acquisitions."""
    return identity.ticker_successors(MarketDataset(spark, data_dir).listing_changes)


def company_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to its canonical spelling, so variants are not treated as separate companies."""
    market = MarketDataset(spark, data_dir)
    return identity.match_company_names(market.stocks, market.listing_changes)
