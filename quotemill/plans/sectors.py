"""The sector report, its variants and its component metrics."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import sectors, standings
from quotemill.operators.listings import listing_history
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset


def _load_sector_ticker_years(spark: SparkSession, data_dir: str) -> DataFrame:
    market = MarketDataset(spark, data_dir)
    return sectors.summarize_sector_ticker_years(market.prices, market.stocks)


SECTOR_TRENDS_SQL = f"SELECT * FROM {sql.SECTOR_TRENDS}"


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily volume, mean yearly price change and mean close per sector and year, 2008 to 2018."""
    market = MarketDataset(spark, data_dir)
    return sectors.sector_trends(market.prices, market.stocks)


SECTOR_MEAN_VOLUME_SQL = f"SELECT sector, year, avg_volume FROM {sql.SECTOR_TRENDS}"


def sector_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean volume across quotes per sector and year."""
    return sectors.compute_sector_mean_volume(
        _load_sector_ticker_years(spark, data_dir)
    )


SECTOR_MEAN_CLOSE_SQL = f"SELECT sector, year, avg_close FROM {sql.SECTOR_TRENDS}"


def sector_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close across quotes per sector and year."""
    return sectors.compute_sector_mean_close(_load_sector_ticker_years(spark, data_dir))


SECTOR_MEAN_CHANGE_SQL = f"SELECT sector, year, avg_pct_change FROM {sql.SECTOR_TRENDS}"


def sector_mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yearly price change across tickers per sector and year."""
    return sectors.compute_sector_mean_change(
        _load_sector_ticker_years(spark, data_dir)
    )


SECTOR_YEAR_ENTRY_SQL = f"SELECT * FROM {sql.sector_entries(sql.SECTOR_TRENDS)}"


def sector_year_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sector's yearly means as entries in the published report."""
    return sectors.format_sector_year_entries(sector_trends(spark, data_dir))


SECTOR_TIMELINE_SQL = f"""
SELECT sector, string_agg(entry, ' - ' ORDER BY year) AS timeline FROM ({SECTOR_YEAR_ENTRY_SQL}) GROUP BY sector"""


def sector_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sector's yearly entries into a single string."""
    return sectors.build_sector_timeline(sector_trends(spark, data_dir))


SECTOR_ANNUAL_VOLUME_SQL = f"""
SELECT sector, year(date)::INT AS year, count(DISTINCT ticker) AS n_tickers,
       {sql.two_decimals("sum(volume) / count(DISTINCT ticker)")}::DOUBLE AS avg_volume
FROM {sql.QUOTES} JOIN {sql.stock_attributes("sector")} USING (ticker) GROUP BY ALL"""


def sector_annual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the tickers' total annual volumes per sector and year."""
    market = MarketDataset(spark, data_dir)
    return sectors.compute_sector_annual_volume(market.prices, market.stocks)


SECTOR_TRENDS_BY_COMPANY_SQL = f"""
SELECT sector, year, count(*) AS n_companies, {sql.two_decimals("avg(pct_change)")}::DOUBLE AS avg_pct_change,
       {sql.two_decimals("avg(close)")}::DOUBLE AS avg_close
FROM (SELECT sector, name, year, avg(pct_change) AS pct_change, sum(close_sum) / sum(n_rows) AS close
      FROM {sql.TICKER_YEARS} JOIN {sql.stock_attributes("sector", "name")} USING (ticker) GROUP BY ALL)
GROUP BY ALL"""


def sector_trends_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price change and mean close per sector and year, weighting companies equally."""
    market = MarketDataset(spark, data_dir)
    return sectors.compute_sector_trends_by_company(market.prices, market.stocks)


SECTOR_TRENDS_POINT_IN_TIME_SQL = f"""
WITH dated AS (
    SELECT q.*, c.op, c.sector AS changed_sector
    FROM {sql.QUOTES} q ASOF LEFT JOIN {sql.DAILY_LISTING_CHANGES} c ON q.ticker = c.ticker AND q.date >= c.effective_date),
labelled AS (
    SELECT *, coalesce(changed_sector, '') AS sector FROM dated WHERE op <> 'delist'
    UNION ALL SELECT * FROM dated JOIN {sql.stock_attributes("sector")} USING (ticker) WHERE op IS NULL)
SELECT * EXCLUDE (n_tickers) FROM {sql.yearly_means("labelled")}"""


def sector_trends_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector report using each ticker's sector as of the quote date."""
    market = MarketDataset(spark, data_dir)
    return sectors.sector_trends_point_in_time(
        market.prices, listing_history(market.stocks, market.listing_changes)
    )


TRENDS_BY_LEVEL_SQL = f"""
WITH memberships AS (
    SELECT ticker, 'market' AS level, '' AS label FROM stocks
    UNION SELECT ticker, 'exchange', coalesce(exchange, '') FROM stocks
    UNION SELECT ticker, 'sector', coalesce(sector, '') FROM stocks
    UNION SELECT ticker, 'industry', coalesce(industry, '') FROM stocks),
labelled AS (FROM {sql.QUOTES} JOIN memberships USING (ticker))
SELECT * FROM {sql.yearly_means("labelled", ["level", "label"])}"""


def trends_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sector report's means at the market, exchange, sector and industry levels."""
    market = MarketDataset(spark, data_dir)
    return sectors.trends_by_level(market.prices, market.stocks)


TOP_MOVERS_BY_SECTOR_SQL = " UNION ALL ".join(
    f"""(SELECT sector, year, '{side}' AS side,
                row_number() OVER (PARTITION BY sector, year ORDER BY pct_change {order}, ticker)::INT AS place,
                ticker, pct_change
         FROM {sql.SECTOR_TICKER_YEARS} WHERE pct_change IS NOT NULL QUALIFY place <= 10)"""
    for side, order in (("best", "DESC"), ("worst", "ASC"))
)


def top_movers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten tickers by price change per sector and year from 2008 to 2018."""
    return standings.top_movers_by_sector(_load_sector_ticker_years(spark, data_dir))


TICKER_VS_SECTOR_SQL = f"""
SELECT *, round(avg(pct_change) OVER peers, 8) AS sector_mean, median(pct_change) OVER peers AS sector_median,
       count(*) OVER peers AS n_tickers, rank() OVER (peers ORDER BY pct_change DESC) AS place
FROM (SELECT sector, year, ticker, round(pct_change, 8) AS pct_change FROM {sql.SECTOR_TICKER_YEARS})
WHERE pct_change IS NOT NULL WINDOW peers AS (PARTITION BY sector, year)"""


def ticker_vs_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ticker's yearly price change within its sector and compare it to the sector mean and median."""
    return standings.compare_tickers_to_sector(
        _load_sector_ticker_years(spark, data_dir)
    )
