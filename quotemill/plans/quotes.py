"""Extracts of the price history and stock directory used as report inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions import dates
from quotemill.operators import directory, quotes, summaries
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset
from quotemill.sources.scratch import make_unique_path
from quotemill.sources.tables import VersionedTable


def _load_yearly_changes(market: MarketDataset) -> DataFrame:
    summary = summaries.summarize_ticker_years(quotes.filter_by_period(market.prices))
    return summary.select("ticker", "year", "pct_change", "n_rows")


PRICE_COLUMNS_SQL = "SELECT ticker, close, volume, date FROM prices"


def price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four columns used by the reports from the full price history."""
    return quotes.select_price_columns(MarketDataset(spark, data_dir).prices)


IN_PERIOD_SQL = f"{PRICE_COLUMNS_SQL} WHERE {sql.PERIOD_FILTER}"


def in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price rows dated 2008 through 2018."""
    return quotes.filter_by_period(price_columns(spark, data_dir))


AFTER_DATE_SQL = f"{PRICE_COLUMNS_SQL} WHERE date > DATE '2008-01-01'"


def after_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price rows dated after 1 January 2008, the range covered by the published sector report."""
    return quotes.filter_after_date(price_columns(spark, data_dir), quotes.PERIOD_START)


TRADE_YEAR_SQL = (
    "SELECT ticker, close, volume, date, year(date)::INT AS year FROM prices"
)


def trade_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history with a calendar ``year`` column derived from the trade date."""
    return price_columns(spark, data_dir).withColumn(
        "year", dates.trade_year(col("date"))
    )


STOCK_ATTRIBUTE_SQL = f"SELECT * FROM {sql.stock_attributes('sector')}"


def stock_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-to-sector lookup table."""
    return directory.select_stock_attributes(
        MarketDataset(spark, data_dir).stocks, "sector"
    )


WITH_SECTOR_SQL = (
    f"SELECT ticker, year, pct_change, n_rows, sector FROM {sql.SECTOR_TICKER_YEARS}"
)


def with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed ticker's yearly price changes from 2008 to 2018 to all of its sectors."""
    market = MarketDataset(spark, data_dir)
    return directory.with_sector(_load_yearly_changes(market), market.stocks)


WITH_COMPANY_SQL = f"""
SELECT ticker, year, pct_change, n_rows, name FROM {sql.TICKER_YEARS} JOIN {sql.stock_attributes("name")} USING (ticker)"""


def with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed ticker's yearly price changes from 2008 to 2018 to all of its company names."""
    market = MarketDataset(spark, data_dir)
    return directory.with_company(_load_yearly_changes(market), market.stocks)


LABELLED_QUOTES_SQL = f"""
SELECT ticker, name, sector, date, year(date)::INT AS year, close, volume
FROM {sql.QUOTES} JOIN {sql.stock_attributes("name", "sector")} USING (ticker)"""


def labelled_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 2008 to 2018 quotes enriched with company name and sector, partitioned by year."""
    market = MarketDataset(spark, data_dir)
    enriched = directory.enrich_quotes(
        in_period(spark, data_dir), market.stocks, "name", "sector"
    )
    table = VersionedTable(
        spark,
        output_dir or make_unique_path(spark, "labelled_quotes"),
        partition_by=["year"],
    )
    return table.replace(
        enriched.select("ticker", "name", "sector", "date", "year", "close", "volume")
    )
