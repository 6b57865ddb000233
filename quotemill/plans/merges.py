"""Jobs that sync stored tables with the quote feed and the listing change log."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import exports
from quotemill.jobs.merges import Directory, PriceHistory, TickerYears
from quotemill.operators import listings, revisions, updates
from quotemill.operators.summaries import with_bigint_volume
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset
from quotemill.sources.scratch import make_unique_path
from quotemill.sources.tables import VersionedTable

_LISTINGS = sql.stock_attributes("exchange", "name", "sector", "industry")
_CHANGED_LISTING = """
    ticker, coalesce(exchange, '') AS exchange, coalesce(name, '') AS name, coalesce(sector, '') AS sector,
    coalesce(industry, '') AS industry"""

MERGE_PRICE_UPDATES_SQL = f"SELECT * FROM {sql.MERGED_PRICES}"


def merge_price_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored price history."""
    market = MarketDataset(spark, data_dir)
    history = PriceHistory(
        spark, output_dir or make_unique_path(spark, "price_history")
    )
    if not history.exists():
        history.store(market.prices)
    history.merge(market.price_updates)
    return history.read()


REFRESH_TICKER_YEARS_SQL = (
    f"SELECT * FROM {sql.ticker_years(sql.quotes('TRUE', sql.MERGED_PRICES))}"
)


def refresh_ticker_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored ticker-year summary, recomputing only the rows affected by the feed."""
    market = MarketDataset(spark, data_dir)
    summary = TickerYears(spark, output_dir or make_unique_path(spark, "ticker_years"))
    if not summary.exists():
        summary.store(market.prices)
    summary.refresh(market.prices, market.price_updates)
    return with_bigint_volume(summary.read())


def _ticker_metrics_sql(prices: str) -> str:
    return f"""(
        SELECT ticker, {sql.change()} AS change, {sql.MEAN_VOLUME} AS volume
        FROM {sql.quotes(prices=prices)} GROUP BY ticker)"""


RESTATED_TICKER_STATS_SQL = f"""
SELECT ticker, n_dates, earlier.change AS change_before, later.change AS change_after,
       earlier.volume AS volume_before, later.volume AS volume_after
FROM (SELECT ticker, count(DISTINCT date) AS n_dates FROM price_updates WHERE {sql.PERIOD_FILTER} GROUP BY ticker)
LEFT JOIN {_ticker_metrics_sql("prices")} earlier USING (ticker)
LEFT JOIN {_ticker_metrics_sql(sql.MERGED_PRICES)} later USING (ticker)"""


def restated_ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each updated ticker's price change and mean volume before and after the feed's corrections."""
    market = MarketDataset(spark, data_dir)
    return updates.restated_ticker_stats(market.prices, market.price_updates)


QUOTE_REVISION_HISTORY_SQL = """
WITH messages AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM price_updates)
SELECT * FROM (
    SELECT ticker, date, open, close, adj_close, low, high, volume, update_id, received_at AS known_from,
           (SELECT min(received_at) FROM messages WHERE ticker = this.ticker AND date = this.date
            AND (sent_at > this.sent_at OR sent_at = this.sent_at AND update_id > this.update_id)) AS known_to
    FROM messages this WHERE op <> 'delete')
WHERE known_to IS NULL OR known_to > known_from
UNION ALL
SELECT ticker, date, open, close, adj_close, low, high, volume, NULL, NULL,
       (SELECT min(received_at) FROM messages WHERE ticker = this.ticker AND date = this.date)
FROM prices this WHERE ticker IS NOT NULL AND date IS NOT NULL"""


def quote_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every quote version with the system-time interval during which it was current."""
    market = MarketDataset(spark, data_dir)
    versions = revisions.quote_versions(market.prices, market.price_updates)
    return VersionedTable(
        spark, output_dir or make_unique_path(spark, "quote_versions")
    ).replace(versions)


COMPACT_DAILY_QUOTES_SQL = f"""
SELECT ticker, date, open, close, adj_close, low, high, volume, count(*) OVER same_day AS n_quotes
FROM {sql.ALL_QUOTES} WINDOW same_day AS (PARTITION BY ticker, date)
QUALIFY row_number() OVER (
    same_day ORDER BY close DESC, volume DESC, open DESC, adj_close DESC, low DESC, high DESC) = 1"""


def compact_daily_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the price history deduplicated by ticker and date, quarantining invalid rows."""
    return exports.compact_daily_quotes(
        MarketDataset(spark, data_dir).prices,
        output_dir or make_unique_path(spark, "compacted"),
    )


MERGE_LISTING_CHANGES_SQL = f"""
SELECT * FROM {_LISTINGS} ANTI JOIN listing_changes USING (ticker)
UNION ALL SELECT {_CHANGED_LISTING} FROM {sql.LATEST_LISTING_CHANGES} WHERE op <> 'delist'"""


def merge_listing_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new listings, name changes, reclassifications and delistings into the stored stock directory."""
    market = MarketDataset(spark, data_dir)
    directory = Directory(spark, output_dir or make_unique_path(spark, "directory"))
    if not directory.exists():
        directory.store(market.stocks)
    directory.merge(market.listing_changes)
    return directory.read()


LISTING_HISTORY_SQL = f"""
SELECT {_CHANGED_LISTING}, effective_date AS valid_from,
       (SELECT min(effective_date) FROM listing_changes
        WHERE ticker = this.ticker AND effective_date > this.effective_date) AS valid_to
FROM {sql.DAILY_LISTING_CHANGES} this WHERE op <> 'delist'
UNION ALL
SELECT *, NULL, (SELECT min(effective_date) FROM listing_changes WHERE ticker = this.ticker) FROM {_LISTINGS} this"""


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every listing version with its effective date range (SCD Type 2)."""
    market = MarketDataset(spark, data_dir)
    history = listings.listing_history(market.stocks, market.listing_changes)
    return VersionedTable(
        spark, output_dir or make_unique_path(spark, "listing_history")
    ).replace(history)
