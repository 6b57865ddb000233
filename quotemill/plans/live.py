"""Streaming jobs that each run until a replay of their input table is fully processed.

Pass the ``output_dir`` of a stopped run to resume from its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.operators.quotes import REPORT_COLUMNS
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset
from quotemill.sources.schemas import TABLE_SCHEMAS
from quotemill.sources.scratch import make_unique_path
from quotemill.streaming.base import LiveTable
from quotemill.streaming.feed import FeedMonitor, LatestQuotes, MoveAlerts
from quotemill.streaming.loads import LivePriceLoad
from quotemill.streaming.replay import replay_as_stream
from quotemill.streaming.reports import (
    LiveSectorTrends,
    LiveTickerStats,
    LiveTrendGroups,
)


def _replay_table(
    live_table: LiveTable,
    market: MarketDataset,
    table: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    schema = (
        StructType([TABLE_SCHEMAS[table][name] for name in columns])
        if columns
        else TABLE_SCHEMAS[table]
    )
    return live_table.catch_up(
        replay_as_stream(
            market.spark, market.path(table), schema, f"{live_table.path}/replay"
        )
    )


STREAM_LOAD_PRICES_SQL = f"""
SELECT file_name, {sql.PRICE_FIELDS} FROM {sql.CHECKED_PRICE_LINES} WHERE NOT is_header AND reason IS NULL"""


def stream_load_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw price lines into a typed table with exactly-once semantics."""
    live_table = LivePriceLoad(
        spark, output_dir or make_unique_path(spark, "live_prices")
    )
    return _replay_table(live_table, MarketDataset(spark, data_dir), "price_lines")


STREAM_TICKER_STATS_SQL = f"""
SELECT ticker, {sql.change()} AS pct_change, min(close) AS min_price, max(close) AS max_price,
       {sql.MEAN_VOLUME} AS avg_volume, count(*) AS n_rows
FROM {sql.QUOTES} GROUP BY ticker"""


def stream_ticker_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ticker report's metrics from a stream of quotes that may arrive out of order."""
    live_table = LiveTickerStats(
        spark, output_dir or make_unique_path(spark, "live_ticker_stats")
    )
    return _replay_table(
        live_table, MarketDataset(spark, data_dir), "prices", REPORT_COLUMNS
    )


STREAM_SECTOR_TRENDS_SQL = f"SELECT * FROM {sql.SECTOR_TRENDS}"


def stream_sector_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the sector report from a stream of quotes that may arrive out of order."""
    market = MarketDataset(spark, data_dir)
    live_table = LiveSectorTrends(
        spark,
        output_dir or make_unique_path(spark, "live_sector_trends"),
        market.stocks,
    )
    return _replay_table(live_table, market, "prices", REPORT_COLUMNS)


STREAM_TREND_GROUPS_SQL = f"SELECT * FROM {sql.trend_groups(sql.trend_signatures(sql.company_grid(sql.MERGED_PRICES)))}"


def stream_trend_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the trend groups, reassigning companies as quote corrections and deletes arrive."""
    market = MarketDataset(spark, data_dir)
    live_table = LiveTrendGroups(
        spark,
        output_dir or make_unique_path(spark, "live_trend_groups"),
        market.prices,
        market.stocks,
    )
    return _replay_table(live_table, market, "price_updates")


STREAM_LATEST_QUOTES_SQL = f"""
SELECT ticker, date, close, volume, update_id FROM {sql.LATEST_UPDATES} WHERE op <> 'delete' AND isfinite(close)
QUALIFY date = max(date) OVER (PARTITION BY ticker)"""


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each ticker's latest non-deleted quote in the feed."""
    live_table = LatestQuotes(
        spark, output_dir or make_unique_path(spark, "latest_quotes")
    )
    return _replay_table(live_table, MarketDataset(spark, data_dir), "price_updates")


STREAM_MOVE_ALERTS_SQL = f"""
SELECT ticker, date, lag(date) OVER history AS previous_date, close,
       {sql.change("lag(close) OVER history", "close")} AS pct_change
FROM {sql.LATEST_UPDATES} WHERE op <> 'delete' AND isfinite(close) AND close > 0
WINDOW history AS (PARTITION BY ticker ORDER BY date) QUALIFY abs(round(pct_change, 8)) >= 5"""


def stream_move_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for price moves of 5% or more, revising them when late quotes or corrections arrive."""
    live_table = MoveAlerts(spark, output_dir or make_unique_path(spark, "move_alerts"))
    return _replay_table(live_table, MarketDataset(spark, data_dir), "price_updates")


STREAM_FEED_WINDOWS_SQL = """
SELECT date_trunc('hour', sent) AS hour_start, count(*) AS n_updates, count(DISTINCT ticker) AS n_tickers,
       count(*) FILTER (op = 'delete') AS n_deletes, count(*) FILTER (date < sent::DATE) AS n_backdated,
       count(*) FILTER (received > sent + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT update_id, op, ticker, date, make_timestamp(epoch_us(sent_at)) AS sent,
                      make_timestamp(epoch_us(received_at)) AS received
      FROM price_updates)
GROUP BY ALL"""


def stream_feed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count updates, tickers, deletes, backdated updates and late arrivals per hourly ``sent_at`` window."""
    live_table = FeedMonitor(
        spark, output_dir or make_unique_path(spark, "feed_monitor")
    )
    return _replay_table(live_table, MarketDataset(spark, data_dir), "price_updates")
