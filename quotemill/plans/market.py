"""Cross-sectional analysis of tickers and sectors: risk, correlation and trading activity."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import activity, returns, similarity
from quotemill.operators.quotes import filter_by_period
from quotemill.operators.resampling import build_return_profiles
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset

_SECTOR_RETURNS = f"""(
    SELECT sector, date, count(*) AS n_tickers, avg(ret) AS ret
    FROM {sql.DAILY_RETURNS} JOIN {sql.stock_attributes("sector")} USING (ticker) GROUP BY ALL)"""


def _load_daily_returns(market: MarketDataset) -> DataFrame:
    return returns.compute_daily_returns(market.prices, market.trading_days)


def _correlation_sql(a: str, b: str) -> str:
    return f"if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)"


ANNUAL_VOLATILITY_SQL = f"""
SELECT ticker, year(date)::INT AS year, count(*) AS n_returns, round(stddev_samp(ret) * sqrt(252), 10) AS volatility,
       min(ret) AS worst_return, max(ret) AS best_return
FROM {sql.DAILY_RETURNS} GROUP BY ALL HAVING count(*) >= 2"""


def annual_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility and the best and worst daily returns per ticker and year."""
    return returns.annual_volatility(
        _load_daily_returns(MarketDataset(spark, data_dir))
    )


TICKER_BETA_SQL = f"""
SELECT ticker, year(date)::INT AS year, count(*) AS n_returns,
       if(min(market) < max(market), round(regr_slope(ret, market), 10), NULL) AS beta,
       round({_correlation_sql("ret", "market")}, 10) AS correlation
FROM (SELECT *, avg(ret) OVER (PARTITION BY date) AS market FROM {sql.DAILY_RETURNS})
GROUP BY ticker, year(date) HAVING count(*) >= 30"""


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beta and correlation against the market per ticker and year."""
    return returns.ticker_beta(_load_daily_returns(MarketDataset(spark, data_dir)))


SECTOR_INDEX_SQL = f"""
SELECT sector, date, n_tickers, 100 * product(1 + ret) OVER (PARTITION BY sector ORDER BY date) AS level
FROM {_SECTOR_RETURNS}"""


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weighted index per sector, with a base value of 100."""
    market = MarketDataset(spark, data_dir)
    return returns.sector_index(_load_daily_returns(market), market.stocks)


SECTOR_CORRELATION_SQL = f"""
WITH sectors AS {_SECTOR_RETURNS}
SELECT year(a.date)::INT AS year, a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_days,
       round({_correlation_sql("a.ret", "b.ret")}, 10) AS correlation
FROM sectors a JOIN sectors b ON a.date = b.date AND a.sector < b.sector
GROUP BY year(a.date), a.sector, b.sector HAVING count(*) >= 30"""


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily sector returns per year."""
    market = MarketDataset(spark, data_dir)
    return returns.sector_correlation(_load_daily_returns(market), market.stocks)


MARKET_BREADTH_SQL = f"""
SELECT *, (sum(n_up - n_down) OVER (PARTITION BY exchange ORDER BY date))::BIGINT AS running_net
FROM (SELECT exchange, date, count(*) FILTER (close > previous) AS n_up, count(*) FILTER (close < previous) AS n_down,
             count(*) FILTER (close = previous) AS n_flat
      FROM {sql.DAILY_RETURNS} JOIN {sql.stock_attributes("exchange")} USING (ticker) GROUP BY ALL)"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per exchange and day, with the cumulative advance-decline line."""
    market = MarketDataset(spark, data_dir)
    return returns.market_breadth(_load_daily_returns(market), market.stocks)


TRADED_VALUE_SHARE_SQL = f"""
SELECT *, traded_value / sum(traded_value) OVER (PARTITION BY sector, year) AS share
FROM (SELECT sector, year(date)::INT AS year, name, sum(close * volume) AS traded_value
      FROM {sql.QUOTES} JOIN {sql.stock_attributes("sector", "name")} USING (ticker)
      WHERE close > 0 AND volume > 0 GROUP BY ALL)"""


def traded_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's share of its sector's traded value per year from 2008 to 2018."""
    market = MarketDataset(spark, data_dir)
    return activity.traded_value_share(filter_by_period(market.prices), market.stocks)


APPROX_MOST_TRADED_SQL = f"""
SELECT sector, year, try_cast(total AS BIGINT) AS sector_volume,
       coalesce(list(ticker ORDER BY volume DESC, ticker DESC) FILTER (leads), []) AS tickers,
       coalesce(list(try_cast(volume AS BIGINT) ORDER BY volume DESC, ticker DESC) FILTER (leads), []) AS volumes
FROM (SELECT *, sum(volume) OVER (PARTITION BY sector, year) AS total, volume * 1000 >= total AS leads
      FROM (SELECT sector, year(date)::INT AS year, ticker, sum(volume) AS volume
            FROM prices JOIN {sql.stock_attributes("sector")} USING (ticker) WHERE date IS NOT NULL AND volume > 0 GROUP BY ALL))
GROUP BY sector, year, total"""


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.1% of their sector's annual volume, with their total volumes."""
    market = MarketDataset(spark, data_dir)
    return activity.most_traded(market.prices, market.stocks)


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded tickers in each sector per month, per year and overall."""
    market = MarketDataset(spark, data_dir)
    return activity.approx_active_tickers(market.prices, market.stocks)


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of close and volume per sector and year from 2008 to 2018."""
    market = MarketDataset(spark, data_dir)
    return activity.approx_sector_quantiles(
        filter_by_period(market.prices), market.stocks
    )


INDUSTRY_PEERS_SQL = f"""
WITH members AS (
    FROM {sql.PROFILE_RETURNS} JOIN {sql.stock_attributes("industry")} USING (ticker) WHERE industry NOT IN ('', 'N/A'))
SELECT industry, ticker,
       row_number() OVER (PARTITION BY industry, ticker ORDER BY correlation DESC, peer)::INT AS place,
       peer, correlation
FROM (SELECT industry, a.ticker, b.ticker AS peer, round({_correlation_sql("a.ret", "b.ret")}, 8) AS correlation
      FROM members a JOIN members b USING (industry, month) WHERE a.ticker <> b.ticker
      GROUP BY industry, a.ticker, b.ticker)
WHERE correlation IS NOT NULL QUALIFY place <= 5"""


def industry_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five industry peers by correlation of 2016 to 2018 monthly returns."""
    market = MarketDataset(spark, data_dir)
    return similarity.find_industry_peers(
        build_return_profiles(market.prices), market.stocks
    )


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours across the market by 2016 to 2018 monthly returns."""
    return similarity.find_similar_tickers(
        build_return_profiles(MarketDataset(spark, data_dir).prices)
    )
