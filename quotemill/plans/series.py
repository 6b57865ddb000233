"""Per-ticker time series resampling and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import indicators, resampling
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset

_HISTORY = "WINDOW history AS (PARTITION BY ticker ORDER BY date)"
_NUMBERED_CLOSES = (
    f"(SELECT *, row_number() OVER history AS n FROM {sql.DAILY_CLOSES} {_HISTORY})"
)

MONTHLY_BARS_SQL = f"""
SELECT ticker, date_trunc('month', date)::DATE AS month, {sql.FIRST_CLOSE} AS first_close,
       {sql.LAST_CLOSE} AS last_close, min(low) FILTER (isfinite(low)) AS low,
       max(high) FILTER (isfinite(high)) AS high, try_cast(sum(volume) AS BIGINT) AS volume_sum, count(*) AS n_rows,
       sum(close * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_close
FROM {sql.ALL_QUOTES} GROUP BY ALL"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ticker to monthly bars: first and last close, low, high, volume and volume-weighted close."""
    return resampling.monthly_bars(MarketDataset(spark, data_dir).prices)


MONTH_END_CLOSES_SQL = f"""
WITH closes AS {sql.DAILY_CLOSES},
months AS (
    SELECT ticker,
           last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month_end
    FROM closes GROUP BY ticker)
SELECT months.*, date AS quote_date, close
FROM months ASOF JOIN closes ON months.ticker = closes.ticker AND month_end >= date"""


def month_end_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's last known close to each month end."""
    return resampling.forward_fill_month_end_closes(
        MarketDataset(spark, data_dir).prices
    )


DAILY_CHANGES_SQL = f"""
SELECT *, lag(date) OVER history AS previous_date, {sql.change("lag(close) OVER history", "close")} AS pct_change,
       {sql.change("arg_min(close, date) OVER (PARTITION BY ticker, year(date))", "close")} AS ytd_pct_change
FROM {sql.DAILY_CLOSES} {_HISTORY}"""


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its close-to-close and year-to-date percentage changes."""
    return indicators.daily_changes(MarketDataset(spark, data_dir).prices)


MOVING_AVERAGE_CROSSINGS_SQL = f"""
WITH means AS (
    SELECT ticker, date, avg(close) OVER (history ROWS 49 PRECEDING) AS short_mean,
           avg(close) OVER (history ROWS 199 PRECEDING) AS long_mean,
           if(round(short_mean - long_mean, 8) > 0, 'up', 'down') AS direction
    FROM {sql.DAILY_CLOSES} {_HISTORY} QUALIFY row_number() OVER history >= 200)
SELECT ticker, date, direction, short_mean, long_mean FROM means
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)"""


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the 50-day and 200-day moving averages of each ticker's close."""
    return indicators.find_moving_average_crossovers(
        MarketDataset(spark, data_dir).prices
    )


SMOOTHED_CLOSES_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED {_NUMBERED_CLOSES},
smoothed AS (
    SELECT *, close AS fast, close AS slow FROM closes WHERE n = 1
    UNION ALL
    SELECT day.*, 2 / 13 * day.close + (1 - 2 / 13) * fast, 2 / 27 * day.close + (1 - 2 / 27) * slow
    FROM smoothed JOIN closes day ON day.ticker = smoothed.ticker AND day.n = smoothed.n + 1)
SELECT * EXCLUDE (n) FROM smoothed"""


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of the close over each ticker's full history."""
    return indicators.smoothed_closes(MarketDataset(spark, data_dir).prices)


NEW_HIGHS_AND_LOWS_SQL = f"""
SELECT ticker, date, if(close > highest, 'high', 'low') AS kind, close,
       if(close > highest, highest, lowest) AS previous_extreme
FROM (SELECT *, max(close) OVER recent AS highest, min(close) OVER recent AS lowest,
             min(date) OVER (PARTITION BY ticker) AS first_date
      FROM {sql.DAILY_CLOSES}
      WINDOW recent AS (PARTITION BY ticker ORDER BY date
                        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE date - first_date >= 364 AND (close > highest OR close < lowest)"""


def new_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker closes at a new 52-week high or low."""
    return indicators.find_new_highs_and_lows(MarketDataset(spark, data_dir).prices)


MAX_DRAWDOWN_SQL = f"""
WITH days AS (
    SELECT *, max(close) OVER history AS peak, round((peak - close) / peak * 100, 8) AS depth
    FROM {sql.DAILY_CLOSES} {_HISTORY})
SELECT ticker, depth AS drawdown_pct,
       (SELECT min(date) FROM days WHERE ticker = worst.ticker AND worst.depth > 0 AND close = worst.peak) AS peak_date,
       if(depth > 0, date, NULL) AS trough_date,
       (SELECT min(date) FROM days
        WHERE ticker = worst.ticker AND worst.depth > 0 AND date > worst.date AND close >= worst.peak) AS recovery_date
FROM (FROM days QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth DESC, date) = 1) worst"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdown(MarketDataset(spark, data_dir).prices)


BULL_BEAR_PHASES_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED {_NUMBERED_CLOSES},
walk AS (
    SELECT ticker, date, close, n, 1 AS phase_no, close AS extreme FROM closes WHERE n = 1
    UNION ALL
    SELECT ticker, date, close, n, phase_no + turns::INT,
           CASE WHEN turns THEN close WHEN bull THEN greatest(extreme, close) ELSE least(extreme, close) END
    FROM (SELECT day.*, phase_no, extreme, phase_no % 2 = 1 AS bull, round(day.close / extreme, 8) AS ratio,
                 if(bull, ratio <= 0.8, ratio >= 1.2) AS turns
          FROM walk JOIN closes day ON day.ticker = walk.ticker AND day.n = walk.n + 1))
SELECT ticker, phase_no, if(phase_no % 2 = 1, 'bull', 'bear') AS kind, min(date) AS start_date, max(date) AS end_date,
       count(*) AS n_days, if(phase_no % 2 = 1, max(close), min(close)) AS extreme
FROM walk GROUP BY ticker, phase_no"""


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each ticker's price history into bull and bear phases at every 20% reversal."""
    return indicators.segment_bull_bear_phases(MarketDataset(spark, data_dir).prices)


VOLUME_SPIKES_SQL = f"""
SELECT *, sum(volume) OVER recent / 20 AS usual_volume FROM {sql.DAILY_VOLUMES}
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND usual_volume > 0 AND volume::HUGEINT * 20 > 3 * sum(volume) OVER recent"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker's volume exceeds three times its mean over the previous 20 trading days."""
    return indicators.volume_spikes(MarketDataset(spark, data_dir).prices)
