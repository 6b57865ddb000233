"""Machine learning jobs. Fitted parameters and evaluation metrics are written under ``output_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.models import anomalies, clusters, factors, forecasts, growth
from quotemill.models.sector_classifier import (
    held_out_accuracy,
    predict_sectors,
    with_proposed_sectors,
)
from quotemill.operators.companies import company_ticker_years, company_year_change
from quotemill.operators.quotes import filter_by_period
from quotemill.operators.resampling import list_profile_months, build_return_profiles
from quotemill.operators.sectors import sector_trends
from quotemill.operators.summaries import summarize_ticker_years
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset
from quotemill.sources.scratch import make_unique_path
from quotemill.sources.tables import VersionedTable

_log = logging.getLogger(__name__)


def _write_table(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    path = f"{output_dir or make_unique_path(spark, 'model')}/{name}"
    _log.info("Writing %s", path)
    return VersionedTable(spark, path).replace(df)


def _report(metrics: DataFrame, name: str, output_dir: str | None) -> None:
    _log.info("%s: %s", name, _write_table(metrics, name, output_dir).first().asDict())


PRICE_TREND_FIT_SQL = f"""
SELECT ticker, count(*) AS n_days, round(regr_slope(ln(close), years), 10) AS growth,
       if(min(close) < max(close), round(regr_r2(ln(close), years), 10), NULL) AS r_squared
FROM (SELECT *, (date - DATE '2008-01-01') / 365.25 AS years FROM {sql.DAILY_CLOSES} WHERE {sql.PERIOD_FILTER})
GROUP BY ticker HAVING count(*) >= 3"""


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's growth rate by log-linear regression on its closes from 2008 to 2018."""
    return growth.price_trend_fit(
        filter_by_period(MarketDataset(spark, data_dir).prices)
    )


def trend_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each company to one of eight clusters by its 2016 to 2018 trend and write the ``centres`` table."""
    market = MarketDataset(spark, data_dir)
    fitted = clusters.fit_trend_clusters(
        company_year_change(company_ticker_years(market.prices, market.stocks))
    )
    _write_table(fitted.centres, "centres", output_dir)
    return fitted.members


def return_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's exposure to the top three monthly return factors and write the ``weights`` table."""
    fitted = factors.fit_return_factors(
        build_return_profiles(MarketDataset(spark, data_dir).prices),
        list_profile_months(),
    )
    _write_table(fitted.weights, "weights", output_dir)
    return fitted.scores


def sector_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each quoted listing's sector from its name and returns, and write the ``accuracy`` table."""
    market = MarketDataset(spark, data_dir)
    predictions = predict_sectors(market.prices, market.stocks)
    _report(held_out_accuracy(predictions), "accuracy", output_dir)
    return predictions


def sector_trends_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector report, imputing N/A or blank sectors with the classifier's predictions."""
    market = MarketDataset(spark, data_dir)
    stocks = with_proposed_sectors(
        market.stocks, predict_sectors(market.prices, market.stocks)
    )
    return sector_trends(market.prices, stocks)


def volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily log volume from 2018 onwards, training on earlier data, and write the ``errors`` table."""
    forecast = forecasts.volume_forecast(MarketDataset(spark, data_dir).prices)
    _report(forecasts.forecast_errors(forecast), "errors", output_dir)
    return forecast


def next_year_change_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each ticker's price change for 2019, backtest on 2018, and write the ``errors`` table."""
    market = MarketDataset(spark, data_dir)
    forecast = forecasts.next_year_change_forecast(
        summarize_ticker_years(filter_by_period(market.prices)), market.stocks
    )
    _report(
        forecasts.forecast_errors(forecast, no_change=lit(0.0)), "errors", output_dir
    )
    return forecast


def suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous closes that are likely data errors, scored against each ticker's typical returns."""
    market = MarketDataset(spark, data_dir)
    return anomalies.suspect_quotes(market.prices, market.stocks)


def ticker_stats_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers excluding anomalous quotes, so data errors do not distort first, last, min or max prices."""
    market = MarketDataset(spark, data_dir)
    return anomalies.cleaned_ticker_stats(market.prices, market.stocks)
