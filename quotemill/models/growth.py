"""Estimate growth by regression over all of a ticker's closes, which is more stable than using two endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, unix_date

from quotemill.functions.aggregates import correlation, slope
from quotemill.operators.quotes import daily_closes
from quotemill.operators.returns import STATISTIC_DECIMALS
from quotemill.skew import repartition_by_row_count

DAYS_PER_YEAR = 365.25


def price_trend_fit(prices: DataFrame, min_days: int = 3) -> DataFrame:
    """Regress each ticker's log close on time in years and return the slope (``growth``) and ``r_squared``.

    A ticker with a constant close has zero growth and a null ``r_squared``.
    """
    log_close = col("log_close")
    years = col("years")
    return (
        daily_closes(repartition_by_row_count(prices, ["ticker", "date"]))
        .withColumns(
            {"log_close": log("close"), "years": unix_date("date") / DAYS_PER_YEAR}
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            F.round(slope(log_close, years), STATISTIC_DECIMALS).alias("growth"),
            F.round(correlation(log_close, years) ** 2, STATISTIC_DECIMALS).alias(
                "r_squared"
            ),
        )
        .filter(col("n_days") >= min_days)
    )
