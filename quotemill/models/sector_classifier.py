"""Predict a sector for every quoted listing from the words in its name and its monthly returns.

The model is naive Bayes, with word counts for names and a Gaussian around each sector's mean for
returns. All parameters are sums over tickers, so a ticker's own contribution can be subtracted.
This gives leave-one-out predictions for the cost of a single fit, and every ticker with a known
sector also serves as a held-out test example.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotemill.functions.aggregates import has_multiple_values
from quotemill.functions.names import tokenize_name
from quotemill.functions.numbers import clamp, round_float_noise
from quotemill.operators.directory import UNCLASSIFIED_VALUES
from quotemill.operators.resampling import compute_monthly_returns
from quotemill.skew import join_lookup
from quotemill.sources.scratch import checkpoint

# Prior weight, in tickers, used to shrink a sector's mean return toward the market mean.
MARKET_WEIGHT = 10

# Sentinel word added to every ticker. Its counts equal the sector sizes, and its rows hold the class prior.
_ANY_NAME = ""


def predict_sectors(
    prices: DataFrame, stocks: DataFrame, max_abs_return: float = 0.2
) -> DataFrame:
    """Return ``known_sector`` and ``predicted_sector`` for each ticker that is both listed and quoted.

    A sector is known if the directory lists exactly one valid sector for the ticker. The prediction is
    null only when no other ticker has a known sector. Monthly returns are clipped to +/- ``max_abs_return``:
    larger ones are usually splits or data errors and add no information about the sector.
    """
    tickers = checkpoint(
        _known_sectors(stocks).join(prices.select("ticker").distinct(), "ticker")
    )
    return_evidence = _move_evidence(tickers, prices, max_abs_return)
    evidence = _name_evidence(tickers, stocks).unionByName(
        return_evidence, allowMissingColumns=True
    )
    predictions = (
        evidence.groupBy("ticker", "sector")
        .agg(round_float_noise(F.max("prior") + F.sum("evidence")).alias("score"))
        .filter(col("score").isNotNull())
        .groupBy("ticker")
        .agg(F.max(struct("score", "sector"))["sector"].alias("predicted_sector"))
    )
    return checkpoint(tickers.join(predictions, "ticker", "left"))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``accuracy`` on known sectors and the majority-class ``baseline``."""
    sector_counts = (
        predictions.filter(col("known_sector").isNotNull())
        .groupBy("known_sector")
        .agg(
            count("*").alias("size"),
            count_if(col("known_sector") == col("predicted_sector")).alias("right"),
        )
    )
    return sector_counts.agg(
        coalesce(F.sum("size"), lit(0)).alias("n_tickers"),
        (F.sum("right") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("baseline"),
    )


def with_proposed_sectors(stocks: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fill unknown sectors in the directory from the ticker's other listings, falling back to the prediction."""
    is_unknown = coalesce("sector", lit("")).isin(*UNCLASSIFIED_VALUES)
    sector = coalesce(
        when(is_unknown, coalesce("known_sector", "predicted_sector")), "sector"
    )
    return (
        join_lookup(stocks, predictions, ["ticker"], "left")
        .withColumn("sector", sector)
        .select(*stocks.columns)
    )


def _known_sectors(stocks: DataFrame) -> DataFrame:
    sector = when(~col("sector").isin(*UNCLASSIFIED_VALUES), col("sector"))
    return stocks.groupBy("ticker").agg(
        when(~has_multiple_values(sector), F.min(sector)).alias("known_sector")
    )


def _leave_one_out(total_col: str, contribution: Column | int = 1) -> Column:
    """Subtract the current ticker's contribution from a sector total if the ticker belongs to that sector."""
    return col(total_col) - when(
        col("sector") == col("known_sector"), contribution
    ).otherwise(0)


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(col("known_sector").isNotNull()).withColumnRenamed(
        "known_sector", "sector"
    )


def _name_evidence(tickers: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each sector's log ``prior`` and each word's log odds for the sectors it appears in."""
    word = explode(array_append(tokenize_name(coalesce("name", lit(""))), _ANY_NAME))
    words = checkpoint(
        stocks.select("ticker", word.alias("word")).distinct().join(tickers, "ticker")
    )
    sector_sizes = checkpoint(
        _filter_labelled(tickers).groupBy("sector").agg(count("*").alias("size"))
    )
    word_counts = checkpoint(
        _filter_labelled(words).groupBy("word", "sector").agg(count("*").alias("uses"))
    )

    n_other_tickers = _filter_labelled(tickers).count() - col(
        "known_sector"
    ).isNotNull().cast("int")
    log_odds = log1p(
        try_divide(_leave_one_out("uses") * n_other_tickers, _leave_one_out("size"))
    )
    is_prior = col("word") == _ANY_NAME
    return join_lookup(
        join_lookup(words, word_counts, ["word"]), sector_sizes, ["sector"]
    ).select(
        "ticker",
        "sector",
        when(is_prior, log(_leave_one_out("size"))).alias("prior"),
        when(is_prior, 0.0).otherwise(log_odds).alias("evidence"),
    )


def _move_evidence(
    tickers: DataFrame, prices: DataFrame, max_abs_return: float
) -> DataFrame:
    """Compute the log-likelihood ratio of each monthly return under each sector's mean versus the market mean."""
    returns = checkpoint(
        compute_monthly_returns(prices)
        .select("ticker", "month", clamp(col("return"), max_abs_return).alias("move"))
        .join(tickers, "ticker")
    )
    market = returns.groupBy("month").agg(
        avg("move").alias("market_move"), var_pop("move").alias("variance")
    )
    sectors = (
        _filter_labelled(returns)
        .groupBy("month", "sector")
        .agg(F.sum("move").alias("total"), count("*").alias("size"))
    )

    observed = col("move")
    market_mean = col("market_move")
    sector_mean = (_leave_one_out("total", observed) + MARKET_WEIGHT * market_mean) / (
        _leave_one_out("size") + MARKET_WEIGHT
    )
    log_ratio = try_divide(
        (sector_mean - market_mean) * (observed - (sector_mean + market_mean) / 2),
        col("variance"),
    )
    monthly_stats = checkpoint(sectors.join(market, "month"))
    return join_lookup(returns, monthly_stats, ["month"]).select(
        "ticker", "sector", log_ratio.alias("evidence")
    )
