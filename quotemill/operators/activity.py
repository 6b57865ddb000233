"""Trading activity by sector: the detailed breakdowns behind the sector report's means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from quotemill.functions.aggregates import exact_sum
from quotemill.functions.dates import trade_month, trade_year
from quotemill.operators.directory import with_attributes, with_sector
from quotemill.operators.quotes import (
    filter_positive_closes,
    filter_positive_volumes,
    filter_valid_quotes,
)
from quotemill.skew import with_group_totals
from quotemill.sources.scratch import checkpoint

_SECTOR_YEAR_KEYS = ("sector", "year")


def traded_value_share(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute each company's ``traded_value`` (sum of close times volume) and its ``share`` of the sector-year."""
    ticker_values = (
        filter_positive_closes(filter_positive_volumes(prices))
        .groupBy("ticker", trade_year(col("date")).alias("year"))
        .agg(F.sum(col("close") * col("volume")).alias("traded_value"))
    )
    company_values = checkpoint(
        with_attributes(ticker_values, stocks, "sector", "name")
        .groupBy(*_SECTOR_YEAR_KEYS, "name")
        .agg(F.sum("traded_value").alias("traded_value"))
    )
    with_totals = with_group_totals(
        company_values,
        _SECTOR_YEAR_KEYS,
        spread="name",
        total=(F.sum, col("traded_value")),
    )
    return with_totals.select(
        *company_values.columns, (col("traded_value") / col("total")).alias("share")
    )


def most_traded(
    prices: DataFrame, stocks: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """List the ``tickers`` with at least ``1 / share_denominator`` of each sector-year's volume, largest first.

    No sketch is needed: the ticker-year aggregates are small enough to compute exactly, and at most
    ``share_denominator`` tickers can qualify, which bounds the array size.
    """
    ticker_volumes = (
        filter_positive_volumes(prices)
        .groupBy("ticker", trade_year(col("date")).alias("year"))
        .agg(exact_sum(col("volume")).alias("volume"))
    )
    sector_tickers = checkpoint(with_sector(ticker_volumes, stocks))
    with_totals = with_group_totals(
        sector_tickers, _SECTOR_YEAR_KEYS, spread="ticker", total=(F.sum, col("volume"))
    )
    entry = struct(col("volume").try_cast("bigint").alias("volume"), "ticker")
    top_tickers = sort_array(
        collect_list(when(col("volume") * share_denominator >= col("total"), entry)),
        asc=False,
    )
    return with_totals.groupBy(*_SECTOR_YEAR_KEYS).agg(
        F.max("total").try_cast("bigint").alias("sector_volume"),
        top_tickers["ticker"].alias("tickers"),
        top_tickers["volume"].alias("volumes"),
    )


def approx_active_tickers(
    prices: DataFrame, stocks: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct tickers traded per sector and ``period`` with HyperLogLog++.

    Periods are months like ``2016-03``, years like ``2016``, and ``all``.
    """
    ticker_months = (
        filter_positive_volumes(prices)
        .select("ticker", trade_month(col("date")).alias("month"))
        .distinct()
    )
    month_start = col("month").cast("string")
    periods = array(
        substring_index(month_start, "-", 2),
        substring_index(month_start, "-", 1),
        lit("all"),
    )
    return (
        with_sector(ticker_months, stocks)
        .withColumn("period", explode(periods))
        .groupBy("sector", "period")
        .agg(approx_count_distinct("ticker", relative_error).alias("n_tickers"))
    )


def approx_sector_quantiles(
    prices: DataFrame,
    stocks: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    sketch_size: int = 1000,
) -> DataFrame:
    """Estimate ``close`` and ``volume`` percentiles per sector-year, using observed values without interpolation.

    Each ticker-year is reduced to KLL sketches before any shuffle, and the sketches are merged by sector.
    The rank error is about ``2.7 / sketch_size``, regardless of sector size.
    """
    quantiles = lit([percentile / 100 for percentile in percentiles])
    ticker_sketches = (
        filter_valid_quotes(prices)
        .groupBy("ticker", trade_year(col("date")).alias("year"))
        .agg(
            count("*").alias("n_rows"),
            kll_sketch_agg_double("close", sketch_size).alias("closes"),
            kll_sketch_agg_bigint("volume", sketch_size).alias("volumes"),
        )
    )
    return (
        with_sector(ticker_sketches, stocks)
        .groupBy(*_SECTOR_YEAR_KEYS)
        .agg(
            lit(list(percentiles)).alias("percentile"),
            F.sum("n_rows").alias("n_rows"),
            kll_sketch_get_quantile_double(
                kll_merge_agg_double("closes", sketch_size), quantiles
            ).alias("close"),
            kll_sketch_get_quantile_bigint(
                kll_merge_agg_bigint("volumes", sketch_size), quantiles
            ).alias("volume"),
        )
        .select(
            *_SECTOR_YEAR_KEYS,
            "n_rows",
            inline(arrays_zip("percentile", "close", "volume"))
        )
        .select(*_SECTOR_YEAR_KEYS, "percentile", "n_rows", "close", "volume")
    )
