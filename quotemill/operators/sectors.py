"""The sector report: yearly mean volume, percentage change and close.

The three means are weighted differently. Volume and close are averaged over quotes, so a ticker with
more quotes has more weight. The change is averaged over tickers, skipping those whose change is
undefined. The lower-level aggregations take ticker-year summaries with a ``sector`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)

from quotemill.functions.aggregates import pooled_mean, collect_ordered
from quotemill.functions.dates import DateLike
from quotemill.functions.labels import ENTRY_SEPARATOR, format_sector_year_entry
from quotemill.functions.numbers import round_two_decimals
from quotemill.operators.directory import with_attributes, with_sector
from quotemill.operators.listings import (
    summarize_listing_intervals,
    with_attribute_as_of,
)
from quotemill.operators.quotes import PERIOD_END, PERIOD_START, filter_by_period
from quotemill.operators.summaries import combine_summaries, summarize_ticker_years

_ROLLUP_LEVELS = ("exchange", "sector", "industry")


def compute_sector_mean_volume(summary: DataFrame) -> DataFrame:
    """Compute the mean daily volume per sector and year."""
    return summary.groupBy("sector", "year").agg(_mean_volume())


def compute_sector_mean_change(summary: DataFrame) -> DataFrame:
    """Compute the mean of the tickers' yearly percentage changes per sector and year."""
    return summary.groupBy("sector", "year").agg(_mean_change())


def compute_sector_mean_close(summary: DataFrame) -> DataFrame:
    """Compute the mean daily close per sector and year."""
    return summary.groupBy("sector", "year").agg(_mean_close())


def compute_sector_means(summary: DataFrame) -> DataFrame:
    """Compute the mean volume, change and close per sector and year in one aggregation."""
    return summary.groupBy("sector", "year").agg(
        _mean_volume(), _mean_change(), _mean_close()
    )


def summarize_sector_ticker_years(
    prices: DataFrame,
    stocks: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Return the ticker-year summaries for a period, with one row for each of the ticker's sectors."""
    return with_sector(
        summarize_ticker_years(filter_by_period(prices, start, end)), stocks
    )


def sector_trends(
    prices: DataFrame,
    stocks: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Compute ``avg_volume``, ``avg_pct_change`` and ``avg_close`` per sector and year with quotes."""
    return compute_sector_means(
        summarize_sector_ticker_years(prices, stocks, start, end)
    )


def compute_sector_annual_volume(
    prices: DataFrame,
    stocks: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Average the total annual volumes of the quoted tickers in each sector and year."""
    mean_annual_volume = pooled_mean(col("volume_sum"), lit(1))
    return (
        summarize_sector_ticker_years(prices, stocks, start, end)
        .groupBy("sector", "year")
        .agg(
            count("*").alias("n_tickers"),
            round_two_decimals(mean_annual_volume).alias("avg_volume"),
        )
    )


def compute_sector_trends_by_company(
    prices: DataFrame,
    stocks: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Compute the mean change and close with companies weighted equally, regardless of ticker or quote count."""
    summary = with_attributes(
        summarize_ticker_years(filter_by_period(prices, start, end)),
        stocks,
        "sector",
        "name",
    )
    company_means = summary.groupBy("sector", "name", "year").agg(
        avg("pct_change").alias("pct_change"),
        pooled_mean(col("close_sum"), col("n_rows")).alias("close"),
    )
    return company_means.groupBy("sector", "year").agg(
        count("*").alias("n_companies"),
        _mean_change(),
        round_two_decimals(avg("close")).alias("avg_close"),
    )


def sector_trends_point_in_time(
    prices: DataFrame,
    listing_history: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Compute the sector report using each ticker's sector as of the quote date.

    ``listing_history`` comes from :func:`~quotemill.operators.listings.listing_history`.
    """
    interval_summaries = summarize_listing_intervals(
        filter_by_period(prices, start, end), listing_history
    )
    labelled = with_attribute_as_of(
        interval_summaries.withColumn("date", col("first_date")),
        listing_history,
        "sector",
    )
    return compute_sector_means(combine_summaries(labelled, "ticker", "sector", "year"))


def trends_by_level(
    prices: DataFrame,
    stocks: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Compute yearly means for the market and each exchange, sector and industry, keyed by ``level`` and ``label``.

    Grouping sets would count a ticker once per listing, so its memberships are deduplicated first.
    """
    labels = {
        "market": lit(""),
        **{level: coalesce(level, lit("")) for level in _ROLLUP_LEVELS},
    }
    entries = [
        struct(lit(level).alias("level"), label.alias("label"))
        for level, label in labels.items()
    ]
    memberships = stocks.select("ticker", inline(array(*entries))).distinct()
    return (
        summarize_ticker_years(filter_by_period(prices, start, end))
        .join(memberships, "ticker")
        .groupBy("level", "label", "year")
        .agg(
            count("*").alias("n_tickers"), _mean_volume(), _mean_change(), _mean_close()
        )
    )


def format_sector_year_entries(trends: DataFrame) -> DataFrame:
    """Format each row of :func:`sector_trends` as a report ``entry`` string."""
    entry = format_sector_year_entry(
        col("year"), col("avg_volume"), col("avg_pct_change"), col("avg_close")
    )
    return trends.select("sector", "year", entry.alias("entry"))


def build_sector_timeline(trends: DataFrame) -> DataFrame:
    """Concatenate each sector's yearly entries into a ``timeline``, oldest first."""
    entries = collect_ordered(col("entry"), col("year"))
    return (
        format_sector_year_entries(trends)
        .groupBy("sector")
        .agg(array_join(entries, ENTRY_SEPARATOR).alias("timeline"))
    )


def _mean_volume() -> Column:
    return round_two_decimals(pooled_mean(col("volume_sum"), col("n_rows"))).alias(
        "avg_volume"
    )


def _mean_change() -> Column:
    return round_two_decimals(avg("pct_change")).alias("avg_pct_change")


def _mean_close() -> Column:
    return round_two_decimals(pooled_mean(col("close_sum"), col("n_rows"))).alias(
        "avg_close"
    )
