"""Queries for the company trend report, its variants and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import companies, identity, near_trends
from quotemill.operators.quotes import with_adjusted_close
from quotemill.plans import sql
from quotemill.sources.market import MarketDataset

_NEAR_PAIRS = f"""(
    WITH signed AS {sql.COMPLETE_SIGNATURES}
    SELECT a.name, a.signature, b.name AS other, a.signature = b.signature AS same
    FROM signed a JOIN signed b
    ON {" AND ".join(f"abs(a.signature[{i}]::HUGEINT - b.signature[{i}]) <= 1" for i in (1, 2, 3))})"""


def _signatures(
    spark: SparkSession, data_dir: str, missing: companies.MissingYearPolicy
) -> DataFrame:
    market = MarketDataset(spark, data_dir)
    return companies.company_signatures(market.prices, market.stocks, missing=missing)


SAME_TREND_GROUPS_SQL = f"SELECT * FROM {sql.trend_groups(sql.SIGNATURES)}"


def same_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies with the same rounded changes in 2016, 2017 and 2018, treating undefined changes as 0%."""
    market = MarketDataset(spark, data_dir)
    return companies.same_trend_groups(market.prices, market.stocks)


SAME_TREND_GROUPS_COMPLETE_SQL = (
    f"SELECT * FROM {sql.trend_groups(sql.COMPLETE_SIGNATURES)}"
)


def same_trend_groups_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-trend groups, excluding companies with a missing year so gaps are not mistaken for 0% changes."""
    market = MarketDataset(spark, data_dir)
    return companies.same_trend_groups(market.prices, market.stocks, missing="drop")


SAME_TREND_GROUPS_LATEST_SQL = f"""
WITH latest AS (SELECT max(year(date)) - 2 FROM {sql.ALL_QUOTES})
SELECT * FROM {sql.trend_groups(sql.trend_signatures(sql.company_grid(first_year="(FROM latest)")))}"""


def same_trend_groups_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-trend groups over the last three years of the price history."""
    market = MarketDataset(spark, data_dir)
    return companies.same_trend_groups(market.prices, market.stocks, years=None)


_ADJUSTED_PRICES = "(SELECT * REPLACE (adj_close AS close) FROM prices)"
SAME_TREND_GROUPS_ADJUSTED_SQL = f"SELECT * FROM {sql.trend_groups(sql.trend_signatures(sql.company_grid(_ADJUSTED_PRICES)))}"


def same_trend_groups_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-trend groups using adjusted closes, so stock splits do not affect the grouping."""
    market = MarketDataset(spark, data_dir)
    return companies.same_trend_groups(
        with_adjusted_close(market.prices), market.stocks
    )


def same_trend_groups_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-trend groups using canonical names, so two spellings of one company do not form a group."""
    market = MarketDataset(spark, data_dir)
    name_matches = identity.match_company_names(market.stocks, market.listing_changes)
    return companies.same_trend_groups(
        market.prices, identity.with_canonical_names(market.stocks, name_matches)
    )


ROLLING_TREND_GROUPS_SQL = " UNION ALL ".join(
    f"""(SELECT {year} AS first_year, signature[1] AS pct_1, signature[2] AS pct_2, signature[3] AS pct_3,
                string_agg(name, '; ' ORDER BY name) AS companies, count(*) AS n_companies
         FROM {sql.trend_signatures(sql.company_grid(first_year=year))}
         WHERE complete GROUP BY signature HAVING count(*) >= 2)"""
    for year in range(2008, 2017)
)


def rolling_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-trend groups for each rolling three-year window from 2008 to 2018."""
    market = MarketDataset(spark, data_dir)
    return companies.rolling_trend_groups(market.prices, market.stocks)


COMPANY_TICKER_YEARS_SQL = f"SELECT * FROM {sql.company_grid()}"


def company_ticker_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's tickers by year for 2016 to 2018, including missing years that make a trend look flat."""
    market = MarketDataset(spark, data_dir)
    return companies.company_ticker_years(market.prices, market.stocks)


COMPANY_YEAR_CHANGE_SQL = f"""
SELECT *, {sql.label("year", f"coalesce({sql.whole_percent('avg_pct_change')}, 0)")} AS label
FROM {sql.company_changes(sql.company_grid())}"""


def company_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and label each company's yearly change for 2016 to 2018, averaged over its tickers."""
    return companies.company_year_change(company_ticker_years(spark, data_dir))


TREND_SIGNATURE_SQL = f"""
SELECT name, signature, complete, count(*) OVER (PARTITION BY signature) AS group_size FROM {sql.SIGNATURES}"""


def trend_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its trend signature and group size."""
    return companies.with_group_size(_signatures(spark, data_dir, missing="zero"))


GROUP_BY_TREND_SQL = f"SELECT * FROM {sql.trend_groups(sql.SIGNATURES, min_size=1)}"


def group_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by their 2016 to 2018 trend, including single-company groups."""
    return companies.format_trend_groups(
        companies.group_by_trend(_signatures(spark, data_dir, missing="zero"))
    )


SHARED_TRENDS_SQL = f"SELECT * FROM ({GROUP_BY_TREND_SQL}) WHERE n_companies >= 2"


def shared_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends shared by at least two companies."""
    return companies.filter_shared_trends(group_by_trend(spark, data_dir))


FIRST_GROUPS_SQL = f"{SAME_TREND_GROUPS_SQL} ORDER BY companies, trend LIMIT 10"


def first_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten groups of the trend report, ordered by company names."""
    return companies.first_groups(same_trend_groups(spark, data_dir))


NEAR_TREND_PEERS_SQL = f"""
SELECT name, signature, count(*) FILTER (same) - 1 AS n_same, count(*) - 1 AS n_near FROM {_NEAR_PAIRS} GROUP BY ALL"""


def near_trend_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's peers whose trend matches exactly or within one percentage point per year."""
    return near_trends.near_trend_peers(_signatures(spark, data_dir, missing="drop"))


NEAR_TREND_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED {_NEAR_PAIRS},
reach AS (
    SELECT name, other FROM pairs
    UNION SELECT reach.name, pairs.other FROM reach JOIN pairs ON pairs.name = reach.other)
SELECT name, min(other) AS cluster, count(*) OVER (PARTITION BY min(other)) AS n_companies FROM reach GROUP BY name"""


def near_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into connected components, linking trends within one percentage point per year."""
    return near_trends.near_trend_clusters(_signatures(spark, data_dir, missing="drop"))
