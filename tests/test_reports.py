"""Validate the ticker, sector and company reports and their options against hand-calculated results."""

import random

import pytest

from quotemill.operators import companies, sectors, standings, summaries, tickers
from quotemill.sources.csv import typed_prices, parse_stock_lines
from tests import golden
from tests.compare import assert_rows_equal, collect_rows
from tests.markets import (
    make_archive_rows,
    day,
    create_market_df,
    make_listing,
    make_quote,
    make_yearly_quotes,
    create_df,
)


@pytest.fixture(scope="module")
def price_rows(spark):
    return (
        typed_prices(
            create_market_df(
                spark,
                "price_lines",
                make_archive_rows({"prices.csv": golden.PRICE_LINES}),
            )
        )
        .toArrow()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def prices(spark, price_rows):
    return create_market_df(spark, "prices", price_rows)


@pytest.fixture(scope="module")
def stocks(spark):
    lines = create_market_df(
        spark, "stock_lines", make_archive_rows({"stocks.csv": golden.STOCK_LINES})
    )
    return create_market_df(
        spark, "stocks", parse_stock_lines(lines).toArrow().to_pylist()
    )


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_reports_are_independent_of_row_order_and_partitioning(
    spark, price_rows, stocks, partitions
):
    shuffled_rows = random.Random(partitions).sample(price_rows, len(price_rows))
    prices = create_market_df(spark, "prices", shuffled_rows).repartition(partitions)
    assert_rows_equal(
        tickers.ticker_stats(prices), golden.EXPECTED_TICKER_STATS, ordered=True
    )
    assert_rows_equal(
        sectors.sector_trends(prices, stocks), golden.EXPECTED_SECTOR_TRENDS
    )
    assert_rows_equal(
        companies.same_trend_groups(prices, stocks), golden.EXPECTED_TREND_GROUPS
    )


def test_duplicate_listing_does_not_affect_sector_trends(prices, stocks):
    assert_rows_equal(
        sectors.sector_trends(prices, stocks.union(stocks.filter("ticker = 'AAA'"))),
        golden.EXPECTED_SECTOR_TRENDS,
    )


def test_rounded_change_and_intraday_range(prices):
    stats = tickers.ticker_stats(prices, rounded=True, extremes="intraday").filter(
        "ticker IN ('AAA', 'CCC', 'DDD')"
    )
    expected = [
        (1, "AAA", 150, 48.0, 127.0, 138),
        (3, "DDD", 29, 47.0, 105.0, 50),
        (5, "CCC", 3, 193.0, 207.0, 1000),
    ]
    assert_rows_equal(stats, expected, ordered=True)


def test_annual_volume_and_equal_company_weighting(prices, stocks):
    tech_filter = "sector = 'TECH' AND year = 2016"
    assert_rows_equal(
        sectors.compute_sector_annual_volume(prices, stocks).filter(tech_filter),
        [("TECH", 2016, 3, 220.0)],
    )
    assert_rows_equal(
        sectors.compute_sector_trends_by_company(prices, stocks).filter(tech_filter),
        [("TECH", 2016, 2, 10.13, 65.64)],
    )


def test_date_range_can_be_open_ended(prices, stocks):
    years = (
        sectors.sector_trends(prices, stocks, "2008-01-02", None)
        .filter("sector = 'TECH'")
        .select("year")
    )
    assert_rows_equal(years, [(2016,), (2017,), (2018,), (2019,)])


def test_incomplete_companies_can_be_dropped(prices, stocks):
    assert_rows_equal(
        companies.same_trend_groups(prices, stocks, missing="drop"),
        golden.EXPECTED_TREND_GROUPS[:1],
    )


def test_latest_years_are_inferred_from_data(prices, stocks):
    trends = companies.same_trend_groups(prices, stocks, years=None).select("trend")
    assert_rows_equal(
        trends,
        [("2017: -5%, 2018: +25%, 2019: 0%",), ("2017: -2%, 2018: +3%, 2019: 0%",)],
    )


def test_trend_years_can_be_nonconsecutive_and_unsorted(prices, stocks):
    trends = companies.same_trend_groups(prices, stocks, years=[2018, 2016]).select(
        "trend"
    )
    assert_rows_equal(trends, [("2016: +10%, 2018: +25%",), ("2016: 0%, 2018: +3%",)])


def test_invalid_options_raise_value_error(prices, stocks):
    with pytest.raises(ValueError, match="extremes"):
        tickers.ticker_stats(prices, extremes="open")
    with pytest.raises(ValueError, match="missing"):
        companies.same_trend_groups(prices, stocks, missing="skip")
    with pytest.raises(ValueError, match="2008-1-1"):
        tickers.ticker_stats(prices, start="2008-1-1")


def test_period_endpoints_break_ties_by_close(spark):
    closes = {"2016-01-04": (12.0, 10.0), "2016-12-30": (20.0, 18.0)}
    prices = create_market_df(
        spark,
        "prices",
        [make_quote("X", date, close) for date in closes for close in closes[date]],
    )
    assert_rows_equal(
        summaries.compute_period_endpoints(prices, "ticker"),
        [("X", day("2016-01-04"), 10.0, day("2016-12-30"), 20.0)],
    )


def test_zero_first_close_yields_null_change(spark):
    prices = create_market_df(
        spark,
        "prices",
        [
            make_quote("A", "2016-01-04", 0.0),
            make_quote("A", "2016-12-28", 5.0),
            *make_yearly_quotes("B", -90),
        ],
    )
    stocks = create_market_df(
        spark, "stocks", [make_listing("A", "A"), make_listing("B", "B")]
    )
    assert_rows_equal(
        tickers.ticker_stats(prices).select("ticker", "pct_change"),
        [("B", -90.0), ("A", None)],
        ordered=True,
    )
    assert_rows_equal(
        sectors.sector_trends(prices, stocks).select("avg_pct_change"), [(-90.0,)]
    )
    assert_rows_equal(
        companies.company_signatures(prices, stocks, [2016]),
        [("A", [0], False), ("B", [-90], True)],
    )


def test_missing_ticker_year_marks_company_incomplete(spark):
    prices = create_market_df(
        spark,
        "prices",
        make_yearly_quotes("X", 10, 10, 10) + make_yearly_quotes("Y", None, 20, 20),
    )
    stocks = create_market_df(
        spark,
        "stocks",
        [
            make_listing("X", "CO"),
            make_listing("Y", "CO"),
            make_listing("UNQUOTED", "CO"),
        ],
    )
    assert_rows_equal(
        companies.company_signatures(prices, stocks), [("CO", [0, 15, 15], False)]
    )


def test_mean_volume_avoids_overflow_and_truncates_toward_zero(spark):
    volumes = {"HUGE": (2**63 - 1, 2**63 - 3), "NEGATIVE": (-1, -2)}
    prices = create_market_df(
        spark,
        "prices",
        [
            make_quote(t, "2016-01-04", 1.0, volume)
            for t in volumes
            for volume in volumes[t]
        ],
    )
    assert_rows_equal(
        tickers.compute_mean_volume(prices), [("HUGE", 2**63 - 2), ("NEGATIVE", -1)]
    )


def test_combined_yearly_summaries_match_direct_summary(prices):
    combined = summaries.combine_summaries(
        summaries.summarize_ticker_years(prices), "ticker"
    )
    assert_rows_equal(combined, summaries.summarize(prices, "ticker"))


def test_tied_changes_share_rank_within_sector(spark):
    changes = {
        "A": 9.0,
        "B": 5.0,
        "C": 5.0,
        "D": 2.0,
        "E": 1.0,
        "F": -4.0,
        "UNDEFINED": None,
    }
    summary = create_df(
        spark,
        "sector string, year int, ticker string, pct_change double",
        [("S", 2016, *c) for c in changes.items()],
    )
    rows = collect_rows(standings.compare_tickers_to_sector(summary).orderBy("ticker"))
    assert [row[-1] for row in rows] == [1, 2, 2, 4, 5, 6]
    assert {row[4:7] for row in rows} == {(3.0, 3.5, 6)}
