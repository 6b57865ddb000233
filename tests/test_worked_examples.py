"""Tests for catalog queries on datasets small enough to verify by hand. All companies and quotes are synthetic."""

import datetime
import math
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, timestamp_diff

from quotemill.operators.revisions import get_prices_as_of
from quotemill.plans import catalog
from tests.compare import assert_rows_equal
from tests.markets import (
    FEED_START,
    make_archive_rows,
    day,
    make_delisting,
    make_listing,
    make_quote,
    make_listing_upsert,
    make_daily_quotes,
    make_yearly_quotes,
    update,
    write_market,
)

DAYS = [day("2016-01-01") + datetime.timedelta(n) for n in range(40)]
CALENDAR = [{"date": date} for date in DAYS]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables, treating every day in early 2016 as a trading day."""

    def run_query(name, **tables):
        market = write_market(
            tmp_path_factory.mktemp("market"), {"trading_days": CALENDAR, **tables}
        )
        return catalog.get_queries()[name](spark, market)

    return run_query


def make_companies(**changes_by_company):
    """Build prices and listings from each company's yearly changes, starting in 2016, using its name as the ticker."""
    return {
        "prices": [
            row
            for name, yearly_changes in changes_by_company.items()
            for row in make_yearly_quotes(name, *yearly_changes)
        ],
        "stocks": [make_listing(name, name) for name in changes_by_company],
    }


def make_alternating_returns(ticker, daily_return):
    """Build quotes with 30 daily returns alternating between ``daily_return`` and ``-daily_return``."""
    return make_daily_quotes(
        ticker,
        accumulate(
            [daily_return, -daily_return] * 15,
            lambda close, rate: close * (1 + rate),
            initial=100.0,
        ),
    )


def test_adjusted_closes_account_for_stock_splits(run):
    split_quotes = [
        make_quote("A", "2016-01-04", 100.0, adj_close=50.0),
        make_quote("A", "2016-12-28", 60.0),
    ]
    prices = [
        *split_quotes,
        make_quote("A", "2016-12-29", 1.0, adj_close=None),
        *make_yearly_quotes("B", 20),
        *make_yearly_quotes("C", 5),
    ]
    expected = [(1, "A", -40.0, 20.0), (2, "B", 20.0, 20.0), (3, "C", 5.0, 5.0)]
    assert_rows_equal(
        run("ticker_stats_adjusted", prices=prices), expected, ordered=True
    )
    groups = run(
        "same_trend_groups_adjusted",
        prices=prices,
        stocks=[make_listing(name, name) for name in "ABC"],
    )
    assert_rows_equal(groups, [("2016: +20%, 2017: 0%, 2018: 0%", "A; B", 2)])


def test_trends_count_each_ticker_once_per_aggregation_level(run):
    stocks = [
        make_listing("A", industry="CHIPS"),
        make_listing("A", industry=None),
        make_listing("B", exchange="NASDAQ"),
    ]
    a_stats = (1, 100.0, 10.0, 105.0)
    b_stats = (1, 100.0, 30.0, 115.0)
    combined_stats = (2, 100.0, 20.0, 110.0)
    expected = [
        ("market", "", *combined_stats),
        ("exchange", "NYSE", *a_stats),
        ("exchange", "NASDAQ", *b_stats),
        ("sector", "TECH", *combined_stats),
        ("industry", "CHIPS", *combined_stats),
        ("industry", "", *a_stats),
    ]
    prices = (
        make_yearly_quotes("A", 10)
        + make_yearly_quotes("B", 30)
        + make_yearly_quotes("UNLISTED", 90)
    )
    assert_rows_equal(
        run("trends_by_level", prices=prices, stocks=stocks).drop("year"), expected
    )


def test_top_movers_return_ten_per_side_and_break_ties_by_ticker(run):
    market = make_companies(
        A=[0], **{name: [change] for change, name in enumerate("BCDEFGHIJK")}
    )
    movers = (
        run("top_movers_by_sector", **market).orderBy("side", "place").select("ticker")
    )
    assert_rows_equal(
        movers, [(name,) for name in "KJIHGFEDCA" + "ABCDEFGHIJ"], ordered=True
    )


def test_quintile_transitions_track_tickers_year_over_year(run):
    transitions = run(
        "change_quintile_transitions", **make_companies(A=[9, 1], B=[5, 2], C=[1])
    )
    expected = [
        (2016, 1, 3, 1),
        (2016, 2, 1, 1),
        (2016, 4, 0, 1),
        (2017, 1, 0, 1),
        (2017, 3, 0, 1),
    ]
    assert_rows_equal(transitions, expected)


def test_rolling_trend_groups_require_complete_three_year_window(run):
    changes = {"A": (1, 2, 3, 4), "B": (1, 2, 3, 9), "C": (None, 2, 3, 3.5)}
    prices = [
        row
        for name, yearly_changes in changes.items()
        for row in make_yearly_quotes(name, *yearly_changes, first_year=2010)
    ]
    groups = run(
        "rolling_trend_groups",
        prices=prices,
        stocks=[make_listing(name, name) for name in changes],
    )
    assert_rows_equal(groups, [(2010, 1, 2, 3, "A; B", 2), (2011, 2, 3, 4, "A; C", 2)])


def test_near_trends_count_peers_and_cluster_transitively(run):
    market = make_companies(
        A=[1, 1, 1],
        B=[1, 1, 1],
        C=[2, 0, 1],
        D=[3, 0, 2],
        FAR=[1, 1, 4],
        GAP=[1, None, 1],
    )
    expected_peers = [("A", 1, 2), ("B", 1, 2), ("C", 0, 3), ("D", 0, 1), ("FAR", 0, 0)]
    assert_rows_equal(
        run("near_trend_peers", **market).drop("signature"), expected_peers
    )
    assert_rows_equal(
        run("near_trend_clusters", **market),
        [*((name, "A", 4) for name in "ABCD"), ("FAR", "FAR", 1)],
    )


def test_preview_returns_first_ten_groups_by_name(run):
    market = make_companies(
        **{
            f"{letter}{n}": [20 - i]
            for i, letter in enumerate("ABCDEFGHIJK")
            for n in (1, 2)
        }
    )
    expected = [(f"{letter}1; {letter}2",) for letter in "ABCDEFGHIJ"]
    assert_rows_equal(
        run("first_groups", **market).select("companies"), expected, ordered=True
    )


def test_monthly_bars_weight_closes_by_positive_volume(run):
    prices = [
        make_quote("A", "2016-01-04", 10.0, 100, low=9.0),
        make_quote("A", "2016-01-20", 20.0, 300, high=math.inf),
        make_quote("A", "2016-01-20", 15.0, -1),
        make_quote("A", "2016-02-01", 7.0, 0),
    ]
    january_bar = (10.0, 20.0, 9.0, 15.0, 399, 3, 17.5)
    february_bar = (7.0, 7.0, 7.0, 7.0, 0, 1, None)
    assert_rows_equal(
        run("monthly_bars", prices=prices),
        [("A", DAYS[0], *january_bar), ("A", DAYS[31], *february_bar)],
    )


def test_daily_changes_span_year_boundary_while_ytd_resets(run):
    prices = [
        *make_daily_quotes("A", [50.0, 100.0, 0.0, 110.0], start="2015-12-31"),
        make_quote("A", DAYS[0], 90.0),
    ]
    expected = [
        (50.0, None, None, 0.0),
        (100.0, day("2015-12-31"), 100.0, 0.0),
        (110.0, DAYS[0], 10.0, 10.0),
    ]
    assert_rows_equal(
        run("daily_changes", prices=prices).drop("ticker", "date"), expected
    )


def test_volatility_excludes_returns_across_gaps(run):
    result = run(
        "annual_volatility",
        prices=make_daily_quotes("A", [100.0, 110.0, 99.0, None, 500.0])
        + make_daily_quotes("B", [1.0, 2.0]),
    )
    assert_rows_equal(result, [("A", 2016, 2, math.sqrt(0.02 * 252), -0.1, 0.1)])


def test_beta_uses_equal_weighted_market_return(run):
    betas = run(
        "ticker_beta",
        prices=make_alternating_returns("WILD", 0.04)
        + make_alternating_returns("CONTRARY", -0.01)
        + make_alternating_returns("FLAT", 0.0),
    )
    expected = [
        ("WILD", 2016, 30, 4.0, 1.0),
        ("CONTRARY", 2016, 30, -1.0, -1.0),
        ("FLAT", 2016, 30, 0.0, None),
    ]
    assert_rows_equal(betas, expected)


def test_sector_correlation_uses_mean_returns(run):
    sectors = {"A": "OIL", "B": "OIL", "C": "TECH", "D": None}
    prices = (
        make_alternating_returns("A", 0.01)
        + make_alternating_returns("B", -0.03)
        + make_alternating_returns("C", 0.02)
        + make_alternating_returns("D", 0.0)
    )
    result = run(
        "sector_correlation",
        prices=prices,
        stocks=[make_listing(t, sector=s) for t, s in sectors.items()],
    )
    assert_rows_equal(
        result.drop("year"),
        [("", "OIL", 30, None), ("", "TECH", 30, None), ("OIL", "TECH", 30, -1.0)],
    )


def test_sector_index_and_market_breadth_exclude_first_day_of_new_listing(run):
    prices = make_daily_quotes("A", [10.0, 11.0, 11.0]) + make_daily_quotes(
        "B", [1000.0, 800.0], start="2016-01-02"
    )
    market = {
        "prices": prices,
        "stocks": [make_listing("A"), make_listing("B"), make_listing("B")],
    }
    assert_rows_equal(
        run("sector_index", **market),
        [("TECH", DAYS[1], 1, 110.0), ("TECH", DAYS[2], 2, 99.0)],
    )
    assert_rows_equal(
        run("market_breadth", **market),
        [("NYSE", DAYS[1], 1, 0, 0, 1), ("NYSE", DAYS[2], 0, 1, 1, 0)],
    )


def test_aggregates_traded_value_by_company_and_volume_by_ticker(run):
    trades = [
        ("A", 2.0, 1000),
        ("A.B", 500.0, 2),
        ("B", 1.0, 997),
        ("B", 9.0, -1),
        ("TINY", 3.0, 1),
    ]
    company_by_ticker = {"A": "ONE", "A.B": "ONE", "B": "TWO", "TINY": "TWO"}
    market = {
        "prices": [
            make_quote(ticker, DAYS[0], close, volume)
            for ticker, close, volume in trades
        ],
        "stocks": [
            make_listing(ticker, name) for ticker, name in company_by_ticker.items()
        ],
    }
    expected_shares = [
        ("TECH", 2016, "ONE", 3000.0, 0.75),
        ("TECH", 2016, "TWO", 1000.0, 0.25),
    ]
    assert_rows_equal(run("traded_value_share", **market), expected_shares)
    assert_rows_equal(
        run("approx_most_traded", **market),
        [("TECH", 2016, 2000, ["A", "B", "A.B"], [1000, 997, 2])],
    )


def test_ticker_matching_is_exact_and_conflicts_list_all_values(run):
    prices = [
        make_quote("A", DAYS[0], 1.0),
        make_quote("a", DAYS[1], None),
        make_quote("a", None, 1.0),
        make_quote(None, DAYS[0], 1.0),
    ]
    stocks = [
        make_listing("A", "ONE"),
        make_listing("A", "ONE"),
        make_listing("A", None, exchange="NASDAQ"),
        make_listing("B"),
    ]
    expected_unmatched = [
        ("a", "prices", 2, DAYS[1], DAYS[1]),
        ("B", "stocks", 1, None, None),
    ]
    assert_rows_equal(
        run("unmatched_tickers", prices=prices, stocks=stocks), expected_unmatched
    )
    assert_rows_equal(
        run("directory_conflicts", stocks=stocks),
        [("A", 3, 2, ["", "ONE"], ["TECH"], ["NASDAQ", "NYSE"])],
    )


def test_quality_audit_counts_each_issue_type(run):
    prices = [
        *(make_quote("A", DAYS[0], close) for close in (1.0, 1.0, 2.0, math.nan)),
        make_quote("A", DAYS[1], 0.0, -1, low=1.0, high=2.0),
        make_quote("A", "2016-12-25", 1.0),
        make_quote("A", None, 1.0),
    ]
    expected = [(2016, 6, 1, 1, 1, 1, 1, 2, 1), (0, 1, 1, 0, 0, 0, 0, 0, 0)]
    assert_rows_equal(run("quote_quality_audit", prices=prices), expected)


def test_source_reconciliation_compares_max_closes(run):
    lines = [
        f"A,1,{close},1,1,1,1,{DAYS[n]}"
        for n, close in ((1, 1), (1, 2), (2, 3.5), (3, 4), (4, "x"))
    ]
    result = run(
        "reconcile_price_sources",
        prices=make_daily_quotes("A", [1.0, 2.0, 3.0]),
        price_lines=make_archive_rows({"a": lines}),
    )
    assert_rows_equal(result, [("A", 1, 1, 1, 1, 0.5)])


def test_split_candidates_detect_adjustment_factor_jumps(run):
    closes = [(100.0, 50.0), (50.0, 50.0), (50.0, 55.0), (50.0, 44.0)]
    prices = [
        make_quote("A", DAYS[2 * n], close, adj_close=adj_close)
        for n, (close, adj_close) in enumerate(closes)
    ]
    assert_rows_equal(
        run("split_candidates", prices=prices),
        [("A", DAYS[2], DAYS[0], 2.0), ("A", DAYS[6], DAYS[4], 0.8)],
    )


def test_price_trend_fits_exponential_growth_exactly(run):
    prices = (
        make_daily_quotes("UP", [1.0, 2.0, 4.0])
        + make_daily_quotes("FLAT", [5.0] * 3)
        + make_daily_quotes("SHORT", [1.0, 2.0])
    )
    assert_rows_equal(
        run("price_trend_fit", prices=prices),
        [("UP", 3, 365.25 * math.log(2), 1.0), ("FLAT", 3, 0.0, None)],
    )


def test_restated_stats_include_only_affected_tickers(run):
    prices = [
        *make_yearly_quotes("A", 10),
        make_quote("A", "2016-12-28", 105.0, 400),
        make_quote("GONE", DAYS[0], 1.0),
        *make_yearly_quotes("B", 1),
    ]
    updates = [
        update(2, 5, "A", "2016-12-28", 150.0),
        update(3, 1, "A", "2016-12-28", 999.0),
        update(4, 1, "GONE", DAYS[0]),
        update(5, 1, "NEW", DAYS[0], 1.0),
        update(6, 1, "B", "2019-01-14", 1.0),
    ]
    expected = [
        ("A", 1, 10.0, 50.0, 200, 100),
        ("GONE", 1, 0.0, None, 100, None),
        ("NEW", 1, None, 0.0, None, 100),
    ]
    assert_rows_equal(
        run("restated_ticker_stats", prices=prices, price_updates=updates), expected
    )


def test_company_families_link_shared_names_and_ignore_ticker_name_collisions(run):
    stocks = [
        make_listing("B", "OLD"),
        make_listing("A", "OLD"),
        make_listing("C", "NEW"),
        make_listing("D", "A"),
        make_listing("E", ""),
    ]
    families = run(
        "company_families",
        stocks=stocks,
        listing_changes=[make_listing_upsert(1, "2016-01-01", "B", name="NEW")],
    )
    assert_rows_equal(
        families,
        [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1)],
    )


def test_ticker_successors_resolve_live_delisted_and_cyclic_chains(run):
    successors = {
        "A": "B",
        "B": "C",
        "D": "E",
        "E": None,
        "X": "Y",
        "Y": "Y",
        "BACK": "A",
    }
    changes = [
        make_delisting(n, "2016-01-01", *edge)
        for n, edge in enumerate(successors.items())
    ]
    expected = [("A", "C", 2, "live"), ("B", "C", 1, "live"), ("D", "E", 1, "delisted")]
    expected += [("X", None, None, "loop"), ("Y", None, None, "loop")]
    assert_rows_equal(
        run(
            "ticker_successors",
            listing_changes=[*changes, make_listing_upsert(9, "2017-01-01", "BACK")],
        ),
        expected,
    )


def test_point_in_time_trends_use_sector_as_of_quote_date(run):
    changes = [
        make_listing_upsert(1, "2016-01-03", "A", sector="OIL"),
        make_delisting(2, "2016-01-05", "A"),
        make_listing_upsert(3, "2016-01-06", "A"),
    ]
    prices = make_daily_quotes("A", [10.0, 20.0, 40.0, 50.0, 999.0, 30.0])
    trends = run(
        "sector_trends_point_in_time",
        prices=prices,
        stocks=[make_listing("A")],
        listing_changes=changes,
    )
    assert_rows_equal(
        trends, [("TECH", 2016, 100.0, 200.0, 20.0), ("OIL", 2016, 100.0, 25.0, 45.0)]
    )


def test_classified_trends_infer_missing_sector_from_company_name(run):
    labeled_companies = {
        "A": "ALPHA DRILLING",
        "B": "BETA DRILLING",
        "C": "GAMMA SOFTWARE",
        "D": "DELTA SOFTWARE",
    }
    stocks = [
        make_listing(ticker, name, "OIL" if "DRILLING" in name else "TECH")
        for ticker, name in labeled_companies.items()
    ]
    prices = [
        row for ticker in labeled_companies for row in make_yearly_quotes(ticker, 10)
    ] + make_yearly_quotes("E", 40)
    trends = run(
        "sector_trends_classified",
        prices=prices,
        stocks=[*stocks, make_listing("E", "OMEGA DRILLING", "N/A")],
    )
    assert_rows_equal(
        trends.select("sector", "avg_pct_change"), [("OIL", 20.0), ("TECH", 10.0)]
    )


def test_cleaned_ranking_ignores_misplaced_decimal_outlier(run):
    ranking = run(
        "ticker_stats_cleaned",
        prices=make_daily_quotes("SLIP", [10.0] * 5 + [100.0])
        + make_daily_quotes("REAL", [10.0, 10.1]),
    )
    assert_rows_equal(
        ranking,
        [(1, "REAL", 1.0, 10.0, 10.1, 100), (2, "SLIP", 0.0, 10.0, 10.0, 100)],
        ordered=True,
    )


def test_name_matching_merges_spelling_variants_but_not_fund_series(run):
    cases = [
        ("Z", "ZENITH BANKING", "ZENITH BANKING"),
        ("Z", "ZENITH BANKING INC", "ZENITH BANKING"),
        ("A", "ACME MINING INC", "ACME MINING INC"),
        ("A.B", "ACME MINNING INC", "ACME MINING INC"),
        ("K", "KOLO", "KOLO"),
        ("K-W", "KOLLO", "KOLO"),
        ("OTHER", "KOLA", "KOLA"),
        ("F", "ALPHA FUND I", "ALPHA FUND I"),
        ("F", "ALPHA FUND II", "ALPHA FUND II"),
        ("T", "TRUST SERIES A", "TRUST SERIES A"),
        ("T.B", "TRUST SERIES B", "TRUST SERIES B"),
    ]
    stocks = [make_listing(ticker, name) for ticker, name, _ in cases]
    assert_rows_equal(
        run("company_name_matching", stocks=stocks).drop("n_spellings"),
        [row[1:] for row in cases],
    )
    groups = run(
        "same_trend_groups_matched",
        stocks=stocks,
        prices=make_yearly_quotes("Z", 5) + make_yearly_quotes("F", 7),
    )
    assert_rows_equal(groups.select("companies"), [("ALPHA FUND I; ALPHA FUND II",)])


def test_continued_stats_merge_history_across_renames_but_not_acquisitions(run):
    prices = [
        *make_daily_quotes("OLD", [10.0, 11.0, 999.0]),
        *make_daily_quotes("MID", [12.0], start="2016-01-03"),
        *make_daily_quotes("NEW", [30.0], start="2016-02-01"),
        *make_daily_quotes("PREY", [5.0, 4.0]),
        *make_daily_quotes("LOOP", [1.0], start="2016-03-01"),
    ]
    delistings = [
        ("2016-01-03", "OLD", "MID"),
        ("2016-02-01", "MID", "NEW"),
        ("2016-06-01", "PREY", "NEW"),
    ]
    changes = [
        make_delisting(n, *delisting)
        for n, delisting in enumerate([*delistings, ("2016-01-01", "LOOP", "LOOP")])
    ]
    expected = [
        (1, "NEW", 3, 200.0, 10.0, 30.0),
        (2, "LOOP", 1, 0.0, 1.0, 1.0),
        (3, "PREY", 1, -20.0, 4.0, 5.0),
    ]
    ranking = run("ticker_stats_continued", prices=prices, listing_changes=changes)
    assert_rows_equal(ranking.drop("avg_volume"), expected, ordered=True)


def test_backtest_holds_top_gainers_of_trailing_year(run):
    prices = [
        make_quote(ticker, date, close)
        for gain, ticker in enumerate("KJIHGFEDCBA")
        for date, close in (
            ("2015-01-30", 100.0 - gain),
            ("2016-01-04", 1.0),
            ("2016-01-29", 100.0),
        )
    ]
    prices += [
        make_quote("A", "2016-02-29", 200.0),
        make_quote("K", "2016-02-29", 220.0),
        make_quote("K", "2015-02-27", 1.0),
    ]
    expected = [
        (DAYS[31], 11, list("ABCDEFGHIJ"), 10, 110.0, 120.0),
        (day("2016-03-01"), 1, ["K"], 1, 110.0, 120.0),
    ]
    assert_rows_equal(run("ranking_backtest", prices=prices), expected)


def test_consolidated_history_uses_highest_priority_source_per_day(run):
    lines = [
        f"A,1,{close},1,1,1,1,{DAYS[n]}"
        for n, close in ((0, 1), (1, 9), (2, 3), (4, 5))
    ]
    updates = [
        update(1, 0, "A", DAYS[1], 7.0),
        update(2, 0, "A", DAYS[2]),
        update(3, 0, "A", DAYS[3], math.nan),
    ]
    sources = {
        "prices": make_daily_quotes("A", [1.0, 2.0, 3.0, 4.0]),
        "price_lines": make_archive_rows({"a": lines}),
    }
    history = run("consolidated_history_job", price_updates=updates, **sources)
    expected = [
        (1.0, "stored", 2, False),
        (7.0, "feed", 3, True),
        (4.0, "stored", 1, False),
    ]
    assert_rows_equal(
        history.select("close", "source", "n_sources", "disputed"),
        [*expected, (5.0, "delivered", 1, False)],
    )


def test_revision_history_supports_point_in_time_reads(run):
    first_update = update(1, 10, "A", DAYS[0], 2.0)
    stale_update = update(2, 5, "A", DAYS[0], 99.0, delay=15)
    updates = [
        first_update,
        first_update,
        stale_update,
        update(3, 130, "A", DAYS[0]),
        update(4, 140, "A", DAYS[0], 3.0),
    ]
    versions = run(
        "quote_revision_history",
        prices=[make_quote("A", DAYS[0], 1.0)],
        price_updates=updates,
    )
    minute_offsets = [
        timestamp_diff("minute", lit(FEED_START), col_name)
        for col_name in ("known_from", "known_to")
    ]
    assert_rows_equal(
        versions.select("update_id", *minute_offsets),
        [(None, None, 10), (1, 10, 130), (4, 140, None)],
    )
    for minute, expected_closes in {
        0: [1.0],
        10: [2.0],
        25: [2.0],
        135: [],
        999: [3.0],
    }.items():
        snapshot_df = get_prices_as_of(
            versions, FEED_START + datetime.timedelta(minutes=minute)
        )
        assert [row.close for row in snapshot_df.collect()] == expected_closes
