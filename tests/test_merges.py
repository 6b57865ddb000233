"""Tests for merging price updates and listing changes with late, duplicate and interrupted batches."""

import pytest

from quotemill.jobs.merges import Directory, PriceHistory, TickerYears
from quotemill.operators.listings import listing_history, with_attribute_as_of
from quotemill.operators.summaries import summarize_ticker_years
from quotemill.operators.updates import apply_price_updates
from quotemill.sources.versions import VersionedFolder
from tests.compare import assert_rows_equal
from tests.faults import only_readable_partitions, stopped_before_publishing
from tests.markets import (
    day,
    make_delisting,
    create_market_df,
    make_listing,
    make_quote,
    make_listing_upsert,
    make_daily_quotes,
    make_yearly_quotes,
    update,
)

DATE = "2016-01-04"


@pytest.mark.parametrize("max_pending", [1, 16], ids=["compacted", "pending"])
def test_older_update_does_not_overwrite_newer_update(spark, tmp_path, max_pending):
    stored_rows = [
        make_quote(ticker, DATE, 1.0)
        for ticker in ("KEPT", "KEPT", "FIXED", "FIXED", "GONE", None)
    ]
    newer_updates = [
        update(5, 9, "FIXED", DATE, 3.0),
        update(6, 9, "GONE", DATE),
        update(7, 9, "NEW", DATE, 4.0),
    ]
    older_updates = [
        update(4, 9, "FIXED", DATE, 2.0),
        update(8, 1, "GONE", DATE, 2.0),
        update(9, 1, "NEW", DATE),
    ]
    history = PriceHistory(spark, tmp_path, max_pending)
    history.store(create_market_df(spark, "prices", stored_rows))
    with stopped_before_publishing("_versions"):
        history.merge(create_market_df(spark, "price_updates", newer_updates))
    assert_rows_equal(history.read(), create_market_df(spark, "prices", stored_rows))

    for batch in (newer_updates, newer_updates, older_updates):
        history.merge(create_market_df(spark, "price_updates", batch))
    expected = [("KEPT", 1.0), ("KEPT", 1.0), (None, 1.0), ("FIXED", 3.0), ("NEW", 4.0)]
    assert_rows_equal(history.read().select("ticker", "close"), expected)


@pytest.mark.parametrize("max_pending", [1, 16], ids=["compacted", "pending"])
def test_backdated_change_does_not_overwrite_later_change(spark, tmp_path, max_pending):
    stored_rows = [
        make_listing("KEPT", "ONE"),
        make_listing("KEPT", "TWO"),
        make_listing("MOVED", "OLD"),
        make_listing("GONE"),
        make_listing(None),
    ]
    later_changes = [
        make_listing_upsert(1, "2018-01-01", "MOVED", name="NEW", sector=None),
        make_delisting(2, "2018-01-01", "GONE"),
    ]
    backdated_changes = [
        make_delisting(3, "2010-01-01", "MOVED"),
        make_listing_upsert(4, "2010-01-01", "GONE"),
    ]
    directory = Directory(spark, tmp_path, max_pending)
    directory.store(create_market_df(spark, "stocks", stored_rows))
    for batch in (later_changes, later_changes, backdated_changes):
        directory.merge(create_market_df(spark, "listing_changes", batch))
    expected = [("KEPT", "ONE", "TECH"), ("KEPT", "TWO", "TECH"), ("MOVED", "NEW", "")]
    assert_rows_equal(directory.read().select("ticker", "name", "sector"), expected)


def test_merge_rewrites_only_affected_year_partitions(spark, tmp_path):
    prices = create_market_df(
        spark, "prices", [*make_yearly_quotes("A", 1, 2, 3), make_quote("A", None, 1.0)]
    )
    updates = create_market_df(spark, "price_updates", [update(1, 0, "A", DATE, 50.0)])
    history = PriceHistory(spark, tmp_path, max_pending=1)
    history.store(prices)
    with only_readable_partitions(tmp_path, {2016}):
        history.merge(updates)
    assert len(VersionedFolder(spark, tmp_path).paths()) == 4
    assert_rows_equal(history.read(), apply_price_updates(prices, updates))


def test_refresh_writes_only_affected_ticker_years_and_matches_full_rebuild(
    spark, tmp_path
):
    prices = create_market_df(
        spark,
        "prices",
        [
            *make_yearly_quotes("A", 1, 2, 3),
            *make_yearly_quotes("B", 4, 5, 6),
            make_quote("LONE", DATE, 1.0),
        ],
    )
    earlier_updates = create_market_df(
        spark,
        "price_updates",
        [update(1, 9, "A", DATE, 50.0), update(2, 0, "B", "2017-06-01", 7.0)],
    )
    new_updates = create_market_df(
        spark,
        "price_updates",
        [update(3, 0, "A", DATE, 60.0), update(4, 0, "LONE", DATE)],
    )
    summary = TickerYears(spark, tmp_path)
    all_updates = earlier_updates.union(new_updates)
    summary.store(prices)
    summary.refresh(prices, earlier_updates)
    for _ in range(2):
        summary.refresh(prices, all_updates, new_updates)
    assert_rows_equal(
        summary.read(), summarize_ticker_years(apply_price_updates(prices, all_updates))
    )
    last_write = spark.read.parquet(VersionedFolder(spark, tmp_path).paths()[-1])
    assert_rows_equal(
        last_write.select("ticker", "year"), [("A", 2016), ("LONE", 2016)]
    )


def test_as_of_join_uses_sector_effective_on_quote_date(spark):
    stocks = create_market_df(
        spark,
        "stocks",
        [
            make_listing("A", "N", "OLD"),
            make_listing("A", "M", "OLD"),
            make_listing("A", "N", "OTHER"),
        ],
    )
    changes = [
        make_listing_upsert(1, "2016-01-02", "A", sector="OVERRULED"),
        make_listing_upsert(2, "2016-01-02", "A", sector="NEW"),
        make_delisting(3, "2016-01-04", "A"),
        make_listing_upsert(4, "2016-01-05", "A", sector=None),
    ]
    history = listing_history(
        stocks, create_market_df(spark, "listing_changes", changes)
    )
    prices = create_market_df(
        spark,
        "prices",
        make_daily_quotes("A", [1.0] * 5) + make_daily_quotes("UNLISTED", [1.0]),
    )
    expected = [(1, "OLD"), (1, "OTHER"), (2, "NEW"), (3, "NEW"), (5, "")]
    assert_rows_equal(
        with_attribute_as_of(prices, history, "sector").select("date", "sector"),
        [
            (day(f"2016-01-0{day_of_month}"), sector)
            for day_of_month, sector in expected
        ],
    )
