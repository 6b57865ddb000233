"""Tests for streaming tables across micro-batches. The query restarts from its checkpoint after each input file."""

import datetime
import itertools
import math

import pyarrow.parquet as pq
import pytest

from quotemill.sources.schemas import TABLE_SCHEMAS
from quotemill.sources.tables import bucket_id
from quotemill.sources.text import stream_lines
from quotemill.streaming.feed import FeedMonitor, LatestQuotes, MoveAlerts
from quotemill.streaming.loads import LivePriceLoad
from quotemill.streaming.replay import replay_as_stream
from quotemill.streaming.reports import (
    LiveSectorTrends,
    LiveTickerStats,
    LiveTrendGroups,
)
from tests.compare import assert_rows_equal
from tests.faults import only_readable_partitions, stopped_before_publishing
from tests.markets import (
    create_arrow_table,
    day,
    create_market_df,
    make_listing,
    make_quote,
    make_yearly_quotes,
    update,
    write_files,
)

MON = "2019-01-14"
TUE = "2019-01-15"
WED = "2019-01-16"


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the input directory and reads that directory as a stream."""
    input_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    input_dir.mkdir()

    def append_to_stream(table_name, *rows):
        pq.write_table(
            create_arrow_table(table_name, rows),
            input_dir / f"{next(file_counter)}.parquet",
        )
        return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(input_dir)
        )

    return append_to_stream


@pytest.mark.parametrize("n_files", [1, 8])
def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path, n_files):
    source_df = spark.range(100, numPartitions=n_files)
    batches = []
    source_df.write.parquet(f"{tmp_path}/table")
    for _ in range(2):
        stream = replay_as_stream(
            spark,
            f"{tmp_path}/table",
            source_df.schema,
            f"{tmp_path}/staging",
            batches=4,
        )
        writer = stream.writeStream.trigger(availableNow=True).foreachBatch(
            lambda df, _: batches.append(df.collect())
        )
        writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert len(batches) == 4
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))
    assert (tmp_path / "staging").exists() == (n_files == 1)


def test_price_load_is_idempotent_on_batch_retry(spark, tmp_path):
    # The last line is intentionally truncated.
    lines = [
        "ticker,open",
        "A,1,2,3,4,5,6,2016-01-04",
        "A,1,2,3,4,5,6,2016-01-04",
        "A,1,2",
    ]
    table = LivePriceLoad(spark, tmp_path / "table")
    table.catch_up(stream_lines(spark, write_files(tmp_path / "in", {"1.csv": lines})))
    for commit in (tmp_path / "table/checkpoint/commits").iterdir():
        commit.unlink()
    assert (
        table.catch_up(
            stream_lines(spark, write_files(tmp_path / "in", {"2.csv": lines}))
        ).count()
        == 4
    )
    assert_rows_equal(
        table.quarantine().select("line", "reason"), [("A,1,2", "fields")] * 2
    )


def test_ticker_stats_update_first_close_from_late_quote(spark, tmp_path, deliver):
    LiveTickerStats(spark, tmp_path).catch_up(
        deliver("prices", *make_yearly_quotes("A", 10), *make_yearly_quotes("B", 5))
    )
    late_stream = deliver("prices", make_quote("A", "2008-01-01", 55.0, 400))
    with stopped_before_publishing("/result/"):
        LiveTickerStats(spark, tmp_path).catch_up(late_stream)
    expected = [("A", 100.0, 55.0, 110.0, 200, 3), ("B", 5.0, 100.0, 105.0, 100, 2)]
    assert_rows_equal(LiveTickerStats(spark, tmp_path).catch_up(late_stream), expected)


@pytest.mark.parametrize("n_buckets", [1, 5])
def test_ticker_stats_write_one_file_per_bucket_per_batch(
    spark, tmp_path, deliver, n_buckets
):
    for close in (1.0, 2.0):
        quotes = [make_quote(f"T{i}", "2016-01-04", close) for i in range(50)]
        stats = LiveTickerStats(spark, tmp_path, n_buckets).catch_up(
            deliver("prices", *quotes)
        )
    bucket_dirs = (tmp_path / "result").glob("commit=*/part=*")
    assert [len(list(bucket_dir.glob("*.parquet"))) for bucket_dir in bucket_dirs] == [
        1
    ] * 2 * n_buckets
    assert_rows_equal(stats, [(f"T{i}", 100.0, 1.0, 2.0, 100, 2) for i in range(50)])


def test_ticker_stats_count_duplicates_and_skip_invalid_rows(spark, tmp_path, deliver):
    def process_quotes(*quotes):
        return LiveTickerStats(spark, tmp_path).catch_up(deliver("prices", *quotes))

    # Synthetic quotes; the invalid values are intentional.
    invalid_quotes = [
        make_quote(None, "2016-01-04", 1.0),
        make_quote("A", None, 1.0),
        make_quote("A", "2016-01-04", 1.0, None),
    ]
    invalid_quotes += [
        make_quote("A", "2016-01-04", close) for close in (None, math.nan, math.inf)
    ]
    assert_rows_equal(process_quotes(*invalid_quotes), [])
    expected = [("", None, 0.0, 0.0, 100, 1), ("A", 10.0, 100.0, 110.0, 100, 4)]
    assert_rows_equal(
        process_quotes(
            *make_yearly_quotes("A", 10) * 2,
            make_quote("", "2016-01-04", 0.0),
            *invalid_quotes,
        ),
        expected,
    )
    assert_rows_equal(process_quotes(), expected)


def test_stream_uses_session_shuffle_partitions_without_modifying_config(
    spark, tmp_path, deliver
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(spark.conf), "set", lambda *_: pytest.fail("A setting was changed.")
        )
        LiveTickerStats(spark, tmp_path).catch_up(
            deliver("prices", *make_yearly_quotes("A", 10))
        )
    assert sorted(
        store.name for store in (tmp_path / "checkpoint/state/0").glob("[0-9]*")
    ) == ["0", "1"]


def test_single_ticker_batch_reads_only_its_bucket(spark, tmp_path, deliver):
    updates = [update(i, 0, f"T{i}", MON, 1.0) for i in range(20)]
    LatestQuotes(spark, tmp_path, n_buckets=1000).catch_up(
        deliver("price_updates", *updates)
    )
    ticker_bucket = (
        create_market_df(spark, "price_updates", updates[:1])
        .select(bucket_id("ticker", 1000))
        .first()
    )
    with only_readable_partitions(tmp_path / "winners", set(ticker_bucket)):
        LatestQuotes(spark, tmp_path).start(
            deliver("price_updates", update(99, 1, "T0", TUE, 2.0))
        ).awaitTermination()
    assert_rows_equal(
        LatestQuotes(spark, tmp_path).read().groupBy("close").count(),
        [(1.0, 19), (2.0, 1)],
    )


def test_trend_groups_are_recomputed_only_when_membership_changes(
    spark, tmp_path, deliver
):
    changes = {"A": 10, "A.B": 10, "B": 10, "C": 20, "D": 30, "E": 30}
    prices = create_market_df(
        spark,
        "prices",
        [
            row
            for ticker, change in changes.items()
            for row in make_yearly_quotes(ticker, change)
        ],
    )
    stocks = create_market_df(
        spark, "stocks", [make_listing(ticker, ticker[0]) for ticker in changes]
    )
    update_stream = deliver(
        "price_updates",
        update(1, 0, "A", "2016-12-28", 130.0),
        update(2, 0, "D", "2016-12-28", 130.1),
    )
    groups = LiveTrendGroups(spark, tmp_path, prices, stocks, years=[2016]).catch_up(
        update_stream
    )
    assert_rows_equal(groups, [("2016: +20%", "A; C", 2), ("2016: +30%", "D; E", 2)])
    latest_commit_df = spark.read.parquet(
        str(max((tmp_path / "result").glob("commit=*")))
    )
    assert_rows_equal(latest_commit_df.select("signature"), [([10],), ([20],)])


def test_late_quote_updates_sector_trend_for_its_year(spark, tmp_path, deliver):
    stocks = create_market_df(spark, "stocks", [make_listing("A"), make_listing("B")])
    LiveSectorTrends(spark, tmp_path, stocks).catch_up(
        deliver("prices", *make_yearly_quotes("A", 10, 2), *make_yearly_quotes("B", 20))
    )
    late_stream = deliver("prices", make_quote("A", "2016-12-30", 170.0, 600))
    with stopped_before_publishing("/result/"):
        LiveSectorTrends(spark, tmp_path, stocks).catch_up(late_stream)
    expected = [("TECH", 2016, 200.0, 45.0, 120.0), ("TECH", 2017, 100.0, 2.0, 101.0)]
    assert_rows_equal(
        LiveSectorTrends(spark, tmp_path, stocks).catch_up(late_stream), expected
    )


def test_sector_trends_preserve_state_with_empty_listings(spark, tmp_path, deliver):
    for ticker in "AB":
        table = LiveSectorTrends(spark, tmp_path, create_market_df(spark, "stocks", []))
        assert_rows_equal(
            table.catch_up(deliver("prices", *make_yearly_quotes(ticker, 10))), []
        )


def test_corrections_reassign_companies_and_remove_trend_groups(
    spark, tmp_path, deliver
):
    prices = create_market_df(
        spark,
        "prices",
        make_yearly_quotes("A", 10)
        + make_yearly_quotes("B", 10)
        + make_yearly_quotes("C", 20)
        + make_yearly_quotes("D", 30)
        + make_yearly_quotes("E", 30),
    )
    stocks = create_market_df(
        spark, "stocks", [make_listing(ticker, ticker) for ticker in "ABCDE"]
    )

    def make_groups_table(history=prices):
        return LiveTrendGroups(spark, tmp_path, history, stocks, years=[2016])

    mid_year_stream = deliver("price_updates", update(1, 0, "B", "2016-06-01", 120.0))
    assert_rows_equal(
        make_groups_table().catch_up(mid_year_stream),
        [("2016: +10%", "A; B", 2), ("2016: +30%", "D; E", 2)],
    )
    deleted_keys = [("B", "2016-12-28"), ("E", "2016-01-04"), ("E", "2016-12-28")]
    delete_stream = deliver(
        "price_updates", *[update(2 + n, 1, *key) for n, key in enumerate(deleted_keys)]
    )
    with stopped_before_publishing("/result/"):
        make_groups_table().catch_up(delete_stream)
    assert_rows_equal(
        make_groups_table().catch_up(delete_stream), [("2016: +20%", "B; C", 2)]
    )

    # Correcting the last close or inserting an earlier first close must not require the price history.
    upsert_stream = deliver(
        "price_updates",
        update(7, 2, "A", "2016-12-28", 130.0),
        update(8, 2, "C", "2016-01-01", 60.0),
    )
    assert_rows_equal(
        make_groups_table(history=prices.limit(0)).catch_up(upsert_stream),
        [("2016: +30%", "A; D", 2)],
    )


def test_latest_quotes_fall_back_to_previous_quote_after_delete(
    spark, tmp_path, deliver
):
    def process_updates(*updates):
        return (
            LatestQuotes(spark, tmp_path)
            .catch_up(deliver("price_updates", *updates))
            .select("ticker", "close")
        )

    initial_updates = [
        update(1, 0, "A", MON, 1.0),
        update(2, 0, "A", TUE, 2.0),
        update(3, 0, "B", MON, 3.0),
    ]
    assert_rows_equal(process_updates(*initial_updates), [("A", 2.0), ("B", 3.0)])
    assert_rows_equal(
        process_updates(update(4, 5, "A", TUE), update(5, 5, "B", MON)), [("A", 1.0)]
    )
    assert_rows_equal(process_updates(*initial_updates), [("A", 1.0)])


def test_move_alerts_are_inserted_updated_and_deleted(spark, tmp_path, deliver):
    def process_updates(*updates):
        alerts = MoveAlerts(spark, tmp_path).catch_up(
            deliver("price_updates", *updates)
        )
        return alerts.select("date", "previous_date", "pct_change")

    assert_rows_equal(
        process_updates(update(1, 0, "A", MON, 100.0), update(2, 0, "A", WED, 105.0)),
        [(day(WED), day(MON), 5.0)],
    )
    assert_rows_equal(
        process_updates(update(3, 1, "A", TUE, 70.0)),
        [(day(TUE), day(MON), -30.0), (day(WED), day(TUE), 50.0)],
    )
    assert_rows_equal(process_updates(update(4, 2, "A", TUE, 102.0)), [])


def test_feed_monitor_deduplicates_across_batches(spark, tmp_path, deliver):
    original = update(1, 0, "A", MON, 1.0, delay=60)
    FeedMonitor(spark, tmp_path).catch_up(
        deliver("price_updates", original, update(2, 120, "A", MON, 1.0))
    )
    update_stream = deliver(
        "price_updates",
        original,
        update(3, 59, "A", MON, delay=61),
        update(4, 1, "B", MON, 1.0),
    )
    with stopped_before_publishing("/result/"):
        FeedMonitor(spark, tmp_path).catch_up(update_stream)
    expected = [
        (datetime.datetime(2019, 1, 14, 22), 3, 2, 1, 0, 1),
        (datetime.datetime(2019, 1, 15), 1, 1, 0, 1, 0),
    ]
    assert_rows_equal(FeedMonitor(spark, tmp_path).catch_up(update_stream), expected)
