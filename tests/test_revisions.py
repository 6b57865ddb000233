"""Tests for the consolidated price history and audit trail: scans, shuffles and edge-case rows."""

import math
import random

import pytest
from pyspark.sql.functions import lit, timestamp_diff

from quotemill.operators import revisions
from quotemill.operators.revisions import consolidate_price_history, quote_versions
from quotemill.sources.scratch import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.markets import FEED_START, day, create_market_df, make_quote, update

MON = "2019-01-14"
TUE = "2019-01-15"
WED = "2019-01-16"
THU = "2019-01-17"


def run_consolidated_history(spark, stored_rows, delivered_rows, updates):
    return consolidate_price_history(
        create_market_df(spark, "prices", stored_rows),
        create_market_df(spark, "prices", delivered_rows),
        create_market_df(spark, "price_updates", updates),
    )


def test_consolidation_partially_aggregates_quotes_and_withdrawn_flag_before_shuffle(
    spark, settings
):
    settings("spark.sql.debug.maxToStringFields", "100")
    rows = [make_quote("A", MON, 1.0)]
    nodes = get_physical_plan(
        run_consolidated_history(spark, rows, rows, [update(1, 0, "A", MON, 2.0)])
    ).splitlines()
    partial_agg_node = nodes[
        next(i for i, node in enumerate(nodes) if "Exchange" in node) + 1
    ]
    *quote_aggs, flag_agg = partial_agg_node.split("partial_")[1:]
    assert len(quote_aggs) == 3 and all(
        "struct(close" in aggregate for aggregate in quote_aggs
    )
    assert "withdrawn" in flag_agg


def test_consolidation_breaks_ties_and_skips_invalid_rows(spark):
    # All quotes are synthetic; the invalid ones are intentional.
    tied_rows = [
        make_quote("A", MON, 2.0, 5, open=None),
        make_quote("A", MON, 2.0, 5, open=1.0),
        make_quote("A", MON, 2.0, 4, open=9.0),
    ]
    invalid_rows = [
        make_quote(None, MON, 1.0),
        make_quote("A", None, 1.0),
        make_quote("A", TUE, math.inf),
        make_quote("A", TUE, 8.0, None),
    ]
    stored_rows = [
        *tied_rows,
        *tied_rows,
        *invalid_rows,
        make_quote("A", MON, 1.0, 999),
        make_quote("A", WED, 3.0),
        make_quote("A", THU, 3.0),
    ]
    delivered_rows = [
        make_quote("A", MON, 2.0),
        make_quote("A", MON, 0.5),
        make_quote("A", TUE, -1.0, open=None),
        make_quote("A", WED, 4.0),
    ]
    updates = [
        update(1, 0, "A", MON, math.nan),
        {**update(2, 0, "A", WED, 3.0), "op": None},
        update(3, 0, "A", THU),
        update(4, 0, None, MON),
        update(5, 0, "A", None, 1.0),
    ]
    history = run_consolidated_history(spark, stored_rows, delivered_rows, updates * 2)
    expected = [
        (day(MON), 1.0, 2.0, 5, "stored", 2, False),
        (day(TUE), None, -1.0, 100, "delivered", 1, False),
        (day(WED), 3.0, 3.0, 100, "feed", 3, True),
    ]
    assert_rows_equal(
        history.select(
            "date", "open", "close", "volume", "source", "n_sources", "disputed"
        ),
        expected,
    )
    assert_rows_equal(run_consolidated_history(spark, [], [], []), [])


def spans(spark, prices, updates):
    """Return each version's ticker, update ID, and known_from/known_to in minutes since FEED_START."""
    versions = quote_versions(
        create_market_df(spark, "prices", prices),
        create_market_df(spark, "price_updates", updates),
    )
    minute_offsets = [
        timestamp_diff("minute", lit(FEED_START), column)
        for column in ("known_from", "known_to")
    ]
    return versions.select("ticker", "update_id", *minute_offsets)


@pytest.mark.usefixtures("no_broadcast")
def test_versions_use_one_window_and_materialize_only_summary(spark, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        revisions,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    plan = get_physical_plan(
        spans(spark, [make_quote("A", MON, 1.0)], [update(1, 0, "A", MON, 2.0)])
    )
    (summary_columns,) = materialized_columns
    assert "close" not in summary_columns
    assert plan.count("Window [") == 1


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_versions_match_feed_replay_in_arrival_order(spark, settings, broadcast_limit):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    choice = random.Random(7).choice
    messages = [
        (
            choice("ABCDEFGH"),
            update_id,
            choice(range(0, 600, 20)),
            choice([0, 0, 20, 40, 200]),
            choice([1.0, 1.0, 1.0, None]),
        )
        for update_id in range(200)
    ]
    expected = []
    for ticker in "ABCDEFGH":
        ticker_messages = [
            (sent_at + delay, sent_at, update_id, close)
            for message_ticker, update_id, sent_at, delay, close in messages
            if message_ticker == ticker
        ]
        latest_sort_key = (-1, -1)
        open_version = (ticker, None, None)
        for received_at, sent_at, update_id, close in sorted(
            ticker_messages, key=lambda row: (row[0], -row[1], -row[2])
        ):
            if (sent_at, update_id) > latest_sort_key:
                expected += [(*open_version, received_at)] if open_version else []
                latest_sort_key = (sent_at, update_id)
                open_version = (ticker, update_id, received_at) if close else None
        expected += [(*open_version, None)] if open_version else []
    updates = [
        update(update_id, sent_at, ticker, MON, close, delay)
        for ticker, update_id, sent_at, delay, close in messages
    ]
    assert_rows_equal(
        spans(
            spark,
            [make_quote(ticker, MON, 1.0) for ticker in "ABCDEFGH"],
            updates + updates[::3],
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_versions_handle_duplicate_and_incomplete_rows(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # All messages are synthetic; the incomplete ones are intentional.
    redelivered = [update(1, 0, "A", MON, 1.0, delay) for delay in (5, 5, 500)]
    missing_sent_at = [
        {**update(2, 10, "B", MON, 1.0), "sent_at": None},
        update(3, 90, "B", MON, 1.0),
    ]
    missing_received_at = [
        update(4, 0, "C", MON, 1.0),
        update(5, 70, "C", MON, 1.0),
        update(7, 200, "C", MON, 1.0),
    ]
    missing_received_at += [
        {**update(6, 80, ticker, MON, 1.0), "received_at": None} for ticker in "CD"
    ]
    missing_id_or_op = [
        update(None, 0, "E", MON, 1.0),
        {**update(8, 0, "E", MON, 1.0, delay=3), "op": None},
    ]
    missing_key = [update(9, 0, None, MON, 1.0), update(10, 0, "A", None, 1.0)]
    prices = [
        make_quote(ticker, MON, None) for ticker in ("A", "A", "C", "D", "F", None)
    ] + [make_quote("A", None, 1.0)]
    expected = [
        *[("A", None, None, 5), ("A", None, None, 5), ("A", 1, 5, None)],
        *[("B", 2, 10, 90), ("B", 3, 90, None)],
        *[("C", None, None, 0), ("C", 7, 200, None), ("D", None, None, None)],
        *[("E", None, 0, 3), ("E", 8, 3, None), ("F", None, None, None)],
    ]
    assert_rows_equal(
        spans(
            spark,
            prices,
            redelivered
            + missing_sent_at
            + missing_received_at
            + missing_id_or_op
            + missing_key,
        ),
        expected,
    )
    assert_rows_equal(spans(spark, [], []), [])
