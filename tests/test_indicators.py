"""Tests for indicators, using short series that can be checked by hand and Python reference implementations."""

import random
import statistics

import pytest
from pyspark.sql.functions import dayofmonth

from quotemill.operators import indicators, quality, resampling, returns
from tests.compare import assert_rows_equal
from tests.markets import day, create_market_df, make_quote, make_daily_quotes


def with_day_of_month(df):
    """Replace each date column with its day of the month."""
    return df.withColumns(
        {name: dayofmonth(name) for name, dtype in df.dtypes if dtype == "date"}
    )


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    closes = {"A": [8, 10, 10, 5, 5, 10, 5], "RISING": [1, 2], "SUNK": [4, 1]}
    prices = create_market_df(
        spark,
        "prices",
        [row for ticker in closes for row in make_daily_quotes(ticker, closes[ticker])],
    )
    expected = [
        ("A", 50.0, 2, 4, 6),
        ("RISING", 0.0, None, None, None),
        ("SUNK", 75.0, 1, 2, None),
    ]
    assert_rows_equal(
        with_day_of_month(indicators.compute_max_drawdown(prices)), expected
    )


def test_reversal_of_exactly_20_percent_starts_new_phase(spark):
    prices = create_market_df(
        spark,
        "prices",
        make_daily_quotes("A", [0.6, 0.7, 0.57, 0.56, 0.35, 0.41, 0.42]),
    )
    expected = [
        ("A", 1, "bull", 1, 3, 3, 0.7),
        ("A", 2, "bear", 4, 6, 3, 0.35),
        ("A", 3, "bull", 7, 7, 1, 0.42),
    ]
    assert_rows_equal(
        with_day_of_month(indicators.segment_bull_bear_phases(prices)), expected
    )


def test_new_highs_and_lows_require_breakout_from_full_lookback_window(spark):
    prices = create_market_df(
        spark,
        "prices",
        [
            *make_daily_quotes("A", [5, 9, 9, 10, 2]),
            make_quote("A", "2016-01-20", 99.0),
        ],
    )
    expected = [("A", 4, "high", 10.0, 9.0), ("A", 5, "low", 2.0, 9.0)]
    assert_rows_equal(
        with_day_of_month(indicators.find_new_highs_and_lows(prices, days=2)), expected
    )


def test_volume_spike_threshold_uses_exact_arithmetic(spark):
    baseline = 2**61
    volumes = {
        "AT": [baseline, baseline, 3 * baseline],
        "ABOVE": [baseline, baseline, 3 * baseline + 1],
        "IDLE": [0, 0, 5],
    }
    rows = [
        make_quote(ticker, f"2016-01-0{n + 1}", None, volume)
        for ticker in volumes
        for n, volume in enumerate(volumes[ticker])
    ]
    spikes = indicators.volume_spikes(
        create_market_df(spark, "prices", rows), lookback=2
    )
    assert_rows_equal(
        with_day_of_month(spikes), [("ABOVE", 3, 3 * baseline + 1, float(baseline))]
    )


@pytest.mark.parametrize(("short", "long"), [(3, 9), (3, 8)])
def test_moving_average_crossovers_match_reference_implementation(spark, short, long):
    rng = random.Random(long)
    closes = [rng.uniform(1, 9) for _ in range(60)]
    rows = make_daily_quotes("A", closes)
    expected = []
    prev_direction = None
    for end in range(long, len(closes) + 1):
        means = statistics.fmean(closes[end - short : end]), statistics.fmean(
            closes[end - long : end]
        )
        direction = "up" if means[0] > means[1] else "down"
        if prev_direction not in (None, direction):
            expected.append(("A", rows[end - 1]["date"], direction, *means))
        prev_direction = direction
    assert_rows_equal(
        indicators.find_moving_average_crossovers(
            create_market_df(spark, "prices", rows), short, long
        ),
        expected,
    )


def test_ema_state_is_preserved_across_arrow_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng, rows, expected = random.Random(1), [], []
    for ticker, n_days in {"A": 30, "B": 1, "C": 4, "D": 14}.items():
        quotes = make_daily_quotes(ticker, [rng.uniform(1, 9) for _ in range(n_days)])
        fast_ema = slow_ema = quotes[0]["close"]
        for row in quotes:
            fast_ema += 2 / 13 * (row["close"] - fast_ema)
            slow_ema += 2 / 27 * (row["close"] - slow_ema)
            expected.append((ticker, row["date"], row["close"], fast_ema, slow_ema))
        rows += quotes
    assert_rows_equal(
        indicators.smoothed_closes(create_market_df(spark, "prices", rows)), expected
    )


def test_months_without_quotes_are_forward_filled(spark):
    prices = create_market_df(
        spark,
        "prices",
        [make_quote("A", "2016-01-05", 1.0), make_quote("A", "2016-03-07", 3.0)],
    )
    expected = [("A", 31, 5, 1.0), ("A", 29, 5, 1.0), ("A", 31, 7, 3.0)]
    assert_rows_equal(
        with_day_of_month(resampling.forward_fill_month_end_closes(prices)), expected
    )


def test_daily_returns_skip_holidays_but_do_not_span_missing_sessions(spark):
    calendar = create_market_df(
        spark,
        "trading_days",
        [{"date": day(f"2016-01-0{n}")} for n in (1, 3, 4, 5, 6, 7)],
    )
    prices = create_market_df(
        spark,
        "prices",
        [*make_daily_quotes("A", [10, 99, 11]), make_quote("A", "2016-01-06", 12.0)],
    )
    assert_rows_equal(
        with_day_of_month(returns.compute_daily_returns(prices, calendar)),
        [("A", 3, 11.0, 10.0, 0.1)],
    )
    assert_rows_equal(
        with_day_of_month(quality.find_missing_sessions(prices, calendar)),
        [("A", 4, 5, 2)],
    )
