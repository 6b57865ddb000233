"""Tests that compare similarity searches and sketch-based estimates with exact results."""

import bisect
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quotemill.operators import activity, similarity
from tests.compare import assert_rows_equal, collect_rows
from tests.markets import create_market_df, make_listing, make_quote, create_df


def create_profiles_df(spark, matrix):
    rows = [(f"T{index:04d}", profile.tolist()) for index, profile in enumerate(matrix)]
    return create_df(
        spark, "ticker string, returns array<double>", [*rows, ("FLAT", [0.1] * 36)]
    )


def test_industry_peers_are_exact_across_tiles_and_ties(spark):
    matrix = np.random.default_rng(1).normal(size=(90, 36))
    matrix[::3] = matrix[0]
    matrix[1] = 2 * matrix[0] + 1
    industries = {
        "LARGE": range(86),
        "SMALL": range(85, 88),
        "ALONE": [88],
        "N/A": range(90),
    }
    listings = [
        make_listing(f"T{n:04d}", industry=name)
        for name in industries
        for n in industries[name]
    ]
    stocks = create_market_df(
        spark, "stocks", [*listings, make_listing("FLAT", industry="SMALL")]
    )
    correlations = np.corrcoef(matrix).round(8)
    expected = []
    for name in ("LARGE", "SMALL"):
        for n in industries[name]:
            top_peers = sorted(
                (-float(correlations[n, candidate]), candidate)
                for candidate in industries[name]
                if candidate != n
            )[:5]
            expected += [
                (name, f"T{n:04d}", rank, f"T{peer:04d}", -neg_corr)
                for rank, (neg_corr, peer) in enumerate(top_peers, 1)
            ]
    assert_rows_equal(
        similarity.find_industry_peers(
            create_profiles_df(spark, matrix), stocks, tile_size=16
        ),
        expected,
    )


@pytest.mark.parametrize("n_tickers", [3, 2000])
def test_similarity_search_has_high_recall_on_random_noise(spark, n_tickers):
    matrix = np.random.default_rng(2).normal(size=(n_tickers, 36))
    matrix[::10] = matrix[0]
    correlations = np.corrcoef(matrix)
    k = min(5, n_tickers - 1)
    np.fill_diagonal(correlations, -np.inf)
    kth_best = np.sort(correlations)[:, -k]
    rows = collect_rows(
        similarity.find_similar_tickers(
            create_profiles_df(spark, matrix), recall=0.96, tolerance=0, tile_size=500
        )
    )
    corr_by_pair = {
        (int(ticker[1:]), int(peer[1:])): corr for ticker, _, peer, corr in rows
    }
    assert sorted((int(row[0][1:]), row[1]) for row in rows) == [
        (n, p + 1) for n in range(n_tickers) for p in range(k)
    ]
    assert len(corr_by_pair) == len(rows)
    assert all(
        abs(corr - correlations[pair]) < 1e-7 for pair, corr in corr_by_pair.items()
    )
    assert (
        np.mean(
            [
                corr >= kth_best[ticker] - 1e-7
                for (ticker, _), corr in corr_by_pair.items()
            ]
        )
        >= 0.93
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_similarity_search_reaches_90_percent_recall_within_tolerance(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 36)) + 2 * rng.normal(
        size=(1500, 36)
    )
    fifth_best = np.sort(np.corrcoef(matrix))[:, -6]
    rows = collect_rows(
        similarity.find_similar_tickers(create_profiles_df(spark, matrix))
    )
    assert len(rows) == 5 * len(matrix)
    assert (
        np.mean(
            [corr >= fifth_best[int(ticker[1:])] - 0.01 for ticker, _, _, corr in rows]
        )
        >= 0.9
    )


def test_calibrated_search_depth_generalizes_to_unsampled_tickers(spark):
    matrix = np.random.default_rng(4).normal(size=(4000, 36))
    fifth_best = np.partition(np.corrcoef(matrix), -6)[:, -6]
    rows = collect_rows(
        similarity.find_similar_tickers(create_profiles_df(spark, matrix), n_probes=250)
    )
    assert (
        np.mean(
            [corr >= fifth_best[int(ticker[1:])] - 0.01 for ticker, _, _, corr in rows]
        )
        >= 0.9
    )


def test_approx_quantiles_preserve_volumes_beyond_double_precision(spark):
    prices = create_market_df(
        spark,
        "prices",
        [make_quote(ticker, "2016-01-04", 1.5, 2**53 + 1) for ticker in "AB"],
    )
    quantiles = activity.approx_sector_quantiles(
        prices,
        create_market_df(spark, "stocks", [make_listing("A"), make_listing("B")]),
        [50],
    )
    assert collect_rows(quantiles) == [("TECH", 2016, 50, 2, 1.5, 2**53 + 1)]


def test_approx_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(4)
    rows = [
        make_quote("HOT", "2016-01-04", rng.lognormvariate(0, 2), rng.randrange(2**40))
        for _ in range(20_000)
    ]
    prices = create_market_df(
        spark,
        "prices",
        [
            *rows,
            make_quote("HOT", "2016-01-04", None),
            make_quote("UNLISTED", "2016-01-04", 1.0),
        ],
    )
    quantiles = activity.approx_sector_quantiles(
        prices, create_market_df(spark, "stocks", [make_listing("HOT")] * 2)
    ).collect()
    assert [(row.percentile, row.n_rows) for row in quantiles] == [
        (p, len(rows)) for p in (5, 25, 50, 75, 95)
    ]
    for column in ("close", "volume"):
        values = sorted(row[column] for row in rows)
        for row in quantiles:
            rank = bisect.bisect_left(values, row[column])
            assert values[rank] == row[column]
            assert rank / len(values) == pytest.approx(row.percentile / 100, abs=0.01)


def test_approx_active_tickers_is_within_tolerance_and_ignores_duplicates(spark):
    monthly_counts = {"2016-01": 3, "2016-02": 400, "2017-01": 30_000}
    rows = [
        make_quote(f"T{n}", f"{month}-05", None)
        for month, n_tickers in monthly_counts.items()
        for n in range(n_tickers)
    ]
    prices = create_market_df(
        spark,
        "prices",
        [*rows, make_quote("T0", "2018-01-05", 1.0, 0), make_quote("T0", None, 1.0)],
    )
    stocks = prices.select("ticker", lit(None).cast("string").alias("sector"))
    estimates = collect_rows(activity.approx_active_tickers(prices, stocks))
    exact_counts = {**monthly_counts, "2016": 400, "2017": 30_000, "all": 30_000}
    assert {period: count for _, period, count in estimates} == pytest.approx(
        exact_counts, rel=0.05
    )
    assert_rows_equal(
        activity.approx_active_tickers(prices.union(prices), stocks), estimates
    )
