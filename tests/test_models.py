"""Validate the models against NumPy, synthetic ground truth and held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, when

from quotemill.models import anomalies, clusters, factors, forecasts
from quotemill.models.sector_classifier import (
    held_out_accuracy,
    predict_sectors,
    with_proposed_sectors,
)
from quotemill.operators.resampling import list_profile_months
from quotemill.operators.summaries import summarize_ticker_years
from quotemill.plans import models as plans
from quotemill.sources.market import MarketDataset
from quotemill.sources.tables import VersionedTable
from tests.compare import assert_rows_equal, collect_rows
from tests.markets import (
    create_market_df,
    make_listing,
    make_quote,
    make_daily_quotes,
    make_yearly_quotes,
    create_df,
)

PROFILES_SCHEMA = "ticker string, returns array<double>"


def test_factors_match_numpy_svd(spark):
    matrix = np.random.default_rng(5).normal(0.5, 1, size=(60, 36)) * np.linspace(
        1, 3, 36
    )
    profiles = create_df(
        spark, PROFILES_SCHEMA, [(str(n), row.tolist()) for n, row in enumerate(matrix)]
    )
    fitted = factors.fit_return_factors(profiles, list_profile_months())
    centred = matrix - matrix.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred)
    components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:3]
    ]
    variance_ratios = (singular_values**2 / np.sum(singular_values**2)).tolist()
    expected_scores = [
        (str(n), c + 1, float(row @ components[c]), variance_ratios[c])
        for n, row in enumerate(centred)
        for c in range(3)
    ]
    assert_rows_equal(fitted.scores, expected_scores)
    expected_weights = [
        (c + 1, month, float(components[c][m]))
        for m, month in enumerate(list_profile_months())
        for c in range(3)
    ]
    assert_rows_equal(fitted.weights, expected_weights)


@pytest.mark.parametrize(
    ("levels", "n_components"), [([0.1], 0), ([0.1, 0.1, 0.1], 0), ([0.1, 0.2, 0.7], 1)]
)
def test_zero_variance_components_are_dropped(spark, levels, n_components):
    profiles = create_df(
        spark,
        PROFILES_SCHEMA,
        [(str(n), [level] * 36) for n, level in enumerate(levels)],
    )
    assert (
        factors.fit_return_factors(profiles, list_profile_months()).scores.count()
        == len(levels) * n_components
    )


def test_factor_fit_does_not_overflow_on_extreme_returns(spark):
    profiles = create_df(
        spark, PROFILES_SCHEMA, [("A", [0.1] * 36), ("B", [1e200] * 36)]
    )
    scores = factors.fit_return_factors(profiles, list_profile_months()).scores
    assert_rows_equal(scores, [("A", 1, -3e200, 1.0), ("B", 1, 3e200, 1.0)])


def test_clustering_raises_when_not_converged(spark):
    points = np.random.default_rng(6).standard_t(2, size=(200, 3))
    rows = [
        (str(n), 2016 + y, float(value))
        for n, point in enumerate(points)
        for y, value in enumerate(point)
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.fit_trend_clusters(
            create_df(spark, "name string, year int, avg_pct_change double", rows),
            max_passes=1,
        )


def test_clustering_converges_and_outperforms_median_split(spark):
    points = np.random.default_rng(6).standard_t(2, size=(400, 3)) * 20
    points[::4] = 0
    rows = [
        (f"{n:03d}", 2016 + y, float(value))
        for n, point in enumerate(points)
        for y, value in enumerate(point)
    ]
    incomplete_rows = [("GAP", 2016, None), ("GAP", 2017, 1.0), ("GAP", 2018, 1.0)]
    fitted = clusters.fit_trend_clusters(
        create_df(
            spark,
            "name string, year int, avg_pct_change double",
            rows + incomplete_rows,
        )
    )
    members = collect_rows(fitted.members.orderBy("name"))
    assert [list(row[1:4]) for row in members] == points.tolist()

    def compute_squared_distances(labels):
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_distances = np.sum(
            (points - [centroids[label] for label in labels]) ** 2, axis=1
        )
        return assigned_distances, np.min(
            [
                np.sum((points - centroid) ** 2, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )

    cluster_labels = np.array([row[4] for row in members])
    assigned_distances, nearest_distances = compute_squared_distances(cluster_labels)
    assert set(cluster_labels) == set(range(8))
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    assert (
        assigned_distances.sum()
        < compute_squared_distances((points > np.median(points, axis=0)) @ [1, 2, 4])[
            0
        ].sum()
    )
    expected_centroids = [
        (
            c,
            *points[cluster_labels == c].mean(axis=0).tolist(),
            int(np.sum(cluster_labels == c)),
        )
        for c in range(8)
    ]
    assert_rows_equal(fitted.centres, expected_centroids)


def test_classifier_outperforms_baseline_without_label_leakage(spark, sample_dir):
    market = MarketDataset(spark, sample_dir)
    predictions = predict_sectors(market.prices, market.stocks)
    score = held_out_accuracy(predictions).first()
    assert score.accuracy >= score.baseline + 0.15

    ticker, _, predicted_sector = (
        predictions.where("known_sector <> predicted_sector").orderBy("ticker").first()
    )
    relabelled_stocks = market.stocks.withColumn(
        "sector", when(col("ticker") == ticker, "OWN").otherwise(col("sector"))
    )
    relabelled_predictions = predict_sectors(market.prices, relabelled_stocks).where(
        col("ticker") == ticker
    )
    assert_rows_equal(relabelled_predictions, [(ticker, "OWN", predicted_sector)])


def test_only_labelled_ticker_has_null_prediction(spark):
    sectors = [
        ("A", "TECH"),
        ("A", "N/A"),
        ("B", None),
        ("TORN", "OIL"),
        ("TORN", "GAS"),
        ("UNQUOTED", "OIL"),
    ]
    stocks = create_market_df(
        spark,
        "stocks",
        [make_listing(ticker, sector=sector) for ticker, sector in sectors],
    )
    prices = create_market_df(
        spark,
        "prices",
        [
            make_quote(ticker, None, None)
            for ticker in ("A", "B", "TORN", "UNLISTED", None)
        ],
    )
    assert_rows_equal(
        predict_sectors(prices, stocks),
        [("A", "TECH", None), ("B", None, "TECH"), ("TORN", None, "TECH")],
    )


def test_proposed_sectors_fill_only_unknown_values(spark):
    sectors = [
        ("A", "TECH"),
        ("A", "N/A"),
        ("B", None),
        ("B", ""),
        ("UNQUOTED", "N/A"),
        (None, None),
    ]
    stocks = create_market_df(
        spark,
        "stocks",
        [make_listing(ticker, sector=sector) for ticker, sector in sectors],
    )
    schema = "ticker string, known_sector string, predicted_sector string"
    imputed_stocks = with_proposed_sectors(
        stocks, create_df(spark, schema, [("A", "TECH", "OIL"), ("B", None, "GAS")])
    )
    assert_rows_equal(
        imputed_stocks.select("ticker", "sector"),
        [("A", "TECH")] * 2 + [("B", "GAS")] * 2 + sectors[4:],
    )


def test_volume_forecast_outperforms_previous_day_baseline_and_reports_rmse(
    spark, sample_dir, tmp_path
):
    forecast = plans.volume_forecast(spark, sample_dir, str(tmp_path)).toPandas()
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((forecast[column] - forecast.actual) ** 2))
        for column in ("predicted", "previous")
    )
    assert model_rmse <= 0.9 * baseline_rmse
    reported_metrics = (
        VersionedTable(spark, tmp_path / "errors")
        .read()
        .select("n_rows", "model_rmse", "previous_rmse")
    )
    assert_rows_equal(
        reported_metrics, [(len(forecast), float(model_rmse), float(baseline_rmse))]
    )


def test_volume_forecast_has_no_lookahead_bias(spark):
    rng = random.Random(7)
    rows = [
        {**row, "volume": rng.randrange(1000)}
        for row in make_daily_quotes("A", [None] * 40, start="2017-12-01")
    ]
    altered_rows = rows[:35] + [{**row, "volume": 10**9} for row in rows[35:]]
    original_forecast, altered_forecast = (
        forecasts.volume_forecast(create_market_df(spark, "prices", history))
        .orderBy("date")
        .select("predicted")
        .limit(5)
        for history in (rows, altered_rows)
    )
    assert_rows_equal(altered_forecast, original_forecast, ordered=True)


def test_yearly_forecast_learns_synthetic_mean_reversion(spark):
    rng = random.Random(8)
    rows = [
        make_quote("ZERO", "2018-01-04", 0.0),
        make_quote("NEGATIVE", "2018-01-04", -1.0),
    ]
    for i in range(60):
        log_returns = [rng.gauss(0, 0.3)]
        for _ in range(4):
            log_returns.append(-0.8 * log_returns[-1] + rng.gauss(0, 0.02))
        rows += make_yearly_quotes(
            f"T{i}",
            *[100 * math.expm1(log_return) for log_return in log_returns],
            first_year=2014,
        )
    summary = summarize_ticker_years(create_market_df(spark, "prices", rows))
    stocks = create_market_df(spark, "stocks", [make_listing("T0")])
    forecast = forecasts.next_year_change_forecast(summary, stocks)
    assert_rows_equal(
        forecast.groupBy("year").agg(count("predicted"), count("actual")),
        [(2018, 60, 60), (2019, 62, 0)],
    )
    errors = forecasts.forecast_errors(forecast, no_change=lit(0.0)).first()
    assert errors.model_rmse < 3 < 15 < errors.previous_rmse
    assert errors.model_rmse < errors.no_change_rmse / 3


def test_yearly_forecast_is_no_worse_than_no_change_baseline_on_noise(spark):
    rng, rows = random.Random(10), []
    market_returns = [rng.gauss(0, 0.1) for _ in range(11)]
    for i in range(80):
        rows += make_yearly_quotes(
            f"T{i}",
            *[
                100 * math.expm1(rng.gauss(market_return, 0.3))
                for market_return in market_returns
            ],
            first_year=2008,
        )
    summary = summarize_ticker_years(create_market_df(spark, "prices", rows))
    stocks = create_market_df(spark, "stocks", [make_listing("T0")])
    forecast = forecasts.next_year_change_forecast(summary, stocks)
    errors = forecasts.forecast_errors(forecast, no_change=lit(0.0)).first()
    assert errors.model_mae <= 1.01 * errors.no_change_mae


def test_detects_tenfold_errors_in_short_or_sparse_histories(spark):
    # Synthetic recording errors. If the whole row is wrong, it can only be detected from adjacent days.
    intraday_prices = {"open": 10.0, "low": 9.9, "high": 10.3}
    rows = [
        make_quote("ONE", "2016-01-04", 102.0, **intraday_prices),
        *[
            make_quote("TWO", "2016-01-04", 10.0),
            make_quote("TWO", "2016-01-05", 102.0, **intraday_prices),
        ],
        *make_daily_quotes("THREE", [10.0, 102.0, 10.1]),
        *make_daily_quotes("FIRST", [102.0, 10.0, 10.1]),
        *make_daily_quotes("FIVE", [10.0, 10.1, 102.0, 10.1, 10.0]),
        *[
            make_quote(
                "SPARSE",
                f"{year}-01-04",
                102.0 if year == 2013 else 10.0,
                **intraday_prices,
            )
            for year in range(2010, 2017)
        ],
        *make_daily_quotes("SPLIT", [100.0, 101.0, 10.0, 10.1, 10.0]),
        make_quote("SOUND", "2016-01-04", 10.2, **intraday_prices),
    ]
    prices = create_market_df(spark, "prices", rows)
    stocks = create_market_df(
        spark, "stocks", [make_listing("THREE"), make_listing("FIVE")]
    )
    anomalous_tickers = ("ONE", "TWO", "THREE", "FIRST", "FIVE", "SPARSE")
    assert_rows_equal(
        anomalies.suspect_quotes(prices, stocks).select("ticker", "close"),
        [(ticker, 102.0) for ticker in anomalous_tickers],
    )
    expected_max_prices = {
        "TWO": 10.0,
        "THREE": 10.1,
        "FIRST": 10.1,
        "FIVE": 10.1,
        "SPARSE": 10.0,
        "SPLIT": 101.0,
        "SOUND": 10.2,
    }
    assert_rows_equal(
        anomalies.cleaned_ticker_stats(prices, stocks).select("ticker", "max_price"),
        expected_max_prices.items(),
    )


def test_detects_injected_errors_and_ignores_stock_split(spark):
    rng = random.Random(9)
    closes = np.exp(np.cumsum([rng.gauss(0, 0.02) for _ in range(200)])) * 50
    closes[100:] /= 10
    # Synthetic recording errors: misplaced decimal points at both ends and mid-series, plus a zero placeholder.
    injected_errors = {
        0: (10, "too_high"),
        40: (0.1, "too_low"),
        70: (0, "not_positive"),
        199: (0.1, "too_low"),
    }
    for index, (factor, _) in injected_errors.items():
        closes[index] *= factor
    rows = make_daily_quotes("A", closes.tolist())
    conflicting_quote = {**rows[150], "close": rows[150]["close"] * 10}
    edge_case_rows = [
        make_quote("LONE", "2016-01-01", 5.0),
        make_quote("A", None, 1e6),
        make_quote("A", "2016-01-09", math.nan),
    ]
    prices = create_market_df(
        spark, "prices", [*rows, conflicting_quote, conflicting_quote, *edge_case_rows]
    )
    anomalous_quotes = anomalies.suspect_quotes(
        prices, create_market_df(spark, "stocks", [make_listing("A")])
    )
    expected = [
        (rows[n]["date"], rows[n]["close"], reason, 1)
        for n, (_, reason) in injected_errors.items()
    ]
    expected.append(
        (conflicting_quote["date"], conflicting_quote["close"], "too_high", 2)
    )
    assert_rows_equal(
        anomalous_quotes.select("date", "close", "reason", "n_quotes"), expected
    )
    assert anomalies.drop_anomalous_quotes(prices, anomalous_quotes).count() == len(
        rows
    ) - len(injected_errors) + len(edge_case_rows)
