"""Linear forecasts of a ticker's next daily volume and next yearly change.

Features use only past data and the most recent period is held out, so the reported errors have no
look-ahead bias. Both forecasts return ``actual``, ``previous`` and ``predicted`` columns.
"""

import datetime
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expm1,
    greatest,
    lag,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from quotemill.functions.dates import DateLike, date_literal
from quotemill.functions.numbers import clamp
from quotemill.operators.directory import with_sector
from quotemill.operators.quotes import PERIOD_END, daily_volumes, build_ticker_histories
from quotemill.skew import with_group_totals
from quotemill.sources.scratch import checkpoint, materialize

# Minimal L2 regularization to keep the fit well defined when features are collinear.
RIDGE = 1e-6
# Candidate shrinkage factors for the yearly forecast, validated on the last training years; 0 predicts no change.
SHRINKAGES = (0.0, 0.25, 0.5, 0.75, 1.0)
VALIDATION_YEARS = 4


def volume_forecast(
    prices: DataFrame, test_from: DateLike = datetime.date(PERIOD_END.year, 1, 1)
) -> DataFrame:
    """Forecast ln(1 + daily volume) from ``test_from`` onward, using a model trained on earlier days.

    The features are the previous day's value, the weekly and monthly rolling means, and the expanding
    mean. Without training data, the forecast falls back to the monthly rolling mean.
    """
    window = Window.partitionBy("ticker").orderBy("date")
    frame_starts = {"week": -5, "month": -20, "ever": Window.unboundedPreceding}
    means = {
        name: avg("actual").over(window.rowsBetween(start, -1))
        for name, start in frame_starts.items()
    }
    examples = materialize(
        build_ticker_histories(prices, daily_volumes)
        .select("ticker", "date", log1p("volume").alias("actual"))
        .withColumns({"previous": lag("actual").over(window), **means})
        .filter(col("previous").isNotNull())
    )
    is_test = col("date") >= date_literal(test_from)
    baseline = col("month")
    features = {name: col(name) - baseline for name in ("previous", "week", "ever")}
    predicted = baseline + _fit_linear(
        examples.filter(~is_test), features, col("actual") - baseline
    )
    return examples.filter(is_test).select(
        "ticker", "date", "actual", "previous", predicted.alias("predicted")
    )


def next_year_change_forecast(
    summary: DataFrame,
    stocks: DataFrame,
    test_from: int = PERIOD_END.year,
    max_log_change: float = 1.5,
) -> DataFrame:
    """Forecast each ticker's percent change in ``year`` from its summaries up to the previous year.

    Returns a row for each year from ``test_from`` onward that follows a year with quotes, so the last
    rows are future forecasts with a null ``actual``. Training uses only earlier years. The features are
    the ticker's latest and mean change, its volume level and trend, and its sector's change. A change
    feature left undefined by a non-positive close is imputed as 0. Log changes are clipped to
    +/- ``max_log_change`` (-78% and +350% by default) so that outliers cannot dominate the fit.

    Yearly changes are close to a random walk, so the forecast is shrunk toward zero. It is set to zero
    unless it beats the no-change baseline in every validation year.
    """
    log_change = clamp(log(col("last_close")) - log(col("first_close")), max_log_change)
    log_volume = log1p(
        greatest(col("volume_sum").cast("double") / col("n_rows"), lit(0.0))
    )
    yearly_stats = checkpoint(
        summary.select(
            "ticker",
            "year",
            "pct_change",
            log_change.alias("change"),
            log_volume.alias("volume"),
        )
    )
    window = Window.partitionBy("ticker").orderBy("year")
    next_year_window = window.rangeBetween(1, 1)
    examples = checkpoint(
        yearly_stats.join(
            _sector_changes(yearly_stats.dropna(subset="change"), stocks),
            ["ticker", "year"],
            "left",
        ).select(
            "ticker",
            (col("year") + 1).alias("next_year"),
            F.max("pct_change").over(next_year_window).alias("actual"),
            col("pct_change").alias("previous"),
            F.max("change").over(next_year_window).alias("next_change"),
            "change",
            avg("change").over(window).alias("usual_change"),
            "sector_change",
            "volume",
            (col("volume") - avg("volume").over(window)).alias("volume_trend"),
        )
    ).withColumnRenamed("next_year", "year")
    is_test = col("year") >= test_from
    feature_names = (
        "change",
        "usual_change",
        "sector_change",
        "volume",
        "volume_trend",
    )
    features = {name: coalesce(name, lit(0.0)) for name in feature_names}
    model = _fit_linear(examples.filter(~is_test), features, col("next_change"))
    predicted = (
        expm1(_select_shrinkage(examples.filter(~is_test), features) * model) * 100
    )
    return examples.filter(is_test).select(
        "ticker", "year", "actual", "previous", predicted.alias("predicted")
    )


def forecast_errors(forecast: DataFrame, **baselines: Column) -> DataFrame:
    """Return one row with the RMSE and MAE of the model, ``previous`` and any additional ``baselines``."""
    predictions = {"model": col("predicted"), "previous": col("previous"), **baselines}
    errors = {
        name: prediction - col("actual") for name, prediction in predictions.items()
    }
    return forecast.filter(col("actual").isNotNull()).agg(
        count("*").alias("n_rows"),
        *[sqrt(avg(error**2)).alias(f"{name}_rmse") for name, error in errors.items()],
        *[avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()],
    )


def _select_shrinkage(examples: DataFrame, features: Mapping[str, Column]) -> float:
    """Select the shrinkage with the lowest worst-year MAE relative to no change, using walk-forward validation."""
    year, label = col("year"), col("next_change")
    labelled = examples.filter(label.isNotNull())
    years = sorted(labelled.agg(collect_set(year)).first()[0])[1:][-VALIDATION_YEARS:]
    if not years:
        return 0.0
    forecast = coalesce(
        *(
            when(year == y, _fit_linear(labelled.filter(year < y), features, label))
            for y in years
        )
    )
    errors = [
        avg(F.abs(expm1(shrinkage * forecast) - expm1(label)))
        for shrinkage in SHRINKAGES
    ]
    errors_by_year = (
        labelled.filter(year.isin(years))
        .groupBy(year)
        .agg(*errors)
        .drop("year")
        .collect()
    )
    max_excess_errors = [
        max(row[i] - row[0] for row in errors_by_year) for i in range(len(SHRINKAGES))
    ]
    return min(zip(max_excess_errors, SHRINKAGES, strict=True))[1]


def _sector_changes(yearly_stats: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the sector's mean change per ticker and year, averaged across sectors if the ticker has several."""
    totals = {"total": (F.sum, col("change")), "size": (F.sum, lit(1))}
    with_totals = with_group_totals(
        with_sector(yearly_stats, stocks), ["sector", "year"], spread="ticker", **totals
    )
    return with_totals.groupBy("ticker", "year").agg(
        avg(col("total") / col("size")).alias("sector_change")
    )


def _fit_linear(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit ``label`` by least squares and return the prediction expression, or 0 if there is no training data."""
    examples = train_df.select(
        *[value.alias(name) for name, value in features.items()], label.alias("label")
    ).dropna()
    if examples.isEmpty():
        return lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(vectors)
    terms = [
        value * float(weight)
        for value, weight in zip(features.values(), model.coefficients, strict=True)
    ]
    return sum(terms, lit(model.intercept))
