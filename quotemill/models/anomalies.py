"""Detect likely data errors in closing prices before they affect a report's first, last, min or max values.

A real price move persists, while an error reverts. Each close is therefore compared with the range
between the ticker's price levels just before and just after that day, which covers any split or crash.
Its distance from that range is scaled by the ticker's baseline daily move. Levels and baseline moves
are medians over log closes, so they are robust to the outliers themselves. At either end of a history
only one side is available, so a real jump there is also flagged.

The same day's open, low and high provide an additional reference. They are the fallback for missing
neighbours, so even a one-day history is scored, and they reveal errors when neighbours are months away.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    unix_date,
    when,
)

from quotemill.bloom import might_match
from quotemill.functions.dates import DateLike
from quotemill.functions.numbers import is_finite, is_positive
from quotemill.operators.directory import with_sector
from quotemill.operators.quotes import PERIOD_END, PERIOD_START, filter_by_period
from quotemill.operators.summaries import day_grouping_key, summarize
from quotemill.operators.tickers import (
    close_range_aggregates,
    compute_metrics_from_summaries,
    rank_by_change,
)
from quotemill.skew import join_lookup, join_sparse
from quotemill.sources.scratch import checkpoint

# Daily log moves: the default for a ticker without a sector, and the lower bound for all tickers.
DEFAULT_MOVE = 0.01
MIN_MOVE = 0.002
# Prior weight, in days, used to shrink a ticker's baseline move toward its sector's.
SECTOR_WEIGHT = 10
MIN_SCORE = 20.0


def suspect_quotes(
    prices: DataFrame, stocks: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per anomalous ``ticker``, ``date`` and ``close``, with its row count in ``n_quotes``.

    ``reason`` is ``too_high`` or ``too_low`` when ``score``, measured in baseline moves, is at least
    ``min_score``. It is ``not_positive``, with a null score, for a zero or negative close.
    ``expected_close`` is the price level of the surrounding days.
    """
    anomalous_days = _find_anomalous_days(prices, stocks, min_score)
    quotes = _filter_scorable_quotes(prices).filter(
        might_match(anomalous_days.select("ticker", "date"))
    )
    close_counts = quotes.groupBy("ticker", "date", "close").agg(
        count("*").alias("n_quotes")
    )
    close = col("close")
    expected = exp((col("floor") + col("ceiling")) / 2)
    reason = (
        when(close <= 0, "not_positive")
        .when(close > expected, "too_high")
        .otherwise("too_low")
    )
    return (
        close_counts.join(anomalous_days, ["ticker", "date"])
        .filter(_is_anomalous(close, min_score))
        .withColumns(
            {
                "expected_close": expected,
                "score": _anomaly_score(close, col("usual_move")),
                "reason": reason,
            }
        )
        .select(
            "ticker", "date", "close", "expected_close", "score", "reason", "n_quotes"
        )
    )


def drop_anomalous_quotes(prices: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Remove the rows flagged by :func:`suspect_quotes` from the price history."""
    join_keys = ["ticker", "date", "close"]
    flagged = join_sparse(
        prices, checkpoint(anomalies.select(*join_keys, "reason")), join_keys
    )
    return flagged.filter(col("reason").isNull()).select(*prices.columns)


def cleaned_ticker_stats(
    prices: DataFrame,
    stocks: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Rank tickers, excluding the quotes flagged by :func:`suspect_quotes`.

    The raw history is never joined or shuffled. It is scanned twice: once to find the anomalous days,
    and once to aggregate it, with each close on those days in its own group.
    """
    anomalous_days = _find_anomalous_days(prices, stocks, min_score)
    quotes = filter_by_period(prices, start, end).select(
        "*", day_grouping_key(anomalous_days)
    )
    candidate_close = when(col("day").isNotNull(), col("close")).alias("doubted")
    summaries = summarize(
        quotes, "ticker", "day", candidate_close, extra=close_range_aggregates()
    )
    joined = summaries.join(
        anomalous_days.withColumnRenamed("date", "day"), ["ticker", "day"], "left"
    )
    return rank_by_change(
        compute_metrics_from_summaries(
            joined.filter(~_is_anomalous(col("doubted"), min_score))
        )
    )


def _filter_scorable_quotes(prices: DataFrame) -> DataFrame:
    return prices.dropna(subset=["ticker", "date"]).filter(is_finite(col("close")))


def _find_anomalous_days(
    prices: DataFrame, stocks: DataFrame, min_score: float
) -> DataFrame:
    """Return the ticker-days that have an anomalous close, with the statistics needed to score their closes."""
    # A zero sector move gives a lower bound on the baseline, so it is safe to prefilter to the few candidate days.
    # Also keep each ticker's first day, which represents the ticker in its sector's median.
    keep_day = col("is_first") | _has_anomaly(
        _baseline_move(sector_move=lit(0.0)), min_score
    )
    days = checkpoint(
        _daily_window_stats(_filter_scorable_quotes(prices)).filter(keep_day)
    )
    return checkpoint(
        days.join(_sector_moves(days.filter("is_first"), stocks), "ticker", "left")
        .withColumn(
            "usual_move", _baseline_move(coalesce("sector_move", lit(DEFAULT_MOVE)))
        )
        .filter(_has_anomaly(col("usual_move"), min_score))
        .select(
            "ticker",
            "date",
            "floor",
            "ceiling",
            "session_low",
            "session_high",
            "days_away",
            "usual_move",
        )
    )


def _anomaly_score(close: Column, baseline_move: Column) -> Column:
    """Score a close by its distance from the neighbouring days' range, in baseline moves.

    Moves scale with the square root of time, so the distance is discounted for distant neighbours,
    except to the extent that the close also lies outside its own day's trading range.
    """

    def distance_outside(low_col: str, high_col: str) -> Column:
        return greatest(col(low_col) - log(close), log(close) - col(high_col))

    deviation = distance_outside("floor", "ceiling")
    confirmed_deviation = least(
        deviation, coalesce(distance_outside("session_low", "session_high"), lit(0.0))
    )
    return when(
        close > 0,
        greatest(deviation / sqrt("days_away"), confirmed_deviation) / baseline_move,
    )


def _is_anomalous(close: Column, min_score: float) -> Column:
    return (
        (close <= 0) | (_anomaly_score(close, col("usual_move")) >= min_score)
    ).eqNullSafe(True)


def _has_anomaly(baseline_move: Column, min_score: float) -> Column:
    lowest = col("lowest")
    highest = col("highest")
    return (lowest <= 0) | (
        greatest(
            _anomaly_score(lowest, baseline_move),
            _anomaly_score(highest, baseline_move),
        )
        >= min_score
    )


def _baseline_move(sector_move: Column) -> Column:
    """Shrink a ticker's median move toward its sector's, more strongly for short histories.

    Uses a geometric mean because, with only a few days, the median move may itself be the outlier.
    """
    ticker_log, sector_log = (
        log(greatest(move, lit(MIN_MOVE))) for move in (col("own_move"), sector_move)
    )
    return exp(
        (ticker_log * col("n_moves") + sector_log * SECTOR_WEIGHT)
        / (col("n_moves") + SECTOR_WEIGHT)
    )


def _daily_window_stats(quotes: DataFrame) -> DataFrame:
    """Compute the min and max close, neighbouring price range and move statistics per ticker and day."""
    window = Window.partitionBy("ticker").orderBy("date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day, level = col("day"), col("level")
    session_prices = [
        when(is_positive(col(name)), col(name)) for name in ("open", "low", "high")
    ]
    session_level = coalesce((col("session_low") + col("session_high")) / 2, level)
    ref_levels, distances = [], []
    for offset_fn in (lag, lead):
        nearest, second, third = (
            offset_fn(level, offset).over(window) for offset in (1, 2, 3)
        )
        samples = (nearest, second, coalesce(third, session_level))
        ref_levels.append(
            coalesce(
                sum(samples) - least(*samples) - greatest(*samples),
                nearest,
                second,
                third,
            )
        )
        distances.append(
            F.abs(
                coalesce(*(offset_fn(day, offset).over(window) for offset in (2, 1)))
                - day
            )
        )
    # At either end, fall back to the adjacent day for the missing side. A single other day is not enough
    # evidence, so histories of up to two days also use their own session level.
    adjacent_level = coalesce(lag(level).over(window), lead(level).over(window))
    ref_levels = [coalesce(ref_level, adjacent_level) for ref_level in ref_levels]
    ref_levels.append(when(count(level).over(full_window) <= 2, session_level))
    return (
        quotes.groupBy("ticker", "date")
        .agg(
            avg(log("close")).alias("level"),
            F.min("close").alias("lowest"),
            F.max("close").alias("highest"),
            log(F.min(least(*session_prices))).alias("session_low"),
            log(F.max(greatest(*session_prices))).alias("session_high"),
        )
        .withColumn("day", unix_date("date"))
        .select(
            "*",
            least(*ref_levels).alias("floor"),
            greatest(*ref_levels).alias("ceiling"),
            (
                F.abs(level - lag(level).over(window))
                / sqrt(day - lag(day).over(window))
            ).alias("move"),
            coalesce(least(*distances), lit(1)).alias("days_away"),
            lag(day).over(window).isNull().alias("is_first"),
        )
        .select(
            "*",
            percentile_approx("move", 0.5).over(full_window).alias("own_move"),
            count("move").over(full_window).alias("n_moves"),
        )
    )


def _sector_moves(tickers: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the median move of each listed ticker's sector, taking the maximum if it has several sectors."""
    ticker_moves = with_sector(
        tickers.select("ticker", _baseline_move(lit(DEFAULT_MOVE)).alias("own_move")),
        stocks,
    )
    sector_medians = ticker_moves.groupBy("sector").agg(
        percentile_approx("own_move", 0.5).alias("sector_move")
    )
    joined = join_lookup(ticker_moves, checkpoint(sector_medians), ["sector"])
    return joined.groupBy("ticker").agg(F.max("sector_move").alias("sector_move"))
