"""Technical indicators computed over each ticker's time series.

All indicators use one close or volume per ticker and date, which bounds each series by the number
of calendar days. Gaps between dates are ignored unless a function documents otherwise.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    first,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from quotemill.functions.aggregates import exact_sum
from quotemill.functions.numbers import at_least, at_most, round_float_noise, pct_change
from quotemill.operators import kernels
from quotemill.operators.quotes import (
    daily_closes,
    daily_volumes,
    build_ticker_histories,
)

_PHASE_SCHEMA = "struct<bull: boolean, start_date: date, end_date: date, n_days: bigint, extreme: double>"


def daily_changes(prices: DataFrame) -> DataFrame:
    """Compute each daily close's percent change from the previous close and from the year's first close."""
    # Forward-fill the year's first close, since a window partitioned by year would require a second sort.
    is_year_start = ~year("date").eqNullSafe(year("previous_date"))
    running_window = _ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    year_first_close = last(when(is_year_start, col("close")), ignorenulls=True).over(
        running_window
    )
    return (
        build_ticker_histories(prices, daily_closes)
        .withColumn("previous_date", lag("date").over(_ticker_window()))
        .withColumn(
            "pct_change", pct_change(lag("close").over(_ticker_window()), col("close"))
        )
        .withColumn("ytd_pct_change", pct_change(year_first_close, col("close")))
    )


def find_moving_average_crossovers(
    prices: DataFrame, short_period: int = 50, long_period: int = 200
) -> DataFrame:
    """Find the dates on which the moving averages over ``short_period`` and ``long_period`` closes cross.

    ``direction`` is ``up`` when the short average crosses above the long average, and ``down`` otherwise.
    """
    if not 0 < short_period < long_period:
        raise ValueError(
            "The short mean must cover at least one close and fewer than the long one."
        )
    # Spark recomputes a sliding frame for every row, so build the long sum from lagged short sums.
    n_frames, remainder = divmod(long_period, short_period)
    partial_sums = [
        lag("short_sum", frame * short_period).over(_ticker_window())
        for frame in range(n_frames)
    ]
    if remainder:
        partial_sums.append(
            F.sum("close").over(
                _ticker_window().rowsBetween(1 - long_period, remainder - long_period)
            )
        )
    is_above = when(
        col("n_closes") >= long_period,
        ~at_most(col("short_mean") - col("long_mean"), 0),
    )
    direction = when(col("above"), "up").otherwise("down")
    return (
        build_ticker_histories(prices, daily_closes)
        .withColumn("n_closes", row_number().over(_ticker_window()))
        .withColumn(
            "short_sum",
            F.sum("close").over(_ticker_window().rowsBetween(1 - short_period, 0)),
        )
        .withColumns(
            {
                "short_mean": col("short_sum") / short_period,
                "long_mean": sum(partial_sums) / long_period,
            }
        )
        .withColumn("above", is_above)
        .withColumn("was_above", lag("above").over(_ticker_window()))
        .where(col("above") != col("was_above"))
        .select(
            "ticker", "date", direction.alias("direction"), "short_mean", "long_mean"
        )
    )


def smoothed_closes(
    prices: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute ``fast`` and ``slow`` exponential moving averages (EMAs) of each ticker's daily closes.

    A span of n gives a smoothing factor of 2 / (n + 1). The recurrence cannot be expressed as a
    window function, so sorted partitions are streamed through pandas with many tickers per batch.
    """
    closes = build_ticker_histories(prices, daily_closes).select(
        "ticker", unix_date("date").alias("day"), "close"
    )
    add_emas = partial(
        kernels.exponential_means, spans={"fast": fast_span, "slow": slow_span}
    )
    return (
        closes.sortWithinPartitions("ticker", "day")
        .mapInPandas(
            add_emas, "ticker string, day int, close double, fast double, slow double"
        )
        .select(
            "ticker", date_from_unix_date("day").alias("date"), "close", "fast", "slow"
        )
    )


def find_new_highs_and_lows(prices: DataFrame, days: int = 364) -> DataFrame:
    """Find closes that set a new high or low (``kind``) relative to the preceding ``days`` calendar days.

    ``previous_extreme`` is the prior high or low. A ticker needs at least ``days`` days of history.
    """
    day_window = Window.partitionBy("ticker").orderBy("day")
    lookback_window = day_window.rangeBetween(-days, -1)
    is_high = col("close") > col("highest")
    is_low = col("close") < col("lowest")
    return (
        _filter_extreme_candidates(
            build_ticker_histories(prices, daily_closes).withColumn(
                "day", unix_date("date")
            ),
            days,
        )
        .withColumn("age", col("day") - first("day").over(day_window))
        .withColumns(
            {
                "highest": F.max("close").over(lookback_window),
                "lowest": F.min("close").over(lookback_window),
            }
        )
        .where((col("age") >= days) & (is_high | is_low))
        .select(
            "ticker",
            "date",
            when(is_high, "high").otherwise("low").alias("kind"),
            "close",
            when(is_high, col("highest"))
            .otherwise(col("lowest"))
            .alias("previous_extreme"),
        )
    )


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in percent, with its peak, trough and recovery dates.

    Ties between peaks or drawdowns go to the earliest date. ``recovery_date`` is the first date after the
    trough with a close at or above the peak, if any. All dates are null for a ticker with no drawdown.
    """
    running_window = _ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiebreaker = (-unix_date("date")).alias("earliness")
    drawdown = round_float_noise(
        (col("peak.close") - col("close")) / col("peak.close") * 100
    ).alias("depth")
    has_drawdown = col("worst.depth") > 0
    is_recovered = (
        has_drawdown
        & (col("date") > col("worst.date"))
        & (col("close") >= col("worst.peak.close"))
    )
    return (
        build_ticker_histories(prices, daily_closes)
        .withColumn(
            "peak", F.max(struct("close", tiebreaker, "date")).over(running_window)
        )
        .withColumn("fall", struct(drawdown, tiebreaker, "date", "peak"))
        .withColumn("worst", F.max("fall").over(full_window))
        .groupBy("ticker")
        .agg(
            F.max("worst.depth").alias("drawdown_pct"),
            F.min(when(has_drawdown, col("worst.peak.date"))).alias("peak_date"),
            F.min(when(has_drawdown, col("worst.date"))).alias("trough_date"),
            F.min(when(is_recovered, col("date"))).alias("recovery_date"),
        )
    )


def segment_bull_bear_phases(prices: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Segment each ticker's history into alternating bull and bear phases, starting with a bull phase.

    A phase ends just before the first close that reverses by at least ``threshold`` (a fraction) from
    its ``extreme``, the highest close of a bull phase or the lowest of a bear phase. Each reversal
    depends on the previous one, so a ticker's closes are folded in date order.
    """

    def make_phase(
        is_bull: Column,
        start_date: Column,
        end_date: Column,
        n_days: Column,
        extreme: Column,
    ) -> Column:
        return struct(is_bull, start_date, end_date, n_days, extreme).cast(
            _PHASE_SCHEMA
        )

    def make_state(finished: Column, current: Column) -> Column:
        return struct(finished.alias("finished"), current.alias("current"))

    def update_state(acc: Column, quote: Column) -> Column:
        finished = acc["finished"]
        current = acc["current"]
        date = quote["date"]
        close = quote["close"]
        is_bull = current["bull"]
        extreme = current["extreme"]
        ratio = close / extreme
        is_reversal = when(is_bull, at_most(ratio, 1 - threshold)).otherwise(
            at_least(ratio, 1 + threshold)
        )
        new_extreme = when(is_bull, greatest(extreme, close)).otherwise(
            least(extreme, close)
        )
        reversed_state = make_state(
            array_append(finished, current),
            make_phase(~is_bull, date, date, lit(1), close),
        )
        extended_state = make_state(
            finished,
            make_phase(
                is_bull, current["start_date"], date, current["n_days"] + 1, new_extreme
            ),
        )
        return when(is_reversal, reversed_state).otherwise(extended_state)

    first_quote = col("days")[0]
    initial_phase = make_phase(
        lit(True),
        first_quote["date"],
        first_quote["date"],
        lit(0),
        first_quote["close"],
    )
    phases = aggregate(
        "days",
        make_state(array().cast(f"array<{_PHASE_SCHEMA}>"), initial_phase),
        update_state,
        lambda acc: array_append(acc["finished"], acc["current"]),
    )
    kind = when(col("bull"), "bull").otherwise("bear").alias("kind")
    return (
        build_ticker_histories(prices, daily_closes)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("date", "close"))).alias("days"))
        .select("ticker", posexplode(phases).alias("index", "phase"))
        .select("ticker", (col("index") + 1).alias("phase_no"), "phase.*")
        .select(
            "ticker", "phase_no", kind, "start_date", "end_date", "n_days", "extreme"
        )
    )


def volume_spikes(prices: DataFrame, lookback: int = 20, factor: int = 3) -> DataFrame:
    """Find daily volumes above ``factor`` times ``usual_volume``, the mean of the previous ``lookback`` volumes.

    The comparison uses exact integer arithmetic, which also allows the rolling sum to be computed as
    a difference of cumulative sums instead of with a sliding frame.
    """
    cumulative_sum = exact_sum(col("volume")).over(
        _ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    rolling_sum = col("recent_total")
    return (
        build_ticker_histories(prices, daily_volumes)
        .withColumn("earlier_total", coalesce(cumulative_sum, lit(0)))
        .withColumn(
            "recent_total",
            col("earlier_total")
            - lag("earlier_total", lookback).over(_ticker_window()),
        )
        .where(
            (rolling_sum > 0)
            & (col("volume").cast("decimal(20,0)") * lookback > rolling_sum * factor)
        )
        .select(
            "ticker",
            "date",
            "volume",
            (rolling_sum.cast("double") / lookback).alias("usual_volume"),
        )
    )


def _filter_extreme_candidates(closes: DataFrame, days: int) -> DataFrame:
    """Keep only the closes that could be a new or previous extreme in a window of ``days`` days.

    With dates split into blocks of that length, every window is a suffix of one block plus a prefix
    of the next, so only each block's prefix and suffix extremes matter. This leaves a fraction of
    the rows, and the cost of a sliding frame is quadratic in row density.
    """
    closes = closes.withColumn("block", floor(col("day") / days))
    block_window = Window.partitionBy("ticker", "block")
    for name, order in (("since_start", asc("day")), ("until_end", desc("day"))):
        prior_window = block_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_in_range = col("close").between(
            F.min("close").over(prior_window), F.max("close").over(prior_window)
        )
        closes = closes.withColumn(name, ~is_in_range.eqNullSafe(True))
    return closes.where(col("since_start") | col("until_end"))


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")
