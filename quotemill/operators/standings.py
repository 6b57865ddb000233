"""Rank and compare yearly price changes across tickers. All functions take ticker-year summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from quotemill.functions.numbers import round_float_noise
from quotemill.operators.ranking import (
    top_k_per_group,
    with_group_rank,
    with_global_rank,
)
from quotemill.skew import join_lookup, with_group_totals
from quotemill.sources.scratch import checkpoint

N_QUINTILES = 5


def top_movers_by_sector(summaries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best and ``k`` worst tickers per sector and year, with ``side`` and ``place``.

    Ties are broken by ticker in ascending order. In a small sector, a ticker can appear on both sides.
    """
    exploded = _select_non_null_changes(summaries, "sector").withColumn(
        "side", explode(lit(["best", "worst"]))
    )
    sort_key = when(col("side") == "best", -col("pct_change")).otherwise(
        col("pct_change")
    )
    top_movers = top_k_per_group(
        exploded, ["sector", "year", "side"], [sort_key, "ticker"], k
    )
    return top_movers.select("sector", "year", "side", "place", "ticker", "pct_change")


def compare_tickers_to_sector(summaries: DataFrame) -> DataFrame:
    """Return each yearly change with its sector's mean and exact median, and its sector rank (``place``).

    Equal changes share a rank. Rank and median are both derived from one distributed sort, so no
    task has to hold a whole sector.
    """
    group_keys = ["sector", "year"]
    changes = _select_non_null_changes(summaries, "sector").withColumn(
        "pct_change", round_float_noise(col("pct_change"))
    )
    ranked = with_global_rank(
        changes, [*group_keys, desc("pct_change"), "ticker"]
    ).withColumnRenamed("place", "row")
    sector_stats = ranked.groupBy(*group_keys).agg(
        F.min("row").alias("first_row"),
        count("*").alias("n_tickers"),
        round_float_noise(avg("pct_change")).alias("sector_mean"),
    )
    midpoint_offset = col("row") - col("first_row") - (col("n_tickers") - 1) / 2
    stats_with_median = checkpoint(
        join_lookup(ranked, checkpoint(sector_stats), group_keys)
        .filter(F.abs(midpoint_offset) < 1)
        .groupBy(*sector_stats.columns)
        .agg(avg("pct_change").alias("sector_median"))
    )
    ranked_with_ties = with_group_totals(
        ranked,
        [*group_keys, "pct_change"],
        spread="row",
        first_tied=(F.min, col("row")),
    )
    sector_rank = col("first_tied") - col("first_row") + 1
    return join_lookup(ranked_with_ties, stats_with_median, group_keys).select(
        *group_keys,
        "ticker",
        "pct_change",
        "sector_mean",
        "sector_median",
        "n_tickers",
        sector_rank.alias("place")
    )


def count_quintile_transitions(summaries: DataFrame, last_year: int) -> DataFrame:
    """Count the tickers that move between each pair of quintiles from one year to the next.

    Quintile 1 holds the top performers, and ``next_quintile`` is 0 for tickers unranked the next year.
    ``last_year`` is used only as the destination of the previous year's transitions.
    """
    ranked = with_group_rank(
        _select_non_null_changes(summaries),
        ["year"],
        [round_float_noise(col("pct_change")).desc(), "ticker"],
    )
    quintile = (
        call_function("div", N_QUINTILES * (col("place") - 1), col("n_places")).cast(
            "int"
        )
        + 1
    )
    next_year_window = Window.partitionBy("ticker").orderBy("year").rangeBetween(1, 1)
    return (
        ranked.select("ticker", "year", quintile.alias("quintile"))
        .withColumn(
            "next_quintile", coalesce(F.max("quintile").over(next_year_window), lit(0))
        )
        .filter(col("year") < last_year)
        .groupBy("year", "quintile", "next_quintile")
        .agg(count("*").alias("n_tickers"))
    )


def _select_non_null_changes(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    return summaries.filter(col("pct_change").isNotNull()).select(
        *extra_columns, "year", "ticker", "pct_change"
    )
