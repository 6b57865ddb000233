"""Merge upserts and deletes from the quote feed into the price history.

For each ticker and date, the latest update (by ``sent_at``, then ``update_id``) supersedes all
stored rows: a ``delete`` removes them, and any other op is an upsert.
The result is therefore unaffected by out-of-order or duplicate messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from quotemill.bloom import might_match
from quotemill.functions.aggregates import truncated_mean
from quotemill.functions.dates import DateLike, trade_year
from quotemill.operators.quotes import PERIOD_END, PERIOD_START, filter_by_period
from quotemill.operators.summaries import combine_summaries, day_grouping_key, summarize
from quotemill.skew import join_sparse
from quotemill.sources.schemas import PRICE_COLUMNS
from quotemill.sources.scratch import checkpoint

DELETE_OP = "delete"
QUOTE_KEY = ("ticker", "date")
MESSAGE_ORDER = ("sent_at", "update_id")

_TICKER_YEAR_KEY = ["ticker", "year"]


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_columns``.

    Uses an aggregation so that hot keys are reduced before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *order_columns)
    ]
    latest = df.groupBy(*key_columns).agg(
        F.max(struct(*order_columns, *value_columns)).alias("latest")
    )
    return latest.select(*key_columns, "latest.*").select(*df.columns)


def is_delete() -> Column:
    """Return a predicate that matches deletes. It is false, not null, when ``op`` is null."""
    return col("op").eqNullSafe(DELETE_OP)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ticker and date, including deletes."""
    return get_latest_per_key(
        updates.select(*PRICE_COLUMNS, "op", *MESSAGE_ORDER), QUOTE_KEY, MESSAGE_ORDER
    )


def get_unaffected_rows(prices: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the stored rows whose ticker and date have no match in ``latest_updates``."""
    flagged = join_sparse(
        prices,
        checkpoint(latest_updates.select(*QUOTE_KEY, lit(True).alias("replaced"))),
        QUOTE_KEY,
    )
    return flagged.filter(col("replaced").isNull()).select(*prices.columns)


def apply_price_updates(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the price history. Unaffected rows are kept as is, even if invalid."""
    latest_updates = get_latest_updates(updates)
    return get_unaffected_rows(prices, latest_updates).unionByName(
        latest_updates.filter(~is_delete()).select(*prices.columns)
    )


def recompute_ticker_years(
    prices: DataFrame, latest_updates: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Recompute summaries with updates applied, for only the ``ticker`` and ``year`` pairs in ``affected_keys``.

    Each pair must have at least one row in ``latest_updates``.
    """
    relevant_updates = checkpoint(
        _with_year(latest_updates).join(affected_keys, _TICKER_YEAR_KEY, "left_semi")
    )
    stored_summaries = _summarize_stored_segments(
        _with_year(prices).filter(might_match(affected_keys.select(*_TICKER_YEAR_KEY))),
        relevant_updates,
        "year",
    )
    unchanged_summaries = (
        stored_summaries.filter(~col("replaced"))
        .drop("replaced")
        .join(affected_keys, _TICKER_YEAR_KEY, "left_semi")
    )
    upsert_summaries = summarize(
        relevant_updates.filter(~is_delete()), *_TICKER_YEAR_KEY
    )
    return combine_summaries(
        unchanged_summaries.unionByName(upsert_summaries), *_TICKER_YEAR_KEY
    )


def restated_ticker_stats(
    prices: DataFrame,
    updates: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Compute percent change and mean volume before and after updates, for each affected ticker in a period.

    The history is scanned once and aggregated before any shuffle, with replaced days summarized
    separately. The before and after metrics are then rolled up from those partial summaries.
    """
    latest_updates = checkpoint(
        get_latest_updates(filter_by_period(updates, start, end))
    )
    stored_summaries = _summarize_stored_segments(
        filter_by_period(prices, start, end), latest_updates
    )
    upsert_summaries = summarize(
        latest_updates.filter(~is_delete()), "ticker"
    ).withColumn("only", lit("after"))
    partial_summaries = (
        stored_summaries.withColumn("only", when(col("replaced"), "before"))
        .drop("replaced")
        .unionByName(upsert_summaries)
    )

    applicable_sides = when(col("only").isNull(), lit(["before", "after"])).otherwise(
        array("only")
    )
    summaries_by_side = combine_summaries(
        partial_summaries.withColumn("side", explode(applicable_sides)),
        "ticker",
        "side",
    )
    metrics = {
        "change": col("pct_change"),
        "volume": truncated_mean(col("volume_sum"), col("n_rows")),
    }
    pivoted = summaries_by_side.groupBy("ticker").agg(
        *[
            F.max(when(col("side") == side, expr)).alias(f"{metric}_{side}")
            for metric, expr in metrics.items()
            for side in ("before", "after")
        ]
    )
    return (
        latest_updates.groupBy("ticker")
        .agg(count("*").alias("n_dates"))
        .join(pivoted, "ticker", "left")
    )


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", trade_year(col("date")))


def _summarize_stored_segments(
    prices: DataFrame, latest_updates: DataFrame, *keys: str
) -> DataFrame:
    """Summarize stored quotes by ticker and ``keys``, split into segments with a ``replaced`` flag.

    Each segment is either fully replaced by ``latest_updates`` or unaffected.
    """
    segments = summarize(
        prices.select("*", day_grouping_key(latest_updates)), "ticker", *keys, "day"
    )
    replaced_days = latest_updates.select(
        "ticker", col("date").alias("day"), lit(True).alias("replaced")
    )
    return (
        segments.join(replaced_days, ["ticker", "day"], "left")
        .fillna(False, ["replaced"])
        .drop("day")
    )
