"""Change log processing, version history and as-of lookups for the stock directory.

A change either upserts a ticker's entire listing or, if its op is ``delist``, ends it. Changes are
applied in order of ``effective_date``, then ``change_id``, regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    explode,
    lead,
    when,
)

from quotemill.bloom import might_match
from quotemill.functions.dates import trade_month, trade_year
from quotemill.operators.directory import select_stock_attributes
from quotemill.operators.summaries import summarize
from quotemill.operators.updates import get_latest_per_key
from quotemill.sources.schemas import LISTING_ATTRIBUTES, STOCK_COLUMNS
from quotemill.sources.scratch import checkpoint

DELIST_OP = "delist"
CHANGE_ORDER = ("effective_date", "change_id")


def is_delisting() -> Column:
    """Return whether a change is a delisting. A null ``op`` evaluates to false rather than null."""
    return col("op").eqNullSafe(DELIST_OP)


def get_latest_listing_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ticker, which determines its current state."""
    return get_latest_per_key(changes, ["ticker"], CHANGE_ORDER)


def listing_history(stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 listing history, with an inclusive ``valid_from`` and an exclusive ``valid_to``.

    Rows from the directory have a null ``valid_from`` and are valid until the ticker's first change.
    Current versions have a null ``valid_to``. Only the last change per ticker and date is applied.
    """
    daily_changes = get_latest_per_key(
        changes, ["ticker", "effective_date"], ["change_id"]
    )
    next_change_date = lead("effective_date").over(
        Window.partitionBy("ticker").orderBy("effective_date")
    )
    updated_versions = (
        daily_changes.withColumn("valid_to", next_change_date)
        .filter(~is_delisting())
        .fillna("", LISTING_ATTRIBUTES)
        .select(*STOCK_COLUMNS, col("effective_date").alias("valid_from"), "valid_to")
    )
    first_changes = changes.groupBy("ticker").agg(
        F.min("effective_date").alias("valid_to")
    )
    initial_versions = select_stock_attributes(stocks, *LISTING_ATTRIBUTES).join(
        first_changes, "ticker", "left"
    )
    return updated_versions.unionByName(initial_versions, allowMissingColumns=True)


def summarize_between_boundaries(
    prices: DataFrame, boundaries: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Summarize quotes per ``ticker`` and ``year``, split at each of the ticker's dates in ``boundaries``.

    A year containing a boundary is aggregated by month, and a month containing one by day. Bloom
    filters identify those periods, so the quotes are aggregated before any shuffle or join.
    """
    boundaries, date = checkpoint(boundaries), col("date")

    def subdivide_if_boundary(period: Column, subperiod: Column) -> Column:
        return when(
            might_match(
                boundaries.select("ticker", period.alias("period")), "ticker", period
            ),
            subperiod,
        )

    year, month = trade_year(date), trade_month(date)
    keyed = prices.withColumns(
        {
            "year": year,
            "month": subdivide_if_boundary(year, month),
            "day": subdivide_if_boundary(month, date),
        }
    )
    return summarize(keyed, "ticker", "year", "month", "day", extra=extra).drop(
        "month", "day"
    )


def summarize_listing_intervals(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize ticker-years split at version boundaries, so as-of lookups can use summaries instead of raw quotes."""
    boundary_dates = explode(array_compact(array("valid_from", "valid_to")))
    return summarize_between_boundaries(
        prices, history.select("ticker", boundary_dates.alias("date"))
    )


def with_attribute_as_of(
    df: DataFrame, history: DataFrame, attribute: str
) -> DataFrame:
    """Add the value of ``attribute`` as of each row's date. Expects one row per ``ticker`` and ``date``.

    Rows are dropped if the ticker was not listed on that date. Version start dates are unioned with
    the input and forward-filled per ticker, which allows an equi-join instead of a range join that
    compares every date with every version.
    """
    versions = history.select("ticker", "valid_from", "valid_to", attribute).distinct()
    version_starts = versions.filter(col("valid_from").isNotNull()).select(
        "ticker", col("valid_from").alias("date"), col("valid_from").alias("_start")
    )
    running_window = (
        Window.partitionBy("ticker")
        .orderBy("date", asc_nulls_last("_start"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = (
        df.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_since", F.max("_start").over(running_window))
        .filter(col("_start").isNull())
    )
    join_condition = (col("ticker") == col("_listed")) & col("_since").eqNullSafe(
        col("valid_from")
    )
    return (
        forward_filled.join(
            versions.withColumnRenamed("ticker", "_listed"), join_condition
        )
        .filter(col("valid_to").isNull() | (col("date") < col("valid_to")))
        .select(*df.columns, attribute)
    )
