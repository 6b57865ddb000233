"""Tables maintained incrementally from the quote feed and the listing change log.

The tables track which message wrote each row and keep deletes and delistings as tombstones.
A late-arriving message is compared with the row it would replace, so merges are idempotent and
batches can be applied in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit

from quotemill.functions.dates import trade_year
from quotemill.operators.directory import select_stock_attributes
from quotemill.operators.listings import (
    CHANGE_ORDER,
    is_delisting,
    get_latest_listing_changes,
)
from quotemill.operators.quotes import filter_by_years
from quotemill.operators.summaries import summarize_ticker_years
from quotemill.operators.updates import (
    MESSAGE_ORDER,
    QUOTE_KEY,
    is_delete,
    get_unaffected_rows,
    recompute_ticker_years,
    get_latest_updates,
)
from quotemill.sources.schemas import (
    LISTING_ATTRIBUTES,
    LISTING_CHANGES_SCHEMA,
    PRICE_COLUMNS,
    PRICE_UPDATES_SCHEMA,
    STOCK_COLUMNS,
)
from quotemill.sources.scratch import checkpoint
from quotemill.sources.tables import (
    MAX_PENDING_CHANGES,
    BucketSpec,
    UpsertTable,
    IncrementalTable,
)


class PriceHistory(IncrementalTable):
    """Price history with feed updates applied. Partitioned by year, with a separate partition for null dates."""

    def __init__(
        self, spark: SparkSession, path: str, max_pending: int = MAX_PENDING_CHANGES
    ):
        super().__init__(
            spark,
            path,
            QUOTE_KEY,
            max_pending,
            coalesce(trade_year(col("date")), lit(0)),
        )

    def store(self, prices_df: DataFrame) -> None:
        """Reinitialize the table from ``prices_df``."""
        null_metadata = {
            name: lit(None).cast(PRICE_UPDATES_SCHEMA[name].dataType)
            for name in ("op", *MESSAGE_ORDER)
        }
        self._reset(
            prices_df.select(*PRICE_COLUMNS).withColumns(
                {**null_metadata, "from_feed": lit(False)}
            )
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Merge a batch of quote inserts, updates and deletes from the feed."""
        self._record(get_latest_updates(updates_df).withColumn("from_feed", lit(True)))

    def read(self) -> DataFrame:
        """Return the current price history, excluding deleted quotes."""
        return self._resolved().filter(~is_delete()).select(*PRICE_COLUMNS)

    def _resolve(self, df: DataFrame) -> DataFrame:
        df = checkpoint(df)
        latest_updates_df = get_latest_updates(df.filter("from_feed")).withColumn(
            "from_feed", lit(True)
        )
        return get_unaffected_rows(
            df.filter(~col("from_feed")), latest_updates_df
        ).unionByName(latest_updates_df)


class Directory(IncrementalTable):
    """Stock directory with the listing change log applied."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pending: int = MAX_PENDING_CHANGES,
        n_buckets: int | None = None,
    ):
        super().__init__(
            spark, path, ["ticker"], max_pending, BucketSpec("ticker", n_buckets)
        )

    def store(self, stocks_df: DataFrame) -> None:
        """Reinitialize the table from the distinct listings in ``stocks_df``."""
        null_metadata = {
            name: lit(None).cast(LISTING_CHANGES_SCHEMA[name].dataType)
            for name in ("op", *CHANGE_ORDER)
        }
        self._reset(
            select_stock_attributes(stocks_df, *LISTING_ATTRIBUTES).withColumns(
                null_metadata
            )
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Merge a batch of changes. Each replaces the entire listing, so missing attributes are not carried forward."""
        self._record(
            get_latest_listing_changes(
                changes_df.select(*STOCK_COLUMNS, "op", *CHANGE_ORDER)
            ).fillna("", LISTING_ATTRIBUTES)
        )

    def read(self) -> DataFrame:
        """Return the current listings, excluding delisted tickers."""
        return self._resolved().filter(~is_delisting()).select(*STOCK_COLUMNS)

    def _resolve(self, df: DataFrame) -> DataFrame:
        changes_df = df.filter(col("op").isNotNull())
        unchanged_df = df.filter(col("op").isNull()).join(
            changes_df.select("ticker").distinct(), "ticker", "left_anti"
        )
        return unchanged_df.unionByName(get_latest_listing_changes(changes_df))


class TickerYears(UpsertTable):
    """Materialized ticker-year summary, refreshed by recomputing only the rows affected by the feed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, key=["ticker", "year"], part=col("year"))

    def store(self, prices_df: DataFrame) -> None:
        """Rebuild the full summary from ``prices_df``."""
        self.replace(summarize_ticker_years(prices_df))

    def refresh(
        self,
        prices_df: DataFrame,
        feed_df: DataFrame,
        new_updates_df: DataFrame | None = None,
    ) -> None:
        """Recompute the ticker-years affected by ``new_updates_df`` and delete those with no quotes left.

        ``feed_df`` holds all messages so far. ``new_updates_df`` is the subset received since the last
        refresh and defaults to the full feed. ``prices_df`` may or may not already include the feed updates.
        """
        new_updates_df = feed_df if new_updates_df is None else new_updates_df
        affected_keys_df = checkpoint(
            new_updates_df.select(
                "ticker", trade_year(col("date")).alias("year")
            ).distinct()
        )
        years = affected_keys_df.agg(collect_set("year")).first()[0]
        if years:
            latest_updates_df = get_latest_updates(filter_by_years(feed_df, years))
            self.upsert(
                recompute_ticker_years(
                    filter_by_years(prices_df, years),
                    latest_updates_df,
                    affected_keys_df,
                ),
                affected_keys_df,
            )
