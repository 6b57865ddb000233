"""Streaming versions of the three reports, built from the same operators as the batch reports."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, stack
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.dates import trade_year
from quotemill.operators.companies import (
    format_trend_groups,
    group_by_trend,
    filter_shared_trends,
    signatures_from_summary,
)
from quotemill.operators.directory import select_stock_attributes, with_sector
from quotemill.operators.quotes import (
    TREND_YEARS,
    filter_by_period,
    filter_by_years,
    is_valid_quote,
)
from quotemill.operators.sectors import compute_sector_means
from quotemill.operators.summaries import ENDPOINT_COLUMNS, summarize_ticker_years
from quotemill.operators.tickers import compute_ticker_metrics
from quotemill.operators.updates import is_delete, recompute_ticker_years
from quotemill.skew import join_lookup
from quotemill.sources.scratch import checkpoint
from quotemill.sources.tables import BucketSpec, UpsertTable
from quotemill.streaming.base import LiveTable
from quotemill.streaming.feed import LatestUpdatesTable


class LiveTickerStats(LiveTable):
    """Maintains the ticker report metrics over a stream of quotes. The state is one small row per ticker."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        super().__init__(spark, path)
        self._result = UpsertTable(
            spark,
            f"{path}/result",
            key=["ticker"],
            part=BucketSpec("ticker", n_buckets),
        )

    def read(self) -> DataFrame:
        """Return one row per ticker, with its quote count as ``n_rows``."""
        return self._result.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        metrics = compute_ticker_metrics(
            filter_by_period(stream), extra=[count("*").alias("n_rows")]
        )
        return metrics.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._result.upsert(self._result.by_bucket(batch_df))


class LiveSectorTrends(LiveTable):
    """Maintains the sector report from a stream of quotes and a static stock directory.

    The state is one summary per ticker and year. A late quote can replace a ticker's yearly change,
    and a running mean cannot retract the old value, so the means for affected sector-years are
    recomputed from the stored summaries of those years.
    """

    def __init__(self, spark: SparkSession, path: str, stocks: DataFrame):
        super().__init__(spark, path)
        self._stocks = stocks
        self._summary = UpsertTable(
            spark,
            f"{path}/ticker_years",
            key=["sector", "year", "ticker"],
            part=col("year"),
        )
        self._result = UpsertTable(spark, f"{path}/result", key=["sector", "year"])

    def read(self) -> DataFrame:
        """Return one row for each sector and year with quotes."""
        return self._result.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            summarize_ticker_years(filter_by_period(stream))
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Checkpoint first: state is committed only if the whole batch is consumed, which a join does not guarantee.
        enriched_df = with_sector(checkpoint(batch_df), self._stocks)
        affected_keys = (
            self._summary.upsert(enriched_df).select("sector", "year").distinct()
        )
        self._result.upsert(
            compute_sector_means(self._summary.read(only=affected_keys))
        )


class LiveTrendGroups(LiveTable):
    """Maintains trend groups from stored price history, a static stock directory and a stream of feed updates.

    A trend depends only on each ticker-year's first and last quote, so those endpoints are stored for
    the listed tickers. A batch that affects no endpoint is only recorded, and one that corrects or
    extends endpoints needs only their stored values. The history is rescanned only when an endpoint is
    deleted or invalidated, to find its replacement. Companies are stored by signature, and only groups
    whose membership changes are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prices: DataFrame,
        stocks: DataFrame,
        years: Sequence[int] = TREND_YEARS,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self._prices = filter_by_years(prices, years)
        self._stocks = stocks
        self._years = years
        by_ticker = BucketSpec("ticker", n_buckets)
        by_signature = BucketSpec("signature", n_buckets)
        self._winners = LatestUpdatesTable(
            spark, f"{path}/winners", n_buckets=n_buckets
        )
        self._endpoints = UpsertTable(
            spark, f"{path}/endpoints", key=["ticker", "year"], part=by_ticker
        )
        self._members = UpsertTable(
            spark, f"{path}/members", key=["signature", "name"], part=by_signature
        )
        self._result = UpsertTable(
            spark, f"{path}/result", key=["signature"], part=by_signature
        )

    def read(self) -> DataFrame:
        """Return one row per trend shared by two or more companies."""
        return format_trend_groups(self._result.read(), self._years)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._endpoints.exists():
            endpoints = checkpoint(
                _endpoints(summarize_ticker_years(self._prices)).join(
                    self._names, "ticker", "semi"
                )
            )
            self._members.replace(self._signatures(endpoints, self._names))
            self._result.replace(
                filter_shared_trends(group_by_trend(self._members.read()))
            )
            self._endpoints.replace(endpoints)
        return filter_by_years(stream, self._years).writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        updates = self._winners.merge(batch_df)
        listings = checkpoint(self._listings_of_owners(updates))
        old_endpoints = checkpoint(self._endpoints.read(only=listings.select("ticker")))
        affected_df = checkpoint(
            _find_affected_ticker_years(
                updates.join(listings, "ticker", "left_semi"), old_endpoints
            )
        )
        n_affected, needs_rescan = affected_df.agg(count("*"), bool_or("lost")).first()
        if not n_affected:
            return
        affected_keys = affected_df.drop("lost")
        latest_updates = self._winners.read(only=affected_keys.select("ticker"))
        quotes = self._prices if needs_rescan else _endpoints_to_quotes(old_endpoints)
        recomputed_df = checkpoint(
            _endpoints(recompute_ticker_years(quotes, latest_updates, affected_keys))
        )
        new_endpoints = old_endpoints.join(
            affected_keys, ["ticker", "year"], "left_anti"
        ).unionByName(recomputed_df)
        self._regroup(
            self._signatures(old_endpoints, listings),
            self._signatures(new_endpoints, listings),
        )
        # Write endpoints last so that a retried batch detects the same membership changes and completes them.
        self._endpoints.upsert(recomputed_df, affected_keys)

    @cached_property
    def _names(self) -> DataFrame:
        return checkpoint(select_stock_attributes(self._stocks, "name"))

    def _listings_of_owners(self, updates: DataFrame) -> DataFrame:
        """Return all listings of the companies that have a ticker in ``updates``."""
        companies = self._names.join(updates, "ticker", "left_semi").select("name")
        return join_lookup(
            self._names, checkpoint(companies.distinct()), ["name"], "left_semi"
        )

    def _signatures(self, endpoints: DataFrame, listings: DataFrame) -> DataFrame:
        return signatures_from_summary(endpoints, listings, self._years).select(
            "signature", "name"
        )

    def _regroup(self, old_signatures: DataFrame, new_signatures: DataFrame) -> None:
        """Reassign companies whose signature changed and recompute their old and new groups."""
        deltas = old_signatures.withColumn("step", lit(-1)).unionByName(
            new_signatures.withColumn("step", lit(1))
        )
        changes = checkpoint(
            deltas.groupBy("signature", "name")
            .agg(F.sum("step").alias("step"))
            .filter("step <> 0")
        )
        if not changes.isEmpty():
            written_keys = self._members.upsert(
                changes.filter("step > 0").drop("step"), touched=changes.drop("step")
            )
            group_keys = checkpoint(written_keys.select("signature").distinct())
            self._result.upsert(
                filter_shared_trends(
                    group_by_trend(self._members.read(only=group_keys))
                ),
                touched=group_keys,
            )


def _find_affected_ticker_years(updates: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return ticker-years with an update on or beyond an endpoint; ``lost`` flags a deleted or invalidated endpoint."""
    date = col("date")
    first_date = col("first_date")
    last_date = col("last_date")
    is_interior = (first_date < date) & (date < last_date)
    removes_endpoint = date.isin(first_date, last_date) & (
        is_delete() | ~is_valid_quote()
    )
    return (
        updates.withColumn("year", trade_year(date))
        .join(endpoints, ["ticker", "year"], "left")
        .filter(~is_interior.eqNullSafe(True))
        .groupBy("ticker", "year")
        .agg(bool_or(removes_endpoint).alias("lost"))
    )


def _endpoints(summary: DataFrame) -> DataFrame:
    return summary.select("ticker", "year", *ENDPOINT_COLUMNS)


def _endpoints_to_quotes(endpoints: DataFrame) -> DataFrame:
    """Unpivot into two quotes per ticker-year, giving the same endpoints as the full history."""
    unpivoted = stack(lit(2), *ENDPOINT_COLUMNS).alias("date", "close")
    return endpoints.select("ticker", unpivoted, lit(0).cast("bigint").alias("volume"))
