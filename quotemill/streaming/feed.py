"""Live views of the quote feed that handle late messages, duplicates, corrections and deletes."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.dates import MICROS_PER_HOUR, utc_date, utc_hour
from quotemill.functions.numbers import at_least, is_finite, is_positive, pct_change
from quotemill.operators.updates import (
    QUOTE_KEY,
    is_delete,
    get_latest_per_key,
    get_latest_updates,
)
from quotemill.sources.tables import (
    MAX_PENDING_CHANGES,
    BucketSpec,
    UpsertTable,
    IncrementalTable,
)
from quotemill.streaming.base import LiveTable


class LatestUpdatesTable(IncrementalTable):
    """Stores the latest update for each ticker and date, including deletes.

    The data grows without bound, so it is stored in a table rather than in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pending: int = MAX_PENDING_CHANGES,
        n_buckets: int | None = None,
    ):
        super().__init__(
            spark, path, QUOTE_KEY, max_pending, BucketSpec("ticker", n_buckets)
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge a batch and return its latest update per key, read back from storage."""
        return self._record(get_latest_updates(updates))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest updates, optionally filtered to the tickers in ``only``."""
        return self._resolved(only)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_updates(df)


class _PerTickerView(LiveTable):
    """A view in which each ticker's rows depend only on that ticker's active quotes.

    Each batch is reduced to its latest updates before any shuffle. Only the tickers in the batch are
    recomputed, from the buckets that contain them.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        super().__init__(spark, path)
        self._winners = LatestUpdatesTable(
            spark, f"{path}/winners", n_buckets=n_buckets
        )
        self._result = UpsertTable(
            spark,
            f"{path}/result",
            key=["ticker"],
            part=BucketSpec("ticker", n_buckets),
        )

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self._result.read()

    @abstractmethod
    def _derive(self, quotes: DataFrame) -> DataFrame:
        """Compute the result rows for a set of tickers from their latest updates, excluding deletes."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        tickers = self._winners.merge(batch_df).select("ticker").distinct()
        self._result.upsert(
            self._derive(self._winners.read(only=tickers).filter(~is_delete())),
            touched=tickers,
        )


class LatestQuotes(_PerTickerView):
    """Maintains each ticker's latest quote with a finite close.

    If that quote is deleted, the previous one is used. Tickers with no remaining quotes are removed.
    """

    def _derive(self, quotes: DataFrame) -> DataFrame:
        valid_quotes = quotes.filter(is_finite(col("close"))).select(
            "ticker", "date", "close", "volume", "update_id"
        )
        return get_latest_per_key(valid_quotes, ["ticker"], ["date"])


class MoveAlerts(_PerTickerView):
    """Alerts on each positive close that differs from the previous one by at least ``threshold`` percent.

    Late quotes, corrections and deletes add, update or remove the adjacent alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = 5.0,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path, n_buckets)
        self._threshold = threshold

    def _derive(self, quotes: DataFrame) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("date")
        price_changes = quotes.filter(is_positive(col("close"))).select(
            "ticker",
            "date",
            lag("date").over(ticker_window).alias("previous_date"),
            "close",
            pct_change(lag("close").over(ticker_window), col("close")).alias(
                "pct_change"
            ),
        )
        return price_changes.filter(at_least(F.abs("pct_change"), self._threshold))


class FeedMonitor(LiveTable):
    """Counts distinct messages and tickers per UTC hour of ``sent_at``.

    ``n_backdated`` counts messages whose quote date precedes their send date, and ``n_late`` counts
    those received more than an hour after being sent. Duplicates can arrive at any time, so messages are
    deduplicated in a table keyed by ID: ``dropDuplicates`` would hold them all in state and shuffle
    every copy of a message to the same task. Each batch reads only the partitions for its send dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        sent_day = unix_date(utc_date(col("hour_start")))
        self._messages = UpsertTable(
            spark, f"{path}/messages", key=["hour_start", "update_id"], part=sent_day
        )
        self._result = UpsertTable(spark, f"{path}/result", key=["hour_start"])

    def read(self) -> DataFrame:
        """Return one row for each hour with at least one message."""
        return self._result.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        messages = stream.select(
            utc_hour(col("sent_at")).alias("hour_start"),
            "update_id",
            "ticker",
            is_delete().alias("deletes"),
            (col("date") < utc_date(col("sent_at"))).alias("backdated"),
            (
                unix_micros("received_at") - unix_micros("sent_at") > MICROS_PER_HOUR
            ).alias("late"),
        )
        return messages.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        affected_hours = (
            self._messages.upsert(batch_df.distinct()).select("hour_start").distinct()
        )
        counts = [
            count_if(flag).alias(f"n_{flag}")
            for flag in ("deletes", "backdated", "late")
        ]
        self._result.upsert(
            self._messages.read(only=affected_hours)
            .groupBy("hour_start")
            .agg(
                count("*").alias("n_updates"),
                count_distinct("ticker").alias("n_tickers"),
                *counts,
            )
        )
