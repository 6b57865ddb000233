"""Consolidate three price sources into one history, with source lineage and point-in-time quote versions."""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from quotemill.functions.dates import utc_hour
from quotemill.operators.quotes import is_valid_quote, filter_valid_quotes
from quotemill.operators.updates import (
    MESSAGE_ORDER,
    QUOTE_KEY,
    is_delete,
    get_latest_per_key,
    get_latest_updates,
)
from quotemill.skew import join_sparse
from quotemill.sources.scratch import materialize

_VALUES = ("open", "close", "adj_close", "low", "high", "volume")


def consolidate_price_history(
    stored: DataFrame, delivered: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the quote with the highest close from the highest-priority available ``source`` per ticker and date.

    The latest feed updates take priority, then the stored history, then the CSV delivery. If the latest
    update is a delete, the key is dropped from all three. ``n_sources`` counts the sources with a quote,
    and ``disputed`` is true if their highest closes differ. The merge is one aggregation, without a join.
    """
    sources = {
        "feed": get_latest_updates(updates)
        .withColumn("withdrawn", is_delete())
        .filter(is_delete() | is_valid_quote()),
        "stored": filter_valid_quotes(stored).withColumn("withdrawn", lit(False)),
        "delivered": filter_valid_quotes(delivered).withColumn("withdrawn", lit(False)),
    }
    ranked_sources = [
        df.select(*QUOTE_KEY, *_VALUES, "withdrawn", lit(rank).alias("rank"))
        for rank, df in enumerate(sources.values())
    ]
    # Each task reads one source, so each shuffled row holds one quote and nulls for the other sources.
    quote = struct("close", "volume", "open", "adj_close", "low", "high")
    max_per_source = [
        F.max(when(col("rank") == rank, quote)).alias(source)
        for rank, source in enumerate(sources)
    ]
    daily_quotes = (
        reduce(DataFrame.union, ranked_sources)
        .groupBy(*QUOTE_KEY)
        .agg(*max_per_source, bool_or("withdrawn").alias("withdrawn"))
    )

    best_quote = coalesce(*sources)
    closes = [col(source)["close"] for source in sources]
    return daily_quotes.filter(~col("withdrawn")).select(
        *QUOTE_KEY,
        *(best_quote[name].alias(name) for name in _VALUES),
        coalesce(*(when(isnotnull(source), source) for source in sources)).alias(
            "source"
        ),
        sum(isnotnull(source).cast("int") for source in sources).alias("n_sources"),
        (least(*closes) < greatest(*closes)).alias("disputed"),
    )


def quote_versions(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each quote, valid from ``known_from`` (inclusive) to ``known_to`` (exclusive).

    Stored rows have a null ``known_from`` and are valid until the first message for their key arrives.
    A message is valid from its arrival until one later in ``MESSAGE_ORDER`` arrives. A message already
    superseded on arrival produces no version, and a delete closes a version without creating one.
    """
    messages = updates.dropna(subset=QUOTE_KEY)
    hourly_arrivals = materialize(_aggregate_by_sent_hour(messages))
    latest_per_arrival = get_latest_per_key(
        messages, [*QUOTE_KEY, "received_at"], MESSAGE_ORDER
    )
    intervals = _with_earliest_arrival(
        latest_per_arrival, "known_to", hourly_arrivals
    ).withColumnRenamed("received_at", "known_from")
    start = col("known_from")
    end = col("known_to")
    feed_versions = intervals.filter(
        start.isNotNull() & (end.isNull() | (end > start)) & ~is_delete()
    )

    last_hours = hourly_arrivals.filter(col("carried").isNull())
    first_arrivals = last_hours.select(
        *QUOTE_KEY, col("first_arrival").alias("known_to")
    )
    stored_versions = join_sparse(
        prices.dropna(subset=QUOTE_KEY), first_arrivals, QUOTE_KEY
    )
    versions = feed_versions.unionByName(stored_versions, allowMissingColumns=True)
    return versions.select(*QUOTE_KEY, *_VALUES, "update_id", "known_from", "known_to")


def get_prices_as_of(versions: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the price history as it was known at ``as_of``, given the output of :func:`quote_versions`."""
    has_started = col("known_from").isNull() | (col("known_from") <= as_of)
    not_expired = col("known_to").isNull() | (col("known_to") > as_of)
    return versions.filter(has_started & not_expired).select("ticker", *_VALUES, "date")


def _aggregate_by_sent_hour(messages: DataFrame) -> DataFrame:
    """Aggregate message arrival times by quote key and the ``hour`` in which they were sent.

    ``carried`` is the earliest arrival among messages sent in later hours, so it is null only in the key's
    last hour. ``first_arrival`` is the earliest arrival among all messages for the key.
    """
    hourly_arrivals = messages.groupBy(*QUOTE_KEY, _sent_hour().alias("hour")).agg(
        F.min(_coalesce_to_min_timestamp("received_at")).alias("carried"),
        F.min("received_at").alias("first_arrival"),
    )
    latest_first = Window.partitionBy(*QUOTE_KEY).orderBy(desc("hour"))
    later_hours = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_hours = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hourly_arrivals.withColumns(
        {
            "carried": F.min("carried").over(later_hours),
            "first_arrival": F.min("first_arrival").over(all_hours),
        }
    )


def _with_earliest_arrival(
    messages: DataFrame, name: str, hourly_arrivals: DataFrame
) -> DataFrame:
    """Add the earliest arrival among messages that supersede each message or are earlier deliveries of it.

    The window is partitioned by key and hour to spread hot keys across tasks; later hours come from
    :func:`_aggregate_by_sent_hour`. The join follows the window in order to reuse its sort.
    """
    key_columns = [*QUOTE_KEY, "hour"]
    latest_first = Window.partitionBy(*key_columns).orderBy(
        *map(desc, MESSAGE_ORDER), "received_at"
    )
    earliest_in_hour = F.min(_coalesce_to_min_timestamp("received_at")).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_messages = messages.withColumn("hour", _sent_hour()).withColumn(
        name, earliest_in_hour
    )
    later_hour_arrivals = hourly_arrivals.select(*key_columns, "carried").filter(
        col("carried").isNotNull()
    )
    return hourly_messages.join(later_hour_arrivals, key_columns, "left").select(
        *messages.columns, least(name, "carried").alias(name)
    )


def _sent_hour() -> Column:
    return utc_hour(_coalesce_to_min_timestamp("sent_at"))


def _coalesce_to_min_timestamp(column_name: str) -> Column:
    """Replace null with the minimum timestamp, which still sorts first but is not skipped by ``min`` or joins."""
    return coalesce(column_name, lit("0001-01-01 00:00:00Z").cast("timestamp"))
