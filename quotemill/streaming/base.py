"""Base class defining the folder layout and query startup for live tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class LiveTable(ABC):
    """A result table maintained by a streaming query.

    All state, including the streaming checkpoint, is stored under ``path``, so a new instance with the
    same path resumes where the previous one stopped. Spark retries an unfinished batch after a
    restart, so every step of a batch must be idempotent. In subclasses that accept it, ``n_buckets`` sets
    the bucket count of their tables' :class:`~quotemill.sources.tables.BucketSpec`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. The table may not exist before the first batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``1 minute``, or ``availableNow`` by default.

        The query's shuffle partition count is fixed to the session's setting when it first starts.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in ``stream`` in micro-batches and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
