"""Streaming ingestion of price CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quotemill.jobs.loads import STATUS_COLUMN, LoadResult, with_status
from quotemill.sources.csv import validate_price_lines, drop_headers
from quotemill.sources.schemas import PRICE_COLUMNS, PRICES_SCHEMA
from quotemill.streaming.base import LiveTable

_OUTPUT_COLUMNS = ("file_name", *PRICE_COLUMNS)


class LivePriceLoad(LiveTable):
    """Appends each streamed line to either a typed table or a quarantine table, exactly once.

    Both are partitions of one file sink, whose log commits each batch atomically. Input lines
    come from :func:`~quotemill.sources.text.stream_lines`. The query is stateless and needs no shuffle.
    """

    def read(self) -> DataFrame:
        """Return the valid quotes with their ``file_name``."""
        return self._load().rows

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their source file and rejection reason."""
        return self._load().quarantine

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = with_status(validate_price_lines(drop_headers(stream)), _OUTPUT_COLUMNS)
        return (
            lines.writeStream.format("parquet")
            .partitionBy(STATUS_COLUMN)
            .option("path", f"{self.path}/lines")
        )

    def _load(self) -> LoadResult:
        schema_ddl = f"file_name STRING, {PRICES_SCHEMA.toDDL()}, line STRING, reason STRING, {STATUS_COLUMN} STRING"
        return LoadResult(
            self._spark.read.schema(schema_ddl).parquet(f"{self.path}/lines"),
            _OUTPUT_COLUMNS,
        )
