"""Market input tables, stored in a single directory as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class MarketDataset:
    """Reads the tables under ``data_dir`` with explicit schemas to avoid schema inference."""

    spark: SparkSession
    data_dir: str

    @property
    def prices(self) -> DataFrame:
        """Daily quotes. Any value may be null or invalid, and (ticker, date) is not a unique key."""
        return self._read("prices")

    @property
    def stocks(self) -> DataFrame:
        """Stock listings. A ticker may have multiple rows or none."""
        return self._read("stocks")

    @property
    def price_lines(self) -> DataFrame:
        """Archived raw price CSV files, one row per line."""
        return self._read("price_lines")

    @property
    def stock_lines(self) -> DataFrame:
        """Archived raw stock CSV files, one row per line."""
        return self._read("stock_lines")

    @property
    def price_updates(self) -> DataFrame:
        """The quote change feed: inserts, updates and deletes, which may be late or duplicated."""
        return self._read("price_updates")

    @property
    def listing_changes(self) -> DataFrame:
        """The change log of new listings, renames, reclassifications and delistings."""
        return self._read("listing_changes")

    @property
    def trading_days(self) -> DataFrame:
        """The trading calendar, with one row per day the market is open."""
        return self._read("trading_days")

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
