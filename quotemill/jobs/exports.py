"""Export the price history as a compacted table or as CSV partitioned by sector and year."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quotemill.functions.aggregates import exact_sum
from quotemill.functions.names import safe_folder_name
from quotemill.operators.directory import enrich_quotes, select_stock_attributes
from quotemill.operators.quotes import is_valid_quote, deduplicate_daily_quotes
from quotemill.operators.summaries import with_bigint_volume
from quotemill.skew import join_lookup
from quotemill.sources.filesystem import Location
from quotemill.sources.schemas import PRICE_COLUMNS, PRICES_SCHEMA
from quotemill.sources.tables import VersionedTable

LINES_PER_FILE = 2_000_000

_SECTOR_TABLE = "_sectors/table"
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def compact_daily_quotes(prices_df: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate quotes by ticker and date, write them to the ``quotes`` table and read it back.

    Invalid rows are written to the sibling ``unusable`` table.
    """
    spark = prices_df.sparkSession
    VersionedTable(spark, f"{output_dir}/unusable").replace(
        prices_df.filter(~is_valid_quote())
    )
    return VersionedTable(spark, f"{output_dir}/quotes").replace(
        deduplicate_daily_quotes(prices_df)
    )


def export_sector_files(prices_df: DataFrame, stocks_df: DataFrame, path: str) -> str:
    """Export quotes for listed tickers as price CSV files in ``<path>/current/folder=<sector>/year=<year>``.

    The ``_sectors`` lookup table alongside the files maps folder names back to sectors. A completed
    export replaces the previous one, which is kept as ``_replaced-<id>``. Spark skips names that start
    with an underscore, so reports can read ``path`` directly. Returns the path of the current export.
    """
    listings_df = select_stock_attributes(stocks_df, "sector").withColumn(
        "folder", safe_folder_name(col("sector"))
    )
    quotes_df = enrich_quotes(prices_df, listings_df, "folder").select(
        *PRICE_COLUMNS, "folder", "year"
    )
    current_dir = Location(prices_df.sparkSession, path) / "current"
    staging_dir = current_dir.sibling(f"_draft-{uuid.uuid4().hex}")
    # Rebalancing writes each small partition to one file and splits large partitions across tasks.
    writer = quotes_df.hint("rebalance", "folder", "year").write.partitionBy(
        "folder", "year"
    )
    writer.options(maxRecordsPerFile=LINES_PER_FILE, **_CSV_DIALECT).csv(
        staging_dir.path
    )
    listings_df.select("folder", "sector").distinct().write.parquet(
        f"{staging_dir.path}/{_SECTOR_TABLE}"
    )
    if current_dir.exists():
        current_dir.publish_as(current_dir.sibling(f"_replaced-{uuid.uuid4().hex}"))
    staging_dir.publish_as(current_dir)
    return current_dir.path


def read_sector_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the quotes from the latest export, with their ``sector`` and ``year``."""
    current_dir = Location(spark, path) / "current"
    if not current_dir.exists():
        raise FileNotFoundError(f"There is no export at {path}.")
    reader = spark.read.schema(
        f"{PRICES_SCHEMA.toDDL()}, folder STRING, year INT"
    ).options(multiLine=True, **_CSV_DIALECT)
    quotes_df = reader.csv(current_dir.path).fillna("", ["ticker"])
    sectors_df = spark.read.schema("folder STRING, sector STRING").parquet(
        f"{current_dir.path}/{_SECTOR_TABLE}"
    )
    return join_lookup(quotes_df, sectors_df, ["folder"]).select(
        *PRICE_COLUMNS, "sector", "year"
    )


def control_totals(quotes_df: DataFrame) -> DataFrame:
    """Compute control totals per sector and year so that consumers can verify an export's integrity."""
    totals_df = quotes_df.groupBy("sector", "year").agg(
        count("*").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        exact_sum(col("volume")).alias("volume_sum"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return with_bigint_volume(totals_df)
