"""Load CSV files into typed tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from quotemill.skew import join_lookup
from quotemill.sources.csv import (
    validate_price_lines,
    validate_stock_lines,
    drop_headers,
    is_header,
    is_malformed,
)
from quotemill.sources.schemas import PRICE_COLUMNS, STOCK_COLUMNS
from quotemill.sources.tables import VersionedTable
from quotemill.sources.text import read_lines
from quotemill.sources.versions import VersionedFolder

STATUS_COLUMN = "status"
QUARANTINE_COLUMNS = ("file_name", "line", "reason")

_VALID, _MALFORMED = "valid", "malformed"


class LoadResult:
    """The result of a load: a table partitioned into valid rows and quarantined lines.

    Storing both in one table lets them be written in a single pass over the input files and
    published in a single commit.
    """

    def __init__(self, stored: DataFrame, columns: Sequence[str]):
        self.rows = stored.filter(col(STATUS_COLUMN) == _VALID).select(*columns)
        self.quarantine = stored.filter(col(STATUS_COLUMN) == _MALFORMED).select(
            *QUARANTINE_COLUMNS
        )

    @cached_property
    def n_malformed(self) -> int:
        """The number of quarantined lines."""
        return self.quarantine.count()


def with_status(validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to the :class:`LoadResult` schema: ``columns`` and status, plus file, line and reason if malformed."""
    quarantine_cols = [
        when(is_malformed(), col(name)).alias(name)
        for name in QUARANTINE_COLUMNS
        if name not in columns
    ]
    return validated_df.select(
        *columns,
        *quarantine_cols,
        when(is_malformed(), _MALFORMED).otherwise(_VALID).alias(STATUS_COLUMN),
    )


def load_prices(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    columns: Sequence[str] = PRICE_COLUMNS,
) -> LoadResult:
    """Overwrite the table from a folder of price CSV files, keeping duplicates."""
    validated_df = validate_price_lines(drop_headers(read_lines(spark, csv_path)))
    return LoadResult(
        VersionedTable(spark, table_path, [STATUS_COLUMN]).replace(
            with_status(validated_df, columns)
        ),
        columns,
    )


def load_stocks(
    spark: SparkSession,
    csv_path: str,
    table_path: str,
    columns: Sequence[str] = STOCK_COLUMNS,
) -> LoadResult:
    """Overwrite the table from a folder of stock directory CSV files, deduplicating valid listings."""
    lines_df = with_status(
        validate_stock_lines(drop_headers(read_lines(spark, csv_path))), columns
    )
    output_df = (
        lines_df.filter(~is_malformed())
        .distinct()
        .unionByName(lines_df.filter(is_malformed()))
    )
    return LoadResult(
        VersionedTable(spark, table_path, [STATUS_COLUMN]).replace(output_df), columns
    )


def quarantine_price_lines(lines_df: DataFrame, table_path: str) -> DataFrame:
    """Write and return the malformed price lines, unchanged, each with its ``reason``."""
    malformed_df = (
        validate_price_lines(lines_df)
        .filter(is_malformed())
        .select(*lines_df.columns, "reason")
    )
    return VersionedTable(lines_df.sparkSession, table_path).replace(malformed_df)


class StrictPriceTable:
    """A quote table that loads each file atomically and at most once.

    Quotes and validation results are committed together, so an interrupted load publishes nothing.
    Each file is validated only once; resubmit a corrected file under a new name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def load(self, lines_df: DataFrame) -> None:
        """Validate new files and append those with no malformed lines.

        ``lines_df`` must have line numbers, as returned by :func:`~quotemill.sources.text.read_numbered_lines`.
        """
        if self._versions.paths():
            lines_df = join_lookup(
                lines_df,
                self._read("verdicts").select("file_name"),
                ["file_name"],
                "left_anti",
            )
        with self._versions.commit(keep_earlier=True) as version_dir:
            _validate_files(lines_df).write.parquet(f"{version_dir}/verdicts")
            accepted_files_df = (
                self._spark.read.parquet(f"{version_dir}/verdicts")
                .filter("accepted")
                .select("file_name")
            )
            quotes_df = validate_price_lines(
                join_lookup(
                    drop_headers(lines_df),
                    accepted_files_df,
                    ["file_name"],
                    "left_semi",
                )
            )
            quotes_df.select("file_name", *PRICE_COLUMNS).write.parquet(
                f"{version_dir}/quotes"
            )

    def quotes(self) -> DataFrame:
        """Return the loaded quotes with their ``file_name``."""
        return self._read("quotes")

    def verdicts(self) -> DataFrame:
        """Return one validation result per processed file, with ``n_loaded`` counted from the quote table."""
        row_counts_df = (
            self.quotes().groupBy("file_name").agg(count("*").alias("n_loaded"))
        )
        return (
            self._read("verdicts")
            .join(row_counts_df, "file_name", "left")
            .fillna(0, ["n_loaded"])
        )

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(
            *[f"{version_dir}/{table_name}" for version_dir in self._versions.paths()]
        )


def _validate_files(lines_df: DataFrame) -> DataFrame:
    return (
        validate_price_lines(lines_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_header()).alias("n_headers"),
            count_if(is_malformed()).alias("n_malformed"),
            F.min(when(is_malformed(), col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("accepted", col("n_malformed") == 0)
    )
