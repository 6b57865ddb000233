"""CSV-based jobs: loads, exports and the three text reports.

A market dataset archives its delivered CSV files as one row per line. For jobs that read a directory
of files, the archive is first unpacked back into files.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import exports, loads
from quotemill.jobs.reports import Report, ReportJob, with_ticker_lines
from quotemill.operators.quotes import filter_by_period
from quotemill.operators.revisions import consolidate_price_history
from quotemill.operators.tickers import sort_by_change, compute_ticker_metrics
from quotemill.plans import sql
from quotemill.sources import csv, text
from quotemill.sources.filesystem import Location
from quotemill.sources.market import MarketDataset
from quotemill.sources.scratch import make_unique_path
from quotemill.sources.tables import VersionedTable


def _create_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    with_directory: bool = True,
) -> ReportJob:
    """Create a report job from a market dataset's archived CSV files.

    If ``output_dir`` is given, the files are unpacked there only once, so the job can be resumed.
    """
    market = MarketDataset(spark, data_dir)
    source_hash = hashlib.sha256(Location(spark, data_dir).url.encode()).hexdigest()[
        :16
    ]

    def unpack_lines(lines: DataFrame, name: str) -> str:
        return text.unpack_archive(
            lines, output_dir and f"{output_dir}/delivery-{source_hash}/{name}"
        )

    prices_path = unpack_lines(market.price_lines, "prices")
    stocks_path = unpack_lines(market.stock_lines, "stocks") if with_directory else None
    return ReportJob(
        spark,
        prices_path,
        stocks_path,
        output_dir or make_unique_path(spark, "reports"),
    )


DROP_HEADERS_SQL = "SELECT * FROM price_lines WHERE line NOT LIKE 'ticker,%'"


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove header rows from the raw price lines, wherever they appear in a file."""
    return csv.drop_headers(MarketDataset(spark, data_dir).price_lines)


PARSE_DATE_SQL = f"SELECT file_name, line_no, date FROM {sql.CHECKED_PRICE_LINES} WHERE NOT is_header"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each raw price line, returning null if it is missing or invalid."""
    return csv.validate_price_lines(drop_headers(spark, data_dir)).select(
        "file_name", "line_no", "date"
    )


TYPED_PRICES_SQL = f"SELECT * FROM {sql.DELIVERED_PRICES}"


def typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's valid price lines into typed quotes."""
    return csv.typed_prices(MarketDataset(spark, data_dir).price_lines)


READ_PRICES_SQL = TYPED_PRICES_SQL


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes directly from the price CSV files, skipping malformed lines."""
    return csv.read_prices(
        spark,
        text.unpack_archive(MarketDataset(spark, data_dir).price_lines),
        strict=False,
    )


READ_STOCKS_SQL = f"SELECT * FROM {sql.DELIVERED_STOCKS}"


def read_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listings directly from the stock directory CSV files, skipping malformed lines."""
    return csv.read_stocks(
        spark,
        text.unpack_archive(MarketDataset(spark, data_dir).stock_lines),
        strict=False,
    )


LOAD_PRICES_SQL = TYPED_PRICES_SQL


def load_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the price CSV files into a typed table, quarantining malformed lines."""
    csv_path = text.unpack_archive(MarketDataset(spark, data_dir).price_lines)
    return loads.load_prices(
        spark, csv_path, output_dir or make_unique_path(spark, "prices")
    ).rows


LOAD_STOCKS_SQL = f"SELECT DISTINCT * FROM {sql.DELIVERED_STOCKS}"


def load_stocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stock directory CSV files into a table of distinct listings, quarantining malformed lines."""
    csv_path = text.unpack_archive(MarketDataset(spark, data_dir).stock_lines)
    return loads.load_stocks(
        spark, csv_path, output_dir or make_unique_path(spark, "stocks")
    ).rows


REJECTED_PRICE_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM {sql.CHECKED_PRICE_LINES} WHERE reason IS NOT NULL"""


def rejected_price_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine price lines that would fail a strict run, with the file name, line number and reason."""
    lines = MarketDataset(spark, data_dir).price_lines
    return loads.quarantine_price_lines(
        lines, output_dir or make_unique_path(spark, "quarantine")
    )


STRICT_PRICE_LOAD_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers, count(reason) AS n_malformed,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, n_malformed = 0 AS accepted,
       if(accepted, n_lines - n_headers, 0) AS n_loaded
FROM {sql.CHECKED_PRICE_LINES} GROUP BY file_name"""


def strict_price_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the price files with no malformed lines, and return every file's validation result."""
    table = loads.StrictPriceTable(
        spark, output_dir or make_unique_path(spark, "strict_prices")
    )
    table.load(MarketDataset(spark, data_dir).price_lines)
    return table.verdicts()


CONSOLIDATED_HISTORY_JOB_SQL = f"""
WITH offered AS (
    SELECT ticker, date, open, close, adj_close, low, high, volume, 'feed' AS source FROM {sql.LATEST_UPDATES}
    UNION ALL BY NAME SELECT *, 'stored' AS source FROM prices
    UNION ALL BY NAME SELECT *, 'delivered' AS source FROM {sql.DELIVERED_PRICES}),
highest AS (
    SELECT * FROM offered ANTI JOIN (SELECT * FROM {sql.LATEST_UPDATES} WHERE op = 'delete') USING (ticker, date)
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL AND isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY ticker, date, source
        ORDER BY close DESC, volume DESC, open DESC, adj_close DESC, low DESC, high DESC) = 1)
SELECT *, (count(*) OVER same_day)::INT AS n_sources, min(close) OVER same_day < max(close) OVER same_day AS disputed
FROM highest WINDOW same_day AS (PARTITION BY ticker, date)
QUALIFY row_number() OVER (same_day ORDER BY list_position(['feed', 'stored', 'delivered'], source)) = 1"""


def consolidated_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed, stored quotes and CSV files into one daily history table, recording each quote's source."""
    market = MarketDataset(spark, data_dir)
    output_path = output_dir or make_unique_path(spark, "consolidated")
    csv_prices = loads.load_prices(
        spark, text.unpack_archive(market.price_lines), f"{output_path}/delivered"
    ).rows
    return VersionedTable(spark, f"{output_path}/history").replace(
        consolidate_price_history(market.prices, csv_prices, market.price_updates)
    )


EXPORT_SECTOR_FILES_SQL = f"""
SELECT sector, year(date)::INT AS year, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       try_cast(sum(volume) AS BIGINT) AS volume_sum, min(close) AS min_close, max(close) AS max_close
FROM {sql.QUOTES} JOIN {sql.stock_attributes("sector")} USING (ticker) GROUP BY ALL"""


def export_sector_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 2008 to 2018 history as CSV partitioned by sector and year, and return control totals."""
    market = MarketDataset(spark, data_dir)
    output_path = output_dir or make_unique_path(spark, "sector_files")
    exports.export_sector_files(
        filter_by_period(market.prices), market.stocks, output_path
    )
    return exports.control_totals(exports.read_sector_files(spark, output_path))


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full ticker ranking as ordered text lines, then read them back and return them."""
    output_path = output_dir or make_unique_path(spark, "ticker_ranking")
    ranking = sort_by_change(
        compute_ticker_metrics(filter_by_period(MarketDataset(spark, data_dir).prices))
    )
    text.write_report(with_ticker_lines(ranking).select("line"), output_path)
    return text.read_report(spark, output_path)


TICKER_REPORT_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker)::INT AS place, *
FROM (SELECT ticker, {sql.change()} AS pct_change, min(close) AS min_price, max(close) AS max_price,
             {sql.MEAN_VOLUME} AS avg_volume
      FROM {sql.quotes(prices=sql.DELIVERED_PRICES)} GROUP BY ticker)
ORDER BY place LIMIT 10"""


def ticker_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate text report 1 from the CSV files: the ten tickers that gained the most from 2008 to 2018."""
    return (
        _create_report_job(spark, data_dir, output_dir, with_directory=False)
        .publish(Report.TICKER)
        .drop("line")
    )


_DELIVERED_TRENDS = sql.sector_trends(
    sql.quotes("date > '2008-01-01'", sql.DELIVERED_PRICES), sql.DELIVERED_STOCKS
)
SECTOR_REPORT_JOB_SQL = f"""
SELECT sector, 'Risultati per il settore : ' || sector || ': ' || string_agg(entry, ' - ' ORDER BY year) AS line
FROM {sql.sector_entries(_DELIVERED_TRENDS)} GROUP BY sector"""


def sector_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate text report 2 from the CSV files: one line per sector with its yearly means."""
    return _create_report_job(spark, data_dir, output_dir).publish(Report.SECTOR)


_DELIVERED_SIGNATURES = sql.trend_signatures(
    sql.company_grid(sql.DELIVERED_PRICES, sql.DELIVERED_STOCKS)
)
TREND_REPORT_JOB_SQL = f"""
SELECT '((' || trend || '),' || companies || ')' AS line, n_companies
FROM {sql.trend_groups(_DELIVERED_SIGNATURES, separator=",")}"""


def trend_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate text report 3 from the CSV files: one line per group of companies with the same trend."""
    job = _create_report_job(spark, data_dir, output_dir)
    groups = job.publish(Report.TREND)
    job.preview(Report.TREND)
    return groups


ALL_REPORTS_JOB_SQL = f"""
WITH malformed AS (
    SELECT (SELECT count(reason) FROM {sql.CHECKED_PRICE_LINES}) AS in_prices,
           (SELECT count(*) FROM stock_lines WHERE line NOT LIKE 'ticker,%')
           - (SELECT count(*) FROM {sql.DELIVERED_STOCKS}) AS in_stocks)
SELECT 1 AS report, (SELECT count(*) FROM ({TICKER_REPORT_JOB_SQL})) AS n_lines, in_prices AS n_malformed FROM malformed
UNION ALL SELECT 2, (SELECT count(*) FROM ({SECTOR_REPORT_JOB_SQL})), in_prices + in_stocks FROM malformed
UNION ALL SELECT 3, (SELECT count(*) FROM ({TREND_REPORT_JOB_SQL})), in_prices + in_stocks FROM malformed"""


def all_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate all three reports, parsing the CSV files once, and return their line counts."""
    return _create_report_job(spark, data_dir, output_dir).run()
