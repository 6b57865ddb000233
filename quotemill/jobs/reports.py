"""Job that builds the ticker, sector and trend text reports from CSV input directories."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quotemill.functions.dates import DateLike, date_literal, trade_year
from quotemill.functions.labels import (
    format_sector_line,
    format_ticker_line,
    format_trend_line,
)
from quotemill.jobs.loads import QUARANTINE_COLUMNS, STATUS_COLUMN, with_status
from quotemill.operators.companies import (
    group_by_trend,
    filter_shared_trends,
    signatures_from_summary,
)
from quotemill.operators.directory import with_sector
from quotemill.operators.quotes import (
    PERIOD_END,
    PERIOD_START,
    REPORT_COLUMNS,
    TREND_YEARS,
)
from quotemill.operators.sectors import compute_sector_means, build_sector_timeline
from quotemill.operators.summaries import combine_summaries, summary_aggregates
from quotemill.operators.tickers import (
    close_range_aggregates,
    compute_metrics_from_summaries,
    rank_top_movers,
)
from quotemill.sources.csv import (
    validate_price_lines,
    validate_stock_lines,
    drop_headers,
    is_malformed,
)
from quotemill.sources.filesystem import Location
from quotemill.sources.schemas import STOCK_COLUMNS
from quotemill.sources.scratch import checkpoint
from quotemill.sources.tables import VersionedTable
from quotemill.sources.text import read_lines, read_report, write_report

PREVIEW_LINES = 10
PREVIEW_WIDTH = 160

_log = logging.getLogger(__name__)


class Report(IntEnum):
    """Report types, identified by their user-facing numbers."""

    TICKER = 1
    SECTOR = 2
    TREND = 3


_REPORTS_USING_DIRECTORY = (Report.SECTOR, Report.TREND)


@dataclass(frozen=True)
class ReportScope:
    """Report parameters: the ticker and sector date range, the number of ``top`` tickers and the trend ``years``.

    Omitted bounds default to those of the published reports: 2008 through 2018 for the ticker report,
    and 2 January 2008 through the latest quote for the sector report.
    """

    start: DateLike | None = None
    end: DateLike | None = None
    top: int = 10
    years: Sequence[int] = TREND_YEARS

    def __str__(self) -> str:
        return f"start={self.start}, end={self.end}, top={self.top}, years={sorted(set(self.years))}"

    def periods(self) -> list[Column]:
        """Return the ``in_ticker_report`` and ``in_sector_report`` flags for a quote's date."""
        date = col("date")
        in_ticker_period = date.between(
            date_literal(self.start or PERIOD_START),
            date_literal(self.end or PERIOD_END),
        )
        start_filter = (
            date >= date_literal(self.start)
            if self.start
            else date > date_literal(PERIOD_START)
        )
        end_filter = date <= date_literal(self.end) if self.end else lit(True)
        return [
            in_ticker_period.alias("in_ticker_report"),
            (start_filter & end_filter).alias("in_sector_report"),
        ]


DEFAULT_SCOPE = ReportScope()


class InputError(ValueError):
    """An input is missing, is not the one that the output folder holds reports of, or fails a strict run."""


def with_ticker_lines(metrics: DataFrame) -> DataFrame:
    """Add the formatted report ``line`` to each row of ticker metrics."""
    columns = map(col, ("ticker", "pct_change", "min_price", "max_price", "avg_volume"))
    return metrics.withColumn("line", format_ticker_line(*columns))


def ticker_report(partial_summaries: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the top gainers over the period in rank order, each with its report ``line``."""
    return with_ticker_lines(
        rank_top_movers(
            compute_metrics_from_summaries(
                partial_summaries.filter("in_ticker_report")
            ),
            scope.top,
        )
    )


def sector_report(partial_summaries: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one report ``line`` per sector with its yearly means."""
    summary = combine_summaries(
        partial_summaries.filter("in_sector_report"), "ticker", "year"
    )
    timelines = build_sector_timeline(
        compute_sector_means(with_sector(summary, stocks))
    )
    return timelines.select(
        "sector", format_sector_line(col("sector"), col("timeline")).alias("line")
    ).orderBy("sector")


def trend_report(
    partial_summaries: DataFrame, stocks: DataFrame, scope: ReportScope
) -> DataFrame:
    """Return one report ``line`` per group of two or more companies with the same trend."""
    summary = combine_summaries(
        partial_summaries.filter(col("year").isin(list(scope.years))), "ticker", "year"
    )
    groups = filter_shared_trends(
        group_by_trend(signatures_from_summary(summary, stocks, scope.years))
    )
    return groups.select(
        format_trend_line(col("signature"), scope.years, col("companies")).alias(
            "line"
        ),
        "n_companies",
    )


class _LoadedInput:
    """A loaded table, split into valid ``rows`` and a ``quarantine`` of malformed lines."""

    def __init__(self, stored: DataFrame):
        self.rows = stored.filter(~is_malformed())
        self.quarantine = stored.filter(is_malformed())

    @cached_property
    def n_malformed(self) -> int:
        return self.quarantine.agg(F.sum("n_rows")).first()[0] or 0


class ReportJob:
    """Generates reports for one set of inputs and one scope in a single output directory.

    The CSV files are parsed once into the ``loaded_prices`` and ``loaded_stocks`` tables in that directory.
    ``loaded_prices`` stores partial summaries rather than raw quotes: aggregates per ticker and year,
    split at the scope's date bounds. Both tables also store the malformed lines, and ``n_rows`` is the
    number of source lines per row. With ``strict``, any malformed line fails the job before a report
    is written.

    Reports are written atomically. A rerun with the same paths and scope skips completed reports and
    builds the rest from the loaded tables. A rerun with different paths or a different scope is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        prices_path: str,
        stocks_path: str | None,
        output_dir: str,
        strict: bool = False,
        scope: ReportScope = DEFAULT_SCOPE,
    ):
        self._spark = spark
        self._prices_path = prices_path
        self._stocks_path = stocks_path
        self._output_dir = output_dir
        self._strict = strict
        self._scope = scope

    def path(self, report: Report) -> str:
        """Return the report's output directory."""
        return f"{self._output_dir}/{report.name.lower()}_report"

    def is_finished(self, report: Report) -> bool:
        """Return whether the report has been published."""
        return Location(self._spark, self.path(report)).exists()

    def publish(self, report: Report) -> DataFrame:
        """Write the report unless it already exists, and return its underlying rows."""
        report_df = checkpoint(self._rows(report))
        if not self.is_finished(report):
            write_report(report_df.select("line"), self.path(report))
        return report_df

    def run(self, reports: Iterable[int] = tuple(Report)) -> DataFrame:
        """Publish the selected reports and return each one's ``n_lines`` and its inputs' ``n_malformed``."""
        selected_reports = sorted(set(map(Report, reports)))
        if not selected_reports:
            raise ValueError("Choose at least one report.")
        # Load all inputs up front so that strict mode fails before any report is written.
        inputs = {report: self._inputs(report) for report in selected_reports}
        for report in selected_reports:
            if not self.is_finished(report):
                write_report(self._rows(report).select("line"), self.path(report))
        return reduce(
            DataFrame.unionByName,
            [self._tally(report, inputs[report]) for report in selected_reports],
        )

    def preview(self, report: Report) -> None:
        """Print a few lines of a published report, truncating long ones."""
        read_report(self._spark, self.path(report)).show(
            PREVIEW_LINES, truncate=PREVIEW_WIDTH
        )

    def _rows(self, report: Report) -> DataFrame:
        partial_summaries = self._prices.rows
        if report == Report.TICKER:
            return ticker_report(partial_summaries, self._scope)
        if report == Report.SECTOR:
            return sector_report(partial_summaries, self._stocks.rows)
        return trend_report(partial_summaries, self._stocks.rows, self._scope)

    def _inputs(self, report: Report) -> list[_LoadedInput]:
        return (
            [self._prices, self._stocks]
            if report in _REPORTS_USING_DIRECTORY
            else [self._prices]
        )

    @cached_property
    def _prices(self) -> _LoadedInput:
        def aggregate_prices(lines: DataFrame) -> DataFrame:
            group_keys = [
                "ticker",
                trade_year(col("date")).alias("year"),
                *self._scope.periods(),
            ]
            grouped = with_status(validate_price_lines(lines), REPORT_COLUMNS).groupBy(
                *group_keys, *QUARANTINE_COLUMNS, STATUS_COLUMN
            )
            return grouped.agg(*summary_aggregates(), *close_range_aggregates())

        return self._load("prices", aggregate_prices, self._prices_path, used_by=Report)

    @cached_property
    def _stocks(self) -> _LoadedInput:
        def aggregate_listings(lines: DataFrame) -> DataFrame:
            validated = with_status(validate_stock_lines(lines), STOCK_COLUMNS)
            return validated.groupBy(*validated.columns).agg(count("*").alias("n_rows"))

        if self._stocks_path is None:
            raise InputError("The sector and trend reports need the directory files.")
        return self._load(
            "stocks",
            aggregate_listings,
            self._stocks_path,
            used_by=_REPORTS_USING_DIRECTORY,
        )

    def _load(
        self,
        name: str,
        aggregate: Callable[[DataFrame], DataFrame],
        csv_path: str,
        used_by: Iterable[Report],
    ) -> _LoadedInput:
        """Load an input from CSV, or reuse the stored table if a published report depends on it."""
        table_path = f"{self._output_dir}/loaded_{name}"
        table = VersionedTable(self._spark, table_path)
        origin = f"{Location(self._spark, csv_path).url} ({self._scope})"
        if any(map(self.is_finished, used_by)):
            stored = table.read()
            if (
                stored_origin := stored.schema[STATUS_COLUMN].metadata.get("origin")
            ) != origin:
                raise InputError(
                    f"{self._output_dir} holds reports of {stored_origin}, not of {origin}. Use another folder."
                )
            _log.info("Resuming from %s; %s is not read again", table_path, csv_path)
        else:
            aggregated = aggregate(drop_headers(read_lines(self._spark, csv_path)))
            stored = table.replace(
                aggregated.withMetadata(STATUS_COLUMN, {"origin": origin})
            )
        loaded = _LoadedInput(stored)
        if self._strict and loaded.n_malformed:
            file_name, line, reason = loaded.quarantine.select(
                *QUARANTINE_COLUMNS
            ).first()
            raise InputError(
                f"{csv_path} has {loaded.n_malformed} malformed lines, now quarantined in {table_path}. "
                f"One in {file_name} fails on its {reason}: {line[:PREVIEW_WIDTH]!r}"
            )
        return loaded

    def _tally(self, report: Report, inputs: Sequence[_LoadedInput]) -> DataFrame:
        return read_report(self._spark, self.path(report)).agg(
            lit(report.value).alias("report"),
            count("*").alias("n_lines"),
            lit(sum(loaded.n_malformed for loaded in inputs))
            .cast("bigint")
            .alias("n_malformed"),
        )
