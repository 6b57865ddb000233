"""Command-line interface for reports, load jobs and predefined queries."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quotemill.jobs import loads
from quotemill.jobs.reports import (
    DEFAULT_SCOPE,
    InputError,
    Report,
    ReportJob,
    ReportScope,
)
from quotemill.plans import catalog
from quotemill.session import build_session
from quotemill.sources.scratch import scratch_scope
from quotemill.sources.text import read_numbered_lines, stream_lines
from quotemill.streaming.loads import LivePriceLoad


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.command(args)
    except (InputError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(f"error: {error.getMessage()}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Stock-history analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_conf,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(command=handler)
        return subparser

    reports_parser = add_command("reports", _write_reports)
    reports_parser.add_argument(
        "--prices", required=True, help="price CSV file or folder"
    )
    reports_parser.add_argument(
        "--stocks", help="directory CSV file or folder, for reports 2 and 3"
    )
    reports_parser.add_argument(
        "--output",
        required=True,
        help="folder for the reports; give it again to resume",
    )
    reports_parser.add_argument(
        "--only",
        nargs="+",
        type=int,
        choices=[report.value for report in Report],
        default=Report,
    )
    reports_parser.add_argument(
        "--strict", action="store_true", help="write no report if any line is malformed"
    )
    reports_parser.add_argument(
        "--start", type=_parse_date, help="first day of reports 1 and 2"
    )
    reports_parser.add_argument(
        "--end", type=_parse_date, help="last day of reports 1 and 2"
    )
    reports_parser.add_argument(
        "--top",
        type=int,
        default=DEFAULT_SCOPE.top,
        help="number of tickers in report 1",
    )
    reports_parser.add_argument(
        "--years",
        nargs="+",
        type=int,
        default=DEFAULT_SCOPE.years,
        help="years of report 3",
    )

    for name, handler in (
        ("load-prices", _load_prices),
        ("load-stocks", _load_stocks),
        ("load-strict", _load_strict),
    ):
        _add_load_path_args(add_command(name, handler))

    follow_parser = _add_load_path_args(add_command("follow-prices", _stream_prices))
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, stop when caught up",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=catalog.get_queries(),
        metavar="NAME",
        help="see the list command",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the market's Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; by default, print its first rows"
    )

    add_command("list", _list_queries)
    return parser


def _add_load_path_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--input", required=True, help="folder of CSV files")
    parser.add_argument("--table", required=True, help="folder of the table")
    return parser


def _parse_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"expected a Spark setting as KEY=VALUE, not {text!r}"
        )
    return key, value


def _parse_date(text: str) -> datetime.date:
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a date as YYYY-MM-DD, not {text!r}"
        ) from None


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(dict(args.conf))


def _write_reports(args: argparse.Namespace) -> None:
    """Write the ticker (1), sector (2) and trend (3) reports from CSV files."""
    scope = ReportScope(args.start, args.end, args.top, args.years)
    job = ReportJob(
        _create_session(args), args.prices, args.stocks, args.output, args.strict, scope
    )
    summary_df = job.run(args.only)
    for report in sorted(set(map(Report, args.only))):
        print(job.path(report))
        job.preview(report)
    summary_df.show()


def _load_prices(args: argparse.Namespace) -> None:
    """Replace a quote table with the content of price CSV files."""
    _print_counts(loads.load_prices(_create_session(args), args.input, args.table))


def _load_stocks(args: argparse.Namespace) -> None:
    """Replace a directory table with the content of directory CSV files."""
    _print_counts(loads.load_stocks(_create_session(args), args.input, args.table))


def _load_strict(args: argparse.Namespace) -> None:
    """Append new price CSV files to a quote table, each whole or not at all."""
    spark = _create_session(args)
    table = loads.StrictPriceTable(spark, args.table)
    table.load(read_numbered_lines(spark, args.input))
    table.verdicts().orderBy("accepted", "file_name").show(truncate=False)


def _stream_prices(args: argparse.Namespace) -> None:
    """Append price CSV files to a quote table as they arrive."""
    spark = _create_session(args)
    LivePriceLoad(spark, args.table).start(
        stream_lines(spark, args.input), args.every
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a market's tables."""
    query = catalog.get_queries()[args.name]
    writes_tables = args.output and "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": f"{args.output}/stored"} if writes_tables else {}
    result_df = query(_create_session(args), args.data, **query_kwargs)
    if args.output:
        result_df.write.parquet(f"{args.output}/result")
    else:
        result_df.show(truncate=80)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.get_queries().items():
        print(f"{name:29}{catalog.get_query_description(query)}")


def _print_counts(result: loads.LoadResult) -> None:
    print(f"{result.rows.count()} rows loaded, {result.n_malformed} lines quarantined")
