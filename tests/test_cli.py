"""Tests for the CLI, run in the shared test SparkSession."""

import re

import pytest

from quotemill import cli
from quotemill.plans import catalog
from quotemill.sources.tables import VersionedTable
from quotemill.sources.text import read_report
from quotemill.streaming.loads import LivePriceLoad
from tests import golden
from tests.compare import assert_rows_equal, collect_rows
from tests.markets import write_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that returns the exit code and combined stdout and stderr."""
    monkeypatch.setattr(cli, "build_session", lambda _settings: spark)
    return lambda *args: (
        cli.main([str(arg) for arg in args]),
        "".join(capsys.readouterr()),
    )


@pytest.fixture
def prices(tmp_path):
    # The last line is intentionally truncated.
    return write_files(
        tmp_path / "prices", {"prices.csv": [*golden.PRICE_LINES, "AAA,1"]}
    )


def test_ticker_report_does_not_require_stocks_input(run, prices, tmp_path):
    exit_code, output = run(
        "reports", "--prices", prices, "--output", tmp_path / "out", "--only", 1
    )
    assert exit_code == 0
    assert "(AAA,150.0,50.0,125.0,138)" in output


def test_reports_accept_custom_date_range(spark, run, prices, tmp_path):
    stocks_dir = write_files(tmp_path / "stocks", {"stocks.csv": golden.STOCK_LINES})
    scope_args = [
        "--start",
        "2017-01-03",
        "--end",
        "2017-12-29",
        "--top",
        1,
        "--years",
        2018,
        2017,
        2018,
    ]
    assert (
        run(
            "reports",
            "--prices",
            prices,
            "--stocks",
            stocks_dir,
            "--output",
            tmp_path,
            *scope_args,
        )[0]
        == 0
    )
    assert_rows_equal(
        read_report(spark, tmp_path / "ticker_report"), [("(BBB,0.0,20.0,20.0,20)",)]
    )
    sector_lines = collect_rows(read_report(spark, tmp_path / "sector_report"))
    assert [re.findall(r"anno (\d+)", line) for (line,) in sector_lines] == [
        ["2017"],
        ["2017"],
    ]
    expected_groups = [
        "((2017: -5%,2018: +25%),ALPHA, INC.; BETA CORP)",
        "((2017: -2%,2018: +3%),DELTA CO; GAMMA, LTD.)",
    ]
    assert_rows_equal(
        read_report(spark, tmp_path / "trend_report"),
        [(line,) for line in expected_groups],
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--only", 1, "--strict"], "1 malformed"),
        ([], "need the directory"),
        (["--stocks", "/absent"], "/absent"),
    ],
)
def test_invalid_inputs_exit_with_error_message(
    run, prices, tmp_path, options, message
):
    exit_code, output = run(
        "reports", "--prices", prices, "--output", tmp_path / "out", *options
    )
    assert exit_code == 1
    assert message in output


def test_load_commands_print_summary(spark, run, prices, tmp_path):
    assert (
        "34 rows loaded, 1 lines quarantined"
        in run("load-prices", "--input", prices, "--table", tmp_path / "a")[1]
    )
    stocks_dir = write_files(tmp_path / "stocks", {"stocks.csv": golden.STOCK_LINES})
    assert (
        "7 rows loaded, 0 lines quarantined"
        in run("load-stocks", "--input", stocks_dir, "--table", tmp_path / "s")[1]
    )
    assert (
        "prices.csv"
        in run("load-strict", "--input", prices, "--table", tmp_path / "b")[1]
    )
    run("follow-prices", "--input", prices, "--table", tmp_path / "c")
    assert LivePriceLoad(spark, tmp_path / "c").read().count() == 34


def test_query_writes_result_and_tables_to_output_dir(spark, run, sample_dir, tmp_path):
    assert (
        run(
            "query",
            "listing_history",
            "--data",
            sample_dir,
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/result"),
        VersionedTable(spark, tmp_path / "out/stored").read(),
    )


def test_list_prints_all_queries(run):
    assert [line.split()[0] for line in run("list")[1].splitlines()] == list(
        catalog.get_queries()
    )
